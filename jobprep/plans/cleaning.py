"""Cleaning jobs over the postings table: missing-value profiles, imputation, outliers, encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobprep.context import output_dir, reliable_checkpoint
from jobprep.functions.salary import both_bounds_midpoint, midpoint
from jobprep.functions.text import query_from_url
from jobprep.operators import encode, forest, impute, iterative, knn, missing, outliers, summary
from jobprep.operators.stats import sized, strictly_outside
from jobprep.plans.common import SQL_MID_BOTH, SQL_MID_DEFAULT, postings, with_default_salary

# The columns of the postings table, in table order.
POSTING_COLUMNS = [
    "row_id", "id", "title", "company", "url", "area", "salary", "published_at", "requirement",
    "responsibility", "experience", "schedule", "employment", "description", "skills", "region",
    "source", "search_query",
]
# Text attributes that the constant-token fill applies to.
CATEGORY_COLUMNS = ["company", "area", "region", "experience", "schedule", "employment", "search_query"]


def _s(spark, tables_dir, *cols) -> DataFrame:
    return with_default_salary(postings(spark, tables_dir)).select(*cols, "s")


# ---------------------------------------------------------------- missing values


def missing_overall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total cells, null cells and their share over the whole postings table."""
    return missing.missing_overall(postings(spark, tables_dir), POSTING_COLUMNS)


MISSING_OVERALL_SQL = (
    "SELECT CAST(count(*) * 18 AS BIGINT) AS total_cells, CAST("
    + " + ".join(f"count(*) FILTER (WHERE {c} IS NULL)" for c in POSTING_COLUMNS)
    + " AS BIGINT) AS missing_cells, CAST("
    + " + ".join(f"count(*) FILTER (WHERE {c} IS NULL)" for c in POSTING_COLUMNS)
    + " AS DOUBLE) / (count(*) * 18) AS missing_ratio FROM vacancies"
)


def missing_by_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null count and percent of every column, overall and per source."""
    df = postings(spark, tables_dir).withColumns(
        {"salary_from": F.col("salary").getField("from"), "salary_to": F.col("salary").getField("to")}
    )
    return missing.missing_by_column(df, POSTING_COLUMNS + ["salary_from", "salary_to"], by="source")


_MBC_COLS = POSTING_COLUMNS + ["salary_from", "salary_to"]
MISSING_BY_COLUMN_SQL = (
    'WITH v AS (SELECT *, salary."from" AS salary_from, salary."to" AS salary_to FROM vacancies), '
    "t AS (SELECT 'all' AS grp, * FROM v UNION ALL SELECT source AS grp, * FROM v) "
    + " UNION ALL ".join(
        f"SELECT grp, '{c}' AS \"column\", count(*) FILTER (WHERE {c} IS NULL) AS missing, "
        f"100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*) AS percent FROM t GROUP BY grp"
        for c in _MBC_COLS
    )
)


def missing_salary_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent of postings with no salary, per source and per profession."""
    return missing.missing_by_group(_s(spark, tables_dir, "source", "search_query"), "s", ["source", "search_query"])


MISSING_SALARY_BY_GROUP_SQL = f"""
WITH x AS (SELECT source, search_query, {SQL_MID_DEFAULT} AS s FROM vacancies),
t AS (SELECT 'source' AS dim, source AS grp, s FROM x WHERE source IS NOT NULL
      UNION ALL SELECT 'search_query', search_query, s FROM x WHERE search_query IS NOT NULL)
SELECT dim, grp, count(*) AS rows, count(*) FILTER (WHERE s IS NULL) AS missing,
       100.0 * count(*) FILTER (WHERE s IS NULL) / count(*) AS percent
FROM t GROUP BY dim, grp
"""


def missing_map_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null rate per column for consecutive blocks of 1000 rows in row_id order."""
    return missing.missing_map(postings(spark, tables_dir), "row_id", POSTING_COLUMNS, block=1000)


MISSING_MAP_BLOCKS_SQL = (
    "WITH p AS (SELECT *, CAST((row_number() OVER (ORDER BY row_id) - 1) // 1000 AS BIGINT) AS block "
    "FROM vacancies) "
    + " UNION ALL ".join(
        f"SELECT block, '{c}' AS \"column\", count(*) AS rows, "
        f"count(*) FILTER (WHERE {c} IS NULL) / count(*) AS null_rate FROM p GROUP BY block"
        for c in POSTING_COLUMNS
    )
)


# ---------------------------------------------------------------- imputation


def impute_mean_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill missing salaries with the mean of known salaries."""
    return impute.impute_mean(_s(spark, tables_dir, "row_id"), "s").select("row_id", "salary", "filled")


IMPUTE_MEAN_SALARY_SQL = f"""
WITH x AS (SELECT row_id, {SQL_MID_DEFAULT} AS s FROM vacancies), m AS (SELECT avg(s) AS m FROM x)
SELECT row_id, coalesce(s, m) AS salary, s IS NULL AND m IS NOT NULL AS filled FROM x, m
"""


def impute_median_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill missing salaries with the interpolated median of known salaries."""
    return impute.impute_median(_s(spark, tables_dir, "row_id"), "s").select("row_id", "salary", "filled")


IMPUTE_MEDIAN_SALARY_SQL = f"""
WITH x AS (SELECT row_id, {SQL_MID_DEFAULT} AS s FROM vacancies),
m AS (SELECT quantile_cont(s, 0.5) AS m FROM x)
SELECT row_id, coalesce(s, m) AS salary, s IS NULL AND m IS NOT NULL AS filled FROM x, m
"""


def impute_group_mean_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill missing salaries with the profession mean, then with the mean after that first fill."""
    df = _s(spark, tables_dir, "row_id", "search_query")
    return impute.impute_group_mean(df, "s", "search_query").select("row_id", "salary", "filled")


IMPUTE_GROUP_MEAN_SALARY_SQL = f"""
WITH x AS (SELECT row_id, search_query, {SQL_MID_DEFAULT} AS s FROM vacancies),
g AS (SELECT search_query, avg(s) AS gm FROM x WHERE search_query IS NOT NULL GROUP BY search_query),
f AS (SELECT x.row_id, x.s, coalesce(x.s, g.gm) AS s1 FROM x LEFT JOIN g USING (search_query)),
m AS (SELECT avg(s1) AS m FROM f)
SELECT row_id, coalesce(s1, m) AS salary, s IS NULL AND coalesce(s1, m) IS NOT NULL AS filled FROM f, m
"""


def fill_unknown_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill missing text attributes with the token 'Unknown'."""
    df = postings(spark, tables_dir).select("row_id", *CATEGORY_COLUMNS)
    return impute.fill_categorical(df, CATEGORY_COLUMNS, "Unknown")


FILL_UNKNOWN_CATEGORIES_SQL = (
    "SELECT row_id, "
    + ", ".join(f"coalesce({c}, 'Unknown') AS {c}" for c in CATEGORY_COLUMNS)
    + " FROM vacancies"
)


# ---------------------------------------------------------------- outliers

_SQL_S = f"WITH x AS (SELECT row_id, source, search_query, {SQL_MID_DEFAULT} AS s FROM vacancies)"


def flag_salary_zscore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag salaries more than three population standard deviations from the mean."""
    df = _s(spark, tables_dir, "row_id")
    return outliers.flag_zscore(df, "s").select("row_id", F.col("s").alias("salary"), "z", "outlier")


FLAG_SALARY_ZSCORE_SQL = f"""{_SQL_S},
st AS (SELECT avg(s) AS m, stddev_pop(s) AS sd FROM x),
z AS (SELECT row_id, s, CASE WHEN sd <> 0 THEN (s - m) / sd END AS z FROM x, st WHERE s IS NOT NULL)
SELECT row_id, s AS salary, z, coalesce(abs(z) > 3, false) AS outlier FROM z
"""


def flag_salary_iqr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag salaries strictly outside the 1.5-IQR fences, overall and within source."""
    df = _s(spark, tables_dir, "row_id", "source")
    return outliers.flag_iqr(df, "s", by="source").select(
        "row_id", F.col("s").alias("salary"), "outlier_all", "outlier_source"
    )


FLAG_SALARY_IQR_SQL = f"""{_SQL_S},
a AS (SELECT quantile_cont(s, 0.25) AS q1, quantile_cont(s, 0.75) AS q3 FROM x),
b AS (SELECT source, quantile_cont(s, 0.25) AS q1, quantile_cont(s, 0.75) AS q3 FROM x
      WHERE s IS NOT NULL GROUP BY source)
SELECT x.row_id, x.s AS salary,
       x.s < a.q1 - 1.5 * (a.q3 - a.q1) OR x.s > a.q3 + 1.5 * (a.q3 - a.q1) AS outlier_all,
       x.s < b.q1 - 1.5 * (b.q3 - b.q1) OR x.s > b.q3 + 1.5 * (b.q3 - b.q1) AS outlier_source
FROM x CROSS JOIN a JOIN b ON x.source = b.source WHERE x.s IS NOT NULL
"""


def outlier_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and percent flagged by the z-score and IQR rules, overall and per source.

    Overall, the percent is of rows with a salary; per source it is of all the
    source's rows, as the per-source report counts them.
    """
    df = _s(spark, tables_dir, "source")
    m, sd = outliers.zscore_stats(df, "s")
    lo, hi = outliers.global_fences(df, "s")
    z = outliers.zscore("s", m, sd)
    flags = df.select(
        "source", "s",
        F.coalesce(F.abs(z) > 3, F.lit(False)).alias("zf"),
        strictly_outside(F.col("s"), F.lit(lo).cast("double"), F.lit(hi).cast("double")).alias("qf"),
    )
    tagged = flags.select("*", F.explode(F.array(F.lit("all"), F.col("source"))).alias("grp"))
    agg = tagged.groupBy("grp").agg(
        F.count_if("zf").alias("zscore"), F.count_if("qf").alias("iqr"),
        F.count("s").alias("_known"), F.count(F.lit(1)).alias("_rows"),
    )
    denom = F.when(F.col("grp") == "all", F.col("_known")).otherwise(F.col("_rows"))
    long = agg.select(
        "grp", denom.alias("_d"),
        F.explode(F.array(
            F.struct(F.lit("zscore").alias("method"), F.col("zscore").alias("flagged")),
            F.struct(F.lit("iqr").alias("method"), F.col("iqr").alias("flagged")),
        )).alias("m"),
    )
    return long.select(
        "grp", "m.method", F.col("m.flagged").cast("long").alias("flagged"),
        F.try_divide(F.lit(100.0) * F.col("m.flagged"), F.col("_d")).alias("percent"),
    )


OUTLIER_RATES_SQL = f"""{_SQL_S},
st AS (SELECT avg(s) AS m, stddev_pop(s) AS sd, quantile_cont(s, 0.25) AS q1,
              quantile_cont(s, 0.75) AS q3, count(s) AS nn FROM x),
f AS (
  SELECT x.source, x.s,
         coalesce(CASE WHEN sd <> 0 THEN abs((s - m) / sd) > 3 END, false) AS zf,
         coalesce(s < q1 - 1.5 * (q3 - q1) OR s > q3 + 1.5 * (q3 - q1), false) AS qf
  FROM x, st
),
t AS (SELECT 'all' AS grp, * FROM f UNION ALL SELECT source, * FROM f),
a AS (SELECT grp, count(*) FILTER (WHERE zf) AS z, count(*) FILTER (WHERE qf) AS q,
             CASE WHEN grp = 'all' THEN count(s) ELSE count(*) END AS d FROM t GROUP BY grp)
SELECT grp, 'zscore' AS method, z AS flagged, 100.0 * z / d AS percent FROM a
UNION ALL SELECT grp, 'iqr', q, 100.0 * q / d FROM a
"""


def filter_salary_iqr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep postings whose salary lies within the 1.5-IQR fences of its source."""
    df = _s(spark, tables_dir, "row_id", "source")
    return outliers.filter_iqr(df, "s", by="source").select("row_id", "source", F.col("s").alias("salary"))


FILTER_SALARY_IQR_SQL = f"""{_SQL_S},
b AS (SELECT source, quantile_cont(s, 0.25) AS q1, quantile_cont(s, 0.75) AS q3 FROM x
      WHERE s IS NOT NULL GROUP BY source)
SELECT x.row_id, x.source, x.s AS salary FROM x JOIN b USING (source)
WHERE x.s BETWEEN b.q1 - 1.5 * (b.q3 - b.q1) AND b.q3 + 1.5 * (b.q3 - b.q1)
"""


def filter_salary_zscore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep postings whose salary is within three sample standard deviations of the mean."""
    df = _s(spark, tables_dir, "row_id")
    return outliers.filter_zscore(df, "s").select("row_id", F.col("s").alias("salary"))


FILTER_SALARY_ZSCORE_SQL = f"""{_SQL_S},
st AS (SELECT avg(s) AS m, stddev_samp(s) AS sd FROM x)
SELECT row_id, s AS salary FROM x, st
WHERE s IS NOT NULL AND (sd IS NULL OR sd = 0 OR abs((s - m) / sd) < 3)
"""


def clip_salary_iqr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Move salaries outside the overall 1.5-IQR fences onto the nearer fence."""
    return outliers.clip_iqr(_s(spark, tables_dir, "row_id"), "s", "salary").select("row_id", "salary")


_SQL_CLAMP = "CASE WHEN s < lo THEN lo WHEN s > hi THEN hi ELSE s END"
CLIP_SALARY_IQR_SQL = f"""{_SQL_S},
q AS (SELECT quantile_cont(s, 0.25) AS q1, quantile_cont(s, 0.75) AS q3 FROM x),
f AS (SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT row_id, {_SQL_CLAMP} AS salary FROM x, f
"""


def winsorize_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Limit salaries to their 5th and 95th interpolated percentiles."""
    return outliers.winsorize(_s(spark, tables_dir, "row_id"), "s", "salary").select("row_id", "salary")


WINSORIZE_SALARY_SQL = f"""{_SQL_S},
f AS (SELECT quantile_cont(s, 0.05) AS lo, quantile_cont(s, 0.95) AS hi FROM x)
SELECT row_id, {_SQL_CLAMP} AS salary FROM x, f
"""


def cap_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clamp salaries to 10,000 .. 500,000."""
    return outliers.cap_values(_s(spark, tables_dir, "row_id"), "s", "salary", 10000, 500000).select(
        "row_id", "salary"
    )


CAP_SALARY_SQL = f"""{_SQL_S},
f AS (SELECT 10000.0 AS lo, 500000.0 AS hi)
SELECT row_id, {_SQL_CLAMP} AS salary FROM x, f
"""


def replace_zscore_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace z-score outlier salaries with their profession's median salary."""
    df = _s(spark, tables_dir, "row_id", "search_query")
    m, sd = outliers.zscore_stats(df, "s")
    flagged = df.withColumn("_out", F.coalesce(F.abs(outliers.zscore("s", m, sd)) > 3, F.lit(False)))
    out = outliers.replace_with_group_median(flagged, "s", "_out", "search_query", "salary")
    return out.select("row_id", "salary", "replaced")


REPLACE_ZSCORE_OUTLIERS_SQL = f"""{_SQL_S},
st AS (SELECT avg(s) AS m, stddev_pop(s) AS sd FROM x),
md AS (SELECT search_query, quantile_cont(s, 0.5) AS med FROM x
       WHERE s IS NOT NULL AND search_query IS NOT NULL GROUP BY search_query),
f AS (SELECT x.*, coalesce(CASE WHEN sd <> 0 THEN abs((s - m) / sd) > 3 END, false) AS o FROM x, st)
SELECT f.row_id, CASE WHEN f.o THEN md.med ELSE f.s END AS salary, f.o AS replaced
FROM f LEFT JOIN md ON f.search_query = md.search_query
"""


def approx_salary_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles and fences per source and overall, in one pass of bounded memory.

    ``percentile_approx`` keeps a fixed-size quantile sketch per group instead of
    every distinct value, so it suits groups too large for exact percentiles.  With
    accuracy 10,000 the rank error is at most n / 10,000.
    """
    df = _s(spark, tables_dir, "source")
    tagged = df.where(F.col("s").isNotNull()).select(
        "s", F.explode(F.array(F.lit("all"), F.col("source"))).alias("grp")
    )
    q = tagged.groupBy("grp").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("s", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), 10000).alias("_q"),
    )
    iqr = F.col("_q")[2] - F.col("_q")[0]
    return q.select(
        "grp", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"),
        (F.col("_q")[0] - 1.5 * iqr).alias("lower_fence"), (F.col("_q")[2] + 1.5 * iqr).alias("upper_fence"),
    )


def approx_salary_iqr_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IQR outlier flags from approximate quartiles (one sketch pass, then a projection)."""
    df = _s(spark, tables_dir, "row_id")
    lo, hi = outliers.global_fences(df, "s", approx=True)
    return df.where(F.col("s").isNotNull()).select(
        "row_id", F.col("s").alias("salary"),
        strictly_outside(F.col("s"), F.lit(lo).cast("double"), F.lit(hi).cast("double")).alias("outlier"),
    )


# ---------------------------------------------------------------- encoding


def factorize_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code profession and region in order of first appearance (row_id order); null is -1."""
    df = postings(spark, tables_dir).select("row_id", "search_query", "region")
    return encode.factorize(df, ["search_query", "region"], "row_id").select(
        "row_id", "search_query_code", "region_code"
    )


def _sql_first_codes(col: str, src: str = "vacancies", part: str = "") -> str:
    keys = f"{part}, {col}" if part else col
    return (
        f"SELECT {keys}, CAST(row_number() OVER ({'PARTITION BY ' + part if part else ''} ORDER BY min(row_id)) - 1 "
        f"AS BIGINT) AS code FROM {src} WHERE {col} IS NOT NULL GROUP BY {keys}"
    )


FACTORIZE_CATEGORIES_SQL = f"""
WITH q AS ({_sql_first_codes("search_query")}), r AS ({_sql_first_codes("region")})
SELECT v.row_id, coalesce(q.code, -1) AS search_query_code, coalesce(r.code, -1) AS region_code
FROM vacancies v LEFT JOIN q ON v.search_query = q.search_query LEFT JOIN r ON v.region = r.region
"""


def binary_encode_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Binary digits of the sorted dictionary code of the posting source."""
    out = encode.binary_encode(postings(spark, tables_dir).select("row_id", "source"), "source")
    return out.select("row_id", *sorted(c for c in out.columns if c.startswith("source_bit")))


BINARY_ENCODE_SOURCE_SQL = """
WITH d AS (SELECT source, row_number() OVER (ORDER BY source) - 1 AS code
           FROM (SELECT DISTINCT source FROM vacancies WHERE source IS NOT NULL))
SELECT v.row_id, CAST(d.code & 1 AS INTEGER) AS source_bit0 FROM vacancies v LEFT JOIN d USING (source)
"""


def one_hot_search_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One indicator per search query, in long form (implied zeros not listed)."""
    df = postings(spark, tables_dir).select("row_id", "search_query")
    return encode.one_hot_long(df, "search_query").select("row_id", "category", "indicator", "n_categories")


ONE_HOT_SEARCH_QUERY_SQL = """
SELECT row_id, search_query AS category, 1 AS indicator,
       (SELECT count(DISTINCT search_query) FROM vacancies) AS n_categories
FROM vacancies WHERE search_query IS NOT NULL
"""


def target_encode_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region replaced by its mean salary on training rows (even row_id); else the global mean."""
    df = _s(spark, tables_dir, "row_id", "region")
    train = df.where(F.col("s").isNotNull() & (F.col("row_id") % 2 == 0))
    return encode.target_encode(train, df, "region", "s", "region_mean").select("row_id", "region", "region_mean")


TARGET_ENCODE_REGION_SQL = f"""
WITH x AS (SELECT row_id, region, {SQL_MID_DEFAULT} AS s FROM vacancies),
t AS (SELECT * FROM x WHERE s IS NOT NULL AND row_id % 2 = 0),
g AS (SELECT avg(s) AS gm FROM t),
r AS (SELECT region, avg(s) AS m FROM t WHERE region IS NOT NULL GROUP BY region)
SELECT x.row_id, x.region, coalesce(r.m, g.gm) AS region_mean
FROM x LEFT JOIN r ON x.region = r.region CROSS JOIN g
"""


def backfill_search_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Give postings without a search query one from the url (API rows), else 'unknown'."""
    df = postings(spark, tables_dir)
    q = F.coalesce(
        F.col("search_query"),
        F.when(F.col("source") == "api", query_from_url(F.col("url"))),
        F.lit("unknown"),
    )
    return df.select("row_id", q.alias("search_query"))


BACKFILL_SEARCH_QUERY_SQL = """
SELECT row_id, coalesce(search_query,
  CASE WHEN source = 'api' THEN nullif(regexp_extract(url, 'specialization/([^/?]*)', 1), '') END,
  'unknown') AS search_query
FROM vacancies
"""


# ---------------------------------------------------------------- per-source cleaning


def clean_by_source(df: DataFrame) -> DataFrame:
    """Per source: both-bounds midpoint, mean fill, IQR filter on the filled column, category codes.

    Each step's statistics are grouped by source, so the sources never mix.  A
    source with no known midpoint keeps no rows.
    """
    x = df.select("row_id", "source", "search_query", "region", both_bounds_midpoint("salary").alias("s"))
    # The means are saved, so the fences and the rows see the very same filled values.
    means = sized(x.groupBy("source").agg(F.avg("s").alias("_m")))
    filled = x.join(means, "source", "left").withColumn("salary", F.coalesce("s", "_m")).drop("_m")
    # Both category dictionaries and the result read the kept rows, so they are saved once.
    kept = reliable_checkpoint(outliers.filter_iqr(filled, "salary", by="source"))
    coded = encode.factorize(kept, ["search_query", "region"], "row_id", by="source")
    return coded.select("row_id", "source", "salary", "search_query_code", "region_code")


def clean_postings_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean postings per source and save the cleaned rows and the cleaning audit."""
    df = postings(spark, tables_dir)
    cleaned = clean_by_source(df)
    folder = output_dir(spark, "clean_postings")
    cleaned.write.mode("overwrite").parquet(f"{folder}/cleaned")
    saved = spark.read.parquet(f"{folder}/cleaned")
    summary.cleaning_audit(df, saved, "source").write.mode("overwrite").parquet(f"{folder}/audit")
    return saved


CLEAN_POSTINGS_BY_SOURCE_SQL = f"""
WITH x AS (SELECT row_id, source, search_query, region, {SQL_MID_BOTH} AS s FROM vacancies),
m AS (SELECT source, avg(s) AS m FROM x GROUP BY source),
f AS (SELECT x.*, coalesce(x.s, m.m) AS salary FROM x JOIN m ON x.source = m.source),
q AS (SELECT source, quantile_cont(salary, 0.25) AS q1, quantile_cont(salary, 0.75) AS q3
      FROM f WHERE salary IS NOT NULL GROUP BY source),
k AS (SELECT f.* FROM f JOIN q ON f.source = q.source
      WHERE f.salary BETWEEN q.q1 - 1.5 * (q.q3 - q.q1) AND q.q3 + 1.5 * (q.q3 - q.q1)),
dq AS ({_sql_first_codes("search_query", "k", "source")}),
dr AS ({_sql_first_codes("region", "k", "source")})
SELECT k.row_id, k.source, k.salary, coalesce(dq.code, -1) AS search_query_code,
       coalesce(dr.code, -1) AS region_code
FROM k LEFT JOIN dq ON k.source = dq.source AND k.search_query = dq.search_query
       LEFT JOIN dr ON k.source = dr.source AND k.region = dr.region
"""


def cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source: rows before and after the per-source cleaning, rows and percent removed."""
    df = postings(spark, tables_dir)
    return summary.cleaning_audit(df, clean_by_source(df), "source")


CLEANING_AUDIT_SQL = f"""
WITH c AS ({CLEAN_POSTINGS_BY_SOURCE_SQL}),
b AS (SELECT source, count(*) AS before FROM vacancies GROUP BY source),
a AS (SELECT source, count(*) AS after FROM c GROUP BY source)
SELECT b.source, b.before, CAST(coalesce(a.after, 0) AS BIGINT) AS after,
       b.before - coalesce(a.after, 0) AS removed,
       100.0 * (b.before - coalesce(a.after, 0)) / b.before AS percent_removed
FROM b LEFT JOIN a ON a.source = b.source
"""


def recommend_cleaning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One cleaning recommendation per source and overall from the missing and IQR-outlier rates."""
    df = _s(spark, tables_dir, "source")
    tagged = df.select("s", F.explode(F.array(F.lit("all"), F.col("source"))).alias("grp"))
    fences = sized(outliers.group_fences(tagged, "s", "grp"))
    j = tagged.join(fences, "grp", "left")
    agg = j.groupBy("grp").agg(
        F.count(F.lit(1)).alias("_rows"), F.count("s").alias("_known"),
        F.count_if(strictly_outside(F.col("s"), F.col("_lo"), F.col("_hi"))).alias("_out"),
    )
    out = agg.select(
        "grp",
        (F.lit(100.0) * (F.col("_rows") - F.col("_known")) / F.col("_rows")).alias("missing_pct"),
        F.coalesce(F.try_divide(F.lit(100.0) * F.col("_out"), F.col("_known")), F.lit(0.0)).alias("outlier_pct"),
    )
    return out.select(
        "grp", "missing_pct", "outlier_pct",
        F.when(F.col("missing_pct") > 50, "group_mean").otherwise("knn_or_group_mean").alias("impute"),
        F.when(F.col("outlier_pct") > 10, "iqr_or_winsorize").otherwise("z_score").alias("treat"),
    )


RECOMMEND_CLEANING_SQL = f"""{_SQL_S},
t AS (SELECT 'all' AS grp, s FROM x UNION ALL SELECT source, s FROM x),
q AS (SELECT grp, quantile_cont(s, 0.25) AS q1, quantile_cont(s, 0.75) AS q3 FROM t
      WHERE s IS NOT NULL GROUP BY grp),
a AS (
  SELECT t.grp, 100.0 * count(*) FILTER (WHERE t.s IS NULL) / count(*) AS missing_pct,
         coalesce(100.0 * count(*) FILTER (WHERE t.s < q.q1 - 1.5 * (q.q3 - q.q1)
                                            OR t.s > q.q3 + 1.5 * (q.q3 - q.q1)) / nullif(count(t.s), 0), 0)
           AS outlier_pct
  FROM t LEFT JOIN q ON t.grp = q.grp GROUP BY t.grp
)
SELECT grp, missing_pct, outlier_pct,
       CASE WHEN missing_pct > 50 THEN 'group_mean' ELSE 'knn_or_group_mean' END AS impute,
       CASE WHEN outlier_pct > 10 THEN 'iqr_or_winsorize' ELSE 'z_score' END AS treat
FROM a
"""


# ---------------------------------------------------------------- nearest-neighbour imputation


def impute_knn_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill each missing salary bound from the five nearest postings that have it (exact search)."""
    df = postings(spark, tables_dir).select(
        "row_id", F.col("salary").getField("from").alias("lo"), F.col("salary").getField("to").alias("hi")
    )
    return knn.impute_knn(df, "row_id", "lo", "hi", k=5, exact=True)


def approx_knn_impute_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KNN salary imputation searching only the neighbouring buckets: one join, no refinement rounds.

    Buckets hold equal numbers of donors, so every receiver finds some.  Where true
    neighbours lie beyond the adjacent buckets, the nearest found there are taken.
    """
    df = postings(spark, tables_dir).select(
        "row_id", F.col("salary").getField("from").alias("lo"), F.col("salary").getField("to").alias("hi")
    )
    return knn.impute_knn(df, "row_id", "lo", "hi", k=5, exact=False)


_SQL_KNN_SIDE = """
r{n} AS (SELECT DISTINCT {x} AS xv FROM x WHERE {miss} IS NULL AND {x} IS NOT NULL),
d{n} AS (SELECT row_id, {miss} AS v, {x} AS a, s AS b FROM x WHERE {miss} IS NOT NULL),
c{n} AS (SELECT r.xv, d.v, d.row_id,
                CASE WHEN d.a IS NULL THEN 3.0 * ((r.xv - d.b) * (r.xv - d.b))
                     ELSE 1.5 * ((r.xv - d.a) * (r.xv - d.a) + (r.xv - d.b) * (r.xv - d.b)) END AS d2
         FROM r{n} r, d{n} d),
k{n} AS (SELECT xv, avg(v) AS fill FROM (
           SELECT *, row_number() OVER (PARTITION BY xv ORDER BY d2, row_id) AS rn FROM c{n}) WHERE rn <= 5
         GROUP BY xv)
"""
IMPUTE_KNN_SALARY_SQL = (
    'WITH x AS (SELECT row_id, CAST(salary."from" AS DOUBLE) AS f, CAST(salary."to" AS DOUBLE) AS t, '
    + SQL_MID_DEFAULT + " AS s FROM vacancies), m AS (SELECT avg(f) AS mf, avg(t) AS mt, avg(s) AS ms FROM x), "
    + _SQL_KNN_SIDE.format(n="f", x="t", miss="f") + ", " + _SQL_KNN_SIDE.format(n="t", x="f", miss="t")
    + """SELECT x.row_id, coalesce(x.f, kf.fill, m.mf) AS salary_from, coalesce(x.t, kt.fill, m.mt) AS salary_to,
       coalesce(x.s, m.ms) AS salary
FROM x CROSS JOIN m LEFT JOIN kf ON x.f IS NULL AND x.t = kf.xv LEFT JOIN kt ON x.t IS NULL AND x.f = kt.xv"""
)


# ---------------------------------------------------------------- isolation forest


def flag_isolation_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag the 5% most isolated salaries with an isolation forest of 100 trees."""
    df = _s(spark, tables_dir, "row_id")
    flagged = forest.flag_isolation_forest(df, "s", "row_id")
    return flagged.select("row_id", F.col("s").alias("salary"), "score", "outlier")


def replace_forest_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace isolation-forest outlier salaries with their profession's median salary."""
    df = _s(spark, tables_dir, "row_id", "search_query")
    flagged = forest.flag_isolation_forest(df, "s", "row_id").withColumnRenamed("outlier", "_out").drop("score")
    j = flagged.unionByName(df.where(F.col("s").isNull()).withColumn("_out", F.lit(False)))
    out = outliers.replace_with_group_median(j, "s", "_out", "search_query", "salary")
    return out.select("row_id", "salary", "replaced")


def impute_iterative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill missing salary bounds and midpoint by rounds of Bayesian ridge regression on the others."""
    s = F.col("salary")
    df = postings(spark, tables_dir).select(
        "row_id",
        s.getField("from").cast("double").alias("salary_from"),
        s.getField("to").cast("double").alias("salary_to"),
    ).withColumn("salary", midpoint("salary_from", "salary_to"))
    return iterative.impute_iterative(df, "row_id", ["salary_from", "salary_to", "salary"], max_iter=10)
