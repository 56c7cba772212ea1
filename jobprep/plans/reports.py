"""Salary reports over the postings table: midpoints, summaries, rankings and charts as numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobprep.context import output_dir
from jobprep.operators import summary
from jobprep.plans.common import (
    SQL_MID_BOTH,
    SQL_MID_DEFAULT,
    SQL_MID_NONZERO,
    postings,
    with_default_salary,
    with_nonzero_salary,
)
from jobprep.functions.salary import both_bounds_midpoint, default_midpoint, nonzero_midpoint


def salary_midpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per posting, the salary midpoint under the default, zero-as-missing and both-bounds rules."""
    return postings(spark, tables_dir).select(
        "row_id",
        default_midpoint("salary").alias("mid_default"),
        nonzero_midpoint("salary").alias("mid_zero_missing"),
        both_bounds_midpoint("salary").alias("mid_both"),
    )


SALARY_MIDPOINTS_SQL = f"""
SELECT row_id, {SQL_MID_DEFAULT} AS mid_default, {SQL_MID_NONZERO} AS mid_zero_missing,
       {SQL_MID_BOTH} AS mid_both
FROM vacancies
"""


def drop_incomplete_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 'drop' repair method: keep postings whose default salary midpoint is known."""
    df = postings(spark, tables_dir).withColumn("avg_salary", default_midpoint("salary"))
    return df.dropna(subset=["avg_salary"]).select(
        "row_id", "title", "search_query", "source", "avg_salary"
    )


DROP_INCOMPLETE_POSTINGS_SQL = f"""
SELECT row_id, title, search_query, source, avg_salary
FROM (SELECT *, {SQL_MID_DEFAULT} AS avg_salary FROM vacancies)
WHERE avg_salary IS NOT NULL
"""


def salaried_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings with a non-zero salary bound, projected to the fields salary reports use."""
    df = postings(spark, tables_dir).withColumn("salary_value", nonzero_midpoint("salary"))
    return df.where(F.col("salary_value").isNotNull()).select(
        "row_id", "title", "company", "region", "salary_value", "search_query", "source"
    )


SALARIED_POSTINGS_SQL = f"""
SELECT row_id, title, company, region, salary_value, search_query, source
FROM (SELECT *, {SQL_MID_NONZERO} AS salary_value FROM vacancies)
WHERE salary_value IS NOT NULL
"""


def flatten_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the salary struct into bound and currency columns, exactly as stored."""
    s = F.col("salary")
    return postings(spark, tables_dir).select(
        "row_id",
        s.getField("from").alias("salary_from"),
        s.getField("to").alias("salary_to"),
        s.getField("currency").alias("salary_currency"),
    )


FLATTEN_SALARY_SQL = """
SELECT row_id, salary."from" AS salary_from, salary."to" AS salary_to,
       salary.currency AS salary_currency
FROM vacancies
"""


def overall_salary_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline salary figures over all postings (default midpoint)."""
    return summary.overall_summary(with_default_salary(postings(spark, tables_dir)), "s")


OVERALL_SALARY_SUMMARY_SQL = f"""
WITH v AS (SELECT {SQL_MID_DEFAULT} AS s FROM vacancies)
SELECT count(*) AS total_rows, count(s) AS with_salary,
       CAST(trunc(avg(s)) AS BIGINT) AS mean_salary,
       CAST(trunc(quantile_cont(s, 0.5)) AS BIGINT) AS median_salary,
       CAST(trunc(min(s)) AS BIGINT) AS min_salary, CAST(trunc(max(s)) AS BIGINT) AS max_salary
FROM v
"""


def source_salary_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source: rows, rows with a salary, truncated mean and median salary."""
    return summary.source_summary(with_default_salary(postings(spark, tables_dir)), "source", "s")


SOURCE_SALARY_SUMMARY_SQL = f"""
WITH v AS (SELECT source, {SQL_MID_DEFAULT} AS s FROM vacancies)
SELECT source, count(*) AS rows, count(s) AS with_salary,
       CAST(trunc(avg(s)) AS BIGINT) AS mean_salary,
       CAST(trunc(quantile_cont(s, 0.5)) AS BIGINT) AS median_salary
FROM v GROUP BY source
"""


def profession_salary_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per profession: rows, rows with salary, truncated mean and share of all rows, ranked."""
    df = with_default_salary(postings(spark, tables_dir))
    return summary.category_summary(df, "search_query", "s", name="profession")


PROFESSION_SALARY_SUMMARY_SQL = f"""
WITH v AS (SELECT search_query, {SQL_MID_DEFAULT} AS s FROM vacancies),
g AS (
  SELECT search_query AS profession, count(*) AS rows, count(s) AS with_salary,
         coalesce(CAST(trunc(avg(s)) AS BIGINT), 0) AS mean_salary
  FROM v WHERE search_query IS NOT NULL GROUP BY search_query
)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, profession ASC) AS INTEGER) AS rank,
       profession, rows, with_salary, mean_salary,
       round(1000.0 * rows / (SELECT count(*) FROM vacancies)) / 10 AS percent
FROM g
"""


def mean_salary_by_profession_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean salary (zero bounds as missing) per profession and source, in long form."""
    df = with_nonzero_salary(postings(spark, tables_dir))
    return summary.mean_by_keys(df, ["search_query", "source"], "s")


MEAN_SALARY_BY_PROFESSION_SOURCE_SQL = f"""
WITH v AS (SELECT search_query, source, {SQL_MID_NONZERO} AS s FROM vacancies)
SELECT search_query, source, avg(s) AS mean_salary, count(*) AS n
FROM v WHERE s IS NOT NULL AND search_query IS NOT NULL AND source IS NOT NULL
GROUP BY search_query, source
"""


def salary_pivot_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean salary per profession with one column per source, rounded half-to-even."""
    df = with_nonzero_salary(postings(spark, tables_dir))
    return summary.pivot_mean(df, "search_query", "source", "s", ["api", "board"])


SALARY_PIVOT_BY_SOURCE_SQL = f"""
WITH v AS (SELECT search_query, source, {SQL_MID_NONZERO} AS s FROM vacancies)
SELECT search_query,
       round_even(avg(s) FILTER (WHERE source = 'api'), 0) AS api,
       round_even(avg(s) FILTER (WHERE source = 'board'), 0) AS board
FROM v WHERE s IS NOT NULL AND search_query IS NOT NULL AND source IS NOT NULL
GROUP BY search_query
"""


def category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency and rank of each profession and of each region."""
    return summary.value_counts(postings(spark, tables_dir), ["search_query", "region"])


CATEGORY_COUNTS_SQL = """
WITH c AS (
  SELECT 'search_query' AS "column", search_query AS value, count(*) AS n
  FROM vacancies WHERE search_query IS NOT NULL GROUP BY search_query
  UNION ALL
  SELECT 'region', region, count(*) FROM vacancies WHERE region IS NOT NULL GROUP BY region
)
SELECT "column", value, n,
       CAST(row_number() OVER (PARTITION BY "column" ORDER BY n DESC, value ASC) AS INTEGER) AS rank
FROM c
"""


def top_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten companies with the most postings."""
    return summary.top_values(postings(spark, tables_dir), "company", 10)


TOP_COMPANIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, company ASC) AS INTEGER) AS rank, company, n
FROM (SELECT company, count(*) AS n FROM vacancies WHERE company IS NOT NULL GROUP BY company)
ORDER BY n DESC, company ASC LIMIT 10
"""


def top_regions_by_mean_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten regions with the highest rounded mean salary (zero bounds as missing)."""
    df = with_nonzero_salary(postings(spark, tables_dir))
    return summary.top_groups_by_mean(df, "region", "s", 10)


TOP_REGIONS_BY_MEAN_SALARY_SQL = f"""
WITH g AS (
  SELECT region, round_even(avg(s), 0) AS mean_salary, count(*) AS n
  FROM (SELECT region, {SQL_MID_NONZERO} AS s FROM vacancies)
  WHERE region IS NOT NULL AND s IS NOT NULL GROUP BY region
)
SELECT CAST(row_number() OVER (ORDER BY mean_salary DESC, region ASC) AS INTEGER) AS rank,
       region, mean_salary, n
FROM g ORDER BY mean_salary DESC, region ASC LIMIT 10
"""


def top_regions_by_salary_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten regions with the most known salaries, with their mean."""
    df = with_nonzero_salary(postings(spark, tables_dir))
    return summary.top_groups_by_count(df, "region", "s", 10)


TOP_REGIONS_BY_SALARY_COUNT_SQL = f"""
WITH g AS (
  SELECT region, count(s) AS n_salaries, avg(s) AS mean_salary
  FROM (SELECT region, {SQL_MID_NONZERO} AS s FROM vacancies)
  WHERE region IS NOT NULL GROUP BY region
)
SELECT CAST(row_number() OVER (ORDER BY n_salaries DESC, region ASC) AS INTEGER) AS rank,
       region, n_salaries, mean_salary
FROM g ORDER BY n_salaries DESC, region ASC LIMIT 10
"""


def professions_by_mean_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All professions by mean salary (zero bounds as missing), counting rows without salary."""
    df = with_nonzero_salary(postings(spark, tables_dir))
    return summary.rank_groups_by_mean(df, "search_query", "s", name="profession")


PROFESSIONS_BY_MEAN_SALARY_SQL = f"""
WITH g AS (
  SELECT search_query AS profession, avg(s) AS mean_salary, count(*) AS rows
  FROM (SELECT search_query, {SQL_MID_NONZERO} AS s FROM vacancies)
  WHERE search_query IS NOT NULL GROUP BY search_query
)
SELECT CAST(row_number() OVER (ORDER BY mean_salary DESC NULLS LAST, profession ASC) AS INTEGER)
       AS rank, profession, mean_salary, rows
FROM g
"""


def salary_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thirty equal-width salary bins on shared edges, overall and per source."""
    df = with_nonzero_salary(postings(spark, tables_dir))
    return summary.histogram(df, "s", bins=30, by="source")


SALARY_HISTOGRAM_SQL = f"""
WITH x AS (SELECT source, {SQL_MID_NONZERO} AS s FROM vacancies),
v AS (SELECT * FROM x WHERE s IS NOT NULL),
m AS (SELECT min(s) AS lo, max(s) AS hi FROM v),
p AS (SELECT lo, hi, CASE WHEN hi > lo THEN 30 ELSE 1 END AS nb,
             CASE WHEN hi > lo THEN (hi - lo) / 30 ELSE 0 END AS w FROM m),
t AS (SELECT 'all' AS grp, s FROM v UNION ALL SELECT source, s FROM v),
b AS (
  SELECT grp, CASE WHEN p.hi > p.lo
                   THEN least(CAST(floor((s - p.lo) / p.w) AS BIGINT), p.nb - 1) ELSE 0 END AS bin
  FROM t, p
),
c AS (SELECT grp, bin, count(*) AS n FROM b GROUP BY grp, bin),
e AS (
  SELECT CAST(i AS BIGINT) AS bin, p.lo + i * p.w AS lo,
         CASE WHEN i = p.nb - 1 THEN p.hi ELSE p.lo + (i + 1) * p.w END AS hi
  FROM p, range(0, 30) r(i) WHERE i < p.nb
),
g AS (SELECT DISTINCT grp FROM c)
SELECT g.grp, CAST(e.bin AS INTEGER) AS bin, e.lo, e.hi, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM g CROSS JOIN e LEFT JOIN c ON c.grp = g.grp AND c.bin = e.bin
"""


def salary_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian kernel density of salaries on a 200-point grid, scaled to 30-bin counts."""
    df = with_nonzero_salary(postings(spark, tables_dir))
    return summary.density_curve(df, "s", points=200, bins=30)


SALARY_DENSITY_SQL = f"""
WITH x AS (SELECT {SQL_MID_NONZERO} AS s FROM vacancies),
st AS (SELECT count(s) AS n, min(s) AS lo, max(s) AS hi, stddev_samp(s) AS sd FROM x),
p AS (SELECT n, lo, hi, sd * pow(n, -0.2) AS h, (hi - lo) / 199 AS step, (hi - lo) / 30 AS bw FROM st),
g AS (SELECT CAST(i AS INTEGER) AS point,
             CASE WHEN i = 199 THEN hi ELSE lo + i * step END AS x FROM p, range(0, 200) r(i)),
d AS (SELECT s, count(*) AS c FROM x WHERE s IS NOT NULL GROUP BY s),
k AS (
  SELECT g.point, g.x, sum(d.c * exp(-((g.x - d.s) / p.h) * ((g.x - d.s) / p.h) / 2))
         / (p.n * p.h * sqrt(2 * pi())) AS density
  FROM g, d, p GROUP BY g.point, g.x, p.n, p.h
)
SELECT k.point,
       CASE WHEN p.n >= 2 AND p.h > 0 THEN k.x END AS x,
       CASE WHEN p.n >= 2 AND p.h > 0 THEN k.density END AS density,
       CASE WHEN p.n >= 2 AND p.h > 0 THEN k.density * p.n * p.bw END AS count_scale
FROM k, p
"""


def salary_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot numbers of salary overall, per source and per profession."""
    df = with_default_salary(postings(spark, tables_dir))
    return summary.box_stats(df, "s", [("all", None), ("source", "source"), ("search_query", "search_query")])


SALARY_BOX_STATS_SQL = f"""
WITH x AS (SELECT source, search_query, {SQL_MID_DEFAULT} AS s FROM vacancies),
t AS (
  SELECT 'all' AS dim, 'all' AS grp, s FROM x WHERE s IS NOT NULL
  UNION ALL SELECT 'source', source, s FROM x WHERE s IS NOT NULL AND source IS NOT NULL
  UNION ALL SELECT 'search_query', search_query, s FROM x WHERE s IS NOT NULL AND search_query IS NOT NULL
),
q AS (
  SELECT dim, grp, count(*) AS n, quantile_cont(s, 0.25) AS q1, quantile_cont(s, 0.5) AS median,
         quantile_cont(s, 0.75) AS q3
  FROM t GROUP BY dim, grp
),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo_f, q3 + 1.5 * (q3 - q1) AS hi_f FROM q)
SELECT f.dim, f.grp, f.n, f.q1, f.median, f.q3,
       min(CASE WHEN t.s >= f.lo_f THEN t.s END) AS whisker_lo,
       max(CASE WHEN t.s <= f.hi_f THEN t.s END) AS whisker_hi,
       count(*) FILTER (WHERE t.s < f.lo_f OR t.s > f.hi_f) AS n_beyond
FROM f JOIN t ON t.dim = f.dim AND t.grp = f.grp
GROUP BY f.dim, f.grp, f.n, f.q1, f.median, f.q3
"""


def _statistics_document(df: DataFrame) -> DataFrame:
    overall = summary.overall_summary(df, "s")
    by_source = summary.source_summary(df, "source", "s")
    by_prof = summary.category_summary(df, "search_query", "s", name="profession")
    regions = df.where(F.col("region").isNotNull()).groupBy("region").agg(F.count(F.lit(1)).alias("n"))
    top = summary.top_values(df, "company", 10)
    # Each part below is aggregated to a single row; the final joins pair single rows.
    total = overall.select(F.struct(*overall.columns).alias("total"))
    src = by_source.agg(
        F.map_from_entries(
            F.collect_list(F.struct("source", F.struct("rows", "with_salary", "mean_salary", "median_salary")))
        ).alias("by_source")
    )
    prof = by_prof.agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("rank", "profession", "rows", "with_salary", "mean_salary", "percent"))),
            lambda x: F.struct(
                x["profession"].alias("profession"), x["rows"].alias("rows"),
                x["with_salary"].alias("with_salary"), x["mean_salary"].alias("mean_salary"),
                x["percent"].alias("percent"),
            ),
        ).alias("by_profession")
    )
    reg = regions.agg(F.map_from_entries(F.collect_list(F.struct("region", "n"))).alias("regions"))
    tc = top.agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("rank", "company", "n"))),
            lambda x: F.struct(x["company"].alias("company"), x["n"].alias("n")),
        ).alias("top_companies")
    )
    one = F.lit(0).alias("_one")
    out = total.select("*", one)
    for part in (src, prof, reg, tc):
        out = out.join(part.select("*", one), "_one")
    return out.drop("_one")


REPORT_SCHEMA = (
    "total struct<total_rows:bigint,with_salary:bigint,mean_salary:bigint,median_salary:bigint,"
    "min_salary:bigint,max_salary:bigint>, "
    "by_source map<string,struct<rows:bigint,with_salary:bigint,mean_salary:bigint,median_salary:bigint>>, "
    "by_profession array<struct<profession:string,rows:bigint,with_salary:bigint,mean_salary:bigint,percent:double>>, "
    "regions map<string,bigint>, top_companies array<struct<company:string,n:bigint>>"
)


def vacancy_statistics_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One nested statistics document, saved as a single JSON file and read back."""
    df = with_default_salary(postings(spark, tables_dir)).select(
        "source", "search_query", "region", "company", "s"
    ).cache()
    doc = _statistics_document(df)
    path = output_dir(spark, "statistics_report")
    doc.coalesce(1).write.mode("overwrite").json(path)
    df.unpersist()
    return spark.read.schema(REPORT_SCHEMA).json(path)
