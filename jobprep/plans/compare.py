"""Cleaning-method comparison, variant evaluation and the whole profiling job."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobprep.context import output_dir, reliable_checkpoint
from jobprep.operators import impute, outliers, summary
from jobprep.operators.stats import clamp, one_row, quantiles, sized
from jobprep.plans import cleaning
from jobprep.plans.common import SQL_MID_DEFAULT, postings, with_default_salary

IMPUTERS = ["simple", "group_mean", "knn"]
TREATMENTS = ["none", "iqr", "z_score"]
HOLDOUT_SEED = 7
HOLDOUT_SHARE = 5  # one row in five of those with a salary is held out


def knn_midpoint(value: Column, mean) -> Column:
    """The midpoint after nearest-neighbour imputation of the salary features.

    A row lacks the midpoint only when it lacks both bounds; it then shares no
    feature with any donor, so its midpoint is the column mean, exactly as the
    exact search in ``impute_knn_salary`` returns it.
    """
    return F.coalesce(value, F.lit(mean).cast("double"))


def imputed_columns(df: DataFrame, value: str = "s", key: str = "search_query") -> DataFrame:
    """Add the three imputed versions of ``value`` side by side (one scan serves all)."""
    m = one_row(df, F.avg(value).alias("m"))["m"]
    g = impute.impute_group_mean(df, value, key, out="group_mean", flag="_gf").drop("_gf")
    return g.withColumns({"simple": knn_midpoint(F.col(value), m), "knn": knn_midpoint(F.col(value), m)})


def compare_methods(df: DataFrame, key: str = "search_query") -> DataFrame:
    """Statistics of the salary after each imputer and treatment pair, from one stacked aggregation.

    Treatments act on the imputed column: ``iqr`` clips to its fences, ``z_score``
    replaces its population z-score outliers by the profession median of the
    imputed column (null profession gives null).
    """
    # Every statistic below reads the imputed table, so it is computed once and saved.
    wide = reliable_checkpoint(imputed_columns(df))
    stats = one_row(
        wide,
        *[F.avg(i).alias(f"m_{i}") for i in IMPUTERS],
        *[F.stddev_pop(i).alias(f"sd_{i}") for i in IMPUTERS],
        *[F.approx_count_distinct(i).alias(f"d_{i}") for i in IMPUTERS],
        F.approx_count_distinct(key).alias("d_key"),
    )
    # No imputed column has more distinct values than all three together; a treated column adds
    # at most the two fences and one median per profession.
    d_all = sum(stats[f"d_{i}"] for i in IMPUTERS)
    d_treated = d_all + 2 + stats["d_key"]
    # The imputed columns side by side in long form, so one quantile job serves all three.
    long = wide.select(key, F.explode(F.array(*[
        F.struct(F.lit(i).alias("imputer"), F.col(i).alias("v")) for i in IMPUTERS
    ])).alias("x")).select(key, "x.*")
    quartiles = {
        r["imputer"]: r["_q"] for r in quantiles(long, "v", [0.25, 0.75], by=["imputer"], distinct=d_all).collect()
    }
    medians = (
        quantiles(long.where(F.col(key).isNotNull()), "v", [0.5], by=[key, "imputer"], distinct=d_all)
        .groupBy(key).pivot("imputer", IMPUTERS).agg(F.first(F.col("_q")[0]))
        .withColumnsRenamed({i: f"med_{i}" for i in IMPUTERS})
    )
    j = wide.join(sized(medians), key, "left")
    parts = []
    for i in IMPUTERS:
        v = F.col(i)
        q = quartiles.get(i)
        lo = hi = None
        if q is not None:
            lo, hi = q[0] - 1.5 * (q[1] - q[0]), q[1] + 1.5 * (q[1] - q[0])
        z = outliers.zscore(i, stats[f"m_{i}"], stats[f"sd_{i}"])
        out = F.coalesce(F.abs(z) > 3, F.lit(False))
        treated = {
            "none": v,
            "iqr": clamp(v, F.lit(lo).cast("double"), F.lit(hi).cast("double")),
            "z_score": F.when(out, F.col(f"med_{i}")).otherwise(v),
        }
        parts += [F.struct(F.lit(i).alias("imputer"), F.lit(t).alias("treatment"), treated[t].alias("v"))
                  for t in TREATMENTS]
    stacked = j.select(F.explode(F.array(*parts)).alias("x")).select("x.*")
    k = ["imputer", "treatment"]
    med = quantiles(stacked, "v", [0.5], by=k, distinct=d_treated).select(*k, F.col("_q")[0].alias("median"))
    return stacked.groupBy(*k).agg(
        F.count_if(F.col("v").isNull()).alias("still_missing"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
    ).join(med, k, "left").select(*k, "still_missing", "mean", "median", "std")


def compare_cleaning_methods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salary statistics after each of nine imputation and outlier-treatment combinations."""
    df = with_default_salary(postings(spark, tables_dir)).select("row_id", "search_query", "s")
    return compare_methods(df)


COMPARE_CLEANING_METHODS_SQL = f"""
WITH x AS (SELECT row_id, search_query, {SQL_MID_DEFAULT} AS s FROM vacancies),
m AS (SELECT avg(s) AS ms FROM x),
g AS (SELECT search_query, avg(s) AS gm FROM x WHERE search_query IS NOT NULL GROUP BY search_query),
f1 AS (SELECT x.row_id, x.search_query, x.s, coalesce(x.s, g.gm) AS s1 FROM x LEFT JOIN g ON g.search_query = x.search_query),
m2 AS (SELECT avg(s1) AS m2 FROM f1),
i AS (SELECT f1.row_id, f1.search_query, coalesce(f1.s, m.ms) AS simple, coalesce(f1.s1, m2.m2) AS group_mean,
             coalesce(f1.s, m.ms) AS knn FROM f1, m, m2),
l AS (SELECT search_query, 'simple' AS imputer, simple AS v FROM i
      UNION ALL SELECT search_query, 'group_mean', group_mean FROM i
      UNION ALL SELECT search_query, 'knn', knn FROM i),
st AS (SELECT imputer, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3, avg(v) AS mu,
              stddev_pop(v) AS sd FROM l GROUP BY imputer),
md AS (SELECT imputer, search_query, quantile_cont(v, 0.5) AS med FROM l
       WHERE search_query IS NOT NULL AND v IS NOT NULL GROUP BY imputer, search_query),
t AS (
  SELECT imputer, 'none' AS treatment, v FROM l
  UNION ALL
  SELECT l.imputer, 'iqr', CASE WHEN l.v < st.q1 - 1.5 * (st.q3 - st.q1) THEN st.q1 - 1.5 * (st.q3 - st.q1)
                                WHEN l.v > st.q3 + 1.5 * (st.q3 - st.q1) THEN st.q3 + 1.5 * (st.q3 - st.q1)
                                ELSE l.v END
  FROM l JOIN st ON st.imputer = l.imputer
  UNION ALL
  SELECT l.imputer, 'z_score',
         CASE WHEN coalesce(CASE WHEN st.sd <> 0 THEN abs((l.v - st.mu) / st.sd) > 3 END, false) THEN md.med
              ELSE l.v END
  FROM l JOIN st ON st.imputer = l.imputer
  LEFT JOIN md ON md.imputer = l.imputer AND md.search_query = l.search_query
)
SELECT imputer, treatment, count(*) FILTER (WHERE v IS NULL) AS still_missing, avg(v) AS mean,
       quantile_cont(v, 0.5) AS median, stddev_samp(v) AS std
FROM t GROUP BY imputer, treatment
"""


def cleaning_variants(df: DataFrame) -> DataFrame:
    """Stack ``(variant, row_id, source, search_query, salary)`` for the eight cleaning variants."""
    base = df.select("row_id", "source", "search_query", "s")
    wide = imputed_columns(base)
    out = [
        base.where(F.col("s").isNotNull()).select(F.lit("drop").alias("variant"), "*"),
        wide.select(F.lit("simple").alias("variant"), "row_id", "source", "search_query", F.col("simple").alias("s")),
        wide.select(F.lit("group_mean").alias("variant"), "row_id", "source", "search_query",
                    F.col("group_mean").alias("s")),
        wide.select(F.lit("knn").alias("variant"), "row_id", "source", "search_query", F.col("knn").alias("s")),
        outliers.filter_iqr(base, "s", by="source").select(F.lit("iqr").alias("variant"), "row_id", "source",
                                                            "search_query", "s"),
        outliers.filter_zscore(base, "s").select(F.lit("zscore").alias("variant"), "row_id", "source",
                                                 "search_query", "s"),
        outliers.winsorize(base, "s", "s").select(F.lit("winsorize").alias("variant"), "*"),
        outliers.cap_values(base, "s", "s", 10000, 500000).select(F.lit("cap").alias("variant"), "*"),
    ]
    stacked = out[0]
    for o in out[1:]:
        stacked = stacked.unionByName(o)
    return stacked.withColumnRenamed("s", "salary")


def best_combination_variant(df: DataFrame) -> DataFrame:
    """Group-mean fill followed by winsorizing at the 5th and 95th percentiles (all rows kept)."""
    base = df.select("row_id", "source", "search_query", "s")
    filled = imputed_columns(base).select("row_id", "source", "search_query", F.col("group_mean").alias("s"))
    out = outliers.winsorize(filled, "s", "s")
    return out.select(F.lit("group_mean_winsorize").alias("variant"), "row_id", "source", "search_query",
                      F.col("s").alias("salary"))


def evaluate_variants(df: DataFrame, build=cleaning_variants) -> DataFrame:
    """Per variant: salary statistics, and RMSE and R^2 of a least-squares salary model on one hold-out set.

    The hold-out rows are a seeded hash share of the rows with an original
    salary.  The statistics describe each variant of the whole table.  For the models
    the variants are built again without the hold-out, so its salaries reach no fill,
    fence or percentile, and every model is scored on their original salary.
    Features are source and profession indicators.
    """
    spark = df.sparkSession
    variants = reliable_checkpoint(build(df))
    held = F.pmod(F.xxhash64(F.lit(HOLDOUT_SEED), F.col("row_id")), F.lit(HOLDOUT_SHARE)) == 0
    cats = df.select(
        "row_id", F.coalesce("source", F.lit("(none)")).alias("src"),
        F.coalesce("search_query", F.lit("(none)")).alias("prof"), "s",
    )
    holdout = cats.where(F.col("s").isNotNull() & held)
    encoder = Pipeline(stages=[
        StringIndexer(inputCols=["src", "prof"], outputCols=["src_i", "prof_i"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["src_i", "prof_i"], outputCols=["src_v", "prof_v"], handleInvalid="keep"),
        VectorAssembler(inputCols=["src_v", "prof_v"], outputCol="features"),
    ]).fit(cats)
    med = quantiles(variants, "salary", [0.5], by=["variant"]).select("variant", F.col("_q")[0].alias("median"))
    stats = variants.groupBy("variant").agg(
        F.count("salary").alias("n"), F.avg("salary").alias("mean"), F.stddev_samp("salary").alias("std"),
    ).join(med, "variant", "left").select("variant", "n", "mean", "median", "std")
    test = encoder.transform(holdout).select("features", F.col("s").alias("label"))
    training = reliable_checkpoint(build(df.where(~(F.col("s").isNotNull() & held))))
    scores = []
    names = [r["variant"] for r in stats.select("variant").collect()]  # eight names
    for name in names:
        train = (
            training.where((F.col("variant") == name) & F.col("salary").isNotNull())
            .select(F.coalesce("source", F.lit("(none)")).alias("src"),
                    F.coalesce("search_query", F.lit("(none)")).alias("prof"), F.col("salary").alias("label"))
        )
        feats = encoder.transform(train).select("features", "label")
        if feats.isEmpty() or test.isEmpty():
            scores.append((name, None, None))
            continue
        model = LinearRegression(regParam=0.0, solver="auto", standardization=False).fit(feats)
        pred = model.transform(test)
        ev = RegressionEvaluator(labelCol="label", predictionCol="prediction")
        scores.append((name, ev.setMetricName("rmse").evaluate(pred), ev.setMetricName("r2").evaluate(pred)))
    score_df = spark.createDataFrame(scores, "variant string, rmse double, r2 double")
    return stats.join(score_df, "variant").select("variant", "n", "mean", "median", "std", "rmse", "r2")


def evaluate_cleaning_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cleaning variant, salary statistics and the error of a salary model on one untouched hold-out set."""
    df = with_default_salary(postings(spark, tables_dir)).select("row_id", "source", "search_query", "s")
    return evaluate_variants(df)


def best_cleaning_combination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The combination found best: group-mean fill, winsorizing and category indicators in the model,
    scored like the other cleaning variants on the same hold-out set."""
    df = with_default_salary(postings(spark, tables_dir)).select("row_id", "source", "search_query", "s")
    return evaluate_variants(df, build=best_combination_variant)


def outlier_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The outlier rates of the z-score and IQR rules, and the isolation forest's overall rate beside them."""
    flagged = cleaning.flag_isolation_forest(spark, tables_dir).agg(
        F.lit("all").alias("grp"), F.lit("isolation_forest").alias("method"), F.count_if("outlier").alias("flagged"),
        F.try_divide(F.lit(100.0) * F.count_if("outlier"), F.count(F.lit(1))).alias("percent"),
    )
    return cleaning.outlier_rates(spark, tables_dir).unionByName(flagged)


def profile_and_compare_cleaning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole profiling job: missing-value profile, outlier report, method comparison and
    recommendations, saved together in one folder.  Returns one row per saved report."""
    folder = output_dir(spark, "cleaning_profile")
    reports = {
        "missing_overall": cleaning.missing_overall,
        "missing_by_column": cleaning.missing_by_column,
        "missing_salary_by_group": cleaning.missing_salary_by_group,
        "outlier_rates": outlier_report,
        "method_comparison": compare_cleaning_methods,
        "recommendations": cleaning.recommend_cleaning,
    }
    rows = []
    for name, job in reports.items():
        path = f"{folder}/{name}"
        job(spark, tables_dir).write.mode("overwrite").parquet(path)
        rows.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(rows, "report string, rows bigint, path string")


def posting_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The figures behind data-quality charts: columns with gaps, outliers per rule, and the salary distribution.

    The outlier report, with the isolation forest's rate beside the two rules, is saved.
    """
    outlier_report(spark, tables_dir).write.parquet(f"{output_dir(spark, 'posting_quality')}/outliers")
    gaps = cleaning.missing_by_column(spark, tables_dir).where("grp = 'all' and missing > 0")
    at = F.row_number().over(Window.orderBy(F.desc("missing"), "column"))  # one row per column
    none = F.lit(None).cast("double")
    rates = cleaning.outlier_rates(spark, tables_dir).where("grp = 'all'")
    salary = with_default_salary(postings(spark, tables_dir)).select("s")
    bars = summary.histogram(salary, "s", bins="auto")
    total = F.sum("n").over(Window.partitionBy())  # one row per bin
    return (
        gaps.select(F.lit("missing").alias("section"), at.alias("rank"), F.col("column").alias("item"), none.alias("lo"), none.alias("hi"), F.col("missing").alias("n"), "percent")
        .union(rates.select(F.lit("outliers"), F.when(F.col("method") == "iqr", 2).otherwise(1), "method", none, none, "flagged", "percent"))
        .union(bars.select(F.lit("salary"), F.col("bin") + 1, F.lit(None).cast("string"), "lo", "hi", "n", F.lit(100.0) * F.col("n") / total))
    )


POSTING_QUALITY_REPORT_SQL = f"""
WITH s AS (SELECT {SQL_MID_DEFAULT} AS s FROM vacancies WHERE {SQL_MID_DEFAULT} IS NOT NULL),
f AS (SELECT count(*) AS n, min(s) AS lo, max(s) AS hi, quantile_cont(s, 0.75) - quantile_cont(s, 0.25) AS iqr FROM s),
k AS (SELECT *, CASE WHEN n = 0 THEN 0 WHEN lo = hi THEN 1 ELSE CAST(ceil(greatest(log2(n) + 1,
        CASE WHEN iqr > 0 THEN (hi - lo) / (2 * iqr * pow(n, -1.0 / 3)) ELSE 0 END)) AS BIGINT) END AS bins FROM f),
b AS (SELECT n, hi AS top, i, bins, lo + i * (hi - lo) / bins AS lo, CASE WHEN i = bins - 1 THEN hi ELSE lo + (i + 1) * (hi - lo) / bins END AS hi
      FROM (SELECT *, unnest(range(bins)) AS i FROM k)),
m AS ({cleaning.MISSING_BY_COLUMN_SQL}), o AS ({cleaning.OUTLIER_RATES_SQL})
SELECT 'missing' AS section, CAST(row_number() OVER (ORDER BY missing DESC, "column") AS INTEGER) AS rank, "column" AS item,
       NULL::DOUBLE AS lo, NULL::DOUBLE AS hi, missing AS n, percent FROM m WHERE grp = 'all' AND missing > 0
UNION ALL SELECT 'outliers', CASE WHEN method = 'iqr' THEN 2 ELSE 1 END, method, NULL, NULL, flagged, percent FROM o WHERE grp = 'all'
UNION ALL SELECT 'salary', CAST(i + 1 AS INTEGER), NULL, lo, hi, c, 100.0 * c / n
FROM (SELECT b.*, (SELECT count(*) FROM s WHERE s >= b.lo AND (s < b.hi OR (b.i = b.bins - 1 AND s = b.top))) AS c FROM b)
"""
