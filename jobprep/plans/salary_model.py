"""Jobs that prepare postings for a salary model, and predict salaries.

Everything is fitted on training rows and saved, so that later postings can be treated in the same way.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobprep.context import output_dir, reliable_checkpoint
from jobprep.operators.stats import clamp, global_quantiles, one_row, ordered_positions, sized
from jobprep.operators.text_model import tokenize
from jobprep.plans.common import SQL_MID_DEFAULT, postings, with_default_salary

NOT_STATED = "Не указано"
FOLDS = 5
SHRINK = 20.0  # a value's mean salary counts as if so many more rows had the overall mean


def is_test(id_: Column) -> Column:
    """Postings whose id ends in 0 or 5 are kept for tests."""
    return F.coalesce(F.substring(id_, -1, 1).isin("0", "5"), F.lit(False))


# ---------------------------------------------------------------- training table


def _stated(df: DataFrame) -> DataFrame:
    return df.fillna(NOT_STATED, ["company", "region"])


def fit_preparation(train: DataFrame, folder: str) -> None:
    """Fit fills, limits and encodings on rows with a midpoint ``s``, and save them below ``folder``."""
    known = _stated(train).where(F.col("s").isNotNull())
    known.where(F.col("search_query").isNotNull() & F.col("source").isNotNull()).groupBy("search_query", "source").agg(
        F.avg("s").alias("group_mean")).write.parquet(f"{folder}/group_means")
    known.groupBy("region").agg(F.avg("s").alias("known_mean")).write.parquet(f"{folder}/region_means")
    queries = train.where(F.col("search_query").isNotNull()).select("search_query").distinct()
    ordered_positions(queries, [F.asc("search_query")], "place").write.parquet(f"{folder}/queries")
    spark = train.sparkSession
    means = sized(spark.read.parquet(f"{folder}/group_means"))
    filled = train.join(means, ["search_query", "source"], "left").select("s", F.coalesce("s", "group_mean").alias("f"))
    mean = one_row(filled, F.avg("f").alias("rest"), F.avg("s").alias("all"))
    limits = global_quantiles(filled.select(F.coalesce("f", F.lit(mean["rest"]).cast("double")).alias("f")), "f", [0.05, 0.95]) or [None, None]
    n = spark.read.parquet(f"{folder}/queries").count()
    spark.createDataFrame([(mean["rest"], mean["all"], *limits, n)], "rest_mean double, all_mean double, low double, high double, n_queries long"
                          ).write.parquet(f"{folder}/limits")


def prepare(rows: DataFrame, folder: str, training: Column) -> DataFrame:
    """Apply a saved preparation.  Salaries are filled and limited only where ``training`` holds."""
    spark = rows.sparkSession
    fit = spark.read.parquet(f"{folder}/limits").first()
    rest, overall, low, high = (F.lit(fit[c]).cast("double") for c in ("rest_mean", "all_mean", "low", "high"))
    joined = _stated(rows)
    for name, on in (("group_means", ["search_query", "source"]), ("region_means", ["region"]), ("queries", ["search_query"])):
        joined = joined.join(sized(spark.read.parquet(f"{folder}/{name}")), on, "left")
    salary = F.when(training, clamp(F.coalesce("s", "group_mean", rest), low, high)).otherwise(F.col("s"))
    flags = F.transform(F.sequence(F.lit(0), F.lit(max(fit["n_queries"] - 1, 0))), lambda i: F.coalesce((i == F.col("place")).cast("int"), F.lit(0)))
    return joined.withColumns({
        "salary": salary, "filled": F.col("s").isNull() & salary.isNotNull(),
        "source_code": F.when(F.col("source") == "api", 0).when(F.col("source") == "board", 1),
        "region_mean": F.coalesce("known_mean", overall),
        "query_flags": flags if fit["n_queries"] else F.array().cast("array<int>"),
    }).drop("group_mean", "known_mean", "place")


def salary_training_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings with filled and limited salaries and encoded categories; nothing is fitted on the test rows."""
    rows = with_default_salary(postings(spark, tables_dir)).select("row_id", "id", "company", "region", "source", "search_query", "s")
    split = reliable_checkpoint(rows.withColumn("split", F.when(is_test(F.col("id")), "test").otherwise("train")))
    folder = output_dir(spark, "salary_preparation")
    fit_preparation(split.where("split = 'train'"), folder)
    table = prepare(split, folder, F.col("split") == "train").select(
        "row_id", "split", "salary", "filled", "company", "region", "source_code", "region_mean", "query_flags")
    table.write.parquet(f"{folder}/table")
    return spark.read.parquet(f"{folder}/table")


SALARY_TRAINING_TABLE_SQL = f"""
WITH v AS (SELECT row_id, CASE WHEN right(id, 1) IN ('0', '5') THEN 'test' ELSE 'train' END AS split, {SQL_MID_DEFAULT} AS s,
                  coalesce(company, '{NOT_STATED}') AS company, coalesce(region, '{NOT_STATED}') AS region, source, search_query FROM vacancies),
t AS (SELECT * FROM v WHERE split = 'train'),
g AS (SELECT search_query, source, avg(s) AS m FROM t GROUP BY ALL),
f AS (SELECT t.row_id, coalesce(t.s, g.m) AS f FROM t LEFT JOIN g ON g.search_query = t.search_query AND g.source = t.source),
h AS (SELECT row_id, coalesce(f, (SELECT avg(f) FROM f)) AS f FROM f),
l AS (SELECT quantile_cont(f, 0.05) AS low, quantile_cont(f, 0.95) AS high FROM h),
r AS (SELECT region, avg(s) AS m FROM t GROUP BY region),
q AS (SELECT coalesce(list(DISTINCT search_query ORDER BY search_query) FILTER (WHERE search_query IS NOT NULL), []) AS q FROM t)
SELECT v.row_id, v.split, CASE WHEN v.split = 'test' THEN v.s ELSE least(greatest(h.f, l.low), l.high) END AS salary,
       v.s IS NULL AND v.split = 'train' AND h.f IS NOT NULL AS filled, v.company, v.region,
       CASE v.source WHEN 'api' THEN 0 WHEN 'board' THEN 1 END AS source_code,
       coalesce(r.m, (SELECT avg(s) FROM t)) AS region_mean,
       [CASE WHEN x = v.search_query THEN 1 ELSE 0 END for x in q.q] AS query_flags
FROM v LEFT JOIN h ON h.row_id = v.row_id LEFT JOIN r ON r.region = v.region, l, q
"""


# ---------------------------------------------------------------- predictions

def _attributes() -> dict[str, Column]:
    """Attribute values of a posting, as arrays; a null value is a value of its own."""
    one = {c: F.array(F.coalesce(F.lower(c), F.lit(""))) for c in ("search_query", "region", "source", "experience", "schedule", "employment")}
    many = {"title": F.array_distinct(tokenize(F.coalesce("title", F.lit("")))),
            "skills": F.array_distinct(F.transform(F.coalesce("skills", F.array().cast("array<string>")), lambda x: F.lower(F.coalesce(x, F.lit("")))))}
    return one | many


def _long(rows: DataFrame) -> DataFrame:
    """``(profile, attribute, value)``: the values of each distinct combination of attributes."""
    def tagged(attribute: str) -> Column:
        return F.transform(attribute, lambda x: F.struct(F.lit(attribute).alias("attribute"), x.alias("value")))

    pairs = F.flatten(F.array(*map(tagged, _attributes())))
    return rows.select("profile", F.explode(pairs).alias("_v")).select("profile", "_v.*")


def _encoded(values: DataFrame, means: DataFrame, overall: float) -> DataFrame:
    """One row per key with the average of its values' means for each attribute; ``overall`` where none is known."""
    keys = [c for c in values.columns if c not in ("attribute", "value")]
    joined = values.join(means, [c for c in means.columns if c in values.columns], "left")
    wide = joined.groupBy(*keys).agg(*[F.avg(F.when(F.col("attribute") == a, F.coalesce("mean", F.lit(overall)))).alias(a) for a in _attributes()])
    return wide.fillna(overall, list(_attributes()))


def predict_salaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A predicted salary for every posting, from its other attributes.

    Each attribute value is encoded by the mean salary of the training rows that have it, drawn towards the overall
    mean where they are few.  A linear model weighs the encodings.  While it is fitted, a row's encodings come from the
    other folds only, so that rare values don't give away the row's own salary.  Model, encodings and errors are saved.
    """
    wide = with_default_salary(postings(spark, tables_dir)).select("row_id", "id", "s", *[v.alias(k) for k, v in _attributes().items()])
    names = list(_attributes())
    split = F.when(F.col("s").isNull(), "new").when(is_test(F.col("id")), "test").otherwise("train")
    rows = reliable_checkpoint(wide.select("row_id", "s", split.alias("split"), F.struct(F.xxhash64(*names), F.xxhash64(F.lit(1), *names)).alias("profile"), *names))
    train = rows.where("split = 'train'").withColumn("fold", F.pmod(F.xxhash64("row_id"), F.lit(FOLDS)))
    limits = global_quantiles(train, "s", [0.01, 0.99])
    if limits:  # a few extreme salaries would otherwise decide the means of rare values
        train = train.withColumn("s", clamp(F.col("s"), *map(F.lit, limits)))
    facts = one_row(train, F.avg("s").alias("mean"), F.min("s").alias("low"), F.max("s").alias("high"))
    folder = output_dir(spark, "salary_model")
    overall = facts["mean"] if facts["mean"] is not None else 0.0
    profiles = reliable_checkpoint(_long(rows.dropDuplicates(["profile"])))

    # Salaries by distinct profile and fold; equal postings count through their sums.
    sums = reliable_checkpoint(train.groupBy("profile", "fold").agg(F.sum("s").alias("t"), F.count(F.lit(1)).alias("n")))
    by_value = reliable_checkpoint(profiles.join(sums, "profile").groupBy("attribute", "value", "fold").agg(F.sum("t").alias("t"), F.sum("n").alias("n")))

    def mean(t: Column, n: Column) -> Column:
        return ((t + SHRINK * overall) / (n + SHRINK)).alias("mean")

    totals = by_value.groupBy("attribute", "value").agg(F.sum("t").alias("t"), F.sum("n").alias("n"))
    totals.select("attribute", "value", mean(F.col("t"), F.col("n"))).write.parquet(f"{folder}/encodings")
    encodings = spark.read.parquet(f"{folder}/encodings")
    others = by_value.join(totals.withColumnsRenamed({"t": "_t", "n": "_n"}), ["attribute", "value"]).select(
        "attribute", "value", "fold", mean(F.col("_t") - F.col("t"), F.col("_n") - F.col("n")))

    assemble = VectorAssembler(inputCols=names, outputCol="features")
    features = assemble.transform(_encoded(profiles, encodings, overall)).select("profile", "features")
    if facts["mean"] is not None and facts["low"] < facts["high"]:
        held = _encoded(profiles.join(sums.select("profile", "fold"), "profile"), others, overall)
        fit = assemble.transform(held.join(sums, ["profile", "fold"])).select("features", (F.col("t") / F.col("n")).alias("label"), F.col("n").cast("double").alias("w"))
        model = LinearRegression(regParam=1e-3, solver="normal", weightCol="w").fit(fit)
        model.write().save(f"{folder}/model")
        scored = LinearRegressionModel.load(f"{folder}/model").transform(features)
        guess = clamp(F.col("prediction"), F.lit(facts["low"]), F.lit(facts["high"]))
    else:
        scored, guess = features, F.lit(overall)
    predicted = rows.join(scored.select("profile", guess.alias("predicted")), "profile").select("row_id", "split", F.col("s").alias("salary"), "predicted")
    predicted.write.parquet(f"{folder}/predictions")
    predicted = spark.read.parquet(f"{folder}/predictions")
    error = F.col("salary") - F.col("predicted")
    predicted.where("split = 'test'").agg(
        F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(error * error)).alias("rmse"),
        (1 - F.try_divide(F.sum(error * error), F.var_pop("salary") * F.count(F.lit(1)))).alias("r2")).write.parquet(f"{folder}/errors")
    return predicted
