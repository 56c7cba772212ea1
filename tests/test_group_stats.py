"""Group statistics reach the rows without a shuffle of the rows; hold-out salaries reach no training row."""

import pytest
from pyspark.sql import functions as F

from jobprep.operators import encode, impute, outliers
from jobprep.plans import compare


@pytest.fixture
def no_planner_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize("apply", [
    lambda d: outliers.filter_iqr(d, "v", by="source"),
    lambda d: outliers.flag_iqr(d, "v", by="source"),
    lambda d: impute.impute_group_mean(d, "v", "source"),
    lambda d: encode.factorize(d, ["source"], "k"),
    lambda d: encode.binary_encode(d, "source"),
    lambda d: encode.target_encode(d, d, "source", "v", "code"),
    lambda d: outliers.replace_with_group_median(d.withColumn("f", F.col("v") > 90), "v", "f", "source", "out"),
])
def test_rows_are_not_shuffled_on_the_group_key(spark, no_planner_broadcast, apply):
    rows = spark.range(1000).select(
        F.col("id").alias("k"), (F.col("id") % 97).cast("double").alias("v"),
        F.when(F.col("id") % 3 == 0, "a").otherwise("b").alias("source"),
    )
    out = apply(rows)
    assert out.count() == 1000
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


def test_holdout_salaries_reach_no_training_row(spark):
    rows = spark.range(200).select(
        F.col("id").alias("row_id"), F.lit("api").alias("source"), F.lit("cook").alias("search_query"),
        F.when(F.col("id") % 4 > 0, F.col("id").cast("double")).alias("s"),
    )
    seen = []

    def build(df):
        seen.append({r.row_id for r in df.collect()})
        return compare.best_combination_variant(df)

    compare.evaluate_variants(rows, build=build).collect()
    whole, training = seen
    held = whole - training
    assert len(whole) == 200 and 0 < len(held) < 100
    assert all(i % 4 > 0 for i in held)
