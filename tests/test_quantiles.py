"""Exact quantiles: the distributed path equals the built-in percentile, with and without groups."""

import random

import pytest

from jobprep.operators.stats import global_quantiles, quantiles

PROBS = [0.0, 0.05, 0.25, 0.5, 0.75, 0.95, 1.0]


def _table(spark):
    rng = random.Random(3)
    # A hot group with many repeated values, small groups, a null group, a group of one and nulls.
    rows = [("hot", float(rng.randrange(400))) for _ in range(3000)]
    rows += [(f"g{i % 5}", rng.gauss(100.0, 30.0)) for i in range(400)]
    rows += [(None, float(i % 7)) for i in range(30)]
    rows += [("single", 42.0), ("empty", None)] + [("hot", None)] * 20
    return spark.createDataFrame(rows, "grp string, x double").repartition(6)


def _as_map(df, by):
    return {tuple(r[b] for b in by): r["_q"] for r in df.collect()}


@pytest.mark.parametrize("rows_per_task", [150, 1_000_000])
def test_grouped_quantiles_spread_equal_builtin(spark, rows_per_task):
    df = _table(spark)
    builtin = _as_map(quantiles(df, "x", PROBS, by=["grp"]), ["grp"])
    spread = _as_map(quantiles(df, "x", PROBS, by=["grp"], max_distinct=0, rows_per_task=rows_per_task), ["grp"])
    assert builtin.keys() == spread.keys()
    assert ("empty",) not in spread
    for k in builtin:
        assert spread[k] == pytest.approx(builtin[k], rel=1e-12, abs=1e-9)


def test_global_quantiles_spread_equal_builtin(spark):
    df = _table(spark)
    builtin = global_quantiles(df, "x", PROBS)
    spread = global_quantiles(df, "x", PROBS, max_distinct=0, rows_per_task=100)
    assert spread == pytest.approx(builtin, rel=1e-12, abs=1e-9)


def test_global_quantiles_without_values(spark):
    df = spark.createDataFrame([(None,), (None,)], "x double")
    assert global_quantiles(df, "x", [0.5]) is None
    assert global_quantiles(df, "x", [0.5], max_distinct=0) is None


@pytest.mark.parametrize("max_distinct", [0, 1_000_000])
def test_extra_aggregates_sit_beside_the_quantiles(spark, max_distinct):
    from pyspark.sql import functions as F

    df = _table(spark)
    extra = [F.count(F.lit(1)).alias("n"), F.max("x").alias("top")]
    grouped = {r.grp: (r.n, r.top) for r in quantiles(df, "x", [0.5], by=["grp"], extra=extra,
                                                      max_distinct=max_distinct, rows_per_task=150).collect()}
    expected = {r.grp: (r.n, r.top) for r in df.where("x IS NOT NULL").groupBy("grp").agg(*extra).collect()}
    assert grouped == expected
    whole = quantiles(df, "x", [0.5], extra=extra, max_distinct=max_distinct).first()
    assert (whole.n, whole.top) == (df.where("x IS NOT NULL").count(), df.agg(F.max("x")).first()[0])


def test_grouped_quantiles_without_values_and_a_large_bound(spark):
    df = spark.createDataFrame([("a", None), ("b", None)], "grp string, x double")
    assert quantiles(df, "x", [0.5], by=["grp"], distinct=10**9).collect() == []
