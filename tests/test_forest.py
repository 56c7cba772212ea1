"""Isolation forest: planted anomalies score highest, flag share, path-length constants."""

import math

import numpy as np
import pytest

from jobprep.operators import forest


def test_average_path_constants():
    c = forest.average_path([1, 2, 256])
    assert c[0] == 0 and c[1] == 1
    assert c[2] == pytest.approx(2 * (np.log(255) + forest.EULER_GAMMA) - 2 * 255 / 256)


def test_tree_isolates_every_point():
    nodes = forest.grow_tree(np.array([1.0, 2.0, 3.0, 50.0]), tree=0, seed=1, max_depth=8)
    leaves = [n for n in nodes if n[3] < 0]
    assert sum(n[6] for n in leaves) == 4


def test_planted_anomalies_score_highest(spark):
    rng = np.random.default_rng(0)
    normal = rng.normal(100_000, 10_000, 2000).round()
    # Made-up salaries: a normal bulk plus three planted extremes.
    values = list(normal) + [2_000_000.0, 3_000_000.0, 10.0]
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "k long, s double")
    out = forest.flag_isolation_forest(df, "s", "k").collect()
    top = sorted(out, key=lambda r: -r.score)[:3]
    assert {r.s for r in top} == {2_000_000.0, 3_000_000.0, 10.0}
    flagged = sum(r.outlier for r in out)
    assert 0.03 * len(out) <= flagged <= math.ceil(0.05 * len(out))
    again = {r.k: r.score for r in forest.flag_isolation_forest(df.repartition(3), "s", "k").collect()}
    assert all(again[r.k] == pytest.approx(r.score) for r in out)
