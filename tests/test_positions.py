"""Row positions and running sums equal plain sorting, however the keys are spread over tasks."""

import random

import pytest
from pyspark.sql import functions as F

from jobprep.operators.stats import ordered_positions, ordered_prefix, row_positions


def test_positions_over_many_buckets(spark):
    rng = random.Random(5)
    # Skewed, gappy keys: a dense run plus sparse outliers.
    keys = rng.sample(range(10_000), 3000) + rng.sample(range(10**9, 10**12), 500)
    df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(7)
    out = {r.k: r.pos for r in row_positions(df, "k", rows_per_bucket=300).collect()}
    assert out == {k: i for i, k in enumerate(sorted(keys))}


def test_positions_single_bucket(spark):
    df = spark.createDataFrame([(5,), (1,), (9,)], "k long")
    assert sorted((r.k, r.pos) for r in row_positions(df, "k").collect()) == [(1, 0), (5, 1), (9, 2)]


def _brute_force(rows, by_first):
    """Expected positions from Python sorting: by group, then count desc, then name."""
    out = {}
    groups = {}
    for r in rows:
        groups.setdefault(r[0] if by_first else None, []).append(r)
    for g, members in groups.items():
        members.sort(key=lambda r: (-r[2], r[1]))
        for i, r in enumerate(members):
            out[(r[0], r[1])] = i
    return out


def _rows():
    rng = random.Random(11)
    # A hot group holding most rows, small groups, a null group and repeated counts.
    rows = [("hot", f"v{i:05d}", rng.randrange(50)) for i in range(2400)]
    rows += [(f"g{i % 7}", f"w{i:04d}", rng.randrange(5)) for i in range(300)]
    rows += [(None, f"z{i}", i % 3) for i in range(40)]
    return rows


def test_ordered_positions_match_sorting_when_spread_over_tasks(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "grp string, name string, n long").repartition(5)
    order = [F.desc("n"), F.asc("name")]
    spread = ordered_positions(df, order, "pos", by=["grp"], rows_per_task=200)
    assert {(r.grp, r.name): r.pos for r in spread.collect()} == _brute_force(rows, True)
    single = ordered_positions(df, order, "pos", by=["grp"])
    assert {(r.grp, r.name): r.pos for r in single.collect()} == _brute_force(rows, True)


def test_ordered_positions_without_groups(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "grp string, name string, n long").repartition(3)
    out = ordered_positions(df, [F.desc("n"), F.asc("name")], "pos", rows_per_task=250)
    expected = {(None, k[1]): v for k, v in _brute_force([(None, r[1], r[2]) for r in rows], False).items()}
    assert {(None, r.name): r.pos for r in out.collect()} == expected
    assert out.count() == len(rows)


@pytest.mark.parametrize("rows_per_task", [120, 1_000_000])
def test_ordered_prefix_matches_running_sums(spark, rows_per_task):
    rng = random.Random(21)
    # A hot group, small groups and a null group; weights repeat and include zero.
    rows = [("hot", f"k{i:05d}", rng.randrange(0, 9)) for i in range(1500)]
    rows += [(rng.choice(["a", "b", None]), f"m{i:04d}", rng.randrange(0, 4)) for i in range(300)]
    df = spark.createDataFrame(rows, "grp string, k string, w long").repartition(4)
    out = ordered_prefix(df, [F.asc("k")], "w", "before", by=["grp"], rows_per_task=rows_per_task)
    got = {(r.grp, r.k): r.before for r in out.collect()}
    expected, running = {}, {}
    for g, k, w in sorted(rows, key=lambda r: r[1]):
        expected[(g, k)] = running.get(g, 0)
        running[g] = running.get(g, 0) + w
    assert got == expected
