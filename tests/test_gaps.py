"""Group-mean fill by several keys, and the profile of columns with gaps, on made-up rows."""

import pytest

from jobprep.operators import impute, missing


def test_group_mean_by_two_keys(spark):
    rows = [(0, "a", "x", 10.0), (1, "a", "x", 20.0), (2, "a", "x", None), (3, "a", "y", 90.0), (4, "a", "y", None),
            (5, "b", "x", None), (6, None, "x", None), (7, None, "x", 1000.0)]
    df = spark.createDataFrame(rows, "k long, p string, s string, v double")
    found = {r.k: (r.salary, r.filled) for r in impute.impute_group_mean(df, "v", ["p", "s"]).collect()}
    rest = (10 + 20 + 15 + 90 + 90 + 1000) / 6
    assert found[2] == (15.0, True) and found[4] == (90.0, True) and found[7] == (1000.0, False)
    assert found[5] == found[6] == (pytest.approx(rest), True)
    one = {r.k: r.salary for r in impute.impute_group_mean(df, "v", "p").collect()}
    assert one[2] == one[4] == 40.0


def test_complete_columns_are_left_out(spark):
    df = spark.createDataFrame([(1, None, None, "x"), (2, None, "b", None)], "full long, none string, b string, a string")
    found = missing.columns_with_gaps(missing.missing_by_column(df, df.columns)).collect()
    assert [(r.column, r.missing, r.percent) for r in found] == [("none", 2, 100.0), ("a", 1, 50.0), ("b", 1, 50.0)]
