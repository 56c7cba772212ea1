"""Method comparison against SQL; variant evaluation properties."""

import os

import pytest

from jobprep.plans import compare as C
from tests.oracle import assert_same, duckdb_result


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_compare_matches_sql(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    assert_same(C.compare_cleaning_methods(spark, tables), tables, C.COMPARE_CLEANING_METHODS_SQL)


def test_evaluate_variants(spark, sf001):
    rows = {r.variant: r for r in C.evaluate_cleaning_variants(spark, sf001).collect()}
    assert set(rows) == {"drop", "simple", "group_mean", "knn", "iqr", "zscore", "winsorize", "cap"}
    _, total = duckdb_result(sf001, "SELECT count(*) FROM vacancies")
    assert rows["simple"].n == total[0][0]
    assert rows["drop"].n == rows["cap"].n == rows["winsorize"].n
    assert rows["iqr"].n <= rows["drop"].n
    assert all(r.rmse is not None and r.rmse > 0 for r in rows.values())
    # Same hold-out for all: equal predictions give equal errors for equal variants.
    assert rows["simple"].rmse == pytest.approx(rows["knn"].rmse)


def test_profile_saves_all_reports(spark, sf001):
    rows = {r.report: r.rows for r in C.profile_and_compare_cleaning(spark, sf001).collect()}
    assert rows["method_comparison"] == 9 and rows["missing_overall"] == 1


def test_best_combination_uses_same_holdout(spark, sf001):
    best = C.best_cleaning_combination(spark, sf001).collect()
    assert len(best) == 1 and best[0].variant == "group_mean_winsorize"
    rows = {r.variant: r for r in C.evaluate_cleaning_variants(spark, sf001).collect()}
    assert best[0].n == rows["group_mean"].n
    assert best[0].std <= rows["group_mean"].std


def test_outlier_report_has_the_forest_rate(spark, sf001):
    [row] = C.outlier_report(spark, sf001).where("method = 'isolation_forest'").collect()
    assert row.grp == "all" and row.flagged > 0 and 0 < row.percent <= 5.1
