"""Whole jobs on small tables with results worked out by hand.  All postings and titles are made up."""

import statistics

import pytest

from jobprep.plans import cleaning, reports

POSTINGS = ("row_id long, id string, source string, search_query string, region string, company string, title string, url string, "
            "salary struct<from:bigint,to:bigint,currency:string>")


def save_postings(spark, folder, rows):
    full = [(i, str(i), source, query, region, company, "t", "u", salary and (*salary, "RUR"))
            for i, (source, query, region, company, salary) in enumerate(rows)]
    spark.createDataFrame(full, POSTINGS).write.parquet(f"{folder}/vacancies.parquet")


def test_statistics_report(spark, tmp_path):
    save_postings(spark, tmp_path, [
        ("api", "электрик", "R1", "X", (100, 200)), ("api", "электрик", "R1", "X", (0, None)),
        ("board", "электрик", None, "Y", None), ("board", "cook", "R2", None, (None, 301)),
    ])
    found = reports.vacancy_statistics_report(spark, str(tmp_path)).collect()
    assert [r.asDict(recursive=True) for r in found] == [{
        "total": {"total_rows": 4, "with_salary": 3, "mean_salary": 150, "median_salary": 150, "min_salary": 0, "max_salary": 301},
        "by_source": {"api": {"rows": 2, "with_salary": 2, "mean_salary": 75, "median_salary": 75},
                      "board": {"rows": 2, "with_salary": 1, "mean_salary": 301, "median_salary": 301}},
        "by_profession": [{"profession": "электрик", "rows": 3, "with_salary": 2, "mean_salary": 75, "percent": 75.0},
                          {"profession": "cook", "rows": 1, "with_salary": 1, "mean_salary": 301, "percent": 25.0}],
        "regions": {"R1": 2, "R2": 1},
        "top_companies": [{"company": "X", "n": 2}, {"company": "Y", "n": 1}],
    }]


def test_forest_outliers_become_their_professions_median(spark, tmp_path):
    usual = [("api", "ab"[i % 2], None, None, (1000 + i, 1000 + i)) for i in range(190)]
    extreme = [("api", "a", None, None, (10**6 * i, 10**6 * i)) for i in range(1, 11)]
    save_postings(spark, tmp_path, usual + extreme + [("api", "a", None, None, None)])
    median = statistics.median(r[4][0] for r in usual + extreme if r[1] == "a")
    found = {r.row_id: (r.salary, r.replaced) for r in cleaning.replace_forest_outliers(spark, str(tmp_path)).collect()}
    assert found == {
        **{i: (1000.0 + i, False) for i in range(190)}, **{i: (median, True) for i in range(190, 200)}, 200: (None, False)}
