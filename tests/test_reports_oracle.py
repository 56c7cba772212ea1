"""Salary report jobs against their SQL statements, on sf0.01 and on the odd tables."""

import os

import pytest

from jobprep.plans import reports as r
from tests.oracle import assert_same

CASES = [
    (r.salary_midpoints, r.SALARY_MIDPOINTS_SQL),
    (r.drop_incomplete_postings, r.DROP_INCOMPLETE_POSTINGS_SQL),
    (r.salaried_postings, r.SALARIED_POSTINGS_SQL),
    (r.flatten_salary, r.FLATTEN_SALARY_SQL),
    (r.overall_salary_summary, r.OVERALL_SALARY_SUMMARY_SQL),
    (r.source_salary_summary, r.SOURCE_SALARY_SUMMARY_SQL),
    (r.profession_salary_summary, r.PROFESSION_SALARY_SUMMARY_SQL),
    (r.mean_salary_by_profession_source, r.MEAN_SALARY_BY_PROFESSION_SOURCE_SQL),
    (r.salary_pivot_by_source, r.SALARY_PIVOT_BY_SOURCE_SQL),
    (r.category_counts, r.CATEGORY_COUNTS_SQL),
    (r.top_companies, r.TOP_COMPANIES_SQL),
    (r.top_regions_by_mean_salary, r.TOP_REGIONS_BY_MEAN_SALARY_SQL),
    (r.top_regions_by_salary_count, r.TOP_REGIONS_BY_SALARY_COUNT_SQL),
    (r.professions_by_mean_salary, r.PROFESSIONS_BY_MEAN_SALARY_SQL),
    (r.salary_histogram, r.SALARY_HISTOGRAM_SQL),
    (r.salary_density, r.SALARY_DENSITY_SQL),
    (r.salary_box_stats, r.SALARY_BOX_STATS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    tables = os.path.join(data_root, folder)
    assert_same(job(spark, tables), tables, sql)
