"""Cleaning jobs against their SQL statements, on sf0.01 and on the odd tables."""

import os

import pytest

from jobprep.plans import cleaning as c
from tests.oracle import assert_same, duckdb_result

CASES = [
    (c.missing_overall, c.MISSING_OVERALL_SQL),
    (c.missing_by_column, c.MISSING_BY_COLUMN_SQL),
    (c.missing_salary_by_group, c.MISSING_SALARY_BY_GROUP_SQL),
    (c.missing_map_blocks, c.MISSING_MAP_BLOCKS_SQL),
    (c.impute_mean_salary, c.IMPUTE_MEAN_SALARY_SQL),
    (c.impute_median_salary, c.IMPUTE_MEDIAN_SALARY_SQL),
    (c.impute_group_mean_salary, c.IMPUTE_GROUP_MEAN_SALARY_SQL),
    (c.fill_unknown_categories, c.FILL_UNKNOWN_CATEGORIES_SQL),
    (c.flag_salary_zscore, c.FLAG_SALARY_ZSCORE_SQL),
    (c.flag_salary_iqr, c.FLAG_SALARY_IQR_SQL),
    (c.outlier_rates, c.OUTLIER_RATES_SQL),
    (c.filter_salary_iqr, c.FILTER_SALARY_IQR_SQL),
    (c.filter_salary_zscore, c.FILTER_SALARY_ZSCORE_SQL),
    (c.clip_salary_iqr, c.CLIP_SALARY_IQR_SQL),
    (c.winsorize_salary, c.WINSORIZE_SALARY_SQL),
    (c.cap_salary, c.CAP_SALARY_SQL),
    (c.replace_zscore_outliers, c.REPLACE_ZSCORE_OUTLIERS_SQL),
    (c.factorize_categories, c.FACTORIZE_CATEGORIES_SQL),
    (c.binary_encode_source, c.BINARY_ENCODE_SOURCE_SQL),
    (c.one_hot_search_query, c.ONE_HOT_SEARCH_QUERY_SQL),
    (c.target_encode_region, c.TARGET_ENCODE_REGION_SQL),
    (c.backfill_search_query, c.BACKFILL_SEARCH_QUERY_SQL),
    (c.clean_postings_by_source, c.CLEAN_POSTINGS_BY_SOURCE_SQL),
    (c.cleaning_audit, c.CLEANING_AUDIT_SQL),
    (c.recommend_cleaning, c.RECOMMEND_CLEANING_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    tables = os.path.join(data_root, folder)
    assert_same(job(spark, tables), tables, sql)


def _sorted_salaries(tables, by=None):
    sql = f"""SELECT {'source' if by else "'all'"} AS grp,
       list(coalesce((CAST(salary."from" AS DOUBLE) + CAST(salary."to" AS DOUBLE)) / 2,
                     CAST(salary."from" AS DOUBLE), CAST(salary."to" AS DOUBLE)) ORDER BY 1) AS v
       FROM vacancies GROUP BY 1"""
    return {g: sorted(x for x in v if x is not None) for g, v in duckdb_result(tables, sql)[1]}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_quartiles_within_rank_error(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    vals = {**_sorted_salaries(tables), **_sorted_salaries(tables, by=True)}
    rows = c.approx_salary_quartiles(spark, tables).collect()
    assert {r["grp"] for r in rows} == set(vals)
    for r in rows:
        v = vals[r["grp"]]
        n = len(v)
        assert r["n"] == n
        for p, q in ((0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])):
            assert q in v
            ranks = [i for i, x in enumerate(v) if x == q]
            assert min(abs(i - p * n) for i in ranks) <= 0.01 * n + 1
        assert r["lower_fence"] == pytest.approx(r["q1"] - 1.5 * (r["q3"] - r["q1"]))


def test_approx_flags_differ_only_between_fences(spark, sf001):
    exact = {r["row_id"]: r["outlier_all"] for r in c.flag_salary_iqr(spark, sf001).collect()}
    approx = c.approx_salary_iqr_flags(spark, sf001).collect()
    assert len(approx) == len(exact)
    differ = [r for r in approx if r["outlier"] != exact[r["row_id"]]]
    assert len(differ) <= 0.02 * len(approx)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_knn_matches_brute_force(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    assert_same(c.impute_knn_salary(spark, tables), tables, c.IMPUTE_KNN_SALARY_SQL)


def test_knn_hand_case(spark):
    from jobprep.operators.knn import impute_knn

    # Receivers (no lower bound) at 100 and 1e6; donors spread so the far receiver needs wider rounds.
    rows = [(1, 90, 110), (2, 95, 105), (3, 100, None), (4, 120, 130), (5, 10, 20), (6, 200, 220),
            (7, None, 100), (8, None, 1_000_000), (9, None, None), (10, 900_000, None)]
    df = spark.createDataFrame(rows, "k long, lo long, hi long")
    out = {r.k: r for r in impute_knn(df, "k", "lo", "hi").collect()}

    def brute(x):
        donors = []
        for k, lo, hi in rows:
            if lo is None:
                continue
            s = (lo + hi) / 2 if hi is not None else lo
            d2 = 3 * (x - s) ** 2 if hi is None else 1.5 * ((x - hi) ** 2 + (x - s) ** 2)
            donors.append((d2, k, lo))
        return sum(v for _, _, v in sorted(donors)[:5]) / 5

    assert out[7].salary_from == pytest.approx(brute(100))
    assert out[8].salary_from == pytest.approx(brute(1_000_000))
    assert out[9].salary == pytest.approx(sum([100, 100, 100, 125, 15, 210, 100, 1_000_000, 900_000]) / 9)
    assert out[1].salary_from == 90 and out[3].salary_to is not None


def test_knn_many_ranges_sharing_one_centre(spark):
    from jobprep.operators.knn import impute_knn

    # Made-up salaries: 600 ranges all centred on 100000 with growing spread, a few other
    # donors, and receivers on either side lacking one bound.
    rows = [(i, 100_000 - 10 * i, 100_000 + 10 * i) for i in range(600)]
    rows += [(1000 + i, 50_000 + 997 * i, 52_000 + 997 * i) for i in range(100)]
    rows += [(2000 + i, None, 60_000 + 1_500 * i) for i in range(40)]
    rows += [(3000 + i, 70_000 + 1_300 * i, None) for i in range(40)]
    rows += [(4000, None, 100_000), (4001, 100_003, None), (4002, None, None)]
    df = spark.createDataFrame(rows, "k long, lo long, hi long").repartition(4)
    out = {r.k: r for r in impute_knn(df, "k", "lo", "hi").collect()}

    def mid(lo, hi):
        return (lo + hi) / 2 if lo is not None and hi is not None else (lo if hi is None else hi)

    def brute(x, known, other):
        donors = []
        for row in rows:
            k, v, a = row[0], row[known], row[other]
            if v is None:
                continue
            b = mid(row[1], row[2])
            d2 = 3 * (x - b) ** 2 if a is None else 1.5 * ((x - a) ** 2 + (x - b) ** 2)
            donors.append((d2, k, v))
        return sum(v for _, _, v in sorted(donors)[:5]) / 5

    for k, lo, hi in rows:
        if lo is None and hi is not None:
            assert out[k].salary_from == pytest.approx(brute(hi, 1, 2)), k
        if hi is None and lo is not None:
            assert out[k].salary_to == pytest.approx(brute(lo, 2, 1)), k


@pytest.mark.parametrize("exact", [True, False])
def test_knn_with_a_far_outlier(spark, exact):
    from jobprep.operators.knn import impute_knn

    # Made-up salaries: many donors close together, one of a thousand billion, and receivers near both.
    rows = [(i, 50_000 + 7 * i, None) for i in range(3000)] + [(3000, 10**12, None)]
    rows += [(4000 + i, None, 50_003 + 211 * i) for i in range(90)] + [(5000, None, 10**11), (5001, None, 1)]
    out = {r.k: r for r in impute_knn(spark.createDataFrame(rows, "k long, lo long, hi long"), "k", "lo", "hi",
                                      exact=exact).collect()}
    donors = [(k, lo) for k, lo, _ in rows if lo is not None]
    for k, lo, hi in rows:
        if lo is None:
            near = sorted(donors, key=lambda d: (abs(d[1] - hi), d[0]))[:5]
            assert out[k].salary_from == pytest.approx(sum(v for _, v in near) / 5)
