"""Annotation jobs: SQL comparisons, hand-worked cases and sampling properties."""

import os

import pytest

from jobprep.operators import annotation as ann
from jobprep.plans import labels as lb
from tests.oracle import assert_same, duckdb_result

CASES = [
    (lb.annotator_accuracy, lb.ANNOTATOR_ACCURACY_SQL),
    (lb.best_annotator, lb.BEST_ANNOTATOR_SQL),
    (lb.pairwise_agreement, lb.PAIRWISE_AGREEMENT_SQL),
    (lb.majority_vote_labels, lb.MAJORITY_VOTE_LABELS_SQL),
    (lb.label_disagreements, lb.LABEL_DISAGREEMENTS_SQL),
    (lb.final_label_distribution, lb.FINAL_LABEL_DISTRIBUTION_SQL),
    (lb.merge_annotator_labels, lb.MERGE_ANNOTATOR_LABELS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    tables = os.path.join(data_root, folder)
    assert_same(job(spark, tables), tables, sql)


ANN = ["a1", "a2", "a3"]


def test_kappa_hand_case(spark):
    rows = list(zip(range(6), [1, 1, 0, 0, 1, 0], [1, 0, 0, 0, 1, 1], [None] * 6))
    sheet = spark.createDataFrame(rows, "i long, a1 int, a2 int, a3 int")
    out = {(r.annotator_a, r.annotator_b): r for r in ann.pairwise_agreement(sheet, ANN).collect()}
    assert out[("a1", "a2")].agreement == pytest.approx(2 / 3)
    assert out[("a1", "a2")].kappa == pytest.approx(1 / 3)
    assert out[("a1", "a3")].n_items == 0 and out[("a1", "a3")].kappa is None


def test_kappa_undefined_when_both_constant(spark):
    sheet = spark.createDataFrame([(i, 1, 1, 1) for i in range(4)], "i long, a1 int, a2 int, a3 int")
    r = [x for x in ann.pairwise_agreement(sheet, ANN).collect() if x.annotator_b == "a2"][0]
    assert r.agreement == 1.0 and r.kappa is None


def test_vote_ties_follow_best_annotator_even_when_null(spark):
    rows = [(0, 1, 1, 0), (1, 1, 0, None), (2, 1, None, 0), (3, None, None, 1), (4, None, None, None)]
    sheet = spark.createDataFrame(rows, "i long, a1 int, a2 int, a3 int")
    out = sheet.withColumns(ann.vote_columns(ANN, "a2")).orderBy("i").collect()
    assert [r.final_label for r in out] == [1, 0, None, 1, None]
    assert [r.tie for r in out] == [False, True, True, False, False]


def test_sample_has_all_gold_and_fixed_size(spark, sf001):
    s = lb.annotation_sample(spark, sf001)
    rows = s.collect()
    keys = [r.original_index for r in rows]
    assert len(keys) == len(set(keys))
    _, vac = duckdb_result(sf001, "SELECT count(*) FROM vacancies")
    _, gold = duckdb_result(sf001, "SELECT count(*) FROM gold_labels g JOIN vacancies v ON v.row_id = g.original_index")
    assert len(keys) == min(500, vac[0][0])
    assert sum(r.is_gold for r in rows) == gold[0][0]
    assert sorted(keys) == sorted(r.original_index for r in lb.annotation_sample(spark, sf001).collect())
    again = lb.annotation_sample(spark.newSession(), sf001)
    assert sorted(keys) == sorted(r.original_index for r in again.repartition(3).collect())


def test_annotation_sheet(spark, sf001):
    sheet = lb.build_annotation_sheet(spark, sf001)
    rows = sheet.collect()
    assert [r.original_index for r in rows] == sorted(r.original_index for r in rows)
    _, gold = duckdb_result(sf001, "SELECT original_index, label FROM gold_labels")
    gmap = dict(gold)
    for r in rows:
        assert r.gold_label == gmap.get(r.original_index)
