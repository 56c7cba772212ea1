"""Annotation jobs: build the sheet, score annotators, measure agreement and merge labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobprep.context import output_dir, read_table
from jobprep.operators import annotation as ann
from jobprep.plans.common import postings
from jobprep.sources.csv_table import write_csv_table

# The annotator label columns of the sheet, in tie-breaking order.
ANNOTATORS = ["annotator_1", "annotator_2", "annotator_3"]
SAMPLE_SIZE = 500
SAMPLE_SEED = 42


def _sheet(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "annotation_sheet")


def annotation_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A seeded sample of 500 postings that always contains every gold item."""
    items = postings(spark, tables_dir).select(F.col("row_id").alias("original_index"))
    gold = read_table(spark, tables_dir, "gold_labels")
    return ann.annotation_sample(items, gold, "original_index", "original_index", SAMPLE_SIZE, SAMPLE_SEED)


def annotation_sheet_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sampled postings with id, title and gold label, sorted by position."""
    sample = annotation_sample(spark, tables_dir)
    vac = postings(spark, tables_dir).select(F.col("row_id").alias("original_index"), "id", "title")
    gold = read_table(spark, tables_dir, "gold_labels").groupBy("original_index").agg(
        F.first("label").alias("gold_label")
    )
    rows = sample.join(vac, "original_index").join(gold, "original_index", "left")
    return rows.select(
        "original_index", "id", "title",
        F.when(F.col("is_gold"), F.col("gold_label")).cast("int").alias("gold_label"),
    ).orderBy("original_index")


def build_annotation_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample postings for annotation and save the sheet with empty annotator columns (CSV)."""
    rows = annotation_sheet_rows(spark, tables_dir)
    folder = output_dir(spark, "annotation_sheet")
    blank = {a: F.lit(None).cast("int") for a in ANNOTATORS}
    write_csv_table(rows.withColumns(blank), folder)
    return spark.read.parquet(_save_parquet(rows, folder + "-parquet"))


def _save_parquet(df: DataFrame, path: str) -> str:
    df.write.mode("overwrite").parquet(path)
    return path


def annotator_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per annotator, the share of answered gold items labelled correctly."""
    return ann.annotator_accuracy(_sheet(spark, tables_dir), "gold_label", ANNOTATORS).drop("_order")


# Annotator votes in long form, with the gold label beside each vote.
_SQL_VOTES = " UNION ALL ".join(
    f"SELECT original_index, gold_label, '{a}' AS annotator, {a} AS label FROM annotation_sheet" for a in ANNOTATORS
)
_SQL_NAMES = "(VALUES " + ", ".join(f"('{a}')" for a in ANNOTATORS) + ") n(annotator)"

ANNOTATOR_ACCURACY_SQL = f"""
WITH v AS ({_SQL_VOTES}),
g AS (SELECT annotator, count(label) AS answered, count(*) FILTER (WHERE label = gold_label) AS correct
      FROM v WHERE gold_label IS NOT NULL GROUP BY annotator)
SELECT n.annotator, coalesce(g.answered, 0) AS answered, coalesce(g.correct, 0) AS correct,
       CAST(g.correct AS DOUBLE) / nullif(g.answered, 0) AS accuracy
FROM {_SQL_NAMES} LEFT JOIN g ON g.annotator = n.annotator
"""


def best_annotator(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most accurate annotator on gold items (earliest on ties)."""
    return ann.best_annotator(_sheet(spark, tables_dir), "gold_label", ANNOTATORS)


BEST_ANNOTATOR_SQL = f"""
SELECT annotator, accuracy FROM ({ANNOTATOR_ACCURACY_SQL})
ORDER BY accuracy DESC NULLS LAST, annotator ASC LIMIT 1
"""


def pairwise_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw agreement and Cohen's kappa for each pair of annotators."""
    return ann.pairwise_agreement(_sheet(spark, tables_dir), ANNOTATORS)


_PAIRS = [(a, b) for i, a in enumerate(ANNOTATORS) for b in ANNOTATORS[i + 1:]]
PAIRWISE_AGREEMENT_SQL = (
    "WITH p AS (SELECT * FROM (VALUES "
    + ", ".join(f"('{a}', '{b}')" for a, b in _PAIRS)
    + ") t(a, b)), x AS ("
    + " UNION ALL ".join(
        f"SELECT '{a}' AS a, '{b}' AS b, {a} AS la, {b} AS lb FROM annotation_sheet "
        f"WHERE {a} IS NOT NULL AND {b} IS NOT NULL"
        for a, b in _PAIRS
    )
    + """),
n AS (SELECT a, b, count(*) AS n, count(*) FILTER (WHERE la = lb) AS eq FROM x GROUP BY a, b),
ma AS (SELECT a, b, la AS l, count(*) AS c FROM x GROUP BY a, b, la),
mb AS (SELECT a, b, lb AS l, count(*) AS c FROM x GROUP BY a, b, lb),
pe AS (SELECT ma.a, ma.b, sum(ma.c * mb.c) AS s FROM ma JOIN mb ON ma.a = mb.a AND ma.b = mb.b AND ma.l = mb.l
       GROUP BY ma.a, ma.b)
SELECT p.a AS annotator_a, p.b AS annotator_b, coalesce(n.n, 0) AS n_items,
       CAST(n.eq AS DOUBLE) / n.n AS agreement,
       CASE WHEN pe.s <> n.n * n.n THEN
         (CAST(n.eq AS DOUBLE) / n.n - CAST(pe.s AS DOUBLE) / (CAST(n.n AS DOUBLE) * n.n))
         / (1.0 - CAST(pe.s AS DOUBLE) / (CAST(n.n AS DOUBLE) * n.n)) END AS kappa
FROM p LEFT JOIN n ON n.a = p.a AND n.b = p.b LEFT JOIN pe ON pe.a = p.a AND pe.b = p.b
"""
)


def majority_vote_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One final label per item by majority vote; ties take the best annotator's own vote."""
    voted = ann.majority_vote(_sheet(spark, tables_dir), "gold_label", ANNOTATORS)
    return voted.select("original_index", "final_label", "n_votes", "tie")


MAJORITY_VOTE_LABELS_SQL = f"""
WITH best AS ({BEST_ANNOTATOR_SQL}),
v AS ({_SQL_VOTES}),
c AS (SELECT original_index, label, count(*) AS n FROM v WHERE label IS NOT NULL GROUP BY original_index, label),
m AS (SELECT original_index, max(n) AS mx, sum(n) AS nv FROM c GROUP BY original_index),
w AS (SELECT c.original_index, count(*) AS nw, min(c.label) AS l FROM c JOIN m USING (original_index)
      WHERE c.n = m.mx GROUP BY c.original_index),
bv AS (SELECT v.original_index, v.label FROM v JOIN best ON v.annotator = best.annotator)
SELECT s.original_index,
       CAST(CASE WHEN w.nw IS NULL THEN NULL WHEN w.nw = 1 THEN w.l ELSE bv.label END AS INTEGER) AS final_label,
       CAST(coalesce(m.nv, 0) AS INTEGER) AS n_votes, coalesce(w.nw > 1, false) AS tie
FROM annotation_sheet s LEFT JOIN m ON m.original_index = s.original_index
LEFT JOIN w ON w.original_index = s.original_index LEFT JOIN bv ON bv.original_index = s.original_index
"""


def label_disagreements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items on which the annotators gave more than one distinct label."""
    out = ann.disagreements(_sheet(spark, tables_dir), ANNOTATORS)
    return out.select("original_index", "title", *ANNOTATORS, "n_disagreements")


LABEL_DISAGREEMENTS_SQL = """
WITH d AS (SELECT * FROM annotation_sheet WHERE len(list_distinct([annotator_1, annotator_2, annotator_3])) >= 2)
SELECT original_index, title, annotator_1, annotator_2, annotator_3, count(*) OVER () AS n_disagreements FROM d
"""


def final_label_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and share of each merged label (null is its own row)."""
    voted = majority_vote_labels(spark, tables_dir)
    return ann.label_distribution(voted, "final_label").select("final_label", "n", "share")


FINAL_LABEL_DISTRIBUTION_SQL = f"""
WITH v AS ({MAJORITY_VOTE_LABELS_SQL})
SELECT final_label, count(*) AS n, count(*) / (SELECT count(*) FROM annotation_sheet) AS share
FROM v GROUP BY final_label
"""


def merge_annotator_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate labels, score annotators, measure agreement, merge by vote and save all three.

    Saves the labelled sheet (CSV), the accuracy report and the agreement report
    into one output folder and returns the labelled sheet.  ``gold_label`` is kept
    apart from the voted ``final_label``.
    """
    sheet = _sheet(spark, tables_dir)
    bad = ann.invalid_labels(sheet, ANNOTATORS)
    if bad:
        raise ValueError(f"{bad} annotator labels are not 0, 1 or null")
    folder = output_dir(spark, "merged_labels")
    accuracy = ann.annotator_accuracy(sheet, "gold_label", ANNOTATORS).drop("_order")
    accuracy.write.mode("overwrite").parquet(f"{folder}/annotator_accuracy")
    ann.pairwise_agreement(sheet, ANNOTATORS).write.mode("overwrite").parquet(f"{folder}/pairwise_agreement")
    merged = ann.majority_vote(sheet, "gold_label", ANNOTATORS).select(
        "original_index", "id", "title", "gold_label", "final_label"
    )
    merged.write.mode("overwrite").parquet(f"{folder}/labelled_sheet")
    saved = spark.read.parquet(f"{folder}/labelled_sheet")
    write_csv_table(saved, f"{folder}/labelled_sheet_csv")
    return saved


MERGE_ANNOTATOR_LABELS_SQL = f"""
WITH v AS ({MAJORITY_VOTE_LABELS_SQL})
SELECT s.original_index, s.id, s.title, s.gold_label, v.final_label
FROM annotation_sheet s JOIN v ON v.original_index = s.original_index
"""
