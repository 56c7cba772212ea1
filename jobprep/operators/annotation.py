"""Annotation quality: sampling for labelling, annotator accuracy, agreement and label merging.

The annotation sheet is wide (one label column per annotator).  Per-item work
(votes, ties, disagreements) is row-wise array arithmetic with no shuffle;
per-annotator and per-pair statistics are small grouped aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobprep.operators.stats import one_row


def _names(spark, annotators: list[str]) -> DataFrame:
    return spark.createDataFrame([(a, i) for i, a in enumerate(annotators)], "annotator string, _order int")


def annotation_sample(items: DataFrame, gold: DataFrame, key: str, gold_key: str, n: int = 500,
                      seed: int = 42) -> DataFrame:
    """Every gold item plus ``min(n - gold, available)`` other items drawn without replacement.

    Other items are ranked by a seeded 64-bit hash of their key, which orders
    them as a random permutation that does not depend on partitioning; the
    top-``m`` selection keeps at most ``m`` rows per task before the final merge.
    Returns ``(key, is_gold)``.
    """
    gold_keys = gold.select(F.col(gold_key).alias(key)).distinct()
    gold_rows = items.join(gold_keys, key, "left_semi").select(key)
    n_gold = one_row(gold_rows, F.count(F.lit(1)).alias("c"))["c"]
    m = max(0, n - n_gold)
    others = items.join(gold_keys, key, "left_anti").select(key)
    drawn = others.orderBy(F.xxhash64(F.lit(seed), F.col(key)), F.col(key)).limit(m)
    return gold_rows.select(key, F.lit(True).alias("is_gold")).unionByName(
        drawn.select(key, F.lit(False).alias("is_gold"))
    )


def annotator_accuracy(sheet: DataFrame, gold: str, annotators: list[str]) -> DataFrame:
    """Per annotator, over gold items: answered, correct and their ratio (abstentions are not errors)."""
    golds = sheet.where(F.col(gold).isNotNull())
    per = golds.select(
        F.explode(F.array(*[
            F.struct(F.lit(a).alias("annotator"), F.col(a).alias("label"), F.col(gold).alias("gold"))
            for a in annotators
        ])).alias("v")
    ).select("v.*")
    agg = per.groupBy("annotator").agg(
        F.count("label").alias("answered"), F.count_if(F.col("label") == F.col("gold")).alias("correct")
    )
    # The annotator list is a handful of rows fixed by the sheet's columns.
    out = _names(sheet.sparkSession, annotators).join(agg, "annotator", "left")
    return out.select(
        "annotator", "_order",
        F.coalesce("answered", F.lit(0)).cast("long").alias("answered"),
        F.coalesce("correct", F.lit(0)).cast("long").alias("correct"),
        F.try_divide(F.col("correct").cast("double"), F.col("answered")).alias("accuracy"),
    )


def best_annotator(sheet: DataFrame, gold: str, annotators: list[str]) -> DataFrame:
    """The most accurate annotator; ties and missing accuracy go to the earliest column."""
    acc = annotator_accuracy(sheet, gold, annotators)
    return acc.orderBy(F.desc_nulls_last("accuracy"), F.asc("_order")).limit(1).select("annotator", "accuracy")


def pairwise_agreement(sheet: DataFrame, annotators: list[str]) -> DataFrame:
    """Raw agreement and Cohen's kappa per annotator pair over the items both labelled.

    ``pe`` is computed from integer marginal counts as ``sum(ca * cb) / n^2`` so
    that ``pe = 1`` (kappa undefined) is detected exactly.
    """
    pairs = [(a, b) for i, a in enumerate(annotators) for b in annotators[i + 1:]]
    both = sheet.select(
        F.explode(F.array(*[
            F.struct(F.lit(a).alias("annotator_a"), F.lit(b).alias("annotator_b"),
                     F.col(a).alias("la"), F.col(b).alias("lb"))
            for a, b in pairs
        ])).alias("p")
    ).select("p.*").where(F.col("la").isNotNull() & F.col("lb").isNotNull())
    # Confusion counts: one row per pair and label combination.
    conf = both.groupBy("annotator_a", "annotator_b", "la", "lb").agg(F.count(F.lit(1)).alias("c"))
    k = ["annotator_a", "annotator_b"]
    tot = conf.groupBy(*k).agg(
        F.sum("c").alias("n_items"), F.sum(F.when(F.col("la") == F.col("lb"), F.col("c")).otherwise(0)).alias("eq")
    )
    ma = conf.groupBy(*k, F.col("la").alias("l")).agg(F.sum("c").alias("ca"))
    mb = conf.groupBy(*k, F.col("lb").alias("l")).agg(F.sum("c").alias("cb"))
    pe = ma.join(mb, k + ["l"]).groupBy(*k).agg(F.sum(F.col("ca") * F.col("cb")).alias("pe_num"))
    spark = sheet.sparkSession
    # All pairs are listed, including those with no common items (a fixed, tiny table).
    names = spark.createDataFrame(pairs, "annotator_a string, annotator_b string")
    out = names.join(tot, k, "left").join(pe, k, "left")
    n = F.col("n_items").cast("double")
    po = F.col("eq") / n
    pe_v = F.col("pe_num") / (n * n)
    kappa = F.when(F.col("pe_num") != F.col("n_items") * F.col("n_items"), (po - pe_v) / (F.lit(1.0) - pe_v))
    return out.select(
        "annotator_a", "annotator_b", F.coalesce("n_items", F.lit(0)).cast("long").alias("n_items"),
        po.alias("agreement"), kappa.alias("kappa"),
    )


def vote_columns(annotators: list[str], tie_breaker: str) -> dict[str, Column]:
    """Row-wise majority vote over the annotator columns.

    The most frequent non-null label wins; with no votes the result is null; on a
    tie the tie-breaking annotator's own vote is used, even when it is null.
    """
    votes = F.array_compact(F.array(*[F.col(a) for a in annotators]))
    labels = F.array_distinct(votes)

    def count_of(lbl):
        return F.size(F.filter(votes, lambda v: v == lbl))

    top = F.array_max(F.transform(labels, count_of))
    winners = F.filter(labels, lambda lbl: count_of(lbl) == top)
    final = (
        F.when(F.size(votes) == 0, F.lit(None))
        .when(F.size(winners) == 1, F.element_at(winners, 1))
        .otherwise(F.col(tie_breaker))
    )
    return {
        "final_label": final.cast("int"),
        "n_votes": F.size(votes).cast("int"),
        "tie": F.size(winners) > 1,
    }


def majority_vote(sheet: DataFrame, gold: str, annotators: list[str]) -> DataFrame:
    """Add ``final_label``, ``n_votes`` and ``tie``; ties go to the most accurate annotator's vote."""
    best = best_annotator(sheet, gold, annotators).first()["annotator"]
    return sheet.withColumns(vote_columns(annotators, best))


def disagreements(sheet: DataFrame, annotators: list[str]) -> DataFrame:
    """Items whose non-null labels hold two or more distinct values, with their total count."""
    distinct = F.size(F.array_distinct(F.array_compact(F.array(*[F.col(a) for a in annotators]))))
    rows = sheet.where(distinct >= 2)
    n = one_row(rows, F.count(F.lit(1)).alias("n"))["n"]
    return rows.withColumn("n_disagreements", F.lit(n).cast("long"))


def label_distribution(df: DataFrame, label: str) -> DataFrame:
    """Count and share of each label value, null included as its own value."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    total = one_row(counts, F.sum("n").alias("t"))["t"]
    return counts.withColumn("share", F.col("n") / F.lit(total).cast("double"))


def invalid_labels(sheet: DataFrame, annotators: list[str], allowed=(0, 1)) -> int:
    """Number of annotator cells holding something other than the allowed labels or null."""
    bad = sum(
        (F.count_if(F.col(a).isNotNull() & ~F.col(a).isin(*allowed)) for a in annotators), F.lit(0).cast("long")
    )
    return one_row(sheet, bad.alias("bad"))["bad"]
