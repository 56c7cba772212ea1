"""Document fingerprints: bottom-k sketches of word-shingle hashes.

A sketch is the sorted array of the ``k`` smallest distinct hashes of a text's shingles.  Sketches of parts merge
into the sketch of the whole, and from sketches alone follow estimates of how many distinct shingles a text has,
how alike two texts are, and how much of one is contained in the other.  Everything is a column expression on
built-in functions.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobprep.llm.rows import fresh
from jobprep.operators.stats import one_row

K = 128
SHINGLE = 5
BLANK = "[\\x20\\x09-\\x0D]+"


def smallest(hashes: Column, k: int = K) -> Column:
    """Sketch of an array of hashes."""
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)


def sketch(text: Column, k: int = K, shingle: int = SHINGLE) -> Column:
    """Sketch of a whole text.  A text with fewer words than ``shingle`` is one shingle; one without words, or a
    null one, has an empty sketch."""
    words = F.transform(F.filter(F.split(F.coalesce(text, F.lit("")), BLANK), lambda w: w != ""), lambda w: F.xxhash64(w))
    # The words' hashes are bound once by the outer ``transform`` and then read at every shingle.
    shingles = F.transform(F.array(words), lambda w: F.when(F.size(w) == 0, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.sequence(F.lit(0), F.greatest(F.size(w) - shingle, F.lit(0))),
                    lambda i: F.xxhash64(*[F.get(w, i + j) for j in range(shingle)]))))
    return smallest(F.element_at(shingles, 1), k)


def merged(a: Column, b: Column, k: int = K) -> Column:
    """Sketch of two parts' shingles together."""
    return smallest(F.concat(a, b), k)


def distinct_shingles(s: Column, k: int = K) -> Column:
    """Estimated number of distinct shingles; exact below ``k``."""
    share = (F.element_at(s, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(s) < k, F.size(s).cast("double")).otherwise((k - 1) / share)


def resemblance(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of common shingles among all of both texts; 1 for two empty sketches."""
    both = merged(a, b, k)
    common = F.size(F.array_intersect(both, F.array_intersect(a, b)))
    return F.when(F.size(both) == 0, 1.0).otherwise(common / F.size(both))


def containment(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of the first text's shingles that the second has too; 1 if the first has none."""
    shared = resemblance(a, b, k) * distinct_shingles(merged(a, b, k), k)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, k)))


def as_text(s: Column) -> Column:
    """A sketch as a string of 16 hexadecimal digits per hash; equal texts have equal strings."""
    return F.array_join(F.transform(s, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")


def with_next(docs: DataFrame, order: str, columns: dict[str, str], rows_per_task: int = 20_000) -> DataFrame:
    """Add columns of the next row in ``order`` (null first); after the last row comes the first.

    ``columns`` maps new names to the columns that they are taken from.  Rows that are equal in ``order`` follow
    each other by their values.  The order is cut into ranges of about ``rows_per_task`` rows that tasks sort on
    their own; only the first row of each range is handed to the range before it.
    """
    part, first, at = fresh(docs, "_part"), fresh(docs, "_first"), fresh(docs, "_at")
    n = one_row(docs, F.count(order).alias("n"))["n"]
    parts = max(1, math.ceil(n / rows_per_task))
    cuts = []
    if parts > 1:
        cuts = sorted(set(docs.select(order).approxQuantile(order, [i / parts for i in range(1, parts)], 1 / (4 * parts))))
    if cuts:
        ranged = Bucketizer(
            splits=[-math.inf, *map(float, cuts), math.inf], inputCol=at, outputCol=part, handleInvalid="keep"
        ).transform(docs.withColumn(at, F.col(order).cast("double"))).drop(at)
    else:
        ranged = docs.withColumn(part, F.lit(0.0))
    ranged = ranged.withColumn(part, F.when(F.col(order).isNull(), -1).otherwise(F.col(part)).cast("int"))
    sources = list(dict.fromkeys(columns.values()))
    ties = [F.col(order).asc_nulls_first(), *[F.xxhash64(c) for c in sources]]
    inside = Window.partitionBy(part).orderBy(*ties)
    value = F.struct(*sources)
    placed = ranged.withColumn(first, F.row_number().over(inside) == 1).withColumn(at, F.lead(value).over(inside))
    # The first row of each range, found by its small ``order`` value; their number follows from ``parts``.
    lowest = ranged.groupBy(F.col(part).alias("_of")).agg(F.min(order).alias("_low"))
    heads = (
        ranged.join(F.broadcast(lowest), (F.col(part) == F.col("_of")) & F.col(order).eqNullSafe(F.col("_low")))
        .groupBy(part).agg(F.min_by(value, F.struct(*[F.xxhash64(c) for c in sources])).alias("_head"))
    )
    around = Window.orderBy(part)
    follow = heads.select(F.col(part), F.coalesce(F.lead("_head").over(around), F.first("_head").over(around)).alias("_follow"))
    joined = placed.join(follow, part).withColumn(at, F.coalesce(at, "_follow"))
    return joined.select(*docs.columns, *[F.col(at)[c].alias(name) for name, c in columns.items()])
