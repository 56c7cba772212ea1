"""Categorical encoders: first-appearance codes, binary digits, one-hot (long form), target means.

Every encoder first builds a dictionary (one row per distinct value) with a
grouped aggregate; ranks are taken over that dictionary, never over raw rows,
and the codes are joined back on the value.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobprep.operators.stats import one_row, ordered_positions, row_positions, sized


def first_appearance_codes(df: DataFrame, col: str, order_key: str, by: str | None = None) -> DataFrame:
    """Dictionary ``(by?, col, code)``: codes 0, 1, ... by the first ``order_key`` of each value."""
    keys = ([by] if by else []) + [col]
    d = df.where(F.col(col).isNotNull()).groupBy(*keys).agg(F.min(order_key).alias("_first"))
    if by is None:
        # First appearances are distinct row ids, so the code is the position in their order,
        # numbered in equi-depth buckets rather than in one task.
        return row_positions(d, "_first", name="_code").select(*keys, F.col("_code").cast("long"))
    coded = ordered_positions(d, [F.asc("_first")], "_code", by=[by])
    return coded.select(*keys, F.col("_code").cast("long"))


def factorize(df: DataFrame, cols: list[str], order_key: str, by: str | None = None) -> DataFrame:
    """Add ``<col>_code`` for each column: first-appearance order, null is -1 (within ``by`` groups)."""
    out = df
    for c in cols:
        codes = sized(first_appearance_codes(df, c, order_key, by))
        keys = ([by] if by else []) + [c]
        out = out.join(codes, keys, "left").withColumn(
            f"{c}_code", F.coalesce(F.col("_code"), F.lit(-1).cast("long"))
        ).drop("_code")
    return out


def binary_encode(df: DataFrame, col: str) -> DataFrame:
    """Binary digits of the sorted dictionary code: ``<col>_bit0`` (lowest) and up.

    With ``k`` distinct values there are ``ceil(log2 k)`` bits, at least one.
    Null values get null bits.
    """
    d = df.where(F.col(col).isNotNull()).select(col).distinct()
    k = one_row(d, F.count(F.lit(1)).alias("k"))["k"]
    bits = max(1, math.ceil(math.log2(k))) if k else 1
    codes = sized(ordered_positions(d, [F.asc(col)], "_code", n=k))
    out = df.join(codes, col, "left")
    return out.withColumns(
        {f"{col}_bit{b}": F.shiftright(F.col("_code"), b).bitwiseAND(1).cast("int") for b in range(bits)}
    ).drop("_code")


def one_hot_long(df: DataFrame, col: str) -> DataFrame:
    """One-hot encoding in long form: one row per non-null value with indicator 1.

    ``n_categories`` is the number of distinct values; implied zeros are not listed.
    """
    n = one_row(df, F.countDistinct(col).alias("n"))["n"]
    return df.where(F.col(col).isNotNull()).select(
        "*", F.col(col).alias("category"), F.lit(1).alias("indicator"), F.lit(n).cast("long").alias("n_categories")
    )


def target_encode(train: DataFrame, df: DataFrame, col: str, target: str, out: str) -> DataFrame:
    """Replace ``col`` by its mean ``target`` on the training rows; unseen or null gets the global mean."""
    g = one_row(train.where(F.col(target).isNotNull()), F.avg(target).alias("m"))["m"]
    means = train.where(F.col(col).isNotNull() & F.col(target).isNotNull()).groupBy(col).agg(
        F.avg(target).alias("_m")
    )
    return df.join(sized(means), col, "left").withColumn(
        out, F.coalesce(F.col("_m"), F.lit(g).cast("double"))
    ).drop("_m")
