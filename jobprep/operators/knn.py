"""Nearest-neighbour imputation of salary bounds (exact, and a one-pass approximate variant).

Features are the lower bound ``f``, the upper bound ``t`` and the midpoint ``s``.
Distance between a receiver and a donor uses the features both have:
``sqrt(3 / shared * sum of squared differences)``; a missing cell takes the plain
mean of that feature over the ``k`` nearest donors (ties by smaller row id).

Missing patterns make this a two-dimensional search.  A row that lacks one
bound has the other bound and the midpoint, both equal to one value ``x``.  A
donor with shared features ``a`` and ``b`` has centre ``c = (a + b) / 2`` and
half-spread ``e = |a - b| / 2``, and sits at squared distance
``3 (x - c)^2 + 3 e^2`` from ``x``: the point ``(x, 0)`` is searched among the
donors' ``(c, e)``.  A row with no bound shares nothing with any donor and takes
the column mean without a join.

Of the donors that share a centre only the ``k`` with the smallest half-spread
matter, whatever ``x`` is.  The rest are sorted by centre and cut into buckets of
equal donor counts, so neither a far outlier nor a popular salary makes a bucket
large.  Each receiver value finds its own place in that order and searches the
buckets around it.  It is settled once its ``k``-th distance is below that of every
centre outside them; otherwise it searches four times as many in the next round,
alone, without changing what other receivers search.  Both bounds are filled in
the same rounds: every key carries the side being filled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobprep.context import reliable_checkpoint
from jobprep.functions.salary import midpoint
from jobprep.operators.stats import one_row, ordered_prefix, sized


def _dist2(x: Column) -> Column:
    a, b = F.col("a"), F.col("b")
    return F.when(a.isNull(), F.lit(3.0) * ((x - b) * (x - b))).otherwise(
        F.lit(1.5) * ((x - a) * (x - a) + (x - b) * (x - b))
    )


def _top_k(cand: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("side", "x").orderBy("d2", "rid")
    return cand.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)


def _in_buckets(receivers: DataFrame, donors: DataFrame, size: int) -> DataFrame:
    """Donors and distinct receiver values together, each with the bucket ``bk`` of its place among the donors."""
    points = reliable_checkpoint(donors.withColumn("w", F.lit(1).cast("long")).unionByName(
        receivers.select("side", "x").distinct().select("side", F.col("x").alias("c"), F.lit(0).cast("long").alias("w")),
        allowMissingColumns=True,
    ))
    placed = ordered_prefix(points, [F.asc("c"), F.asc("w"), F.asc("rid")], "w", "_before", by=["side"])
    return reliable_checkpoint(placed.withColumn("bk", F.floor(F.col("_before") / size)).drop("_before"))


def nearest_mean(receivers: DataFrame, donors: DataFrame, k: int = 5, exact: bool = True,
                 donors_per_bucket: int = 20) -> DataFrame:
    """Per side and distinct receiver value ``x``: mean ``value`` of its ``k`` nearest donors of that side.

    Receivers are ``(side, x)`` and donors ``(side, rid, a, b, v)``; ``a`` may be
    null (one shared feature).  Receivers whose side has no donor get no row.  With
    ``exact=False`` only the receiver's own and the two adjacent buckets are searched.
    """
    a, b = F.col("a"), F.col("b")
    d = donors.withColumn("c", F.coalesce((a + b) / 2, b)).withColumn("e", F.coalesce(F.abs(a - b) / 2, F.lit(0.0)))
    d = d.withColumn("_r", F.row_number().over(Window.partitionBy("side", "c").orderBy("e", "rid")))
    placed = _in_buckets(receivers, d.where(F.col("_r") <= k).drop("_r", "e"), donors_per_bucket)
    d = placed.where(F.col("w") == 1).drop("w")
    edges = reliable_checkpoint(d.groupBy("side", "bk").agg(F.min("c").alias("first"), F.max("c").alias("last")))
    below = edges.select("side", F.col("bk").alias("_below"), "last")
    above = edges.select("side", F.col("bk").alias("_above"), "first")
    pending = placed.where(F.col("w") == 0).select("side", F.col("c").alias("x"), F.col("bk").alias("bx"))
    x = F.col("x")
    settled = []
    reach = 1
    while True:
        around = F.explode(F.sequence(F.col("bx") - reach, F.col("bx") + reach)).alias("bk")
        cand = pending.select("side", "x", "bx", around).join(d, ["side", "bk"]).withColumn("d2", _dist2(x))
        found = _top_k(cand, k).groupBy("side", "x", "bx").agg(
            F.count(F.lit(1)).alias("cnt"), F.max("d2").alias("dk"), F.avg("v").alias("value")
        )
        if not exact:
            return found.select("side", "x", "value")
        # The nearest centres outside the searched buckets; none on a side where the search passed the end.
        found = found.withColumn("_below", F.col("bx") - reach - 1).withColumn("_above", F.col("bx") + reach + 1)
        found = found.join(below, ["side", "_below"], "left").join(above, ["side", "_above"], "left")
        gap = F.least(x - F.col("last"), F.col("first") - x)  # ``least`` skips nulls
        done = gap.isNull() | ((F.col("cnt") >= k) & (F.col("dk") < F.lit(3.0) * gap * gap))
        found = reliable_checkpoint(found.select("side", "x", "bx", "value", done.alias("_done")))
        settled.append(found.where("_done").select("side", "x", "value"))
        pending = found.where(~F.col("_done")).select("side", "x", "bx")
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, settled)
        reach *= 4


def impute_knn(df: DataFrame, key: str, lo: str, hi: str, k: int = 5, exact: bool = True) -> DataFrame:
    """Fill missing bounds by their ``k`` nearest donors and the midpoint by the column mean.

    Returns ``key, salary_from, salary_to, salary`` (doubles).  Observed cells stay.
    """
    x = df.select(
        F.col(key).alias("rid"), F.col(lo).cast("double").alias("f"), F.col(hi).cast("double").alias("t")
    ).withColumn("s", midpoint("f", "t"))
    m = one_row(x, F.avg("f").alias("f"), F.avg("t").alias("t"), F.avg("s").alias("s"))
    f, t, s = F.col("f"), F.col("t"), F.col("s")
    # Both bounds are searched together: side 'f' fills the lower bound, side 't' the upper.
    receivers = x.where(f.isNull() & t.isNotNull()).select(F.lit("f").alias("side"), t.alias("x")).unionByName(
        x.where(t.isNull() & f.isNotNull()).select(F.lit("t").alias("side"), f.alias("x"))
    )
    donors = x.where(f.isNotNull()).select(
        F.lit("f").alias("side"), "rid", t.alias("a"), s.alias("b"), f.alias("v")
    ).unionByName(
        x.where(t.isNotNull()).select(F.lit("t").alias("side"), "rid", f.alias("a"), s.alias("b"), t.alias("v"))
    )
    fills = sized(nearest_mean(receivers, donors, k, exact))
    fill_f = fills.where(F.col("side") == "f").select("x", F.col("value").alias("_ff"))
    fill_t = fills.where(F.col("side") == "t").select("x", F.col("value").alias("_ft"))
    out = (
        x.join(fill_f.withColumnRenamed("x", "_xf"), f.isNull() & (t == F.col("_xf")), "left")
        .join(fill_t.withColumnRenamed("x", "_xt"), t.isNull() & (f == F.col("_xt")), "left")
    )
    def lit(v):
        return F.lit(v).cast("double")

    return out.select(
        F.col("rid").alias(key),
        F.coalesce(f, F.col("_ff"), lit(m["f"])).alias("salary_from"),
        F.coalesce(t, F.col("_ft"), lit(m["t"])).alias("salary_to"),
        F.coalesce(s, lit(m["s"])).alias("salary"),
    )
