"""Small statistics helpers shared by the operators.

Global statistics (a mean, two quartiles) are fitted with one aggregate whose
result is a single row, then applied to the data as literals: the apply step is a
plain projection that stays inside whole-stage codegen, and nothing the size of
the data reaches the driver.  Per-group statistics stay DataFrames; ``sized`` saves
and measures them before they are joined back on the group key, so small ones are
broadcast and the data is not shuffled on a key with few values.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from jobprep.context import reliable_checkpoint


# Group statistics up to this size are broadcast; larger ones are joined by a shuffle.
BROADCAST_BYTES = 32 * 1024 * 1024


def one_row(df: DataFrame, *aggs: Column) -> Row:
    """Run one global aggregate and return its single row."""
    return df.agg(*aggs).first()


def sized(stats: DataFrame) -> DataFrame:
    """Save per-group ``stats`` once and mark them for broadcast if they are measured to be small.

    Left to itself the planner cannot know how many groups an aggregate has: it
    shuffles the whole table on the group key and finds out too late that the
    other side has a few rows.
    """
    saved = reliable_checkpoint(stats)
    width = F.lit(64 + 16 * len(saved.columns))
    for name, kind in saved.dtypes:
        if kind == "string":
            width = width + F.coalesce(F.octet_length(name), F.lit(0))
    size = one_row(saved, F.sum(width).alias("b"))["b"] or 0
    return F.broadcast(saved) if size <= BROADCAST_BYTES else saved


def strictly_outside(x: Column, lo: Column, hi: Column) -> Column:
    """True where ``x`` lies strictly outside ``[lo, hi]``; false for null ``x``."""
    return F.coalesce((x < lo) | (x > hi), F.lit(False))


def clamp(x: Column, lo: Column, hi: Column) -> Column:
    """Clamp ``x`` to ``[lo, hi]`` keeping null as null (``least/greatest`` would not)."""
    return F.when(x < lo, lo).when(x > hi, hi).otherwise(x)


def row_positions(df: DataFrame, key: str, name: str = "pos", rows_per_bucket: int = 1_000_000) -> DataFrame:
    """0-based position of every row in ``key`` order, for a unique numeric key.

    The key range is cut into equi-depth buckets from approximate quantiles, so no
    task holds more than about ``rows_per_bucket`` rows however the keys are spread.
    Per-bucket counts give each bucket's offset (a table of at most a few thousand
    rows per billion input rows); the position is offset plus rank within bucket.
    """
    r = one_row(df, F.count(F.lit(1)).alias("n"))
    n = r["n"]
    nb = max(1, math.ceil(n / rows_per_bucket))
    if nb > 1:
        probs = [i / nb for i in range(1, nb)]
        cuts = sorted(set(df.approxQuantile(key, probs, 1.0 / (4 * nb))))
        splits = [-math.inf] + [float(c) for c in cuts] + [math.inf]
        keyed = df.withColumn("_kd", F.col(key).cast("double"))
        bucketed = Bucketizer(splits=splits, inputCol="_kd", outputCol="_bucket").transform(keyed).drop("_kd")
    else:
        bucketed = df.withColumn("_bucket", F.lit(0.0))
    counts = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_c"))
    offsets = counts.select(
        "_bucket",
        (F.sum("_c").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, subset=["_off"])
    within = Window.partitionBy("_bucket").orderBy(key)
    # ``offsets`` has one row per bucket, a number fixed above from the row count.
    return (
        bucketed.join(F.broadcast(offsets), "_bucket")
        .withColumn(name, F.col("_off") + F.row_number().over(within) - 1)
        .drop("_bucket", "_off")
    )


def _range_tagged(df: DataFrame, keys: list[Column], n: int, rows_per_task: int) -> DataFrame:
    """Rows range-partitioned on ``keys`` into tasks of about ``rows_per_task`` rows and sorted
    inside each task, checkpointed with ``_part`` (task number, in key order) and ``_idx``
    (index inside the task).  The checkpoint fixes the partitioning for every later use."""
    parts = max(2, math.ceil(n / rows_per_task))
    # monotonically_increasing_id holds the task number in its upper 31 bits and the
    # row's index inside the sorted task in its lower 33 bits.
    tagged = reliable_checkpoint(
        df.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    return tagged.withColumn("_part", F.shiftright("_mid", 33)).withColumn(
        "_idx", F.col("_mid") - F.shiftleft(F.col("_part"), 33)
    ).drop("_mid")


def _part_offsets(tagged: DataFrame, weight: Column) -> DataFrame:
    """``(_part, _off)``: the total ``weight`` of all earlier tasks.  One row per task."""
    totals = tagged.groupBy("_part").agg(F.sum(weight).alias("_t"))
    return totals.select(
        "_part",
        F.coalesce(
            F.sum("_t").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
    )


def _restart_per_group(out: DataFrame, name: str, by: list[str]) -> DataFrame:
    """Subtract each ``by`` group's smallest ``name`` (its first row), null keys forming groups."""
    starts = out.groupBy(*[F.col(b).alias(f"_g{i}") for i, b in enumerate(by)]).agg(F.min(name).alias("_start"))
    cond = [out[b].eqNullSafe(starts[f"_g{i}"]) for i, b in enumerate(by)]
    return out.join(starts, cond).withColumn(name, F.col(name) - F.col("_start")).drop(
        "_start", *[f"_g{i}" for i in range(len(by))]
    )


def ordered_positions(df: DataFrame, order: list[Column], name: str = "pos", by: list[str] | None = None,
                      rows_per_task: int = 1_000_000, n: int | None = None) -> DataFrame:
    """0-based position of every row in ``order``, restarting in each ``by`` group.

    The order should be total (end it with a unique column) for repeatable numbers.
    Up to ``rows_per_task`` rows (``n``, counted when not given) are numbered by a
    window, which runs one task per ``by`` group.  Beyond that the rows are
    range-partitioned on ``by`` and ``order`` into tasks of about ``rows_per_task``
    rows, sorted inside each task and checkpointed with their in-task index.  Each
    task's row count gives its offset, and a group's first position is subtracted
    from every row of the group, so a hot group is numbered across many tasks.
    """
    by = by or []
    if n is None:
        n = one_row(df, F.count(F.lit(1)).alias("n"))["n"]
    if n <= rows_per_task:
        w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
        return df.withColumn(name, F.row_number().over(w) - 1)
    keys = [F.col(b).asc_nulls_first() for b in by] + list(order)
    tagged = _range_tagged(df, keys, n, rows_per_task)
    # ``offsets`` has one row per range partition, a number fixed from the row count.
    offsets = F.broadcast(_part_offsets(tagged, F.lit(1)))
    out = tagged.join(offsets, "_part").withColumn(name, F.col("_off") + F.col("_idx"))
    out = out.drop("_part", "_idx", "_off")
    return _restart_per_group(out, name, by) if by else out


def ordered_prefix(df: DataFrame, order: list[Column], weight: str, name: str = "prefix",
                   by: list[str] | None = None, rows_per_task: int = 1_000_000, n: int | None = None
                   ) -> DataFrame:
    """Sum of ``weight`` over the rows before each row in ``order``, restarting in each ``by`` group.

    The same two paths as ``ordered_positions``: one window per group up to
    ``rows_per_task`` rows, else range-partitioned tasks whose running sums are
    shifted by the totals of the tasks before them.
    """
    by = by or []
    if n is None:
        n = one_row(df, F.count(F.lit(1)).alias("n"))["n"]
    before = Window.unboundedPreceding, -1
    if n <= rows_per_task:
        w = (Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)).rowsBetween(*before)
        return df.withColumn(name, F.coalesce(F.sum(weight).over(w), F.lit(0)))
    keys = [F.col(b).asc_nulls_first() for b in by] + list(order)
    tagged = _range_tagged(df, keys, n, rows_per_task)
    offsets = F.broadcast(_part_offsets(tagged, F.col(weight)))
    # One window per range partition: each holds about ``rows_per_task`` rows.
    inside = Window.partitionBy("_part").orderBy("_idx").rowsBetween(*before)
    out = tagged.join(offsets, "_part").withColumn(
        name, F.col("_off") + F.coalesce(F.sum(weight).over(inside), F.lit(0))
    ).drop("_part", "_idx", "_off")
    return _restart_per_group(out, name, by) if by else out


def quantiles(df: DataFrame, value: str, probs: list[float], by: list[str] | None = None, out: str = "_q",
              max_distinct: int = 1_000_000, rows_per_task: int = 1_000_000,
              extra: list[Column] | None = None, distinct: int | None = None) -> DataFrame:
    """Exact interpolated percentiles of the non-null ``value`` per ``by`` group, as an array ``out``.

    Interpolation is linear between the values at positions ``floor`` and ``ceil`` of
    ``p * (n - 1)``, as in ``percentile``.  The built-in ``percentile`` keeps every
    distinct value of a group in one buffer, so it is used only when a sketch of
    the distinct counts (HyperLogLog) shows every group below ``max_distinct``.
    Otherwise each group's distinct values are counted in a distributed aggregate,
    their running counts are taken in range-partitioned tasks, and only the values
    at the wanted positions are kept.  Groups with no value are left out; with no
    ``by`` the result is one row, ``out`` null when there is no value.  ``extra``
    aggregates over the same non-null rows are added beside ``out``.  A caller that
    already knows an upper bound of the distinct values passes it as ``distinct``.

    The check first sketches the whole column in one scan without a shuffle: no
    group has more distinct values than the column.  Only when that is too many
    are the groups sketched one by one.
    """
    by = by or []
    extra = extra or []
    v = F.col(value)
    vals = df.where(v.isNotNull())
    widest = distinct if distinct is not None else one_row(vals, F.approx_count_distinct(v).alias("d"))["d"] or 0
    if by and widest > max_distinct:
        widest = one_row(
            vals.groupBy(*by).agg(F.approx_count_distinct(v).alias("_d")), F.max("_d").alias("d")
        )["d"] or 0
    arr = F.array(*[F.lit(float(p)) for p in probs])
    if widest <= max_distinct:
        if by:
            return vals.groupBy(*by).agg(F.percentile(v, arr).alias(out), *extra)
        return vals.agg(F.percentile(v, arr).alias(out), *extra)
    res = _spread_quantiles(vals, value, probs, by, out, rows_per_task)
    if not extra:
        return res
    if not by:
        return _with_global_extra(res, vals, extra)
    more = vals.groupBy(*[F.col(b).alias(f"_e{i}") for i, b in enumerate(by)]).agg(*extra)
    cond = [res[b].eqNullSafe(more[f"_e{i}"]) for i, b in enumerate(by)]
    return res.join(more, cond).drop(*[f"_e{i}" for i in range(len(by))])


def _with_global_extra(res: DataFrame, vals: DataFrame, extra: list[Column]) -> DataFrame:
    """Put the one-row ``extra`` aggregate beside the one-row quantile result."""
    one = F.lit(0).alias("_one")
    return res.select("*", one).join(vals.agg(*extra).select("*", one), "_one").drop("_one")


def _spread_quantiles(vals: DataFrame, value: str, probs: list[float], by: list[str], out: str,
                      rows_per_task: int) -> DataFrame:
    counts = vals.groupBy(*by, F.col(value).cast("double").alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    pre = ordered_prefix(counts, [F.asc("_v")], "_c", "_s", by=by, rows_per_task=rows_per_task)
    if by:
        sizes = counts.groupBy(*[F.col(b).alias(f"_k{i}") for i, b in enumerate(by)]).agg(F.sum("_c").alias("_n"))
        cond = [pre[b].eqNullSafe(sizes[f"_k{i}"]) for i, b in enumerate(by)]
        j = pre.join(sizes, cond).drop(*[f"_k{i}" for i in range(len(by))])
    else:
        j = pre.withColumn("_n", F.lit(one_row(counts, F.sum("_c").alias("n"))["n"]).cast("long"))
    pos = [F.lit(float(p)) * (F.col("_n") - 1) for p in probs]
    targets = F.array(*[
        F.struct(F.lit(i).alias("i"), F.lit(side).alias("side"), (F.floor(ps) if side == 0 else F.ceil(ps)).alias("t"))
        for i, ps in enumerate(pos) for side in (0, 1)
    ])
    # Each distinct value covers the positions [_s, _s + _c); keep only the wanted ones.
    hits = j.select(
        *by, "_v", "_n",
        F.explode(F.filter(targets, lambda x: (x["t"] >= F.col("_s")) & (x["t"] < F.col("_s") + F.col("_c")))).alias("h"),
    )
    picked = hits.groupBy(*by).agg(
        F.first("_n").alias("_n"),
        *[F.max(F.when((F.col("h.i") == i) & (F.col("h.side") == side), F.col("_v"))).alias(f"_x{i}_{side}")
          for i in range(len(probs)) for side in (0, 1)],
    )
    values = []
    for i, p in enumerate(probs):
        ps = F.lit(float(p)) * (F.col("_n") - 1)
        lo_k, hi_k = F.col(f"_x{i}_0"), F.col(f"_x{i}_1")
        lo, hi = F.floor(ps), F.ceil(ps)
        values.append(F.when((lo == hi) | (lo_k == hi_k), lo_k).otherwise((hi - ps) * lo_k + (ps - lo) * hi_k))
    res = picked.select(*by, F.array(*values).alias(out))
    if by:
        return res
    # One row even without values, like a global aggregate.
    return vals.sparkSession.createDataFrame([(0,)], "_one int").join(
        res.withColumn("_one", F.lit(0)), "_one", "left"
    ).select(out)


def global_quantiles(df: DataFrame, value: str, probs: list[float], **kw) -> list[float] | None:
    """``quantiles`` over the whole table as a Python list, or None when there is no value."""
    r = quantiles(df, value, probs, **kw).first()
    return None if r is None or r[0] is None else [float(x) for x in r[0]]
