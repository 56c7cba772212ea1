"""Salary summaries, rankings, histograms, densities and box-plot numbers.

All are aggregates with map-side partial aggregation; rankings run over the
aggregated groups (one row per distinct key), never over the raw rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobprep.operators.stats import global_quantiles, one_row, ordered_positions, quantiles, sized


def _trunc(c):
    return c.cast("long")


def overall_summary(df: DataFrame, value: str) -> DataFrame:
    """Row count, non-null count, and mean, median, min and max truncated to whole numbers."""
    v = F.col(value)
    med = global_quantiles(df, value, [0.5])
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count(v).alias("with_salary"),
        _trunc(F.avg(v)).alias("mean_salary"),
        _trunc(F.lit(med[0] if med else None).cast("double")).alias("median_salary"),
        _trunc(F.min(v)).alias("min_salary"),
        _trunc(F.max(v)).alias("max_salary"),
    )


def source_summary(df: DataFrame, key: str, value: str) -> DataFrame:
    """Per key: rows, rows with a value, truncated mean and interpolated median."""
    v = F.col(value)
    g = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(v).alias("with_salary"),
        _trunc(F.avg(v)).alias("mean_salary"),
    )
    med = quantiles(df, value, [0.5], by=[key]).select(F.col(key).alias("_k"), F.col("_q")[0].alias("_m"))
    # The null key is a group of its own, so it is matched null-safely.
    return g.join(med, g[key].eqNullSafe(med["_k"]), "left").select(
        key, "rows", "with_salary", "mean_salary", _trunc(F.col("_m")).alias("median_salary")
    )


def category_summary(df: DataFrame, key: str, value: str, name: str = "profession") -> DataFrame:
    """Per non-null key: rows, rows with a value, truncated mean (0 if none), share of all rows.

    The share's denominator counts every row, null keys included.  Ranked by rows
    descending, then key ascending.  The percent is rounded half-up to one decimal.
    """
    v = F.col(value)
    # Group with the null key kept so the total comes from the groups, not a second scan of the rows.
    groups = df.groupBy(F.col(key).alias(name)).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(v).alias("with_salary"),
        F.coalesce(_trunc(F.avg(v)), F.lit(0).cast("long")).alias("mean_salary"),
    )
    r = one_row(groups, F.sum("rows").alias("total"), F.count(F.col(name)).alias("keys"))
    out = groups.where(F.col(name).isNotNull()).withColumn(
        "percent", F.round(F.lit(1000.0) * F.col("rows") / F.lit(r["total"]).cast("double"), 0) / 10
    )
    ranked = ordered_positions(out, [F.desc("rows"), F.asc(name)], "_pos", n=r["keys"])
    return ranked.select(
        (F.col("_pos") + 1).cast("int").alias("rank"), name, "rows", "with_salary", "mean_salary", "percent"
    )


def mean_by_keys(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Mean and count of ``value`` per key combination, rows with any null key or value left out."""
    cond = F.col(value).isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond).groupBy(*keys).agg(
        F.avg(value).alias("mean_salary"), F.count(F.lit(1)).alias("n")
    )


def pivot_mean(df: DataFrame, row: str, col: str, value: str, values: list[str]) -> DataFrame:
    """Mean per ``row`` with one column per listed ``col`` value, rounded half-to-even."""
    cond = F.col(value).isNotNull() & F.col(row).isNotNull() & F.col(col).isNotNull()
    return (
        df.where(cond)
        .groupBy(row)
        .pivot(col, values)
        .agg(F.bround(F.avg(value), 0))
    )


def value_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """Frequency of each non-null value of each column, ranked by count then value."""
    parts = [
        df.where(F.col(c).isNotNull())
        .groupBy(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
        for c in cols
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    ranked = ordered_positions(out, [F.desc("n"), F.asc("value")], "_pos", by=["column"])
    return ranked.withColumn("rank", (F.col("_pos") + 1).cast("int")).drop("_pos")


def top_values(df: DataFrame, col: str, k: int = 10, name: str | None = None) -> DataFrame:
    """The ``k`` most frequent non-null values (ties by value), ranked from 1."""
    name = name or col
    counts = df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias(name)).agg(
        F.count(F.lit(1)).alias("n")
    )
    top = counts.orderBy(F.desc("n"), F.asc(name)).limit(k)
    w = Window.orderBy(F.desc("n"), F.asc(name))
    return top.select(F.row_number().over(w).alias("rank"), name, "n")


def top_groups_by_mean(df: DataFrame, key: str, value: str, k: int = 10) -> DataFrame:
    """Groups with the highest mean rounded half-to-even; no minimum group size."""
    g = (
        df.where(F.col(key).isNotNull() & F.col(value).isNotNull())
        .groupBy(key)
        .agg(F.bround(F.avg(value), 0).alias("mean_salary"), F.count(F.lit(1)).alias("n"))
    )
    top = g.orderBy(F.desc("mean_salary"), F.asc(key)).limit(k)
    w = Window.orderBy(F.desc("mean_salary"), F.asc(key))
    return top.select(F.row_number().over(w).alias("rank"), key, "mean_salary", "n")


def top_groups_by_count(df: DataFrame, key: str, value: str, k: int = 10) -> DataFrame:
    """Groups with the most non-null values, and their mean."""
    g = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(value).alias("n_salaries"), F.avg(value).alias("mean_salary"))
    )
    top = g.orderBy(F.desc("n_salaries"), F.asc(key)).limit(k)
    w = Window.orderBy(F.desc("n_salaries"), F.asc(key))
    return top.select(F.row_number().over(w).alias("rank"), key, "n_salaries", "mean_salary")


def rank_groups_by_mean(df: DataFrame, key: str, value: str, name: str = "profession") -> DataFrame:
    """Every non-null group by mean descending (nulls last), with a row count that includes nulls."""
    g = (
        df.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias(name))
        .agg(F.avg(value).alias("mean_salary"), F.count(F.lit(1)).alias("rows"))
    )
    ranked = ordered_positions(g, [F.desc_nulls_last("mean_salary"), F.asc(name)], "_pos")
    return ranked.select((F.col("_pos") + 1).cast("int").alias("rank"), name, "mean_salary", "rows")


def automatic_bins(df: DataFrame, value: str) -> int:
    """Number of equal-width bins that suits the data: the greater of Sturges' and Freedman and Diaconis' rules."""
    r = one_row(df, F.count(value).alias("n"), F.min(value).alias("lo"), F.max(value).alias("hi"))
    if not r["n"] or r["lo"] == r["hi"]:
        return min(r["n"], 1)
    q1, q3 = global_quantiles(df, value, [0.25, 0.75])
    spread = (r["hi"] - r["lo"]) / (2 * (q3 - q1) * r["n"] ** (-1 / 3)) if q3 > q1 else 0.0
    return math.ceil(max(math.log2(r["n"]) + 1, spread))


def histogram(df: DataFrame, value: str, bins: int | str = 30, by: str | None = None) -> DataFrame:
    """Equal-width histogram from min to max on shared edges, overall and per ``by`` group.

    Bin ``b`` holds ``lo_b <= x < hi_b``; the last bin also holds the maximum.  Every
    group lists every bin (empty ones with ``n = 0``).  A constant column gives one
    bin from min to max.  ``bins="auto"`` takes their number from the data.
    """
    if bins == "auto":
        bins = automatic_bins(df, value)
    spark = df.sparkSession
    v = F.col(value)
    vals = df.where(v.isNotNull())
    r = one_row(vals, F.min(v).alias("lo"), F.max(v).alias("hi"))
    if r["lo"] is None:
        return spark.createDataFrame([], "grp string, bin int, lo double, hi double, n bigint")
    lo, hi = float(r["lo"]), float(r["hi"])
    nb = bins if hi > lo else 1
    width = (hi - lo) / nb if hi > lo else 0.0
    if hi > lo:
        b = F.least(F.floor((v - F.lit(lo)) / F.lit(width)).cast("int"), F.lit(nb - 1))
    else:
        b = F.lit(0)
    groups = [F.lit("all")] + ([F.col(by).cast("string")] if by else [])
    tagged = vals.select(b.alias("bin"), F.explode(F.array(*groups)).alias("grp"))
    counts = tagged.groupBy("grp", "bin").agg(F.count(F.lit(1)).alias("n"))
    edges = spark.range(nb).select(
        F.col("id").cast("int").alias("bin"),
        (F.lit(lo) + F.col("id") * F.lit(width)).alias("lo"),
        F.when(F.col("id") == nb - 1, F.lit(hi))
        .otherwise(F.lit(lo) + (F.col("id") + 1) * F.lit(width))
        .alias("hi"),
    )
    # Every group lists every bin: explode the bin numbers per group, no join of pairs.
    grid = counts.select("grp").distinct().select(
        "grp", F.explode(F.sequence(F.lit(0), F.lit(nb - 1))).alias("bin")
    )
    return grid.join(counts, ["grp", "bin"], "left").join(F.broadcast(edges), "bin").select(
        "grp", "bin", "lo", "hi", F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )


def density_curve(df: DataFrame, value: str, points: int = 200, bins: int = 30) -> DataFrame:
    """Gaussian kernel density on an even grid from min to max.

    Bandwidth ``h = stddev_samp * n^(-1/5)``.  The data are first reduced to counts
    per distinct value; each grid point then sums ``count * kernel`` over those.
    ``count_scale`` rescales the density to the counts of ``bins`` equal bins.
    Null rows are returned when ``n < 2`` or ``h = 0``.
    """
    spark = df.sparkSession
    v = F.col(value)
    vals = df.where(v.isNotNull())
    r = one_row(vals, F.count(v).alias("n"), F.min(v).alias("lo"), F.max(v).alias("hi"),
                F.stddev_samp(v).alias("sd"))
    n = r["n"]
    schema = "point int, x double, density double, count_scale double"
    sd = r["sd"]
    h = sd * n ** (-0.2) if (n and n >= 2 and sd is not None) else 0.0
    if not n or n < 2 or not h:
        return spark.createDataFrame([(i, None, None, None) for i in range(points)], schema)
    lo, hi = float(r["lo"]), float(r["hi"])
    step = (hi - lo) / (points - 1)
    bin_width = (hi - lo) / bins
    distinct = vals.groupBy(v.alias("s")).agg(F.count(F.lit(1)).alias("c"))
    # Each distinct value contributes to every grid point: explode the point numbers.
    pairs = distinct.select(
        "s", "c", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")
    ).withColumn(
        "x", F.when(F.col("point") == points - 1, F.lit(hi)).otherwise(F.lit(lo) + F.col("point") * F.lit(step))
    )
    z = (F.col("x") - F.col("s")) / F.lit(h)
    norm = F.lit(n * h * math.sqrt(2 * math.pi))
    dens = pairs.groupBy("point", "x").agg(
        (F.sum(F.col("c") * F.exp(-(z * z) / 2)) / norm).alias("density")
    )
    return dens.select(
        F.col("point").cast("int").alias("point"), "x", "density", (F.col("density") * F.lit(n * bin_width)).alias("count_scale")
    )


def box_stats(df: DataFrame, value: str, dims: list[tuple[str, str | None]]) -> DataFrame:
    """Quartiles, Tukey fences, whiskers at the furthest observed values inside them,
    and the count beyond, for several groupings at once.

    ``dims`` lists ``(dim_name, column)``; a ``None`` column means one group 'all'.
    The rows are tagged once per grouping (an ``explode`` of a short array) so
    every grouping shares one scan and the same aggregations.
    """
    v = F.col(value)
    vals = df.where(v.isNotNull())
    tags = [
        F.struct(F.lit(d).alias("dim"), (F.lit("all") if c is None else F.col(c).cast("string")).alias("grp"))
        for d, c in dims
    ]
    tagged = vals.select(v.alias("s"), F.explode(F.array(*tags)).alias("t")).select(
        "s", "t.dim", "t.grp"
    ).where(F.col("grp").isNotNull())
    q = quantiles(
        tagged, "s", [0.25, 0.5, 0.75], by=["dim", "grp"], out="qs", extra=[F.count(F.lit(1)).alias("n")]
    ).select(
        "dim", "grp", "n",
        F.col("qs")[0].alias("q1"), F.col("qs")[1].alias("median"), F.col("qs")[2].alias("q3"),
    ).withColumn("lo_f", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).withColumn(
        "hi_f", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    )
    q = sized(q)
    j = tagged.join(q.select("dim", "grp", "lo_f", "hi_f"), ["dim", "grp"])
    w = j.groupBy("dim", "grp").agg(
        F.min(F.when(F.col("s") >= F.col("lo_f"), F.col("s"))).alias("whisker_lo"),
        F.max(F.when(F.col("s") <= F.col("hi_f"), F.col("s"))).alias("whisker_hi"),
        F.count_if((F.col("s") < F.col("lo_f")) | (F.col("s") > F.col("hi_f"))).alias("n_beyond"),
    )
    return q.join(w, ["dim", "grp"]).select(
        "dim", "grp", "n", "q1", "median", "q3", "whisker_lo", "whisker_hi", "n_beyond"
    )


def cleaning_audit(before: DataFrame, after: DataFrame, by: str) -> DataFrame:
    """Per group: rows before, rows after, rows removed and percent removed."""
    b = before.groupBy(by).agg(F.count(F.lit(1)).alias("before"))
    a = after.groupBy(by).agg(F.count(F.lit(1)).alias("after"))
    out = b.join(a, by, "left").withColumn("after", F.coalesce("after", F.lit(0)).cast("long"))
    return out.select(
        by, "before", "after",
        (F.col("before") - F.col("after")).alias("removed"),
        (F.lit(100.0) * (F.col("before") - F.col("after")) / F.col("before")).alias("percent_removed"),
    )
