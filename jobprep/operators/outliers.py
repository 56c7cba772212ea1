"""Outlier rules: z-score and IQR flags, filters, clipping, replacement, winsorizing, capping.

Global statistics are fitted with one aggregate and applied as literals; per-group
statistics are joined back on the group key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobprep.operators.stats import clamp, global_quantiles, one_row, quantiles, sized, strictly_outside


def global_fences(df: DataFrame, value: str, k: float = 1.5, approx: bool = False) -> tuple:
    """Tukey fences from quartiles of the non-null values (exact interpolated, or approximate)."""
    if approx:
        probs = F.array(F.lit(0.25), F.lit(0.75))
        r = one_row(df.where(F.col(value).isNotNull()), F.percentile_approx(value, probs, 10000).alias("q"))
        q = None if r["q"] is None else [float(x) for x in r["q"]]
    else:
        q = global_quantiles(df, value, [0.25, 0.75])
    if q is None:
        return None, None
    q1, q3 = q
    return q1 - k * (q3 - q1), q3 + k * (q3 - q1)


def group_fences(df: DataFrame, value: str, by: str, k: float = 1.5) -> DataFrame:
    """Per group: interpolated quartiles and fences, one row per group key."""
    g = quantiles(df, value, [0.25, 0.75], by=[by])
    iqr = F.col("_q")[1] - F.col("_q")[0]
    return g.select(by, (F.col("_q")[0] - k * iqr).alias("_lo"), (F.col("_q")[1] + k * iqr).alias("_hi"))


def _lit(x) -> Column:
    return F.lit(x).cast("double")


def zscore_stats(df: DataFrame, value: str, sample: bool = False) -> tuple:
    sd = F.stddev_samp(value) if sample else F.stddev_pop(value)
    r = one_row(df, F.avg(value).alias("m"), sd.alias("sd"))
    return r["m"], r["sd"]


def zscore(value: str, mean, sd) -> Column:
    """``(x - mean) / sd``; null when the deviation is zero or undefined."""
    if sd is None or sd == 0:
        return F.lit(None).cast("double")
    return (F.col(value) - _lit(mean)) / _lit(sd)


def flag_zscore(df: DataFrame, value: str, threshold: float = 3.0) -> DataFrame:
    """Rows with a value, its population z-score and ``abs(z) > threshold``."""
    m, sd = zscore_stats(df, value)
    z = zscore(value, m, sd)
    return df.where(F.col(value).isNotNull()).withColumn("z", z).withColumn(
        "outlier", F.coalesce(F.abs(F.col("z")) > threshold, F.lit(False))
    )


def flag_iqr(df: DataFrame, value: str, by: str | None = None, k: float = 1.5) -> DataFrame:
    """Rows with a value, flagged strictly outside the overall fences and, with ``by``, the group's."""
    lo, hi = global_fences(df, value, k)
    out = df.where(F.col(value).isNotNull()).withColumn(
        "outlier_all", strictly_outside(F.col(value), _lit(lo), _lit(hi))
    )
    if by:
        out = out.join(sized(group_fences(df, value, by, k)), by, "left").withColumn(
            "outlier_source", strictly_outside(F.col(value), F.col("_lo"), F.col("_hi"))
        ).drop("_lo", "_hi")
    return out


def filter_iqr(df: DataFrame, value: str, by: str | None = None, k: float = 1.5) -> DataFrame:
    """Keep rows within the fences (inclusive), per group when ``by`` is given; nulls dropped."""
    v = F.col(value)
    if by is None:
        lo, hi = global_fences(df, value, k)
        return df.where(v.between(_lit(lo), _lit(hi)))
    return df.join(sized(group_fences(df, value, by, k)), by).where(v.between(F.col("_lo"), F.col("_hi"))).drop(
        "_lo", "_hi"
    )


def filter_zscore(df: DataFrame, value: str, threshold: float = 3.0) -> DataFrame:
    """Keep rows with ``abs(z) < threshold`` under the sample deviation; zero spread keeps all."""
    m, sd = zscore_stats(df, value, sample=True)
    v = F.col(value)
    if sd is None or sd == 0:
        return df.where(v.isNotNull())
    return df.where(v.isNotNull() & (F.abs((v - _lit(m)) / _lit(sd)) < threshold))


def clip_iqr(df: DataFrame, value: str, out: str, k: float = 1.5) -> DataFrame:
    """Move values outside the overall fences onto the nearer fence; every row stays."""
    lo, hi = global_fences(df, value, k)
    return df.withColumn(out, clamp(F.col(value), _lit(lo), _lit(hi)))


def winsorize(df: DataFrame, value: str, out: str, lower: float = 0.05, upper: float = 0.95) -> DataFrame:
    """Limit values to two interpolated percentiles; every row stays."""
    p = global_quantiles(df, value, [lower, upper]) or [None, None]
    return df.withColumn(out, clamp(F.col(value), _lit(p[0]), _lit(p[1])))


def cap_values(df: DataFrame, value: str, out: str, lower: float, upper: float) -> DataFrame:
    """Clamp to given bounds; every row stays and null stays null."""
    return df.withColumn(out, clamp(F.col(value), _lit(lower), _lit(upper)))


def replace_with_group_median(df: DataFrame, value: str, flag: str, key: str, out: str) -> DataFrame:
    """Replace flagged values with their group's interpolated median (flagged rows included).

    A null group key gives null.  ``replaced`` marks the flagged rows.
    """
    med = quantiles(df.where(F.col(key).isNotNull()), value, [0.5], by=[key]).select(
        key, F.col("_q")[0].alias("_med")
    )
    j = df.join(sized(med), key, "left")
    return j.withColumn(out, F.when(F.col(flag), F.col("_med")).otherwise(F.col(value))).withColumn(
        "replaced", F.col(flag)
    ).drop("_med")
