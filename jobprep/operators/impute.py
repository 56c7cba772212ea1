"""Imputers: mean, median, group mean and a constant token.

Each fits its statistics with one aggregate and applies them with ``coalesce``, so
observed values are never changed.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobprep.operators.stats import global_quantiles, one_row, sized


def impute_mean(df: DataFrame, value: str, out: str = "salary", flag: str = "filled") -> DataFrame:
    """Fill null ``value`` with the mean of its known values; ``flag`` marks filled rows."""
    m = one_row(df, F.avg(value).alias("m"))["m"]
    fill = F.lit(m).cast("double")
    return df.withColumn(out, F.coalesce(F.col(value), fill)).withColumn(
        flag, F.col(value).isNull() & fill.isNotNull()
    )


def impute_median(df: DataFrame, value: str, out: str = "salary", flag: str = "filled") -> DataFrame:
    """Fill null ``value`` with the exact interpolated median of its known values."""
    med = global_quantiles(df, value, [0.5])
    fill = F.lit(med[0] if med else None).cast("double")
    return df.withColumn(out, F.coalesce(F.col(value), fill)).withColumn(
        flag, F.col(value).isNull() & fill.isNotNull()
    )


def impute_group_mean(df: DataFrame, value: str, key: str | list[str], out: str = "salary", flag: str = "filled") -> DataFrame:
    """Fill with the group mean, then fill the rest with the mean of the column after that.

    ``key`` names one column or several; rows where any of them is null belong to no group.
    The second mean follows from the per-group sums and counts, so it needs no
    further scan of the data: after the first fill, each group with known values
    contributes its known sum plus (nulls x group mean).
    """
    v = F.col(value)
    keys = [key] if isinstance(key, str) else key
    grouped = reduce(and_, [F.col(k).isNotNull() for k in keys])
    g = df.groupBy(*keys).agg(
        F.sum(v).alias("_sum"), F.count(v).alias("_known"), F.count_if(v.isNull()).alias("_nulls")
    )
    fillable = grouped & (F.col("_known") > 0)
    r = one_row(
        g,
        (F.sum("_sum") + F.sum(F.when(fillable, F.col("_nulls") * F.col("_sum") / F.col("_known")))).alias("tot"),
        (F.sum("_known") + F.sum(F.when(fillable, F.col("_nulls")))).alias("cnt"),
    )
    second = F.lit(r["tot"] / r["cnt"] if r["cnt"] else None).cast("double")
    means = g.where(grouped & (F.col("_known") > 0)).select(
        *keys, (F.col("_sum") / F.col("_known")).alias("_gmean")
    )
    out_df = df.join(sized(means), keys, "left")
    return out_df.withColumn(out, F.coalesce(v, F.col("_gmean"), second)).withColumn(
        flag, v.isNull() & F.col(out).isNotNull()
    ).drop("_gmean")


def fill_categorical(df: DataFrame, cols: list[str], token: str = "Unknown") -> DataFrame:
    """Fill nulls of text columns with a constant token; empty text is kept."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(token)) for c in cols})
