"""Missing-value profiles: overall, per column, per group and per block of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobprep.operators.stats import row_positions


def missing_overall(df: DataFrame, cols: list[str]) -> DataFrame:
    """Total cells, null cells and their ratio over the listed columns (one aggregate)."""
    nulls = sum((F.count_if(F.col(c).isNull()) for c in cols), F.lit(0).cast("long"))
    total = F.count(F.lit(1)) * F.lit(len(cols))
    return df.agg(total.cast("long").alias("total_cells"), nulls.cast("long").alias("missing_cells")).select(
        "total_cells", "missing_cells",
        F.try_divide(F.col("missing_cells").cast("double"), F.col("total_cells")).alias("missing_ratio"),
    )


def missing_by_column(df: DataFrame, cols: list[str], by: str | None = None) -> DataFrame:
    """Null count and percent per column, for group 'all' and per ``by`` value.

    Rows are tagged with their groups by exploding a short array, so one scan and
    one aggregation serve all groups; the wide result is then unpivoted.
    """
    groups = [F.lit("all")] + ([F.col(by).cast("string")] if by else [])
    tagged = df.select(F.explode(F.array(*groups)).alias("grp"), *[F.col(c) for c in cols])
    wide = tagged.groupBy("grp").agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"m_{i}") for i, c in enumerate(cols)],
    )
    stacked = wide.select(
        "grp", "_rows",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"m_{i}").alias("missing")) for i, c in enumerate(cols)])
        ).alias("m"),
    )
    return stacked.select(
        "grp", F.col("m.column").alias("column"), F.col("m.missing").cast("long").alias("missing"),
        (F.lit(100.0) * F.col("m.missing") / F.col("_rows")).alias("percent"),
    )


def columns_with_gaps(profile: DataFrame, group: str = "all") -> DataFrame:
    """One group's rows of ``missing_by_column`` without complete columns, most gaps first, ties by column."""
    return profile.where((F.col("grp") == group) & (F.col("missing") > 0)).orderBy(F.desc("missing"), "column")


def missing_by_group(df: DataFrame, value: str, dims: list[str]) -> DataFrame:
    """Rows, rows with null ``value`` and their percent, per value of each dimension column."""
    tags = [F.struct(F.lit(d).alias("dim"), F.col(d).cast("string").alias("grp")) for d in dims]
    tagged = df.select(F.col(value).isNull().alias("_miss"), F.explode(F.array(*tags)).alias("t")).select(
        "_miss", "t.dim", "t.grp"
    ).where(F.col("grp").isNotNull())
    return tagged.groupBy("dim", "grp").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("_miss").alias("missing")
    ).select("dim", "grp", "rows", "missing", (F.lit(100.0) * F.col("missing") / F.col("rows")).alias("percent"))


def missing_map(df: DataFrame, key: str, cols: list[str], block: int = 1000) -> DataFrame:
    """Null rate per column for consecutive blocks of ``block`` rows in ``key`` order."""
    flags = df.select(key, *[F.col(c).isNull().cast("int").alias(f"n_{i}") for i, c in enumerate(cols)])
    pos = row_positions(flags, key)
    wide = pos.groupBy(F.floor(F.col("pos") / block).cast("long").alias("block")).agg(
        F.count(F.lit(1)).alias("rows"), *[F.sum(f"n_{i}").alias(f"m_{i}") for i in range(len(cols))]
    )
    stacked = wide.select(
        "block", "rows",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"m_{i}").alias("m")) for i, c in enumerate(cols)])
        ).alias("x"),
    )
    return stacked.select(
        "block", F.col("x.column").alias("column"), "rows", (F.col("x.m") / F.col("rows")).alias("null_rate")
    )
