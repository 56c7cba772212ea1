"""Shared inputs of the posting jobs: the postings table with its salary midpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobprep.context import read_table
from jobprep.functions.salary import both_bounds_midpoint, default_midpoint, nonzero_midpoint


def postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The canonical postings table (``vacancies``)."""
    return read_table(spark, tables_dir, "vacancies")


def with_default_salary(df: DataFrame, name: str = "s") -> DataFrame:
    """Add the default midpoint (zero counts as a value)."""
    return df.withColumn(name, default_midpoint("salary"))


def with_nonzero_salary(df: DataFrame, name: str = "s") -> DataFrame:
    """Add the midpoint with zero bounds treated as missing."""
    return df.withColumn(name, nonzero_midpoint("salary"))


def with_both_salary(df: DataFrame, name: str = "s") -> DataFrame:
    return df.withColumn(name, both_bounds_midpoint("salary"))


# SQL fragments for the statements that state the jobs' results: the three midpoints of ``salary``.
SQL_LO = 'CAST(salary."from" AS DOUBLE)'
SQL_HI = 'CAST(salary."to" AS DOUBLE)'
SQL_MID_DEFAULT = f"coalesce(({SQL_LO} + {SQL_HI}) / 2, {SQL_LO}, {SQL_HI})"
SQL_LO_NZ = f"nullif({SQL_LO}, 0)"
SQL_HI_NZ = f"nullif({SQL_HI}, 0)"
SQL_MID_NONZERO = f"coalesce(({SQL_LO_NZ} + {SQL_HI_NZ}) / 2, {SQL_LO_NZ}, {SQL_HI_NZ})"
SQL_MID_BOTH = (
    f"CASE WHEN {SQL_LO} IS NOT NULL AND {SQL_HI} IS NOT NULL THEN {SQL_MID_NONZERO} END"
)

