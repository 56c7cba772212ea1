"""Normalisers to the canonical posting shape, and the union of sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobprep.functions.salary import midpoint


def _name(c: str) -> Column:
    return F.col(c).getField("name")


def api_posting_columns(salary_type: str = "bigint") -> dict[str, Column]:
    """Canonical posting columns from an API detail record (null-safe struct access)."""
    s = F.col("salary")
    lo, hi = s.getField("from").cast(salary_type), s.getField("to").cast(salary_type)
    return {
        "id": F.col("id"),
        "title": F.col("name"),
        "company": _name("employer"),
        "url": F.col("alternate_url"),
        "area": _name("area"),
        "region": _name("area"),
        "salary_from": lo,
        "salary_to": hi,
        "salary_currency": F.when(lo.isNotNull() | hi.isNotNull(), s.getField("currency")),
        "published_at": F.col("published_at"),
        "requirement": F.col("snippet").getField("requirement"),
        "responsibility": F.col("snippet").getField("responsibility"),
        "experience": _name("experience"),
        "schedule": _name("schedule"),
        "employment": _name("employment"),
        "description": F.col("description"),
        "skills": F.coalesce(F.transform("key_skills", lambda k: k.getField("name")), F.array().cast("array<string>")),
        "source": F.lit("api"),
    }


def normalize_api_records(df: DataFrame) -> DataFrame:
    """Flatten API detail records (one row per input row) with double bounds and their midpoint."""
    cols = api_posting_columns("double")
    out = df.select(*[v.alias(k) for k, v in cols.items()], "search_query", "fetched_at")
    return out.withColumn("avg_salary", midpoint("salary_from", "salary_to"))


def board_posting_columns(salary_type: str = "double", default_currency: str = "RUB") -> dict[str, Column]:
    """Canonical posting columns from a board record; a missing currency defaults when a bound is set."""
    s = F.col("salary_data")
    lo, hi = s.getField("from").cast(salary_type), s.getField("to").cast(salary_type)
    return {
        "id": F.col("id"),
        "title": F.col("title"),
        "company": F.col("company_name"),
        "url": F.col("url"),
        "area": F.col("location"),
        "region": F.col("location"),
        "salary_from": lo,
        "salary_to": hi,
        "salary_currency": F.when(
            lo.isNotNull() | hi.isNotNull(), F.coalesce(s.getField("currency"), F.lit(default_currency))
        ),
        "published_at": F.col("date"),
        "requirement": F.col("requirements"),
        "responsibility": F.col("responsibilities"),
        "experience": F.col("experience"),
        "schedule": F.col("schedule"),
        "employment": F.col("employment_type"),
        "description": F.col("description"),
        "skills": F.col("skills"),
        "source": F.lit("board"),
        "search_query": F.col("search_query"),
    }


def normalize_board_records(df: DataFrame) -> DataFrame:
    """Rename board records to the canonical posting shape (one row per input row)."""
    cols = board_posting_columns("double")
    out = df.select(*[v.alias(k) for k, v in cols.items()])
    return out.withColumn("avg_salary", midpoint("salary_from", "salary_to"))


def combine_sources(*dfs: DataFrame) -> DataFrame:
    """UNION ALL by column name, in the given order; absent columns become null; no deduplication."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out
