"""Labour-market, salary-model and quality jobs: SQL comparisons, hand cases and laws."""

import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from jobprep.plans import collection, salary_model


def _with_tables(source, **tables):
    """A new folder with links to a folder's tables, but for those given here."""
    folder = tempfile.mkdtemp(prefix="jobprep-tables-")
    for name in os.listdir(source):
        if name.removesuffix(".parquet") not in tables:
            os.symlink(os.path.join(source, name), os.path.join(folder, name))
    for name, df in tables.items():
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_predictions_do_not_see_test_salaries(spark, odd_dir):
    rows = spark.read.parquet(os.path.join(odd_dir, "vacancies.parquet"))
    first = {r.row_id: r for r in salary_model.predict_salaries(spark, odd_dir).collect()}
    assert len(first) == rows.count() and all(r.predicted is not None and abs(r.predicted) < 1e12 for r in first.values())
    salary = F.when(salary_model.is_test(F.col("id")) & (F.col("salary.from").isNotNull() | F.col("salary.to").isNotNull()),
                    F.struct(F.lit(10**9).alias("from"), F.lit(10**9).alias("to"), F.col("salary.currency").alias("currency"))).otherwise(F.col("salary"))
    changed = salary_model.predict_salaries(spark, _with_tables(odd_dir, vacancies=rows.withColumn("salary", salary))).collect()
    assert all(r.predicted == pytest.approx(first[r.row_id].predicted, rel=1e-9) and r.split == first[r.row_id].split for r in changed)


def test_what_must_be_fetched_again(spark, odd_dir):
    # Made-up crawl output: an old failure that was mended, a new one, an empty result, and hits with and without records.
    pages = [("a", "cut", 1), ("a", '{"items":[{"id":"1"},{"id":"2"},{"id":"2"},{}]}', 2), ("b", '{"items":[]}', 1), ("b", '{"items"', 2),
             ("c", '{"found":0}', 1), ("d", '{"errors":[]}', 1), ("e", "[]", 1)]
    landed = spark.createDataFrame([(u, "q", 0, b, d) for u, b, d in pages], "url string, search_query string, page int, body string, d int")
    landed = landed.withColumn("fetched_at", F.expr("timestamp'2025-01-01' + make_interval(0, 0, 0, d)")).drop("d")
    details = spark.read.parquet(os.path.join(odd_dir, "api_vacancies.parquet")).limit(1).withColumn("id", F.lit("1"))
    found = collection.refetch_list(spark, _with_tables(odd_dir, api_search_pages=landed, api_vacancies=details)).where("kind <> 'board_page'")
    assert sorted((r.kind, r.target, r.reason, r.wanted_by, r.fetched_at is None) for r in found.collect()) == [
        ("api_page", "b", "invalid", 0, False), ("api_page", "d", "error", 0, False), ("api_page", "e", "error", 0, False),
        ("api_record", "2", "missing", 2, True)]
