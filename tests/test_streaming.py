"""Incremental jobs: stopping and resuming gives the same rows as the batch jobs."""

import os
import tempfile

from pyspark.sql import functions as F

from jobprep.context import read_table
from jobprep.plans import collection as C
from jobprep.streaming import api_stream, board_stream


def _land_in_parts(spark, df, folder, prefix, parts):
    ordered = df.withColumn("_part", F.pmod(F.xxhash64("url"), F.lit(parts)))
    for p in range(parts):
        ordered.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/tmp{p}")
    files = []
    for p in range(parts):
        src = [f for f in os.listdir(f"{folder}/tmp{p}") if f.endswith(".parquet")][0]
        files.append((f"{folder}/tmp{p}/{src}", f"{folder}/landing/{prefix}-{p:03d}.parquet"))
    return files


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_api_stream_resumes_to_batch_result(spark, sf001):
    work = tempfile.mkdtemp(prefix="jobprep-stream-")
    os.makedirs(f"{work}/landing")
    files = _land_in_parts(spark, read_table(spark, sf001, "api_search_pages"), work, "api_search_pages", 4)
    details = read_table(spark, sf001, "api_vacancies")
    pattern = f"{work}/landing/api_search_pages*.parquet"
    for src, dst in files[:2]:
        os.link(src, dst)
    first = api_stream.collect_api_stream(spark, pattern, details, f"{work}/out", files_per_batch=1)
    assert first.count() > 0
    for src, dst in files[2:]:
        os.link(src, dst)
    final = api_stream.collect_api_stream(spark, pattern, details, f"{work}/out", files_per_batch=1)
    want = C.api_postings(spark, sf001)
    assert _rows(final, api_stream.POSTING_COLUMNS) == _rows(want, api_stream.POSTING_COLUMNS)
    again = api_stream.collect_api_stream(spark, pattern, details, f"{work}/out")
    assert _rows(again, api_stream.POSTING_COLUMNS) == _rows(final, api_stream.POSTING_COLUMNS)


def test_board_stream_keeps_latest_fetch(spark, sf001):
    work = tempfile.mkdtemp(prefix="jobprep-stream-")
    os.makedirs(f"{work}/landing")
    pages = read_table(spark, sf001, "board_job_pages")
    files = _land_in_parts(spark, pages, work, "board_job_pages", 3)
    pattern = f"{work}/landing/board_job_pages*.parquet"
    os.link(*files[0])
    board_stream.extract_board_stream(spark, pattern, f"{work}/out")
    for f in files[1:]:
        os.link(*f)
    got = board_stream.extract_board_stream(spark, pattern, f"{work}/out")
    recs = C.extract_board_records(spark, sf001)
    latest = pages.groupBy("url").agg(F.max("fetched_at").alias("fetched_at"))
    want = recs.join(latest, ["url", "fetched_at"]).dropDuplicates(["url"])
    assert _rows(got, ["url", "title", "fetched_at"]) == _rows(want, ["url", "title", "fetched_at"])


def test_api_stream_matches_sql(spark, sf001):
    from tests.oracle import assert_same

    assert_same(api_stream.stream_api_collection(spark, sf001), sf001, api_stream.STREAM_API_COLLECTION_SQL)
