"""Incremental board extraction: landed posting pages arrive as a stream."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobprep.context import output_dir
from jobprep.plans.collection import _assembled
from jobprep.sources import landed
from jobprep.streaming.common import keep_latest, one_per, read_landed_stream, read_parts, run_until_caught_up, write_batch_part

RECORD_COLUMNS = [
    "url", "id", "title", "company", "location", "salary_from", "salary_to", "salary_currency", "date",
    "fetched_at", "source",
]
RECORD_SCHEMA = (
    "url string, id string, title string, company string, location string, salary_from bigint, salary_to bigint, "
    "salary_currency string, date string, fetched_at timestamp, source string"
)
FETCH_SCHEMA = "url string, fetched_at timestamp"


def extract_board_stream(spark: SparkSession, pattern: str, out: str, files_per_batch: int | None = None) -> DataFrame:
    """Run the board extraction over landed posting pages as a stream until it has caught up.

    Each batch parses its pages once and writes the parsed records, the rejects
    (no title element) and the fetch log.  The returned table keeps one row per
    url from its latest fetch; when that fetch was rejected the url has no row.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        pages = batch.dropDuplicates(["url", "fetched_at"])
        write_batch_part(pages.select("url", "fetched_at"), f"{out}/fetches", batch_id)
        # Two writes read the parsed pages; keeping them stops the scanner from running twice.
        parsed = _assembled(pages).withColumnRenamed("currency", "salary_currency").persist()
        try:
            write_batch_part(
                parsed.where(F.col("title").isNotNull()).select(*RECORD_COLUMNS), f"{out}/records", batch_id
            )
            write_batch_part(
                parsed.where(F.col("title").isNull()).select(
                    "url", "fetched_at", F.lit("no title element").alias("reason")
                ),
                f"{out}/rejects", batch_id,
            )
        finally:
            parsed.unpersist()

    stream = read_landed_stream(spark, pattern, landed.LANDED_PAGE_SCHEMA, files_per_batch)
    run_until_caught_up(stream, handle, f"{out}/_checkpoint")
    return current_records(spark, out)


def current_records(spark: SparkSession, out: str) -> DataFrame:
    """One record per url from its latest fetch, as of now."""
    records = read_parts(spark, f"{out}/records", RECORD_SCHEMA)
    fetches = read_parts(spark, f"{out}/fetches", FETCH_SCHEMA)
    live = keep_latest(records, fetches, "url", "fetched_at")
    return one_per(live, ["url"], "fetched_at").select(*RECORD_COLUMNS)


def stream_board_extraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incremental board extraction over the landed posting pages."""
    pattern = os.path.join(tables_dir, "board_job_pages*.parquet")
    return extract_board_stream(spark, pattern, output_dir(spark, "board_stream"))
