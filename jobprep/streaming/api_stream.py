"""Incremental API collection: landed search pages arrive as a stream, details are a static table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobprep.context import output_dir, read_table, reliable_checkpoint
from jobprep.operators import normalize
from jobprep.sources import landed
from jobprep.streaming.common import (
    keep_latest, one_per, read_landed_stream, read_parts, run_until_caught_up, write_batch_part,
)

POSTING_COLUMNS = [
    "page_url", "search_query", "page", "pos", "id", "title", "company", "url", "salary_from", "salary_to",
    "salary_currency", "source",
]
HIT_SCHEMA = (
    "page_url string, search_query string, page int, pos int, id string, title string, company string, url string, "
    "salary_from bigint, salary_to bigint, salary_currency string, source string, page_fetched_at timestamp"
)
FETCH_SCHEMA = "page_url string, page_fetched_at timestamp"


def collect_api_stream(spark: SparkSession, pattern: str, details: DataFrame, out: str,
                       files_per_batch: int | None = None) -> DataFrame:
    """Run the API collection over landed search pages as a stream until it has caught up.

    Each batch joins its pages' hits with the latest detail record per id (saved
    once before the stream starts) and writes the hits, the fetch log and the
    quarantined bodies; the returned table keeps, per page url, the hits of its
    latest fetch (upsert by page url and position).  Calling again with the same
    ``out`` resumes from saved progress.
    """
    latest_details = landed.latest_fetch(details, "id")
    cols = normalize.api_posting_columns("bigint")
    # The latest record per id is aggregated once per run and saved, not once per batch.
    flat = reliable_checkpoint(latest_details.select(*[v.alias(k) for k, v in cols.items()]))

    def handle(batch: DataFrame, batch_id: int) -> None:
        pages = batch.dropDuplicates(["url", "fetched_at"])
        write_batch_part(pages.select(F.col("url").alias("page_url"), F.col("fetched_at").alias("page_fetched_at")),
                         f"{out}/fetches", batch_id)
        # The quarantine and the hits both read the parsed pages, which are kept so each body is parsed once.
        keep = ["url", "search_query", "page", "fetched_at"]
        parsed = landed.parse_search_pages(pages, keep).persist()
        try:
            write_batch_part(landed.parsed_rejects(parsed), f"{out}/quarantine", batch_id)
            hits = landed.parsed_hits(parsed, keep).withColumnRenamed("url", "page_url").withColumnRenamed(
                "fetched_at", "page_fetched_at")
            joined = hits.join(flat, "id").select(*POSTING_COLUMNS, "page_fetched_at")
            write_batch_part(joined, f"{out}/hits", batch_id)
        finally:
            parsed.unpersist()

    stream = read_landed_stream(spark, pattern, landed.LANDED_PAGE_SCHEMA, files_per_batch)
    run_until_caught_up(stream, handle, f"{out}/_checkpoint")
    return current_postings(spark, out)


def current_postings(spark: SparkSession, out: str) -> DataFrame:
    """The postings table as of now: each page url's latest fetch, one row per (page_url, pos)."""
    hits = read_parts(spark, f"{out}/hits", HIT_SCHEMA)
    fetches = read_parts(spark, f"{out}/fetches", FETCH_SCHEMA)
    live = keep_latest(hits, fetches, "page_url", "page_fetched_at")
    return one_per(live, ["page_url", "pos"], "page_fetched_at").select(*POSTING_COLUMNS)


def stream_api_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incremental API collection over the landed search pages, with the details as a static table."""
    pattern = os.path.join(tables_dir, "api_search_pages*.parquet")
    details = read_table(spark, tables_dir, "api_vacancies")
    return collect_api_stream(spark, pattern, details, output_dir(spark, "api_stream"))


# After the whole stream, the table equals the batch collection projected to these columns.
STREAM_API_COLLECTION_SQL = """
WITH lp AS (SELECT * FROM api_search_pages QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC) = 1),
ld AS (SELECT * FROM api_vacancies QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1),
p AS (SELECT url, search_query, page, CAST(json_extract(body, '$.items') AS JSON[]) AS items FROM lp
      WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.items') = 'ARRAY'),
h AS (SELECT url, search_query, page, CAST(i AS INTEGER) AS pos, json_extract_string(items[i + 1], '$.id') AS id
      FROM (SELECT *, unnest(range(len(items))) AS i FROM p))
SELECT h.url AS page_url, h.search_query, h.page, h.pos, d.id, d.name AS title, d.employer.name AS company,
       d.alternate_url AS url, d.salary."from" AS salary_from, d.salary."to" AS salary_to,
       CASE WHEN d.salary."from" IS NOT NULL OR d.salary."to" IS NOT NULL THEN d.salary.currency END AS salary_currency,
       'api' AS source
FROM h JOIN ld d ON d.id = h.id
"""
