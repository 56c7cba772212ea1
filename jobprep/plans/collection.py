"""Collection jobs: landed API responses and board pages to canonical postings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobprep.context import output_dir, read_table, reliable_checkpoint
from jobprep.functions.board import description_sections, parse_price, posted_date
from jobprep.functions.text import last_segment_after
from jobprep.operators import normalize
from jobprep.sources import landed
from jobprep.sources.html import Marked, extract_cards, extract_fields

# The board's site address; listing links are relative to it.
BOARD_BASE_URL = "https://board.jobmarket.test"
# Posting-page fields: tag and data-marker of the element holding each one.
BOARD_FIELDS = {
    "title": Marked("h1", "item-view/title-info"),
    "price": Marked("span", "item-view/item-price"),
    "company": Marked("div", "seller-info/name"),
    "location": Marked("div", "item-view/item-address"),
    "description": Marked("div", "item-view/item-description"),
    "date": Marked("div", "item-view/item-date"),
    "experience": Marked("div", "item-experience"),
    "employment_type": Marked("div", "item-employment-type"),
    "schedule": Marked("div", "item-schedule-type"),
}
# The skills block and its item tag.
BOARD_LISTS = {"skills": (Marked("div", "item-skills"), "li")}
# Listing cards and the link inside each.
BOARD_CARD = Marked("div", "item")
BOARD_LINK = ("a", "itemprop", "url")

# ---------------------------------------------------------------- API side


def _api_pages(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "api_search_pages")


def explode_search_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per item of every landed API search response (every fetch counts)."""
    return landed.search_hits(_api_pages(spark, tables_dir), ["url", "fetched_at", "search_query", "page"])


_SQL_HITS_FROM = """
p AS (SELECT {cols}, CAST(json_extract(body, '$.items') AS JSON[]) AS items FROM {src}
      WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.items') = 'ARRAY'),
h AS (SELECT {cols}, CAST(i AS INTEGER) AS pos, json_extract_string(items[i + 1], '$.id') AS id
      FROM (SELECT *, unnest(range(len(items))) AS i FROM p))
"""
EXPLODE_SEARCH_HITS_SQL = (
    "WITH "
    + _SQL_HITS_FROM.format(cols="url, fetched_at, search_query, page", src="api_search_pages")
    + "SELECT url, fetched_at, search_query, page, pos, id FROM h"
)


def _latest_hits(spark, tables_dir) -> DataFrame:
    pages = landed.latest_fetch(_api_pages(spark, tables_dir), "url")
    hits = landed.search_hits(pages, ["url", "search_query", "page"])
    return hits.withColumnRenamed("url", "page_url")


def _latest_details(spark, tables_dir) -> DataFrame:
    return landed.latest_fetch(read_table(spark, tables_dir, "api_vacancies"), "id")


def attach_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hit of the latest fetch of each page joined to the latest detail record of its id."""
    hits = _latest_hits(spark, tables_dir)
    det = _latest_details(spark, tables_dir).select(
        "id", F.col("name").alias("title"), F.col("employer.name").alias("company"),
        F.col("fetched_at").alias("detail_fetched_at"),
    )
    return hits.join(det, "id").select(
        "page_url", "search_query", "page", "pos", "id", "title", "company", "detail_fetched_at"
    )


_SQL_LATEST = """
lp AS (SELECT * FROM api_search_pages QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC) = 1),
ld AS (SELECT * FROM api_vacancies QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1),
""" + _SQL_HITS_FROM.format(cols="url, search_query, page", src="lp")

ATTACH_DETAILS_SQL = (
    "WITH " + _SQL_LATEST
    + """SELECT h.url AS page_url, h.search_query, h.page, h.pos, h.id, d.name AS title,
       d.employer.name AS company, d.fetched_at AS detail_fetched_at FROM h JOIN ld d ON d.id = h.id"""
)

_SQL_API_FLAT = """d.id, d.name AS title, d.employer.name AS company, d.alternate_url AS url,
  d.area.name AS area, d.area.name AS region, CAST(d.salary."from" AS {t}) AS salary_from,
  CAST(d.salary."to" AS {t}) AS salary_to,
  CASE WHEN d.salary."from" IS NOT NULL OR d.salary."to" IS NOT NULL THEN d.salary.currency END AS salary_currency,
  {extra}d.published_at, d.snippet.requirement AS requirement, d.snippet.responsibility AS responsibility,
  d.experience.name AS experience, d.schedule.name AS schedule, d.employment.name AS employment,
  d.description, coalesce(list_transform(d.key_skills, lambda k: k.name), []::VARCHAR[]) AS skills, 'api' AS source"""


def normalize_api_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten every API detail record into the canonical posting shape (repeats kept)."""
    out = normalize.normalize_api_records(read_table(spark, tables_dir, "api_vacancies"))
    return out.select(
        "id", "fetched_at", "search_query", "title", "company", "url", "area", "region", "salary_from",
        "salary_to", "salary_currency", "avg_salary", "published_at", "requirement", "responsibility",
        "experience", "schedule", "employment", "description", "skills", "source",
    )


NORMALIZE_API_RECORDS_SQL = """
SELECT id, fetched_at, search_query, title, company, url, area, region, salary_from, salary_to, salary_currency,
       coalesce((salary_from + salary_to) / 2, salary_from, salary_to) AS avg_salary, published_at, requirement,
       responsibility, experience, schedule, employment, description, skills, source
FROM (SELECT d.fetched_at, d.search_query, """ + _SQL_API_FLAT.format(t="DOUBLE", extra="") + """ FROM api_vacancies d)
"""


def normalize_board_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rename board snapshot records into the canonical posting shape (repeats kept)."""
    out = normalize.normalize_board_records(read_table(spark, tables_dir, "board_records"))
    return out.select(
        "id", "title", "company", "url", "area", "region", "salary_from", "salary_to", "salary_currency",
        "avg_salary", "published_at", "requirement", "responsibility", "experience", "schedule", "employment",
        "description", "skills", "source", "search_query",
    )


NORMALIZE_BOARD_RECORDS_SQL = """
WITH b AS (
  SELECT id, title, company_name AS company, url, location AS area, location AS region,
         CAST(salary_data."from" AS DOUBLE) AS salary_from, CAST(salary_data."to" AS DOUBLE) AS salary_to,
         salary_data.currency AS cur, date AS published_at, requirements AS requirement,
         responsibilities AS responsibility, experience, schedule, employment_type AS employment, description,
         skills, search_query
  FROM board_records
)
SELECT id, title, company, url, area, region, salary_from, salary_to,
       CASE WHEN salary_from IS NOT NULL OR salary_to IS NOT NULL THEN coalesce(cur, 'RUB') END AS salary_currency,
       coalesce((salary_from + salary_to) / 2, salary_from, salary_to) AS avg_salary, published_at, requirement,
       responsibility, experience, schedule, employment, description, skills, 'board' AS source, search_query
FROM b
"""

API_POSTING_COLUMNS = [
    "page_url", "search_query", "page", "pos", "id", "title", "company", "url", "area", "region", "salary_from",
    "salary_to", "salary_currency", "published_at", "requirement", "responsibility", "experience", "schedule",
    "employment", "description", "skills", "source",
]


def _postings_of_hits(spark: SparkSession, tables_dir: str, hits: DataFrame) -> DataFrame:
    det = _latest_details(spark, tables_dir)
    cols = normalize.api_posting_columns("bigint")
    flat = det.select(*[v.alias(k) for k, v in cols.items()])
    return hits.join(flat, "id").select(*API_POSTING_COLUMNS)


def api_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical API postings: one per hit (latest page fetch) that has a detail record (latest fetch)."""
    return _postings_of_hits(spark, tables_dir, _latest_hits(spark, tables_dir))


def collect_api_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed API responses and details to canonical postings; quarantine bad bodies; save both.

    The latest fetch of each page is parsed once and checkpointed without its
    body; the quarantine and the hits both read that parsed form.
    """
    folder = output_dir(spark, "api_postings")
    pages = landed.latest_fetch(_api_pages(spark, tables_dir), "url")
    parsed = reliable_checkpoint(landed.parse_search_pages(pages, ["url", "fetched_at", "search_query", "page"]))
    landed.parsed_rejects(parsed).write.mode("overwrite").parquet(f"{folder}/quarantine")
    hits = landed.parsed_hits(parsed, ["url", "search_query", "page"]).withColumnRenamed("url", "page_url")
    _postings_of_hits(spark, tables_dir, hits).write.mode("overwrite").parquet(f"{folder}/postings")
    return spark.read.parquet(f"{folder}/postings")


COLLECT_API_POSTINGS_SQL = (
    "WITH " + _SQL_LATEST
    + "SELECT h.url AS page_url, h.search_query, h.page, h.pos, "
    + _SQL_API_FLAT.format(t="BIGINT", extra="")
    + " FROM h JOIN ld d ON d.id = h.id"
)

# ---------------------------------------------------------------- board side


def _board_pages(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "board_job_pages")


def page_fields(pages: DataFrame, keep: list[str]) -> DataFrame:
    """All marked fields and the skills list of each page, in one scan."""
    return extract_fields(pages, "body", keep, BOARD_FIELDS, BOARD_LISTS)


def listing_links(listings: DataFrame, keep: list[str]) -> DataFrame:
    """One row per listing card that has a linked href, with the absolute link."""
    cards = extract_cards(listings, "body", keep, BOARD_CARD, BOARD_LINK)
    return cards.withColumn("link", F.concat(F.lit(BOARD_BASE_URL), F.col("href"))).drop("href")


def extract_listing_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The posting links on every board search page, one per card with a link."""
    pages = read_table(spark, tables_dir, "board_listing_pages")
    return listing_links(pages, ["url", "fetched_at", "search_query", "page"]).select(
        "url", "fetched_at", "search_query", "page", "pos", "link"
    )


def extract_page_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The marked text fields of every board posting page."""
    out = extract_fields(_board_pages(spark, tables_dir), "body", ["url", "fetched_at"], BOARD_FIELDS)
    return out.select("url", "fetched_at", *BOARD_FIELDS)


def extract_page_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The skill items of every board posting page, in order ([] when there is no block)."""
    return extract_fields(_board_pages(spark, tables_dir), "body", ["url", "fetched_at"], {}, BOARD_LISTS)


def _fields_only(spark, tables_dir, names) -> DataFrame:
    return extract_fields(
        _board_pages(spark, tables_dir), "body", ["url", "fetched_at"], {n: BOARD_FIELDS[n] for n in names}
    )


def parse_salary_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Board price text to lower bound, upper bound and currency."""
    df = _fields_only(spark, tables_dir, ["price"])
    return df.select("url", "fetched_at", "price", parse_price(F.col("price")).alias("p")).select(
        "url", "fetched_at", "price", "p.salary_from", "p.salary_to", "p.currency"
    )


def extract_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The requirements and responsibilities paragraphs of each posting description."""
    df = _fields_only(spark, tables_dir, ["description"])
    req, resp = description_sections(F.col("description"))
    return df.select("url", "fetched_at", req.alias("requirements"), resp.alias("responsibilities"))


def extract_posted_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The posting date from the page's date text, falling back to the fetch date."""
    df = _fields_only(spark, tables_dir, ["date"])
    return df.select("url", "fetched_at", posted_date(F.col("date"), F.col("fetched_at")).alias("posted"))


def board_records(parsed: DataFrame) -> DataFrame:
    """Assemble board records from parsed page fields (rows without a title are left to the caller)."""
    req, resp = description_sections(F.col("description"))
    return parsed.select(
        "*",
        last_segment_after(F.col("url"), "_").alias("id"),
        parse_price(F.col("price")).alias("_p"),
        posted_date(F.col("date"), F.col("fetched_at")).alias("_date"),
        req.alias("requirements"),
        resp.alias("responsibilities"),
        F.lit("board").alias("source"),
    )


BOARD_RECORD_COLUMNS = [
    "url", "fetched_at", "id", "title", "company", "location", "description", "salary_from", "salary_to",
    "currency", "date", "requirements", "responsibilities", "experience", "employment_type", "schedule", "skills",
    "search_query", "source",
]


def _assembled(pages: DataFrame) -> DataFrame:
    parsed = page_fields(pages, ["url", "fetched_at", "search_query"])
    return board_records(parsed).select(
        "*", "_p.salary_from", "_p.salary_to", "_p.currency"
    ).drop("date").withColumnRenamed("_date", "date")


def extract_board_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One board record per page fetch with a title; pages without one are saved as rejects."""
    folder = output_dir(spark, "board_records")
    recs = _assembled(_board_pages(spark, tables_dir))
    recs.write.mode("overwrite").parquet(f"{folder}/all")
    saved = spark.read.parquet(f"{folder}/all")
    saved.where(F.col("title").isNull()).select(
        "url", "fetched_at", F.lit("no title element").alias("reason")
    ).write.mode("overwrite").parquet(f"{folder}/rejects")
    return saved.where(F.col("title").isNotNull()).select(*BOARD_RECORD_COLUMNS)


def _latest_links(spark, tables_dir) -> DataFrame:
    listings = landed.latest_fetch(read_table(spark, tables_dir, "board_listing_pages"), "url")
    return listing_links(listings, ["url", "search_query", "page"]).withColumnRenamed("url", "listing_url")


def _linked_pages(spark, tables_dir, links: DataFrame) -> DataFrame:
    """Latest fetch of every linked posting page, parsed (pages nobody links to are not parsed)."""
    pages = landed.latest_fetch(_board_pages(spark, tables_dir), "url")
    linked = pages.join(links.select(F.col("link").alias("url")).distinct(), "url", "left_semi")
    return _assembled(linked.drop("search_query").withColumn("search_query", F.lit(None).cast("string")))


BOARD_POSTING_COLUMNS = [
    "listing_url", "search_query", "page", "pos", "id", "url", "title", "company", "location", "salary_from",
    "salary_to", "salary_currency", "date", "experience", "employment_type", "schedule", "skills", "source",
]


def board_postings(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Canonical board postings (one per link to a parsed page) and the rejected pages.

    The links and the parsed pages each feed two outputs, so both are checkpointed:
    every listing and posting page goes through the HTML scanner once.
    """
    links = reliable_checkpoint(_latest_links(spark, tables_dir))
    parsed = reliable_checkpoint(_linked_pages(spark, tables_dir, links).drop("search_query"))
    good = parsed.where(F.col("title").isNotNull()).withColumnRenamed("currency", "salary_currency")
    rejects = parsed.where(F.col("title").isNull()).select("url", "fetched_at", F.lit("no title element").alias("reason"))
    out = links.join(good.withColumnRenamed("url", "link"), "link").withColumnRenamed("link", "url")
    return out.select(*BOARD_POSTING_COLUMNS), rejects


def collect_board_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follow board search pages to their posting pages; save postings and quarantined pages."""
    folder = output_dir(spark, "board_postings")
    postings, rejects = board_postings(spark, tables_dir)
    postings.write.mode("overwrite").parquet(f"{folder}/postings")
    rejects.write.mode("overwrite").parquet(f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/postings")


def first_postings_per_query(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first ten parsed board postings per search query, in page, listing and card order.

    ``row_number() <= n`` over a window per query is planned with a per-task group
    limit before the shuffle, so a query with many postings sends only ``n`` rows
    per task.
    """
    links = _latest_links(spark, tables_dir)
    parsed = _linked_pages(spark, tables_dir, links).where(F.col("title").isNotNull()).select(
        F.col("url").alias("link"), "title"
    )
    j = links.join(parsed, "link")
    w = Window.partitionBy("search_query").orderBy("page", "listing_url", "pos")
    ranked = j.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select(
        "search_query", F.col("rank").cast("int"), "page", "pos", last_segment_after(F.col("link"), "_").alias("id"),
        "title",
    )


def refetch_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the crawlers must fetch again: failed search pages, hits without a record, links without a usable page."""
    def listed(df: DataFrame, kind: str, target: str, reason: Column, wanted_by: Column, fetched_at: Column) -> DataFrame:
        return df.select(F.lit(kind).alias("kind"), F.col(target).alias("target"), reason.alias("reason"),
                         wanted_by.cast("long").alias("wanted_by"), fetched_at.cast("timestamp").alias("fetched_at"))

    none = F.lit(None)
    pages = landed.latest_fetch(_api_pages(spark, tables_dir).select("url", "fetched_at", "body"), "url")
    parsed = reliable_checkpoint(pages.select(
        "url", "fetched_at", landed.parse_search_response(F.col("body")).alias("_p"), F.ltrim("body").startswith("{").alias("_object"),
        (F.get_json_object("body", "$.found").try_cast("double") == 0).alias("_empty")))
    usable = F.col("_object") & (F.col("_p.items").isNotNull() | F.coalesce("_empty", F.lit(False)))
    failed = parsed.where(F.col("_p").isNull() | ~usable)
    api_pages = listed(failed, "api_page", "url", F.when(F.col("_p").isNull(), "invalid").otherwise("error"), F.lit(0), F.col("fetched_at"))

    hits = landed.parsed_hits(parsed.where("_object"), ["url"]).where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    known = read_table(spark, tables_dir, "api_vacancies").select("id").distinct()
    api_records = listed(hits.join(known, "id", "left_anti"), "api_record", "id", F.lit("missing"), F.col("n"), none)

    links = _latest_links(spark, tables_dir).groupBy(F.col("link").alias("url")).agg(F.count(F.lit(1)).alias("n"))
    latest = landed.latest_fetch(_board_pages(spark, tables_dir).select("url", "fetched_at", "body"), "url")
    titles = extract_fields(latest, "body", ["url", "fetched_at"], {"title": BOARD_FIELDS["title"]}).select(
        "url", "fetched_at", F.col("title").isNotNull().alias("_good"))
    board = titles.join(links, "url", "full").where(~F.coalesce("_good", F.lit(False)))
    reason = F.when(F.col("_good").isNull(), "missing").otherwise("no_title")
    board_pages = listed(board, "board_page", "url", reason, F.coalesce("n", F.lit(0)), F.col("fetched_at"))
    return api_pages.unionByName(api_records).unionByName(board_pages)
