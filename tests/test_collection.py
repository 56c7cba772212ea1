"""Collection jobs: SQL comparisons for the API side, hand-made pages for the HTML scanner."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from jobprep.functions.board import description_sections, parse_price, posted_date
from jobprep.plans import collection as C
from tests.oracle import assert_same

CASES = [
    (C.explode_search_hits, C.EXPLODE_SEARCH_HITS_SQL),
    (C.attach_details, C.ATTACH_DETAILS_SQL),
    (C.normalize_api_records, C.NORMALIZE_API_RECORDS_SQL),
    (C.normalize_board_records, C.NORMALIZE_BOARD_RECORDS_SQL),
    (C.collect_api_postings, C.COLLECT_API_POSTINGS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    tables = os.path.join(data_root, folder)
    assert_same(job(spark, tables), tables, sql)


# A made-up posting page with broken markup: unclosed p, void tags, markup inside script text, entities.
PAGE = """<html><head><script>var t = "<h1 data-marker=\\"item-view/title-info\\">fake</h1>";</script>
<style>h1{}</style></head><body>
<h1 data-marker="item-view/title-info"> Инженер &amp; техник&nbsp;</h1>
<div data-marker="item-view/item-description"><p>Требования: A<br>

<p>Задачи: B</div>
<span data-marker="item-view/item-price">50&nbsp;000 &ndash; 70&nbsp;000 ₽</span>
<div data-marker="item-skills"><ul><li> SQL </li><li></li><li>Python<li>Git</ul></div>
<div data-marker="item-skills"><ul><li>other</li></ul></div>
<img src=x.png><div data-marker="item-view/item-date">Размещено 3 марта 2025 в 10:00</div>
</body></html>"""


# A made-up listing page: an ad card without link, a link without href, a second link, a nested card.
LISTING = """<script>var s="<div data-marker=\\"item\\"><a itemprop=\\"url\\" href=\\"/x_1\\">";</script>
<div data-marker="item"><a itemprop="url" href="/a/b_10?context=q&amp;z=1">A</a><a itemprop="url" href="/o">B</a></div>
<div data-marker="item"><div>ad</div></div>
<div data-marker="item"><a itemprop="url">no href</a></div>
<div data-marker="item"><p>open<div data-marker="item"><a itemprop="url" href="/c_30">C</a></div></div>"""


def test_board_column_functions(spark):
    rows = [("Требования: A\n\nЗадачи: B\n\nОжидания и задачи: C", "сегодня в 09:15", dt.datetime(2025, 3, 3, 5))]
    df = spark.createDataFrame(rows, "d string, t string, f timestamp")
    req, resp = description_sections(F.col("d"))
    r = df.select(req.alias("r"), resp.alias("s"), posted_date(F.col("t"), F.col("f")).alias("p")).first()
    assert (r.r, r.s, r.p) == ("Ожидания и задачи: C", "Задачи: B", "3 марта 2025")


@pytest.mark.parametrize(
    "text,expected",
    [
        ("По договорённости", (None, None, None)),
        ("", (None, None, None)),
        (None, (None, None, None)),
        ("не указана", (None, None, None)),
        ("50\xa0000 – 70\xa0000 ₽", (50000, 70000, "₽")),
        ("60\xa0000 ₽", (60000, 60000, "₽")),
        ("от\xa050\xa0000 ₽", (50000, None, "₽")),
        ("до\xa090\xa0000 ₽", (None, 90000, "₽")),
        ("от 50\xa0000 ₽", (50000, None, "₽")),
        ("50 000 – 70 000 ₽", (50000, 70000, "₽")),
        ("5\xa0000 ₽ за работу", (5000, 5000, "₽")),
        ("ОТ 5 000 ₽ за смену", (5000, None, "₽")),
        ("работа 300", (300, 300, None)),
    ],
)
def test_price_parsing(spark, text, expected):
    df = spark.createDataFrame([(text,)], "p string")
    r = df.select(parse_price(F.col("p")).alias("x")).first().x
    assert (r.salary_from, r.salary_to, r.currency) == expected


def test_board_postings_join_latest_pages(spark, sf001):
    rows = C.collect_board_postings(spark, sf001).collect()
    assert rows and all(r.title is not None and r.source == "board" for r in rows)
    assert all(r.id == r.url.rsplit("_", 1)[1] for r in rows)
    keys = [(r.listing_url, r.pos) for r in rows]
    assert len(keys) == len(set(keys))


def test_first_postings_rank_limit(spark, sf001):
    rows = C.first_postings_per_query(spark, sf001).collect()
    per = {}
    for r in rows:
        per.setdefault(r.search_query, []).append(r.rank)
    assert all(sorted(v) == list(range(1, len(v) + 1)) and len(v) <= 10 for v in per.values())


def test_board_records_split_off_rejects(spark, sf001):
    recs = C.extract_board_records(spark, sf001)
    fields = C.extract_page_fields(spark, sf001)
    assert recs.count() == fields.where(F.col("title").isNotNull()).count()


def test_collect_api_postings_quarantines_broken_bodies(spark, data_root):
    import json
    import tempfile
    from urllib.parse import urlparse

    folder = tempfile.mkdtemp(prefix="jobprep-api-")
    details = spark.read.parquet(os.path.join(data_root, "sf0.001", "api_vacancies.parquet"))
    details.write.parquet(os.path.join(folder, "api_vacancies.parquet"))
    known = details.first()["id"]
    t0, t1 = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
    good = json.dumps({"items": [{"id": known}]})
    # Made-up landed search responses: a good one, cut-off JSON, no items array, and a broken
    # fetch that a later good fetch of the same page replaces.
    pages = [
        ("u1", "q", 0, good, t0),
        ("u2", "q", 0, '{"items": [', t0),
        ("u3", "q", 0, '{"found": 0}', t0),
        ("u4", "q", 0, "not json", t0),
        ("u4", "q", 0, good, t1),
    ]
    spark.createDataFrame(
        pages, "url string, search_query string, page int, body string, fetched_at timestamp"
    ).write.parquet(os.path.join(folder, "api_search_pages.parquet"))
    out = C.collect_api_postings(spark, folder)
    root = os.path.dirname(os.path.dirname(urlparse(out.inputFiles()[0]).path))
    quarantine = {r.url: r.reason for r in spark.read.parquet(os.path.join(root, "quarantine")).collect()}
    assert quarantine == {"u2": "invalid_json", "u3": "no_items"}
    assert sorted(r.page_url for r in out.collect()) == ["u1", "u4"]
