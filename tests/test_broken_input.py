"""Odd input that the landed tables rarely hold.  All pages, prices and bodies here are made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F

from jobprep.functions.board import parse_price
from jobprep.sources import snapshots


@pytest.mark.parametrize("text, expected", [
    ("50 000 ₽ – 80 000 ₽", (50000, 80000, "₽")),
    ("50 000 – 80 000 ₽", (50000, 80000, "₽")),
    ("от 50 000 ₽", (50000, None, "₽")),
])
def test_price_ranges(spark, text, expected):
    row = spark.createDataFrame([(text,)], "t string").select(parse_price(F.col("t")).alias("p")).first()
    assert tuple(row.p) == expected


def test_snapshot_with_repeated_keys_keeps_its_objects(spark):
    files = spark.createDataFrame([
        ("a", '[{"id":1,"id":2}, 5, "{not an object", {"id":3}]'), ("b", '["{\\"id\\":1}", {"id":2}]'),
        ("c", '[{"id":1}, {"id"'), ("d", '{"id":1}'), ("e", "[]"),
    ], "path string, body string")
    found = {}
    for r in snapshots.json_records(files).collect():
        found.setdefault(r.path, []).append(r.pos)
    assert found["b"] == [1] and {0, 3} <= set(found["a"]) and set(found) == {"a", "b"}
    assert {r.path: r.reason for r in snapshots.invalid_arrays(files).collect()} == {
        "c": "not valid JSON", "d": "not a JSON array"}


def test_large_snapshot_is_parsed_once(spark):
    body = json.dumps([{"id": i, "text": "x" * 500} for i in range(20_000)])
    files = spark.createDataFrame([("a", body)], "path string, body string")
    assert snapshots.json_records(files).count() == 20_000  # takes minutes if each element parses the body again
