"""Snapshot jobs: SQL comparisons and round-trip laws."""

import os
import tempfile

import pytest

from jobprep.plans import snapshots as S
from jobprep.sources import json_files
from jobprep.sources import snapshots as snap
from jobprep.sources.csv_table import read_csv_table, write_csv_table
from tests.oracle import assert_same

CASES = [
    (S.read_json_records, S.READ_JSON_RECORDS_SQL),
    (S.read_latest_snapshot, S.READ_LATEST_SNAPSHOT_SQL),
    (S.build_combined_postings, S.BUILD_COMBINED_POSTINGS_SQL),
    (S.snapshot_api_records, S.SNAPSHOT_API_RECORDS_SQL),
    (S.export_postings_csv, S.EXPORT_POSTINGS_CSV_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    tables = os.path.join(data_root, folder)
    assert_same(job(spark, tables), tables, sql)


def test_json_array_elements_skip_non_objects(spark):
    # Made-up snapshot bodies, including deliberately cut-off and wrong-shaped ones.
    rows = [("f1", '[{"id":"1"}, 5, null, {"id":"2","b":"ё"}, "{\\"id\\":\\"3\\"}", [1]]'), ("f2", '[{"id": "9"'),
            ("f3", '{"id": "x"}'), ("f4", "[]")]
    files = spark.createDataFrame(rows, "path string, body string")
    out = sorted((r.path, r.pos, r.record) for r in snap.json_records(files).collect())
    assert out == [("f1", 0, '{"id":"1"}'), ("f1", 3, '{"id":"2","b":"ё"}')]
    bad = {r.path: r.reason for r in snap.invalid_arrays(files).collect()}
    assert bad == {"f2": "not valid JSON", "f3": "not a JSON array"}


def test_latest_prefers_trimmed(spark):
    # Made-up snapshot paths.
    rows = [("landing/api/api_vacancies_20250102_000000.json", "[]"),
            ("landing/api/api_vacancies_20250101_000000_trimmed.json", "[]"),
            ("landing/board/board_jobs_20250101_000000.json", "[]"),
            ("landing/board/board_jobs_20250103_000000.json", "[]")]
    files = spark.createDataFrame(rows, "path string, body string")
    got = {r.prefix: r.path for r in snap.latest_per_prefix(files, S.SNAPSHOT_PREFIXES).collect()}
    assert got == {"api_vacancies": rows[1][0], "board_jobs": rows[3][0]}


def test_csv_files_stay_small(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="jobprep-csv-"), "t")
    write_csv_table(spark.range(0, 45_000, 1, 1), path)
    assert len([x for x in os.listdir(path) if x.endswith(".csv")]) == 3
    assert read_csv_table(spark, path, "id long").distinct().count() == 45_000


def test_csv_round_trip_keeps_awkward_text(spark):
    # Made-up values: commas, quotes, line breaks, no-break spaces, padding, non-ASCII.
    vals = ['a,b', 'say "hi"', "line1\nline2", "\xa0nbsp\xa0", "  padded  ", "Ёлка", "", None, "\r\nx"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "k long, v string")
    path = os.path.join(tempfile.mkdtemp(prefix="jobprep-csv-"), "t")
    write_csv_table(df, path)
    back = dict((r.k, r.v) for r in read_csv_table(spark, path, "k long, v string").collect())
    for i, v in enumerate(vals):
        assert back[i] == v or (v == "" and back[i] is None)


def test_combined_table_is_reused(spark, sf001):
    first = S.build_combined_postings(spark, sf001)
    second = S.build_combined_postings(spark, sf001)
    assert first.inputFiles() == second.inputFiles()


# Made-up file texts: what counts as one JSON array, and which of its elements are objects.
ARRAYS = {
    "repeated keys": ('[{"id":"1","id":"2"},"{x}",5]', ['{"id":"1","id":"2"}']),
    "mixed": (' [ 5 , "a}b\\"}" , [{"q":1}], {"id":"}{\\\\","n":{"m":[{}]}} ,null, {"id":"é\\n"}\n,7 ]\n',
              ['{"id":"}{\\\\","n":{"m":[{}]}}', '{"id":"é\\n"}']),
    "empty": ("[]", []), "no objects": ("[5]", []), "object first": ('[{"a":1},5]', ['{"a":1}']),
    "text after": ('[{"id":1.50}] x', None), "object": ('{"a":{"b":1}}', None), "cut": ('[{"id":1},{"a"', None),
    "cut after an object": ('[{"id":1}', None), "last comma": ('[{"id":1},]', None), "no comma": ('[{"id":1} {"id":2}]', None),
    "two arrays": ('[{"id":1}][{"id":2}]', None), "first comma": ('[,{"a":1}]', None), "open": ("[", None), "close": ("]", None),
}


def test_only_whole_arrays_and_their_objects_count(spark):
    files = spark.createDataFrame([(k, body) for k, (body, _) in ARRAYS.items()], "path string, body string")
    _assert_arrays(snap.json_records(files).collect(), snap.invalid_arrays(files).collect())


@pytest.mark.parametrize("rows_per_task", [1_000_000, 3])
def test_files_are_read_in_pieces(spark, rows_per_task):
    folder = tempfile.mkdtemp(prefix="jobprep-json-")
    os.makedirs(f"{folder}/a b+%41")
    for name, (body, _) in ARRAYS.items():
        with open(f"{folder}/a b+%41/{name}", "w", encoding="utf-8") as f:
            f.write(body)
    records, bad = json_files.read_array_files(spark, folder, rows_per_task)
    cut = len("a b+%41/")
    _assert_arrays([r.asDict() | {"path": r.path[cut:]} for r in records.collect()], [{"path": r.path[cut:]} for r in bad.collect()])


def test_a_large_array_is_shared_by_tasks(spark):
    folder = tempfile.mkdtemp(prefix="jobprep-json-")
    with open(f"{folder}/large.json", "w") as f:
        f.write("[" + ",".join(f'{{"id":"{i}","t":"}}, {{{i}"}}' for i in range(30_000)) + "]")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        records, bad = json_files.read_array_files(spark, folder)
        rows = sorted(records.collect(), key=lambda r: r.pos)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert bad.count() == 0 and [r.record for r in rows] == [f'{{"id":"{i}","t":"}}, {{{i}"}}' for i in range(30_000)]


def _assert_arrays(records, bad):
    found = {}
    for r in sorted(records, key=lambda r: r["pos"]):
        found.setdefault(r["path"], []).append(r["record"])
    assert found == {k: objects for k, (_, objects) in ARRAYS.items() if objects}
    assert {r["path"] for r in bad} == {k for k, (_, objects) in ARRAYS.items() if objects is None}
