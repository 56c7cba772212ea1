"""Snapshot jobs: read JSON array files, pick the newest snapshot, build and save the combined
postings table, and round-trip tables through JSON and CSV."""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobprep.context import OUTPUT_KEY, checkpoint_dir, output_dir, read_table, reliable_checkpoint
from jobprep.operators import normalize
from jobprep.sources import json_files, landed, snapshots
from jobprep.sources.csv_table import read_csv_table, write_csv_table

# Snapshot prefixes and the path start of their files.
SNAPSHOT_PREFIXES = {"api_vacancies": "landing/api/api_vacancies", "board_jobs": "landing/board/board_jobs"}


def _dumps(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "json_dumps")


def read_json_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per object element of every snapshot file; files that are not arrays are reported."""
    files = _dumps(spark, tables_dir)
    snapshots.invalid_arrays(files).write.mode("overwrite").parquet(output_dir(spark, "unreadable_snapshots"))
    recs = snapshots.json_records(files)
    return recs.select("path", "pos", F.get_json_object("record", "$.id").alias("id"), "record")


_SQL_ELEMENTS = """
f AS (SELECT path, CAST(body AS JSON) AS j FROM {src} WHERE json_valid(body) AND json_type(body) = 'ARRAY'),
e AS (SELECT path, CAST(i AS INTEGER) AS pos, CAST(j->i AS VARCHAR) AS record
      FROM (SELECT path, j, unnest(range(CAST(json_array_length(j) AS BIGINT))) AS i FROM f)
      WHERE json_type(j->i) = 'OBJECT')
"""
READ_JSON_RECORDS_SQL = (
    "WITH " + _SQL_ELEMENTS.format(src="json_dumps")
    + "SELECT path, pos, json_extract_string(record, '$.id') AS id, record FROM e"
)


def read_latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot prefix, the file to read (greatest path, trimmed files first) and its record count."""
    chosen = snapshots.latest_per_prefix(_dumps(spark, tables_dir), SNAPSHOT_PREFIXES)
    el = snapshots.array_elements(F.col("body"))
    n = F.when(el.isNotNull(), F.size(F.filter(el, lambda x: x["is_object"]))).cast("long")
    return chosen.select("prefix", "path", "modified_at", n.alias("n_records"))


_SQL_CHOSEN = """
t AS (SELECT *, CASE WHEN starts_with(path, 'landing/api/api_vacancies') THEN 'api_vacancies'
                     WHEN starts_with(path, 'landing/board/board_jobs') THEN 'board_jobs' END AS prefix
      FROM json_dumps),
c AS (SELECT * FROM t WHERE prefix IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY prefix ORDER BY ends_with(path, '_trimmed.json') DESC, path DESC) = 1)
"""
READ_LATEST_SNAPSHOT_SQL = (
    "WITH " + _SQL_CHOSEN + ", " + _SQL_ELEMENTS.format(src="c")
    + """, k AS (SELECT path, count(*) AS n FROM e GROUP BY path)
SELECT c.prefix, c.path, c.modified_at,
       CASE WHEN json_valid(c.body) AND json_type(c.body) = 'ARRAY' THEN coalesce(k.n, 0) END AS n_records
FROM c LEFT JOIN k ON k.path = c.path"""
)

COMBINED_COLUMNS = [
    "row_id", "source", "id", "title", "company", "url", "area", "region", "salary_from", "salary_to",
    "salary_currency", "published_at", "requirement", "responsibility", "experience", "schedule", "employment",
    "description", "skills", "search_query",
]


def combined_from_snapshots(files: DataFrame) -> DataFrame:
    """Combined canonical postings from the newest API and board snapshot files.

    Objects are numbered from 1: API rows in array order, then board rows.  Each
    file's objects are numbered inside its row (a file is one array), and the
    board offset is the API file's object count, so no global sort is needed.
    """
    chosen = snapshots.latest_per_prefix(files, SNAPSHOT_PREFIXES)
    objs = chosen.select(
        "prefix", F.filter(snapshots.array_elements(F.col("body")), lambda x: x["is_object"]).alias("_o")
    ).where(F.col("_o").isNotNull()).cache()
    n_api = objs.where(F.col("prefix") == "api_vacancies").agg(F.sum(F.size("_o")).alias("n")).first()["n"] or 0
    rows = objs.select("prefix", F.posexplode("_o").alias("pos", "_x")).select(
        "prefix", "pos", F.col("_x.text").alias("record")
    ).repartition("prefix", "pos")  # a file is parsed in one task, its records are flattened in many
    api = rows.where(F.col("prefix") == "api_vacancies").select(
        (F.col("pos") + 1).cast("long").alias("row_id"),
        F.from_json("record", landed.API_RECORD_SCHEMA).alias("r"),
    ).select("row_id", "r.*")
    api_cols = normalize.api_posting_columns("bigint")
    api_out = api.select("row_id", *[v.alias(k) for k, v in api_cols.items()], "search_query")
    board = rows.where(F.col("prefix") == "board_jobs").select(
        (F.col("pos") + 1 + F.lit(n_api)).cast("long").alias("row_id"),
        F.from_json("record", landed.BOARD_RECORD_SCHEMA).alias("r"),
    ).select("row_id", "r.*")
    board_cols = normalize.board_posting_columns("bigint")
    board_cols["skills"] = F.coalesce(F.col("skills"), F.array().cast("array<string>"))
    board_out = board.select("row_id", *[v.alias(k) for k, v in board_cols.items()])
    return normalize.combine_sources(api_out, board_out).select(*COMBINED_COLUMNS)


FOLDER_COLUMNS = ["source", "id", *[c for c in COMBINED_COLUMNS if c not in ("row_id", "source", "id")]]


def load_snapshot_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The newest version of every posting in a folder of snapshot files, API records below ``landing/api/`` and
    board records below ``landing/board/``.

    A posting is a source and id.  Its newest record is the last one in the greatest path; ``first_path``,
    ``last_path`` and ``n_files`` say which files hold it.  The table is saved beside two reports: files that are no
    JSON array, and records without an id.
    """
    records, unreadable = json_files.read_array_files(spark, folder)
    out = output_dir(spark, "snapshot_folder")
    unreadable.write.parquet(f"{out}/unreadable_files")
    parts = []
    for source, schema, columns in (("api", landed.API_RECORD_SCHEMA, normalize.api_posting_columns("bigint")),
                                    ("board", landed.BOARD_RECORD_SCHEMA, normalize.board_posting_columns("bigint"))):
        own = records.where(F.col("path").startswith(f"landing/{source}/"))
        parsed = own.select("path", "pos", F.from_json("record", schema).alias("r")).select("path", "pos", "r.*")
        columns = columns | {"search_query": F.col("search_query"), "source": F.lit(source)}
        if source == "board":
            columns["skills"] = F.coalesce("skills", F.array().cast("array<string>"))
        parts.append(parsed.select("path", "pos", *[columns[c].alias(c) for c in FOLDER_COLUMNS]))
    rows = reliable_checkpoint(parts[0].unionByName(parts[1]))
    rows.where(F.col("id").isNull()).select("source", "path", "pos").write.parquet(f"{out}/records_without_id")
    fields = F.struct(*FOLDER_COLUMNS[2:])
    by_file = rows.where(F.col("id").isNotNull()).groupBy("source", "id", "path").agg(F.max_by(fields, "pos").alias("r"))
    newest = by_file.groupBy("source", "id").agg(
        F.max_by("r", "path").alias("r"), F.min("path").alias("first_path"), F.max("path").alias("last_path"),
        F.count(F.lit(1)).alias("n_files"))
    newest.select("source", "id", "r.*", "first_path", "last_path", "n_files").write.parquet(f"{out}/postings")
    return spark.read.parquet(f"{out}/postings")


def _combined_root(spark: SparkSession, tables_dir: str) -> str:
    root = spark.conf.get(OUTPUT_KEY, None) or os.path.join(checkpoint_dir(spark), "output")
    key = hashlib.sha1(os.path.abspath(tables_dir).encode()).hexdigest()[:12]
    return os.path.join(root, f"combined_postings-{key}")


def _existing_snapshots(spark: SparkSession, root: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()]
    done = [n for n in names if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{root}/{n}/_SUCCESS"))]
    return sorted(done)


def build_combined_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reuse the newest saved combined table, else build it from the snapshots and save it.

    As in the original workflow there is no staleness check: a saved table is
    reused as long as one exists.  Unreadable snapshot files are reported beside it.
    """
    root = _combined_root(spark, tables_dir)
    found = _existing_snapshots(spark, root)
    if found:
        return spark.read.parquet(f"{root}/{found[-1]}")
    files = _dumps(spark, tables_dir)
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d_%H%M%S_%f")
    snapshots.invalid_arrays(files).write.mode("overwrite").parquet(f"{root}-unreadable/{stamp}")
    combined_from_snapshots(files).write.mode("errorifexists").parquet(f"{root}/combined_{stamp}")
    return spark.read.parquet(f"{root}/combined_{stamp}")


_SQL_API_OBJ = """
  'api' AS source, json_extract_string(record, '$.id') AS id,
  json_extract_string(record, '$.name') AS title, json_extract_string(record, '$.employer.name') AS company,
  json_extract_string(record, '$.alternate_url') AS url, json_extract_string(record, '$.area.name') AS area,
  json_extract_string(record, '$.area.name') AS region,
  TRY_CAST(json_extract_string(record, '$.salary.from') AS BIGINT) AS salary_from,
  TRY_CAST(json_extract_string(record, '$.salary.to') AS BIGINT) AS salary_to,
  CASE WHEN json_extract_string(record, '$.salary.from') IS NOT NULL
         OR json_extract_string(record, '$.salary.to') IS NOT NULL
       THEN json_extract_string(record, '$.salary.currency') END AS salary_currency,
  json_extract_string(record, '$.published_at') AS published_at,
  json_extract_string(record, '$.snippet.requirement') AS requirement,
  json_extract_string(record, '$.snippet.responsibility') AS responsibility,
  json_extract_string(record, '$.experience.name') AS experience,
  json_extract_string(record, '$.schedule.name') AS schedule,
  json_extract_string(record, '$.employment.name') AS employment,
  json_extract_string(record, '$.description') AS description,
  CASE WHEN json_type(record, '$.key_skills') = 'ARRAY'
       THEN CAST(json_extract_string(record, '$.key_skills[*].name') AS VARCHAR[]) ELSE []::VARCHAR[] END AS skills,
  json_extract_string(record, '$.search_query') AS search_query
"""
_SQL_BOARD_OBJ = """
  'board' AS source, json_extract_string(record, '$.id') AS id,
  json_extract_string(record, '$.title') AS title, json_extract_string(record, '$.company_name') AS company,
  json_extract_string(record, '$.url') AS url, json_extract_string(record, '$.location') AS area,
  json_extract_string(record, '$.location') AS region,
  TRY_CAST(json_extract_string(record, '$.salary_data.from') AS BIGINT) AS salary_from,
  TRY_CAST(json_extract_string(record, '$.salary_data.to') AS BIGINT) AS salary_to,
  CASE WHEN json_extract_string(record, '$.salary_data.from') IS NOT NULL
         OR json_extract_string(record, '$.salary_data.to') IS NOT NULL
       THEN coalesce(json_extract_string(record, '$.salary_data.currency'), 'RUB') END AS salary_currency,
  json_extract_string(record, '$.date') AS published_at,
  json_extract_string(record, '$.requirements') AS requirement,
  json_extract_string(record, '$.responsibilities') AS responsibility,
  json_extract_string(record, '$.experience') AS experience,
  json_extract_string(record, '$.schedule') AS schedule,
  json_extract_string(record, '$.employment_type') AS employment,
  json_extract_string(record, '$.description') AS description,
  CASE WHEN json_type(record, '$.skills') = 'ARRAY'
       THEN CAST(json_extract_string(record, '$.skills[*]') AS VARCHAR[]) ELSE []::VARCHAR[] END AS skills,
  json_extract_string(record, '$.search_query') AS search_query
"""
BUILD_COMBINED_POSTINGS_SQL = (
    "WITH " + _SQL_CHOSEN + ", " + _SQL_ELEMENTS.format(src="c")
    + """, o AS (SELECT c.prefix, e.record, row_number() OVER (PARTITION BY c.prefix ORDER BY e.pos) AS k
          FROM e JOIN c ON c.path = e.path),
na AS (SELECT count(*) AS n FROM o WHERE prefix = 'api_vacancies'),
a AS (SELECT o.k AS row_id, """ + _SQL_API_OBJ + """ FROM o WHERE prefix = 'api_vacancies'),
b AS (SELECT o.k + (SELECT n FROM na) AS row_id, """ + _SQL_BOARD_OBJ + """ FROM o WHERE prefix = 'board_jobs')
SELECT * FROM a UNION ALL SELECT * FROM b"""
)


_FOLDER_FIELDS = ", ".join(FOLDER_COLUMNS)
# States ``load_snapshot_folder`` over a table of the files' paths and texts.
LOAD_SNAPSHOT_FOLDER_SQL = (
    "WITH " + _SQL_ELEMENTS.format(src="json_dumps")
    + ", a AS (SELECT path, pos, " + _SQL_API_OBJ + " FROM e WHERE starts_with(path, 'landing/api/'))"
    + ", b AS (SELECT path, pos, " + _SQL_BOARD_OBJ + " FROM e WHERE starts_with(path, 'landing/board/'))"
    + ", u AS (SELECT * FROM a UNION ALL BY NAME SELECT * FROM b)"
    + f""", k AS (SELECT source, id, min(path) AS first_path, max(path) AS last_path, count(DISTINCT path) AS n_files
          FROM u WHERE id IS NOT NULL GROUP BY source, id),
r AS (SELECT {_FOLDER_FIELDS} FROM u WHERE id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY source, id ORDER BY path DESC, pos DESC) = 1)
SELECT r.*, k.first_path, k.last_path, k.n_files FROM r JOIN k ON k.source = r.source AND k.id = r.id"""
)


def snapshot_api_records(spark: SparkSession, tables_dir: str, stamp: str | None = None) -> DataFrame:
    """Save the landed API records as a JSON snapshot ``api_vacancies_<stamp>`` and read it back."""
    df = read_table(spark, tables_dir, "api_vacancies")
    stamp = stamp or dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d_%H%M%S")
    path = snapshots.write_json_snapshot(df, output_dir(spark, "snapshots"), "api_vacancies", stamp)
    return snapshots.read_json_snapshot(spark, path, df.schema)


SNAPSHOT_API_RECORDS_SQL = "SELECT * FROM api_vacancies"

EXPORT_COLUMNS = [
    "row_id", "id", "title", "company", "url", "area", "salary_from", "salary_to", "salary_currency",
    "published_at", "requirement", "responsibility", "experience", "schedule", "employment", "description",
    "skills", "region", "source", "search_query",
]
EXPORT_SCHEMA = (
    "row_id bigint, id string, title string, company string, url string, area string, salary_from bigint, "
    "salary_to bigint, salary_currency string, published_at string, requirement string, responsibility string, "
    "experience string, schedule string, employment string, description string, skills string, region string, "
    "source string, search_query string"
)


def export_postings_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the postings as a header CSV folder (no index column) and read it back with its schema."""
    df = read_table(spark, tables_dir, "vacancies")
    s = F.col("salary")
    flat = df.withColumns({
        "salary_from": s.getField("from"), "salary_to": s.getField("to"), "salary_currency": s.getField("currency"),
        "skills": F.to_json("skills"),
    }).select(*EXPORT_COLUMNS)
    path = output_dir(spark, "postings_csv")
    write_csv_table(flat, path)
    return read_csv_table(spark, path, EXPORT_SCHEMA)


EXPORT_POSTINGS_CSV_SQL = """
SELECT row_id, id, title, company, url, area, salary."from" AS salary_from, salary."to" AS salary_to,
       salary.currency AS salary_currency, published_at, requirement, responsibility, experience, schedule,
       employment, description, CAST(to_json(skills) AS VARCHAR) AS skills, region, source, search_query
FROM vacancies
"""
