"""Snapshot files: JSON arrays of records, the newest snapshot per prefix, JSON snapshots.

A snapshot file is a row ``(path, body)`` of the ``json_dumps`` table, parsed in one task; the rows spread over the
cluster.  Files in a folder, whatever their size, are read with ``jobprep.sources.json_files``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Keep microseconds when timestamps go through JSON text.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def array_elements(body: Column) -> Column:
    """``array<struct<text, is_object>>`` of a JSON array body; null unless the body is a valid array.

    ``text`` is each element re-serialised as compact JSON, keys in their original
    order and non-ASCII text unescaped; ``is_object`` tells objects from other values.
    """
    # The same array with every string cut to one letter tells objects from strings that look like one.
    bare = F.regexp_replace(F.regexp_replace(body, r"(?s)\\.", "_"), '"[^"]*"', '"s"')
    # Zipping parses the body once, not once for every element.
    zipped = F.transform(
        F.arrays_zip(F.from_json(body, "array<string>").alias("t"), F.from_json(bare, "array<string>").alias("b")),
        lambda x: F.struct(x["t"].alias("text"), F.coalesce(x["b"].startswith("{"), F.lit(False)).alias("is_object")),
    )
    return F.when(is_array(body), zipped)


def is_array(body: Column) -> Column:
    """Whether all of ``body`` is one valid JSON array; never null."""
    # Followed by a zero in an array, one value makes two elements; broken or trailing text makes none, or another number.
    whole = F.json_array_length(F.concat(F.lit("["), body, F.lit(", 0]"))) == 2
    return F.coalesce(whole & F.json_array_length(body).isNotNull(), F.lit(False))


def json_records(files: DataFrame, path: str = "path", body: str = "body") -> DataFrame:
    """One row per object element of each file's JSON array: ``path, pos, record``.

    ``pos`` is the element's 0-based position in the array (non-objects count).
    Files that are not valid JSON arrays give no rows.
    """
    el = files.select(F.col(path).alias("path"), array_elements(F.col(body)).alias("_e"))
    records = el.select("path", F.posexplode("_e").alias("pos", "_x")).where(F.col("_x.is_object")).select(
        "path", F.col("pos").cast("int").alias("pos"), F.col("_x.text").alias("record")
    )
    return records.repartition("path", "pos")  # later work on a large file's records is shared by all tasks


def invalid_arrays(files: DataFrame, path: str = "path", body: str = "body") -> DataFrame:
    """Files whose body is not a valid JSON array, with the reason."""
    value = F.json_array_length(F.concat(F.lit("["), F.col(body), F.lit(", 0]"))) == 2
    reason = F.when(~is_array(F.col(body)), F.when(value, "not a JSON array").otherwise("not valid JSON"))
    return files.select(F.col(path).alias("path"), reason.alias("reason")).where(F.col("reason").isNotNull())


def latest_per_prefix(files: DataFrame, prefixes: dict[str, str], path: str = "path") -> DataFrame:
    """Per prefix, the file to read: the greatest path among ``_trimmed.json`` files if any, else overall.

    ``prefixes`` maps a prefix name to the path start that selects its files.
    Returns the chosen file rows with a ``prefix`` column.
    """
    p = F.col(path)
    tag = F.lit(None).cast("string")
    for name, start in prefixes.items():
        tag = F.when(p.startswith(start), F.lit(name)).otherwise(tag)
    tagged = files.withColumn("prefix", tag).where(F.col("prefix").isNotNull())
    best = tagged.groupBy("prefix").agg(F.max(F.struct(p.endswith("_trimmed.json").alias("t"), p.alias("p"))).alias("_b"))
    return tagged.join(best.select("prefix", F.col("_b.p").alias(path)), ["prefix", path])


def write_json_snapshot(df: DataFrame, folder: str, prefix: str, stamp: str) -> str:
    """Save rows as JSON objects in ``<folder>/<prefix>_<stamp>``: nested as is, nulls written out."""
    path = f"{folder}/{prefix}_{stamp}"
    (
        df.write.mode("errorifexists")
        .option("ignoreNullFields", "false")
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .json(path)
    )
    return path


def read_json_snapshot(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a JSON snapshot back with a declared schema."""
    return spark.read.schema(schema).option("timestampFormat", TIMESTAMP_FORMAT).option("mode", "FAILFAST").json(path)
