"""Read folders of JSON array files of any size: many tasks share one array.

Files are read in byte ranges and cut after every closing brace.  For each piece two facts are noted: whether it holds
an odd number of quotes, and how it changes the depth of brackets if it starts outside or inside a string.  Running
sums of these small facts say where the array's own elements end, so whole objects are put together again and parsed
apart from each other.
"""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobprep.context import reliable_checkpoint
from jobprep.operators.stats import ordered_prefix


def _relative(path: Column, folder: str) -> Column:
    """``path`` below ``folder``; file paths come as encoded urls."""
    whole = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    root = urlparse(folder).path.rstrip("/")
    root = "/" + root.lstrip("/") + "/"
    return F.substring(whole, F.locate(root, whole) + len(root), F.length(whole)) if root != "//" else whole


def _pieces(spark: SparkSession, folder: str) -> DataFrame:
    """``(path, block, at, text)``: files cut after every ``}``, which is left out; ``at`` orders the pieces of a block."""
    meta = F.col("_metadata")
    raw = spark.read.option("lineSep", "}").option("recursiveFileLookup", "true").text(folder)
    return reliable_checkpoint(raw.select(
        _relative(meta["file_path"], folder).alias("path"), meta["file_block_start"].alias("block"),
        F.monotonically_increasing_id().alias("at"), F.col("value").alias("text")))


def _numbered(pieces: DataFrame, rows_per_task: int) -> DataFrame:
    """``(at, element)``: for each piece, how many of the array's objects end before it."""
    plain = F.regexp_replace("text", r"(?s)\\.", "_")  # no escaped quotes

    def depth(text: Column) -> Column:
        outside = F.regexp_replace(text, '"[^"]*("|$)', "")
        return F.length(F.regexp_replace(outside, r"[^\[{]", "")) - F.length(F.regexp_replace(outside, r"[^\]}]", ""))

    facts = pieces.select(
        "path", "block", "at", F.pmod(F.length(F.regexp_replace(plain, '[^"]', "")), F.lit(2)).alias("odd"),
        depth(plain).alias("outside"), depth(F.concat(F.lit('"'), plain)).alias("inside"))
    order = [F.asc("block"), F.asc("at")]
    begun = ordered_prefix(facts, order, "odd", "quotes", by=["path"], rows_per_task=rows_per_task)
    starts_inside = F.col("quotes") % 2 == 1
    closes = (F.col("quotes") + F.col("odd")) % 2 == 0  # the brace after the piece is not part of a string
    moved = begun.select("path", "block", "at", closes.alias("closes"),
                         (F.when(starts_inside, F.col("inside")).otherwise(F.col("outside")) - closes.cast("int")).alias("change"))
    deep = ordered_prefix(moved, order, "change", "depth", by=["path"], rows_per_task=rows_per_task)
    ended = deep.select("path", "block", "at", (F.col("closes") & (F.col("depth") + F.col("change") == 1)).cast("int").alias("ends"))
    return ordered_prefix(ended, order, "ends", "element", by=["path"], rows_per_task=rows_per_task).select("at", "element", "ends")


def read_array_files(spark: SparkSession, folder: str, rows_per_task: int = 1_000_000) -> tuple[DataFrame, DataFrame]:
    """The objects in all JSON array files below ``folder``, and the files that hold no such array.

    Returns ``(path, pos, record)``, with ``pos`` counting a file's objects from 0, and ``(path)``.  Elements that are
    not objects are skipped.  A file counts only if all of it is one valid array; cut-off and other files give no rows.
    Files without a single byte are in neither result: Spark passes over them.  Paths are relative to ``folder``.
    """
    pieces = _pieces(spark, folder)
    joined = pieces.join(_numbered(pieces, rows_per_task), "at").groupBy("path", "element").agg(
        F.array_sort(F.collect_list(F.struct("block", "at", "text"))).alias("parts"), F.max("ends").alias("object"))
    text = F.array_join(F.transform("parts", lambda p: p["text"]), "}")
    whole = joined.select("path", F.col("element").alias("pos"), (F.col("object") == 1).alias("object"),
                          F.regexp_replace(text, r"^\s+|\s+$", "").alias("text"))
    # Each element comes with what stands before it; only the last piece of a file ends with the array.
    first, own = F.col("pos") == 0, F.substring("text", F.lit(2), F.length("text"))
    inner = F.when(F.col("object"), F.concat(own, F.lit("}"))).otherwise(F.substring(own, F.lit(1), F.length(own) - 1))
    array = F.concat(F.lit("["), inner, F.lit("]"))
    valid = F.when(~first & ~F.col("object") & (F.col("text") == "]"), True).otherwise(
        F.col("text").startswith(F.when(first, "[").otherwise(","))
        & (F.col("object") | (F.col("text").endswith("]") & (F.length("text") > 1)))
        & (first | (F.trim(inner) != ""))
        & (F.json_array_length(F.concat(F.lit("["), array, F.lit(", 0]"))) == 2))
    checked = reliable_checkpoint(whole.select("path", "pos", "object", F.coalesce(valid, F.lit(False)).alias("valid"), array.alias("array")))
    good = checked.groupBy("path").agg(F.min("valid").alias("valid"), F.count_if(~F.col("object")).alias("last")).where("valid and last = 1")
    records = checked.where("object").join(good.select("path"), "path").select(
        "path", "pos", F.element_at(F.from_json("array", "array<string>"), -1).alias("record"))
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    named = files.select(_relative(F.replace(F.col("path"), F.lit("%"), F.lit("%25")), folder).alias("path"))
    return records, named.join(good, "path", "left_anti")
