"""Remove runs of lines that repeat earlier text, found by winnowing over line hashes.

Every line opens a window of the lines that start within the next ``min_words`` words, and closes one that
reaches as far back.  A repeated run of at least ``min_words`` words holds such windows around each of its lines.
The smallest line hash of each window is selected as its fingerprint, so two equal windows always select the same
line.  Selected lines are joined by their hash, and only around those that are selected in more than one place are
texts compared: the windows that a line was selected for reach to both sides of it, and each is matched by a hash
of its whole content with its first place.  Matched windows that overlap grow into runs.  So a passage in a third
of all documents costs a few rows per place and never a pair of places, and no repeated run is missed.

Headers and footers may be shorter than ``min_words``: with ``edges``, the shorter windows at both ends of a text
count too.  Blank lines are not compared.  They go only where no kept line stands on either side, so paragraphs
stay apart.

Everything runs on built-in functions.  Lines travel as hashes; texts move once, to be cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobprep.llm.rows import fresh, row_key, saved

BLANK = "[\\x20\\x09-\\x0D]+"


def _line_words(line: Column) -> Column:
    """Number of words of a line."""
    return F.size(F.filter(F.split(line, BLANK), lambda w: w != ""))


def _windows(docs: DataFrame, id_col: str, text: str, min_words: int, edges: bool) -> DataFrame:
    """``(place, after, stop, content, mark, at)`` of every window of at least ``min_words`` words, both ways, and
    with ``edges`` of the shorter ones at both ends of a text.

    ``after`` is the number of the line after the last one with words before the window.  ``mark`` is the smallest
    line hash of the window and ``at`` the first line that has it.
    """
    lines = (
        docs.where(F.col(text).isNotNull())
        .select(row_key(F.col(id_col), F.col(text)).alias("key"), F.col(id_col).alias("id"),
                F.split(F.col(text), "\n").alias("lines"))
        .select("key", "id", F.size("lines").alias("n"), F.posexplode(F.transform("lines", lambda x: F.struct(
            F.xxhash64(x).alias("hash"), F.hash(x).alias("check"), _line_words(x).alias("words")))).alias("at", "line"))
        .select("key", "id", "n", "at", "line.*").where("words > 0")
        .repartition("key").dropDuplicates(["key", "at"])
    )
    in_doc = Window.partitionBy("key")
    by_line = in_doc.orderBy("at")
    before, behind = F.lag("at").over(by_line), F.lead("at").over(by_line)
    placed = lines.select(
        "key", "id", "n", "hash", "check", "words", F.sum("words").over(by_line).alias("end"),
        F.coalesce(before + 1, F.lit(0)).alias("after"),
        F.when(before.isNull(), 0).otherwise(F.col("at")).alias("start"),  # blank lines at the text's ends belong
        F.when(behind.isNull(), F.col("n")).otherwise(F.col("at") + 1).alias("stop"),  # to the line next to them
    ).withColumn("begin", F.col("end") - F.col("words"))
    item = F.struct("start", "after", "stop", "hash", "check", "words")
    ahead = F.collect_list(item).over(in_doc.orderBy("begin").rangeBetween(0, min_words - 1))
    back = F.collect_list(item).over(in_doc.orderBy("end").rangeBetween(-(min_words - 1), 0))
    both = placed.select("key", "id", "n", ahead.alias("ahead"), back.alias("back"))
    framed = both.select("key", "id", "n", F.explode(F.array_distinct(F.array("ahead", "back"))).alias("w"))
    first, last = F.element_at("w", 1), F.element_at("w", -1)
    counts = F.aggregate("w", F.lit(0), lambda n, x: n + x["words"]) >= min_words
    if edges:
        counts = counts | (first["start"] == 0) | (last["stop"] == F.col("n"))
    return (
        framed.where(counts)
        .withColumn("least", F.array_min(F.transform("w", lambda x: F.struct(x["hash"], x["start"]))))
        .select(
            F.struct("id", "key", first["start"].alias("start")).alias("place"),
            first["after"].alias("after"), last["stop"].alias("stop"),
            F.struct(F.xxhash64("w.hash"), F.hash("w.check")).alias("content"),
            F.col("least.hash").alias("mark"), F.col("least.start").alias("at"),
        )
    )


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text: str = "text", min_words: int = 1,
                   edges: bool = False) -> DataFrame:
    """``(key, spans)``: per document that repeats earlier lines, the runs ``{start, stop}`` of their numbers.

    A line is repeated if it lies in a run of consecutive lines that has at least ``min_words`` words and also
    starts earlier: in a document with a smaller id (null first, then by ``key``), or further up in the same one.
    Raise ``min_words`` for texts whose short lines must stay although others have them too, such as program code.
    With ``edges``, shorter runs count too where they open or close a text, here and earlier.
    Blank lines are not compared; they go between two repeated lines, and between one and an end of the text.
    ``key`` is ``row_key`` of id and text; rows that are equal in both are one document.
    """
    windows = saved(_windows(docs, id_col, text, min_words, edges), "windows")
    spot = F.struct("place.key", "at")
    marks = windows.groupBy("mark").agg(F.min(spot).alias("a"), F.max(spot).alias("b")).where("a < b").select("mark")
    around = saved(windows.join(saved(marks, "marks"), "mark", "left_semi").drop("mark", "at"), "around")
    firsts = around.groupBy("content").agg(F.min("place").alias("first"), F.max("place").alias("last")).where("first < last")
    firsts = saved(firsts.drop("last"), "firsts")  # apart from the join, so that Spark can split a very common line there
    later = around.join(firsts, "content").where("place > first").select("place.key", "place.start", "after", "stop")
    # Merge windows of a document that overlap, touch or have only blank lines between them.
    upto = Window.partitionBy("key").orderBy("start", "stop")
    reach = F.max("stop").over(upto.rowsBetween(Window.unboundedPreceding, -1))
    runs = (
        later.withColumn("opens", F.coalesce((F.col("after") > reach).cast("int"), F.lit(1)))
        .withColumn("run", F.sum("opens").over(upto))
        .groupBy("key", "run").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
    )
    return runs.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("start", "stop"))).alias("spans"))


def _cut(text: Column, spans: Column) -> Column:
    """``text`` without the lines of the sorted, disjoint ``spans``."""
    lines, n = F.split(text, "\n"), F.size(spans)
    kept = F.transform(F.sequence(F.lit(0), n), lambda i: F.slice(
        lines,
        F.when(i == 0, 0).otherwise(F.get(spans, i - 1)["stop"]) + 1,
        F.when(i == n, F.size(lines)).otherwise(F.get(spans, i)["start"])
        - F.when(i == 0, 0).otherwise(F.get(spans, i - 1)["stop"]),
    ))
    return F.array_join(F.flatten(kept), "\n")


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text: str = "text", min_words: int = 1,
                           spans: str | None = None, edges: bool = False) -> DataFrame:
    """The documents without their repeated lines; every row and all columns stay.

    ``spans`` names a column to add, with the removed runs of line numbers (empty if none).  A text whose lines
    all repeat becomes empty; null and empty texts stay as they are.
    """
    key, found = fresh(docs, "_key"), fresh(docs, "_spans")
    runs = repeated_lines(docs, id_col, text, min_words, edges).select(F.col("key").alias(key), F.col("spans").alias(found))
    joined = docs.withColumn(key, row_key(F.col(id_col), F.col(text))).join(runs, key, "left")
    cut = F.when(F.col(found).isNotNull(), _cut(F.col(text), F.col(found))).otherwise(F.col(text))
    columns = [cut.alias(c) if c == text else F.col(c) for c in docs.columns]
    if spans:
        columns.append(F.coalesce(found, F.array().cast("array<struct<start:int,stop:int>>")).alias(spans))
    return joined.select(*columns)
