"""Pack tokenised documents into as few sequences of a fixed size as possible, by best-two-fit.

A sequence is first filled greedily: the longest piece that fits, again and again.  If a gap is left, its smallest
piece makes room for two others that fill it more tightly.  That choice needs only the number of pieces of each
length, a table of at most ``size`` rows whatever the corpus.  So one plan serves all pieces: it says how many
sequences hold which lengths, and the n-th piece of a length has its place in it.  Pieces are numbered by length where
they are made; no group of them meets in one task.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from jobprep.llm.rows import saved, text_slices
from jobprep.llm.word_ids import encoder

TEXT_AT_ONCE = 12_000_000  # bytes of text encoded together, or one longer text


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, size: int, id_col: str = "doc_id",
                 text: str = "text", keep_ids: bool = False) -> DataFrame:
    """``(id, piece, start, length, ids_crc32)``: every document's token ids and ``end_id``, cut after every ``size``.

    ``start`` counts the document's ids before the piece.  ``ids_crc32`` is the checksum of the piece's ids as
    little-endian unsigned 32-bit integers; ``keep_ids`` adds them as the array ``ids``.  A null text counts as
    empty, so it is the end id alone.  Ids may be null or repeated.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    ddl = f"id {kind}, piece int, start long, length int, ids_crc32 long" + (", ids array<int>" if keep_ids else "")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer_file)
        for batch in batches:
            for at, texts in text_slices(batch.column(1), TEXT_AT_ONCE):
                flat, ends = own.encode(texts)
                flat = np.insert(flat, ends, end_id).astype("<u4")
                ends = ends + np.arange(1, len(ends) + 1)
                starts = np.concatenate(([0], ends[:-1]))
                pieces = -(-(ends - starts) // size)
                row = np.repeat(np.arange(len(ends)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                low = starts[row] + piece * size
                high = np.minimum(low + size, ends[row])
                raw = memoryview(flat.tobytes())
                sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(low.tolist(), high.tolist())]
                columns = [batch.column(0).take(pa.array(at + row)), pa.array(piece, pa.int32()), pa.array(piece * size, pa.int64()),
                           pa.array(high - low, pa.int32()), pa.array(sums, pa.int64())]
                if keep_ids:  # pieces follow each other without gaps
                    columns.append(pa.ListArray.from_arrays(pa.array(np.append(low, len(flat)), pa.int32()), pa.array(flat.astype(np.int32))))
                yield pa.RecordBatch.from_arrays(columns, names=["id", "piece", "start", "length", "ids_crc32", "ids"][: len(columns)])

    return rows.mapInArrow(cut, ddl)


def _filled(left: np.ndarray, size: int) -> dict[int, int]:
    """Lengths, with their numbers, of one sequence packed from ``left[length]`` pieces."""
    used: dict[int, int] = {}
    open_, gap = np.flatnonzero(left[: size + 1]), size
    while (at := int(np.searchsorted(open_, gap, side="right"))) and gap:
        length = int(open_[at - 1])
        used[length] = min(gap // length, int(left[length]))
        gap -= length * used[length]
        open_ = open_[: at - 1]
    smallest = min(used)
    if gap and sum(used.values()) > 1:
        free = left.copy()
        for length, n in used.items():
            free[length] -= n
        room, open_ = gap + smallest, np.flatnonzero(free[: gap + smallest])
        # For each first piece, the longest second one that is left; of a length's only piece there is no second.
        second = np.searchsorted(open_, room - open_, side="right") - 1
        single = (second >= 0) & (open_[second] == open_) & (free[open_] < 2) if len(open_) else second
        second = second - single
        total = np.where(second >= 0, open_ + open_[second], 0) if len(open_) else second
        if len(total) and total.max() > smallest:
            best = int(total.argmax())
            used[smallest] -= 1
            for length in (int(open_[best]), int(open_[second[best]])):
                used[length] = used.get(length, 0) + 1
    return {length: n for length, n in used.items() if n}


def plan(counts: dict[int, int], size: int) -> np.ndarray:
    """Rows ``(length, from, sequence, offset, each)``, sorted: where the pieces of each length go.

    The piece that is ``n``-th of its length, from 0, finds the last row with its length and ``from <= n``.  From
    there on, every sequence from ``sequence`` takes ``each`` such pieces, the first of them at ``offset``.
    """
    left, taken = np.zeros((2, size + 1), dtype=np.int64)
    for length, n in counts.items():
        left[length] = n
    rows, sequence = [], 0
    while left.any():
        used, offset = _filled(left, size), 0
        times = min(int(left[length]) // n for length, n in used.items())  # as often as the same choice can be made
        for length, n in used.items():
            rows.append((length, int(taken[length]), sequence, offset, n))
            left[length] -= n * times
            taken[length] += n * times
            offset += n * length
        sequence += times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def _place(length: Column, n: Column, rows: np.ndarray) -> Column:
    """``struct<sequence_id, offset>`` of the n-th piece of a length."""
    keys = rows[:, 0] << 48 | rows[:, 1]

    @F.arrow_udf("sequence_id long, offset long")
    def find(length: pa.Array, n: pa.Array) -> pa.Array:
        length, n = length.to_numpy(zero_copy_only=False).astype(np.int64), n.to_numpy(zero_copy_only=False)
        _, first, sequence, offset, each = rows[np.searchsorted(keys, length << 48 | n, side="right") - 1].T
        after, among = np.divmod(n - first, each)
        return pa.StructArray.from_arrays([pa.array(sequence + after), pa.array(offset + among * length)], names=["sequence_id", "offset"])

    return find(length, n)


def packed(pieces: DataFrame, size: int) -> DataFrame:
    """Add ``sequence_id``, from 0, and ``offset``, the place in that sequence, to rows with a ``length`` of 1 to ``size``.

    Sequences have no gaps between pieces.  No rows give no rows.  All other columns stay.
    """
    names = pieces.columns

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), np.zeros(size + 1, dtype=np.int64)
        for batch in batches:
            length = batch.column(names.index("length")).to_numpy()
            order = np.argsort(length, kind="stable")
            own = np.bincount(length, minlength=size + 1)
            among = np.empty(len(length), dtype=np.int64)
            among[order] = np.arange(len(length)) - np.repeat(np.cumsum(own) - own, own)
            among += seen[length]
            seen += own
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([task] * len(length), pa.int32()), pa.array(among)],
                                             names=[*names, "_task", "_among"])

    schema = StructType([*pieces.schema.fields, StructField("_task", IntegerType()), StructField("_among", LongType())])
    numbered = saved(pieces.mapInArrow(number, schema), "pieces")
    counts = numbered.groupBy("_task", "length").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_task", "length", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    totals = numbered.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()  # at most ``size`` rows
    place = _place(F.col("length"), F.col("_before") + F.col("_among"), plan({r["length"]: r["n"] for r in totals}, size))
    return numbered.join(starts, ["_task", "length"]).select(*names, place.alias("_place")).select(*names, "_place.*")


def sequences(pieces: DataFrame) -> DataFrame:
    """``(sequence_id, ids)`` of packed pieces that kept their ``ids``: the sequences to train on."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))
