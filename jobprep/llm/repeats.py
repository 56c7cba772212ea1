"""Cut every passage that occurs more than once, byte by byte, with merged suffix orders.

A byte goes if a string of ``length`` bytes that covers it also starts anywhere else.  To find such strings, the
suffixes of all texts would have to be sorted.  Two steps keep that small and spread it:

* Every string of ``length`` bytes is named after the smallest hash among its short grams.  Equal strings have equal
  names, so only pieces of text whose name occurs at least twice can repeat, and each name is handled by one task.
* A task holds its pieces in shards.  It merges their Burrows-Wheeler order by refining one interleave of all
  suffixes: from the order by the first d bytes, each suffix passes its place on to the one that starts d bytes
  earlier, which gives the order by 2d bytes.  No suffix is compared with another.  After ``length`` bytes, suffixes
  in one block share a prefix of that length: a repeated interval.

Documents never share a string across their ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobprep.llm.rows import row_key, saved

GRAM = 32
AT_ONCE = 4_000_000  # bytes of text scanned together, or one longer text
MERGED = 100_000  # bytes of pieces merged together, or one longer group: their arrays stay in the cache


def _gram_hashes(text: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` successive bytes, put together from grams of doubled length."""
    with np.errstate(over="ignore"):
        mix, part, factor = np.uint64(0x9E3779B97F4A7C15), (text.astype(np.uint64) + np.uint64(1)), np.uint64(0xBF58476D1CE4E5B9)
        part *= mix
        part ^= part >> np.uint64(29)
        span, n = 1, len(text) - size + 1
        while span * 2 <= size:
            part = part[:-span] * factor + part[span:]
            factor = factor * factor + np.uint64(2)
            span *= 2
        hashes = part[:n] * factor + part[size - span : size - span + n]  # two overlapping grams cover the rest
        hashes ^= hashes >> np.uint64(32)
        hashes *= mix
        return hashes ^ hashes >> np.uint64(29)


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """Smallest or largest of every ``width`` successive values."""
    span = 1
    while span * 2 <= width:
        values = pick(values[:-span], values[span:])
        span *= 2
    return pick(values[: len(values) - width + span], values[width - span :])


class Scan:
    """Names of all strings of ``length`` bytes in some texts; 0 where a string would cross a text's end."""

    def __init__(self, texts: list[bytes], length: int):
        self.length, self.gram = length, min(GRAM, length)
        self.joined = b"".join(texts)
        self.ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
        self.starts = np.concatenate(([0], self.ends[:-1]))
        n = len(self.joined) - length + 1
        if n < 1:
            self.hashes = self.names = np.zeros(0, dtype=np.uint64)
            return
        self.hashes = _gram_hashes(np.frombuffer(self.joined, dtype=np.uint8), self.gram)
        self.names = _sliding(self.hashes, length - self.gram + 1, np.minimum)
        crossing = np.zeros(len(self.joined) + 1, dtype=np.int32)
        np.add.at(crossing, np.maximum(self.ends - length + 1, self.starts), 1)
        np.add.at(crossing, self.ends, -1)
        self.names[np.cumsum(crossing)[:n] > 0] = 0

    def marks(self) -> tuple[np.ndarray, np.ndarray]:
        """``(document, hash)`` of every gram that names a string around it."""
        if not len(self.names):
            return np.zeros(0, dtype=np.int64), self.names
        around = np.concatenate((np.zeros(self.length - self.gram, np.uint64), self.names, np.zeros(self.length - self.gram, np.uint64)))
        at = np.flatnonzero((_sliding(around, self.length - self.gram + 1, np.maximum) == self.hashes) & (self.hashes > 0))
        return np.searchsorted(self.ends, at, side="right"), self.hashes[at]

    def pieces(self, wanted: np.ndarray) -> Iterator[tuple[int, int, int, bytes]]:
        """``(document, start, name, piece)`` of each run of strings with one of the ``wanted`` names."""
        if not len(self.names):
            return
        cuts = np.flatnonzero(np.concatenate(([True], self.names[1:] != self.names[:-1])))
        stops = np.append(cuts[1:], len(self.names))
        kept = np.isin(self.names[cuts], wanted) & (self.names[cuts] > 0)
        cuts, stops = cuts[kept], stops[kept]
        docs = np.searchsorted(self.ends, cuts, side="right")
        names = self.names[cuts].view(np.int64)
        for doc, cut, stop, name in zip(docs.tolist(), cuts.tolist(), stops.tolist(), names.tolist()):
            yield doc, cut - int(self.starts[doc]), name, self.joined[cut : stop + self.length - 1]


def repeated_starts(pieces: list[bytes], weights: list[int], length: int) -> list[np.ndarray]:
    """Per piece, which of its strings of ``length`` bytes start more than once among all pieces.

    A piece of weight n stands for n equal ones.  Pieces are the shards of one suffix order, merged by refinement.
    """
    text = np.frombuffer(b"".join(pieces), dtype=np.uint8)
    sizes = np.array([len(p) for p in pieces], dtype=np.int64)
    ends = np.cumsum(sizes)
    left = (np.repeat(ends, sizes) - np.arange(len(text))).astype(np.int32)  # bytes from each suffix to its piece's end
    order = np.argsort(text, kind="stable").astype(np.int32)
    block = text.astype(np.int32)  # number of each suffix's block in the order by ``depth`` bytes
    depth = 1
    while depth < length:
        step = min(depth, length - depth)
        before = order - step
        before = before[before >= 0]
        before = before[left[before] >= depth + step]
        # ``before`` is in order of what follows after ``step`` bytes; dealing it to blocks keeps that order.
        follow = block[before + step]
        dealt = block[before].astype(np.int64) << 32 | np.arange(len(before))
        dealt.sort()
        dealt &= 0xFFFFFFFF
        order, follow = before[dealt], follow[dealt]
        own = block[order]
        opens = np.concatenate(([True], (own[1:] != own[:-1]) | (follow[1:] != follow[:-1])))[: len(order)]
        block[order] = np.cumsum(opens) - 1
        depth += step
    piece = np.searchsorted(ends, order, side="right")
    total = np.bincount(block[order], weights=np.array(weights)[piece], minlength=1)
    repeated = np.zeros(len(text), dtype=bool)
    repeated[order] = total[block[order]] > 1
    return [repeated[e - n : e - length + 1] for e, n in zip(ends.tolist(), sizes.tolist())]


def _spans(starts: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Ranges of bytes that the flagged strings cover."""
    at = np.flatnonzero(starts)
    if not len(at):
        return []
    breaks = np.flatnonzero(np.diff(at) > length)
    return list(zip(at[np.concatenate(([0], breaks + 1))].tolist(), (at[np.append(breaks, len(at) - 1)] + length).tolist()))


def _texts(batch: pa.RecordBatch, column: str) -> Iterator[tuple[int, list[bytes]]]:
    """Texts of a batch as bytes, in lists of about ``AT_ONCE`` bytes with the row of their first."""
    run, size, first = [], 0, 0
    for i, value in enumerate(batch.column(column)):
        run.append((value.as_py() or "").encode("utf-8", "surrogatepass"))
        size += len(run[-1])
        if size >= AT_ONCE:
            yield first, run
            run, size, first = [], 0, i + 1
    if run:
        yield first, run


def repeated_spans(docs: DataFrame, text: str = "text", length: int = 200) -> DataFrame:
    """``(a, b, spans)``: per distinct text that has repeated passages, the byte ranges to cut, possibly touching.

    ``a`` and ``b`` are the text's ``row_key``.
    """
    keyed = docs.select(row_key(F.col(text)).alias("key"), F.col(text).alias("text")).select("key.a", "key.b", "text")

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = batch.column("a").to_numpy(), batch.column("b").to_numpy()
            for first, texts in _texts(batch, "text"):
                doc, names = Scan(texts, length).marks()
                own, counts = np.unique(np.stack([doc.astype(np.uint64), names]), axis=1, return_counts=True)
                at = first + own[0].astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(a[at]), pa.array(b[at]), pa.array(own[1].view(np.int64)), pa.array(counts)], names=["a", "b", "name", "n"])

    marks = saved(keyed.mapInArrow(mark, "a long, b long, name long, n long"), "marks")
    often = marks.groupBy("name").agg(F.sum("n").alias("n")).where("n > 1").select("name")
    wanted = marks.join(often, "name").groupBy("a", "b").agg(F.collect_set("name").alias("names"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, names = batch.column("a").to_numpy(), batch.column("b").to_numpy(), batch.column("names")
            for first, texts in _texts(batch, "text"):
                own = np.unique(names.slice(first, len(texts)).flatten().to_numpy()).view(np.uint64)
                rows = list(Scan(texts, length).pieces(own))
                for i in range(0, len(rows), 20_000):
                    doc, start, name, piece = zip(*rows[i : i + 20_000])
                    at = first + np.array(doc)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(a[at]), pa.array(b[at]), pa.array(start, pa.int64()), pa.array(name, pa.int64()), pa.array(piece, pa.binary())],
                        names=["a", "b", "start", "name", "piece"])

    pieces = keyed.join(wanted, ["a", "b"]).mapInArrow(cut, "a long, b long, start long, name long, piece binary")

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Distinct pieces to merge, with their number and their places by distinct text; those of the current name.
        held: dict[bytes, tuple[int, set[tuple[int, int, int]]]] = {}
        named: dict[bytes, tuple[int, set[tuple[int, int, int]]]] = {}
        rows, size, last = [], 0, None

        def close() -> int:
            """Settle a name: copies of a single piece repeat throughout, other pieces have to be merged."""
            if len(named) == 1:
                [(piece, (n, places))] = named.items()
                if n > 1:
                    rows.extend((a, b, start, start + len(piece)) for a, b, start in places)
                    return 0
            held.update(named)
            return sum(map(len, named))

        def settle() -> None:
            texts = list(held)
            found = repeated_starts(texts, [held[t][0] for t in texts], length) if texts else []
            rows.extend((a, b, start + low, start + high) for t, flags in zip(texts, found)
                        for low, high in _spans(flags, length) for a, b, start in held[t][1])

        def batch_of(rows: list[tuple[int, ...]]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(4)],
                                              names=["a", "b", "low", "high"])

        for batch in batches:
            for a, b, start, name, piece in zip(*(c.to_pylist() for c in batch.columns)):
                if name != last:
                    size += close()
                    named, last = {}, name
                    if size >= MERGED:
                        settle()
                        held, size = {}, 0
                    if len(rows) >= 50_000:
                        yield batch_of(rows)
                        rows = []
                n, places = named.get(piece) or (0, set())
                places.add((a, b, start))
                named[piece] = n + 1, places
        close()
        settle()
        yield batch_of(rows)

    found = pieces.repartition("name").sortWithinPartitions("name").mapInArrow(merge, "a long, b long, low long, high long")
    return found.groupBy("a", "b").agg(F.array_sort(F.collect_set(F.struct("low", "high"))).alias("spans"))


def cut_repeats(docs: DataFrame, id_col: str = "doc_id", text: str = "text", length: int = 200) -> DataFrame:
    """``(id, n_bytes, n_removed, n_spans, kept)`` for every row of ``docs``; ``kept`` has the bytes left over.

    Every byte covered by a string of ``length`` bytes that also starts elsewhere goes, the first place included.
    ``n_spans`` counts the maximal removed runs.  A null text counts as empty.
    """
    spans = repeated_spans(docs, text, length)
    key = row_key(F.col(text))
    joined = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"), key["a"].alias("a"), key["b"].alias("b")).join(
        spans, ["a", "b"], "left")

    @F.arrow_udf("n_removed long, n_spans long, kept binary")
    def apply(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for value, found in zip(texts, spans):
            raw, end, at = (value.as_py() or "").encode("utf-8", "surrogatepass"), -1, 0
            kept, runs = [], 0
            for span in found.as_py() or []:
                if span["low"] > end:
                    runs += 1
                    kept.append(raw[at : span["low"]])
                at = end = max(end, span["high"])
            kept = b"".join([*kept, raw[at:]])
            rows.append((len(raw) - len(kept), runs, kept))
        kinds = {"n_removed": pa.int64(), "n_spans": pa.int64(), "kept": pa.binary()}
        return pa.StructArray.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(kinds.values())], names=list(kinds))

    done = joined.select("id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), apply("text", "spans").alias("r"))
    return done.select("id", "n_bytes", "r.*")
