"""Mine phrases whose words stand together more often than apart, from sorted suffixes of all texts.

A phrase of 2 to ``LONGEST`` words is counted by sorting, word by word, the suffixes that start at every word.  Words
travel as 64-bit hashes of language and word.

* A first pass counts single words.  A phrase is never more frequent than its words, so suffixes end at rare ones.  A
  bitmap of fixed size says which words are not rare; a word that it lets through by chance only costs time.
* Suffixes are routed to buckets by their leading words, equal ones of one batch as a single row with a weight.  Two
  words are enough unless both are so frequent that their suffixes could flood a bucket; then the third counts too,
  and the fourth.  The shorter phrases that such a route tears apart are counted by rows of their own.
* Each bucket is sorted with a multikey three-way quicksort: partitions are split around a pivot word into smaller,
  equal and greater; an equal partition goes on with the next word.  Its weight is the count of the phrase so far.
  Any partition that weighs too little is abandoned at once.

Scores, covered phrases and the final ranks are joins and windows over the phrases that are left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobprep.llm.rows import saved, text_slices
from jobprep.operators.stats import one_row

LONGEST = 4
BITS = 1 << 26  # of the bitmap of words that are frequent enough
ROWS_PER_BUCKET = 1_000_000
TEXT_AT_ONCE = 12_000_000  # bytes of text read together, or one longer text
SEPARATORS = b".,;:!?\n\v\f\r"
FOLD = bytes.maketrans(SEPARATORS + bytes(range(65, 91)), b"." * len(SEPARATORS) + bytes(range(97, 123)))
MIX = np.uint64(0x9E3779B97F4A7C15)


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array, np.ndarray]]:
    """Per slice of texts and language: its distinct words, and their numbers in text order.  The word "." is a border."""
    for batch in batches:
        for at, texts in text_slices(batch.column(1), TEXT_AT_ONCE):
            langs = batch.column(0).slice(at, len(texts))
            for lang in langs.unique().to_pylist():
                own = texts.filter(pc.equal(langs, lang)).fill_null("")
                whole = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(own)], pa.int32()), own), "\n")[0].as_buffer()
                folded = whole.to_pybytes().translate(FOLD).replace(b".", b" . ")
                words = pc.ascii_split_whitespace(pa.array([folded], pa.binary()).cast(pa.string())).flatten()
                found = words.filter(pc.not_equal(words, "")).dictionary_encode()
                yield lang, found.dictionary, found.indices.to_numpy()


def word_counts(docs: DataFrame) -> DataFrame:
    """``(lang, word, f, id)`` of every distinct word of ``(lang, text)`` rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, numbers in _words(batches):
            n = pa.array(np.bincount(numbers, minlength=len(words)))
            rows = pa.RecordBatch.from_arrays([pa.array([lang] * len(words), pa.string()), words, n], names=["lang", "word", "n"])
            yield rows.filter(pc.not_equal(words, "."))

    counted = docs.mapInArrow(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("f"))
    return counted.withColumn("id", F.xxhash64("lang", "word"))


def _bitmap(frequent: DataFrame) -> np.ndarray:
    """Which hashes, modulo ``BITS``, frequent words have."""
    place = F.pmod("id", F.lit(BITS)) + 1
    parts = frequent.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()  # at most BITS / 8 bytes
    bits = np.zeros(BITS, dtype=bool)
    for row in parts:
        own = np.unpackbits(np.frombuffer(row["bits"], dtype=np.uint8), bitorder="little")
        start = (row["part"] - 1) * len(own)
        bits[start : start + len(own)] = own[: BITS - start]
    return np.packbits(bits)


def _route(columns: list[np.ndarray]) -> np.ndarray:
    with np.errstate(over="ignore"):
        key = columns[0] * MIX
        for c in columns[1:]:
            key = ((key ^ key >> np.uint64(29)) + c) * MIX
        return key ^ key >> np.uint64(32)


def _suffixes(ids: np.ndarray, hot: np.ndarray) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """``(words, first, route)`` of the suffixes of a text: rows of ``LONGEST`` words, 0 after the last one.

    A row counts for phrases of ``first`` words and more.  ``hot`` marks the words that could flood a bucket.
    """
    padded, flags = np.append(ids, np.zeros(LONGEST, ids.dtype)), np.append(hot, np.zeros(LONGEST, bool))
    at = np.flatnonzero((ids != 0) & (padded[1 : len(ids) + 1] != 0))
    words = np.stack([padded[at + i] for i in range(LONGEST)])
    for i in range(2, LONGEST):
        words[i][words[i - 1] == 0] = 0
    common = flags[at] & flags[at + 1]
    for first in range(2, LONGEST + 1):
        if first < LONGEST:
            done = words[:, ~common]
            yield done, first, _route(list(done[:first]))
            words, at = words[:, common], at[common]
            short = words.copy()
            short[first:] = 0
            yield short, first, _route(list(short[:first]))
            longer = words[first] != 0
            words, at = words[:, longer], at[longer]
            common = flags[at + first]
        else:
            yield words, first, _route(list(words))


def _bucketed(docs: DataFrame, frequent: DataFrame, buckets: int, rows_per_bucket: int) -> DataFrame:
    """``(bucket, n, rows)``: the suffixes of each batch by bucket, packed."""
    sc = docs.sparkSession.sparkContext
    known = sc.broadcast(_bitmap(frequent))
    # A hot word fills a bucket on its own, so there are no more of them than buckets.
    hot_ids = sc.broadcast(np.sort(np.array(
        [r["id"] for r in frequent.where(F.col("f") > rows_per_bucket).select("id").collect()], dtype=np.int64).view(np.uint64)))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = known.value
        for lang, words, numbers in _words(batches):
            seed = xxhash.xxh64_intdigest(lang, seed=42)
            own = np.array([xxhash.xxh64_intdigest(w, seed=seed) for w in words.to_pylist()], dtype=np.uint64)
            place = own % np.uint64(BITS)
            rare = (bits[place >> np.uint64(3)] >> (np.uint8(7) - (place & np.uint64(7)).astype(np.uint8)) & 1) == 0
            own[rare | pc.equal(words, ".").to_numpy(zero_copy_only=False)] = 0
            rows = [r for r in _suffixes(own[numbers], np.isin(own, hot_ids.value)[numbers]) if len(r[2])]
            if not rows:
                continue
            grams = np.concatenate([r[0] for r in rows], axis=1)
            first = np.repeat(np.array([r[1] for r in rows], dtype=np.uint8), [len(r[2]) for r in rows])
            bucket = np.concatenate([r[2] for r in rows]) % np.uint64(buckets)
            # Equal suffixes get the same place in this order, by bucket and first word; neighbours are then compared.
            order = np.argsort(bucket << np.uint64(44) | (grams[0] & np.uint64(0xFFFF)) << np.uint64(28) | _route([*grams, first.astype(np.uint64)]) >> np.uint64(36))
            grams, first, bucket = grams[:, order], first[order], bucket[order]
            new = np.append(True, (grams[:, 1:] != grams[:, :-1]).any(axis=0) | (first[1:] != first[:-1]))
            at = np.flatnonzero(new)
            weight = np.diff(np.append(at, len(new))).astype(np.uint32)
            grams, first, bucket = grams[:, at], first[at], bucket[at]
            cuts = np.append(np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])), len(bucket)).tolist()
            packed = [pa.compress(b"".join([grams[:, a:b].tobytes(), weight[a:b].tobytes(), first[a:b].tobytes()]), "zstd", asbytes=True)
                      for a, b in zip(cuts[:-1], cuts[1:])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(bucket[cuts[:-1]].astype(np.int64)), pa.array(np.diff(cuts)), pa.array(packed, pa.binary())], names=["bucket", "n", "rows"])

    return docs.mapInArrow(pack, "bucket long, n long, rows binary")


def _equal_partitions(key: np.ndarray, sizes: np.ndarray, weight: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Split each partition of ``key`` into those of equal keys: the rows, and the new sizes.

    All partitions are split at once around a pivot each, again and again.  Those that weigh under ``least`` go.
    """
    rows, done, done_sizes = np.arange(len(key)), [], []
    while len(rows):
        starts = np.cumsum(sizes) - sizes
        part = np.repeat(np.arange(len(sizes)), sizes)
        pivot = key[rows[starts + sizes // 2]][part]
        own = key[rows]
        side = part * 3 + (own > pivot) * 2 + (own == pivot)  # smaller, equal, greater
        weights = np.bincount(side, weights=weight[rows], minlength=3 * len(sizes))
        kept = weights >= least
        equal = np.zeros(len(kept), dtype=bool)
        equal[1::3] = True
        counts = np.bincount(side, minlength=3 * len(sizes))
        alive = kept[side]
        rows, side = rows[alive], side[alive]
        counts = np.where(kept, counts, 0)
        # Deal the rows to their new partitions without sorting: a row's place is its rank among those of its side.
        places = np.empty(len(rows), dtype=np.int64)
        begin = np.cumsum(counts) - counts
        own_side = side % 3
        before = np.cumsum(counts.reshape(-1, 3), axis=0) - counts.reshape(-1, 3)
        for s in range(3):
            at = np.flatnonzero(own_side == s)
            group = side[at]
            places[at] = begin[group] + np.arange(len(at)) - before[group // 3, s]
        dealt = np.empty_like(rows)
        dealt[places] = rows
        finished = np.repeat(equal, counts)
        done.append(dealt[finished])
        done_sizes.append(counts[equal & (counts > 0)])
        rows, sizes = dealt[~finished], counts[~equal & (counts > 0)]
    return np.concatenate([np.zeros(0, np.int64), *done]), np.concatenate([np.zeros(0, np.int64), *done_sizes])


def frequent_phrases(grams: np.ndarray, weight: np.ndarray, first: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(words, counts)`` of the phrases of 2, 3 ... words that weigh at least ``least`` among all suffixes."""
    rows, sizes = np.arange(grams.shape[1]), np.array([grams.shape[1]])
    for depth in range(len(grams)):
        if not len(rows):
            return
        order, sizes = _equal_partitions(grams[depth][rows], sizes, weight[rows], least)
        rows = rows[order]
        if not len(rows):
            return
        starts = np.cumsum(sizes) - sizes
        if depth:
            counts = np.add.reduceat(np.where(first[rows] <= depth + 1, weight[rows], 0), starts)
            own = counts >= least
            yield grams[: depth + 1, rows[starts[own]]], counts[own]
        if depth + 1 < len(grams):
            longer = grams[depth + 1][rows] != 0
            sizes = np.add.reduceat(longer.astype(np.int64), starts)
            rows, sizes = rows[longer], sizes[sizes > 0]


def phrase_counts(docs: DataFrame, words: DataFrame, total: int, least: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """``(phrase, a)`` of every phrase of 2 to ``LONGEST`` words that occurs ``least`` times; ``phrase`` holds word ids."""
    buckets = max(1, -(-total // rows_per_bucket))

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, current = [], None

        def settle() -> Iterator[pa.RecordBatch]:
            if not held:
                return
            grams, weight, first = (np.concatenate(c, axis=-1) for c in zip(*held))
            for own, counts in frequent_phrases(grams, weight, first, least):
                size = len(own)
                flat = pa.array(np.ascontiguousarray(own.T).reshape(-1).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array(np.arange(len(counts) + 1) * size, pa.int32()), flat), pa.array(counts.astype(np.int64))],
                    names=["phrase", "a"])

        for batch in batches:
            for bucket, n, packed in zip(*batch.columns):
                if bucket != current:
                    yield from settle()
                    held, current = [], bucket
                n = n.as_py()
                raw = pa.decompress(packed.as_buffer(), n * (8 * LONGEST + 5), "zstd")
                held.append((np.frombuffer(raw, np.uint64, n * LONGEST).reshape(LONGEST, n),
                             np.frombuffer(raw, np.uint32, n, 8 * LONGEST * n).astype(np.int64),
                             np.frombuffer(raw, np.uint8, n, (8 * LONGEST + 4) * n)))
        yield from settle()

    packed = _bucketed(docs, words.where(F.col("f") >= least), buckets, rows_per_bucket)
    return packed.repartitionById(buckets, F.col("bucket").cast("int")).sortWithinPartitions("bucket").mapInArrow(sort, "phrase array<long>, a long")


def _exact(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("decimal(38,0)")


def collocations(docs: DataFrame, lang: str = "lang", text: str = "text", least: int = 30, covered: int = 80, top: int = 2000,
                 rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase has 2 to ``LONGEST`` words without punctuation or line ends between them and occurs ``a >= least`` times.
    Its score is ``floor(2000000 * a / (l + r))`` for the counts of its two parts, cut where that is lowest.  A phrase
    goes if a longer one around it is at least ``covered`` percent as frequent.  ``n`` counts the language's words.
    A null language counts as ``und``, a null text as empty.  Only A-Z are lower-cased.  Two words of a language
    whose 64-bit hashes are equal would count as one; for ten million words the chance is under one in 100,000.
    """
    rows = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).cast("string").alias("text"))
    every = saved(word_counts(rows), "words")
    total = one_row(every, F.sum("f").alias("n"))["n"] or 0
    words = every.where(F.col("f") >= least)
    phrases = saved(phrase_counts(rows, words, total, least, rows_per_bucket), "phrases")
    counts = phrases.select("phrase", F.col("a").alias("f")).union(words.select(F.array("id"), "f"))

    size = F.size("phrase")
    parts = phrases.select("phrase", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "*", F.slice("phrase", F.lit(1), F.col("k")).alias("left"), F.slice("phrase", F.col("k") + 1, size - F.col("k")).alias("right"))
    cut = parts.join(counts.select(F.col("phrase").alias("left"), F.col("f").alias("l")), "left").join(
        counts.select(F.col("phrase").alias("right"), F.col("f").alias("r")), "right")
    cut = cut.withColumn("score", F.expr(  # exact: products may pass 64 bits
        "(cast(a as decimal(20,0)) * 2000000bd) div (cast(l as decimal(20,0)) + cast(r as decimal(20,0)))"))
    scored = cut.groupBy("phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("c")).select("phrase", "a", "c.score", "c.l", "c.r")

    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda i: F.slice("phrase", i, n))))
    around = phrases.where(size > 2).select(F.explode(inner).alias("phrase"), "a").groupBy("phrase").agg(F.max("a").alias("longer"))
    open_ = scored.join(around, "phrase", "left").where(
        F.col("longer").isNull() | (_exact("longer") * 100 < _exact("a") * covered))

    order = [F.desc("score"), F.desc("a")]
    by_lang = open_.join(words.select(F.col("id").alias("_id"), "lang"), F.col("phrase")[0] == F.col("_id")).drop("_id")
    near = by_lang.withColumn("_r", F.rank().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("_r") <= top).drop("_r")
    spelled = near.select("*", F.posexplode("phrase").alias("at", "id")).join(words.select("id", "word"), "id").groupBy(
        "lang", "phrase", "a", "l", "r", "score").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("w"))
    named = spelled.select("lang", F.array_join(F.transform("w", lambda x: x["word"]), " ").alias("phrase"), "a", "l", "r", "score")
    ranked = named.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase"))).where(F.col("rank") <= top)
    totals = every.groupBy("lang").agg(F.sum("f").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
