"""Near duplicates by SimHash: fingerprints, links within a Hamming distance, and connected groups.

Each document's fingerprint has a bit set where more than half of its shingles' hashes have it.  Equal
fingerprints are merged first, so thousands of copies count as one.  The distinct ones are then joined with
themselves on a binary trie: pairs of nodes are walked down together, their differing bits add up, and a pair is
dropped as soon as it has more than allowed.

To spread the walk, the bits are cut into one block more than may differ.  Two linked fingerprints agree on at
least one block, so there is one trie per block value, with that block's bits on top, and each link is found in
a small trie.  A trie that is large all the same is cut into parts, and every pair of parts is walked by a task
of its own.  Tasks return a spanning forest of the links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobprep.context import reliable_checkpoint
from jobprep.llm.rows import fresh, row_key

BITS = 64
PAIRS_AT_ONCE = 500_000  # node pairs held together while a trie is walked
LEAF = 4  # fingerprints in a node that is compared directly


def _fingerprint(text: str, shingle: int) -> int:
    import xxhash

    words = text.encode("utf-8", "surrogatepass").lower().split()  # of bytes: ASCII letters and blanks only
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    n = max(1, len(words) - shingle + 1)
    hashes = np.array([digest(b" ".join(words[i : i + shingle]), 42) for i in range(n)], dtype="<u8")
    counts = np.zeros(BITS, dtype=np.int64)
    for start in range(0, n, 1 << 16):
        part = hashes[start : start + (1 << 16)]
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle: int = 4) -> Column:
    """64-bit SimHash of each whole text over its word shingles, as a long; 0 without words or for null.

    Words are runs of characters other than ASCII white space, with A-Z in lower case.  Repeated shingles
    count each time, and a text with fewer words than ``shingle`` is one shingle.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        found = np.array([_fingerprint(x.as_py() or "", shingle) for x in texts], dtype=np.uint64)
        return pa.array(found.view(np.int64), type=pa.int64())

    return simhash(text)


def _forest(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of each linked pair; ``parent`` gives every node the smallest node of its group."""
    while True:
        a, b = parent[a], parent[b]
        apart = a != b
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while True:
            up = parent[parent]
            if (up == parent).all():
                break
            parent[:] = up


def linked(keys: np.ndarray, tries: np.ndarray, sides: np.ndarray, distance: int) -> np.ndarray:
    """Join tries with themselves: ``parent[i]`` is the first of the fingerprints linked with ``keys[i]``.

    Rows are sorted by trie and key.  ``sides`` holds 0 or 1 where only pairs across two parts of a large trie
    are wanted, and -1 where all are.
    """
    n = len(keys)
    parent = np.arange(n)
    if not n:
        return parent
    starts = np.flatnonzero(np.concatenate(([True], tries[1:] != tries[:-1])))
    stops = np.append(starts[1:], n)
    # A node is a range of rows; a pair of nodes also has the next bit and its differing bits so far.
    pairs = np.stack([starts, stops, starts, stops, np.full(len(starts), BITS - 1), np.zeros(len(starts), int)])
    pairs = pairs[:, stops - starts > 1]
    stack = [pairs]
    while stack:
        pairs = stack.pop()
        if pairs.shape[1] > PAIRS_AT_ONCE:
            half = pairs.shape[1] // 2
            stack += [pairs[:, half:], pairs[:, :half]]
            continue
        a0, a1, b0, b1, bit, error = pairs
        small = (a1 - a0 <= LEAF) & (b1 - b0 <= LEAF) | (bit < 0)
        if small.any():
            _compare(keys, sides, parent, *(x[small] for x in (a0, a1, b0, b1)), distance)
            a0, a1, b0, b1, bit, error = pairs[:, ~small]
        if not len(a0):
            continue
        # Rows of a node agree on all bits above ``bit``, so those with the bit set come last.
        am, bm = _first_set(keys, a0, a1, bit), _first_set(keys, b0, b1, bit)
        same = a0 == b0
        below = [
            (a0, am, b0, bm, error), (am, a1, bm, b1, error), (a0, am, bm, b1, error + 1),
            tuple(x[~same] for x in (am, a1, b0, bm, error + 1)),
        ]
        bits = [bit, bit, bit, bit[~same]]
        nodes = np.concatenate([np.stack([*x[:4], k - 1, x[4]]) for x, k in zip(below, bits)], axis=1)
        alone = (nodes[0] == nodes[2]) & (nodes[1] - nodes[0] < 2)
        stack.append(nodes[:, (nodes[1] > nodes[0]) & (nodes[3] > nodes[2]) & (nodes[5] <= distance) & ~alone])
    return parent


def _first_set(keys: np.ndarray, low: np.ndarray, high: np.ndarray, bit: np.ndarray) -> np.ndarray:
    """First row of each sorted range whose key has the given bit set, by bisection; else the range's end."""
    low, high, mask = low.copy(), high.copy(), np.uint64(1) << bit.astype(np.uint64)
    while (open_ := low < high).any():
        mid = (low + high) // 2
        is_set = (keys[np.minimum(mid, len(keys) - 1)] & mask) != 0
        high = np.where(open_ & is_set, mid, high)
        low = np.where(open_ & ~is_set, mid + 1, low)
    return low


def _compare(keys, sides, parent, a0, a1, b0, b1, distance) -> None:
    """Link the rows of two small nodes (or of two whole equal keys) that are near enough."""
    width, depth = a1 - a0, b1 - b0
    sizes = width * depth
    ends = np.cumsum(sizes)
    for start in range(0, len(sizes), PAIRS_AT_ONCE // LEAF**2):
        part = slice(start, start + PAIRS_AT_ONCE // LEAF**2)
        size = sizes[part]
        pair = np.repeat(np.arange(len(size)), size)
        at = np.arange(len(pair)) - np.repeat(ends[part] - size - (ends[part][0] - size[0]), size)
        a = a0[part][pair] + at // depth[part][pair]
        b = b0[part][pair] + at % depth[part][pair]
        near = (np.bitwise_count(keys[a] ^ keys[b]) <= distance) & (a != b) & ((sides[a] != sides[b]) | (sides[a] < 0))
        _forest(parent, a[near], b[near])


def _block_first(fp: Column, start: int) -> Column:
    """The fingerprint rotated so that the block of bits from ``start`` comes first."""
    return fp if start == 0 else F.shiftleft(fp, start).bitwiseOR(F.shiftrightunsigned(fp, BITS - start))


def links(fingerprints: DataFrame, fp: str = "fp", distance: int = 4, rows_per_trie: int = 50_000) -> DataFrame:
    """``(a, b)``: links that connect all distinct fingerprints within ``distance`` differing bits."""
    blocks = distance + 1
    cuts = [BITS * i // blocks for i in range(blocks + 1)]
    keyed = fingerprints.select(F.explode(F.array(*[
        F.struct(
            F.lit(i).alias("block"),
            F.shiftrightunsigned(_block_first(F.col(fp), cuts[i]),
                                 BITS - (cuts[i + 1] - cuts[i])).alias("value"),
            _block_first(F.col(fp), cuts[i]).alias("key"),
        )
        for i in range(blocks)
    ])).alias("k")).select("k.*")
    large = (
        keyed.groupBy("block", "value").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > rows_per_trie)
        .select("block", "value", F.ceil(F.col("n") / rows_per_trie).cast("int").alias("parts"))
    )
    parts = F.coalesce("parts", F.lit(1))
    part = F.pmod(F.xxhash64("key"), parts).cast("int")
    # Each row of a trie in p parts goes to the p pairs of parts that hold its own.
    tries = (
        keyed.join(large, ["block", "value"], "left")
        .select("block", "value", "key", part.alias("own"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
        .select(
            "block", "key", F.xxhash64("block", "value", F.least("own", "other"), F.greatest("own", "other")).alias("trie"),
            F.when(F.col("own") == F.col("other"), -1).otherwise((F.col("own") > F.col("other")).cast("int")).alias("side"),
        )
    )
    spread = tries.repartition("trie").sortWithinPartitions("trie", F.expr("key >= 0").desc(), "key")

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_tries(batches):
            keys = rows["key"].to_numpy().view(np.uint64)
            parent = linked(keys, rows["trie"].to_numpy(), rows["side"].to_numpy(), distance)
            at = np.flatnonzero(parent != np.arange(len(parent)))
            turn = np.array(cuts[:-1], dtype=np.uint64)[rows["block"].to_numpy()[at]]

            def back(x: np.ndarray) -> np.ndarray:
                return np.where(turn > 0, x >> turn | x << (np.uint64(BITS) - turn) % np.uint64(BITS), x).view(np.int64)

            yield pa.RecordBatch.from_arrays([pa.array(back(keys[at])), pa.array(back(keys[parent[at]]))], names=["a", "b"])

    return spread.mapInArrow(walk, "a long, b long").distinct()


def _whole_tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of about 200,000 rows that never end inside a trie."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= 200_000:
            rows = pa.Table.from_batches(held).combine_chunks()
            trie = rows["trie"].to_numpy()
            cut = int(np.flatnonzero(trie != trie[-1])[-1]) + 1 if trie[0] != trie[-1] else 0
            if cut:
                yield rows.slice(0, cut)
            held = rows.slice(cut).to_batches()
    if held:
        yield pa.Table.from_batches(held)


def components(edges: DataFrame) -> DataFrame:
    """``(node, root)``: the smallest node reachable from each node of the edges ``(a, b)``.

    Alternates two steps until nothing changes: every node's larger neighbours, then its smaller ones, are
    linked to its smallest neighbour.  The number of rounds grows with the logarithm of the longest chain.
    """
    now = reliable_checkpoint(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                              .where("a <> b").distinct())
    while True:
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        after = reliable_checkpoint(small.union(low).distinct())
        # Done when every node has one link, to a node that has none.
        chained = after.join(after.select(F.col("a").alias("b")), "b", "left_semi").select("b")
        forked = after.groupBy("a").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("a")
        if chained.union(forked).isEmpty():
            return after.select(F.col("a").alias("node"), F.col("b").alias("root"))
        now = after


def _grouped(marked: DataFrame, distance: int) -> DataFrame:
    """``(fp, root)``: the connected component of every distinct fingerprint of ``marked``."""
    kinds = marked.select("fp").distinct()
    roots = components(links(kinds, "fp", distance))
    return kinds.join(roots.withColumnRenamed("node", "fp"), "fp", "left").select("fp", F.coalesce("root", "fp").alias("root"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text", shingle: int = 4,
                    distance: int = 4) -> DataFrame:
    """``(id, fp, component)`` for every row of ``docs``: its fingerprint and the smallest id of its group.

    Groups are the connected components of fingerprints that differ in at most ``distance`` bits.  Rows with a
    null id take part; a group of null ids only has a null component.
    """
    marked = reliable_checkpoint(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text), shingle).alias("fp")))
    firsts = marked.groupBy("fp").agg(F.min("id").alias("first")).join(_grouped(marked, distance), "fp")
    lowest = firsts.groupBy("root").agg(F.min("first").alias("component"))
    return marked.join(firsts.join(lowest, "root").select("fp", "component"), "fp").select("id", "fp", "component")


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text", shingle: int = 4,
                            distance: int = 4) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id (null last).

    Of rows that are equal in id and text one stays.  All columns are kept.
    """
    key = row_key(F.col(id_col), F.col(text))
    marked = reliable_checkpoint(docs.select(
        F.struct(F.col(id_col).isNull().alias("last"), F.col(id_col).alias("id"), key.alias("key")).alias("place"),
        fingerprint(F.col(text), shingle).alias("fp")))
    kept = (
        marked.groupBy("fp").agg(F.min("place").alias("place")).join(_grouped(marked, distance), "fp")
        .groupBy("root").agg(F.min("place").alias("place"))
    )
    name = fresh(docs, "_key")
    chosen = docs.withColumn(name, key).join(kept.select(F.col("place.key").alias(name)), name, "left_semi")
    repeats = marked.groupBy("place").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    if not repeats.isEmpty():  # only then do whole rows have to be compared
        chosen = chosen.dropDuplicates([name])
    return chosen.drop(name)
