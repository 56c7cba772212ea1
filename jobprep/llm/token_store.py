"""Token ids in binary shards, with constant-time access by document key.

A store is a Parquet table with one row per shard.  ``payload`` holds the ids of its documents, one after the
other in key order, as raw little-endian unsigned integers.  A minimal perfect hash maps the shard's keys to
slots without storing them: each level is a bit array in which a key owns the bit it hits alone, keys that
collide go to the next level, and the number of bits set before a key's bit is its slot.  Per slot there are a
fingerprint, which turns away keys that are not in the shard, and the document's number in the payload.

Shards cover ranges of keys, so a reader prunes them by ``first_key`` and ``last_key`` and loads only the columns
it needs.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobprep.llm.rows import saved

SHARD_BYTES = 16_000_000  # payload after which a shard is closed; one longer document has its own
SPACING = 2  # bits per key on each level of the hash
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

SHARD = pa.schema([
    ("first_key", pa.int64()), ("last_key", pa.int64()), ("n_docs", pa.int64()), ("n_ids", pa.int64()),
    ("width", pa.int32()), ("payload", pa.binary()), ("ends", pa.binary()), ("keys", pa.binary()),
    ("levels", pa.list_(pa.binary())), ("sizes", pa.list_(pa.int64())), ("fingerprints", pa.binary()), ("slots", pa.binary()),
])
SHARD_DDL = ("first_key long, last_key long, n_docs long, n_ids long, width int, payload binary, ends binary, "
             "keys binary, levels array<binary>, sizes array<long>, fingerprints binary, slots binary")


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """64-bit hashes of 64-bit keys (the splitmix64 finaliser), different for every seed."""
    with np.errstate(over="ignore"):
        x = keys.astype(np.int64).view(np.uint64) + np.uint64(0x9E3779B97F4A7C15) * np.uint64(seed + 1)
        x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
        return x ^ x >> np.uint64(31)


class PerfectHash:
    """Minimal perfect hash of distinct 64-bit keys: bit arrays by level and their sizes."""

    def __init__(self, levels: list[bytes], sizes: list[int]):
        self.sizes = sizes
        self.bits = [np.unpackbits(np.frombuffer(b, dtype=np.uint8))[:n] for b, n in zip(levels, sizes)]
        before = np.cumsum([0, *[int(b.sum()) for b in self.bits]])
        self.ranks = [start + np.cumsum(b) - b for start, b in zip(before, self.bits)]

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels, sizes = [], []
        while len(keys):
            size = SPACING * len(keys)
            at = (_mixed(keys, len(sizes)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(np.packbits(alone).tobytes())
            sizes.append(size)
            keys = keys[~alone[at]]
        return cls(levels, sizes)

    def levels(self) -> list[bytes]:
        return [np.packbits(b).tobytes() for b in self.bits]

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key; -1, or any slot, for keys that the hash was not built from."""
        found = np.full(len(keys), -1, dtype=np.int64)
        left = np.arange(len(keys))
        for level, size in enumerate(self.sizes):
            at = (_mixed(keys[left], level) % np.uint64(size)).astype(np.int64)
            hit = self.bits[level][at] == 1
            found[left[hit]] = self.ranks[level][at[hit]]
            left = left[~hit]
        return found


def _shard(keys: list[int | None], docs: list[np.ndarray], width: int) -> dict:
    """One shard's row.  Of documents with the same key the index finds the first; null keys are not indexed."""
    own = np.array([k if k is not None else 0 for k in keys], dtype=np.int64)
    known = np.array([k is not None for k in keys])
    distinct, first = np.unique(own[known], return_index=True)
    first = np.flatnonzero(known)[first]
    index = PerfectHash.build(distinct)
    slots = index.slots(distinct)
    numbers, prints = np.zeros((2, len(distinct)), dtype="<u4")
    numbers[slots] = first
    prints[slots] = _mixed(distinct, 99) >> np.uint64(32)
    ends = np.cumsum([len(d) for d in docs], dtype="<i8")
    return {
        "first_key": int(distinct[0]) if len(distinct) else None, "last_key": int(distinct[-1]) if len(distinct) else None,
        "n_docs": len(docs), "n_ids": int(ends[-1]), "width": width,
        "payload": np.concatenate(docs).astype(f"<u{width}").tobytes(), "ends": ends.tobytes(),
        "keys": own.astype("<i8").tobytes() + np.packbits(known).tobytes(),
        "levels": index.levels(), "sizes": index.sizes, "fingerprints": prints.tobytes(), "slots": numbers.tobytes(),
    }


class Shard:
    """Reads one shard's row (a dictionary of its columns)."""

    def __init__(self, row: dict):
        self.ids = np.frombuffer(row["payload"], dtype=f"<u{row['width']}")
        self.ends = np.frombuffer(row["ends"], dtype="<i8")
        self.index = PerfectHash(row["levels"], row["sizes"])
        self.prints = np.frombuffer(row["fingerprints"], dtype="<u4")
        self.numbers = np.frombuffer(row["slots"], dtype="<u4")
        n = len(self.ends)
        self.keys = np.frombuffer(row["keys"][: 8 * n], dtype="<i8")
        self.known = np.unpackbits(np.frombuffer(row["keys"][8 * n :], dtype=np.uint8))[:n] == 1

    def number(self, keys: np.ndarray) -> np.ndarray:
        """Number of each key's document in the shard; -1 for keys that are not in it."""
        if not len(self.prints):
            return np.full(len(keys), -1, dtype=np.int64)
        slots = self.index.slots(keys)
        right = (slots >= 0) & (self.prints[slots] == (_mixed(keys, 99) >> np.uint64(32)).astype(np.uint32))
        return np.where(right, self.numbers[slots].astype(np.int64), -1)

    def document(self, number: int) -> tuple[int, np.ndarray]:
        """Start in the payload and ids of one document."""
        start = int(self.ends[number - 1]) if number else 0
        return start, self.ids[start : self.ends[number]]


@lru_cache(maxsize=2)
def byte_encoder(tokenizer_file: str):
    """A ``tiktoken`` encoding with the vocabulary of a byte-level ``tokenizers`` JSON file.

    It gives the same ids about seven times as fast.  Special tokens in a text count as such, the default there.
    """
    import tiktoken
    from tokenizers import pre_tokenizers

    with open(tokenizer_file, encoding="utf-8") as f:
        spec = json.load(f)
    spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    alphabet = {}
    for code in range(0x800):  # these characters' UTF-8 forms hold every byte that text can have up to 0xDF
        for byte, shown in zip(chr(code).encode(), spell.pre_tokenize_str(chr(code))[0][0]):
            alphabet[shown] = byte
    rest = sorted(set(pre_tokenizers.ByteLevel.alphabet()) - set(alphabet), key=ord)
    alphabet |= dict(zip(rest, sorted(set(range(256)) - set(alphabet.values()))))
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(alphabet[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding("store", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def write_store(docs: DataFrame, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every whole text, end each document with ``end_id``, write the shards, and return the store.

    Documents are in ascending order of ``id_col``, null first.  A null text counts as empty, so it is the end id
    alone.  ``shard`` numbers the shards in key order.
    """
    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_encoder(tokenizer_file)
        width = 2 if max(encoding.max_token_value, end_id) < 1 << 16 else 4
        end = np.array([end_id], dtype=f"<u{width}")
        keys, ids, size = [], [], 0
        for batch in batches:
            for key, value in zip(batch.column(0), batch.column(1)):
                found = encoding.encode_to_numpy(value.as_py() or "", allowed_special="all").astype(f"<u{width}")
                keys.append(key.as_py())
                ids.append(np.concatenate((found, end)))
                size += ids[-1].nbytes
                if size >= SHARD_BYTES:
                    yield pa.RecordBatch.from_pylist([_shard(keys, ids, width)], SHARD)
                    keys, ids, size = [], [], 0
        if keys:
            yield pa.RecordBatch.from_pylist([_shard(keys, ids, width)], SHARD)

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange(F.asc_nulls_first("id")).sortWithinPartitions(F.asc_nulls_first("id"), F.xxhash64("text"))
    written = saved(ordered.mapInArrow(shards, SHARD_DDL).withColumn("_place", F.monotonically_increasing_id()), "tokens")
    # One small row per shard: its number and the ids in all shards before it.
    before = Window.orderBy("_place")
    starts = written.select(
        "_place", (F.row_number().over(before) - 1).alias("shard"),
        (F.sum("n_ids").over(before) - F.col("n_ids")).alias("start"),
    )
    return written.join(F.broadcast(starts), "_place").drop("_place")


def read_documents(store: DataFrame) -> DataFrame:
    """``(id, start, n_tokens, ids_crc32)`` of every document of a store, looked up by key.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the checksum of its ids as
    little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard = Shard(row)
                numbers = np.where(shard.known, shard.number(shard.keys), np.arange(len(shard.keys)))
                # Later documents with a key that the index has for an earlier one are read in file order.
                again = np.concatenate(([False], (shard.keys[1:] == shard.keys[:-1]) & shard.known[1:] & shard.known[:-1]))
                numbers = np.where(again, np.arange(len(numbers)), numbers)
                found = [shard.document(int(n)) for n in numbers]
                yield pa.RecordBatch.from_arrays([
                    pa.array([k if ok else None for k, ok in zip(shard.keys.tolist(), shard.known)], type=pa.int64()),
                    pa.array([row["start"] + start for start, _ in found], type=pa.int64()),
                    pa.array([len(ids) for _, ids in found], type=pa.int64()),
                    pa.array([zlib.crc32(ids.astype("<u4").tobytes()) for _, ids in found], type=pa.int64()),
                ], names=["id", "start", "n_tokens", "ids_crc32"])

    return store.mapInArrow(read, "id long, start long, n_tokens long, ids_crc32 long")


def lookup(store: DataFrame, keys: DataFrame, key: str = "doc_id") -> DataFrame:
    """``(id, ids)`` for each distinct key of ``keys`` that is in the store: its token ids, found by the index."""
    wanted = keys.select(F.col(key).cast("long").alias("id")).where("id is not null").distinct()
    # A shard's ends are two small columns; keys meet only the shards whose range holds them.
    near = wanted.join(F.broadcast(store.select("shard", "first_key", "last_key")), F.expr("id between first_key and last_key"))
    asked = near.groupBy("shard").agg(F.collect_list("id").alias("asked"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard, ids = Shard(row), np.array(row["asked"], dtype=np.int64)
                for k, n in zip(ids.tolist(), shard.number(ids).tolist()):
                    if n >= 0:
                        yield pa.RecordBatch.from_pydict({"id": [k], "ids": [shard.document(n)[1].astype(np.int32)]})

    return store.join(asked, "shard").mapInArrow(read, "id long, ids array<int>")
