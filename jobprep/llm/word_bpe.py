"""Byte-pair encoding and decoding of whole partitions through an index of pair occurrences.

The words of many texts are laid out in one array of symbols.  An index maps each mergeable pair to all its
positions, whichever word they are in.  Ranks are applied in ascending order, each to all positions of its
pair at once, and the pairs that a merge creates or destroys update the index.  A rank that is passed never
comes back, because a merge's result has a later rank than its parts.

The vocabulary comes from a ``tokenizers`` JSON file whose words end in a suffix.  That library's own
normaliser and word splitter prepare any text that is not plain Latin, and special tokens are found first.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from jobprep.llm.rows import collector_paused, text_runs

NEVER = np.iinfo(np.int32).max
CHUNKS_KEPT = 250_000  # space-separated pieces of text whose encoding a worker keeps
TEXT_AT_ONCE = 6_000_000  # characters of text encoded together, or one longer text
IDS_AT_ONCE = 1_500_000  # the same where only ids are wanted
IDS_KEPT = 48_000_000  # bytes of memory for pieces of text and their ids that a worker keeps then

# Letters and digits of the first 256 code points, and contractions, as the vocabulary's word pattern has them.
LETTER = "A-Za-zªµºÀ-ÖØ-öø-ÿ"
DIGIT = "0-9²³¹¼½¾"
PLAIN = re.compile(r"[!-~ª²³µ¹º¼-ÿ]*")
PLAIN_WORD = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{LETTER}]+|[{DIGIT}]|[^{LETTER}{DIGIT}]+")


class PairIndexEncoder:
    """Encodes texts like ``Tokenizer.from_file(path)`` without added special tokens."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.library = Tokenizer.from_file(tokenizer_file)
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.vocab, self.end = model["vocab"], model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.find_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        pairs = np.array([(self.vocab[a], self.vocab[b]) for a, b in merges], dtype=np.int64)
        made = np.array([self.vocab[a + b] for a, b in merges], dtype=np.int32)
        keys = pairs[:, 0] << 32 | pairs[:, 1]
        order = np.argsort(keys, kind="stable")
        self.pair_keys, self.pair_ranks = keys[order], order.astype(np.int32)
        self.made, self.twins = made, pairs[:, 0] == pairs[:, 1]
        self.tokens = {i: t for t, i in (self.vocab | self.special).items()}
        spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.bytes = str.maketrans({b: self._spelled(spell, b) for b in range(256)})
        # Ids of single byte characters, inside a word and at its end.
        self.inner, self.final = np.zeros((2, 512), dtype=np.int32)
        for c in pre_tokenizers.ByteLevel.alphabet():
            self.inner[ord(c)], self.final[ord(c)] = self.vocab[c], self.vocab[c + self.end]
        self.words: dict[str, tuple[int, str, str]] = {}
        self.chunks: dict[str, tuple[int, str, str]] = {}
        self.chunk_ids: dict[str, bytes] = {}
        self.chunk_bytes = 0

    @staticmethod
    def _spelled(spell, byte: int) -> str:
        """The printable character that stands for one byte."""
        text = chr(byte) if byte < 128 else None
        if text is None:  # take the byte's character from a two-byte code point that contains it
            lead = byte if 0xC2 <= byte <= 0xDF else 0xC2
            if byte >= 0xC0 and lead != byte:
                return "\0"  # no such byte in the first 2,048 code points; plain texts never need it
            tail = 0x80 if lead == byte else byte
            shown = spell.pre_tokenize_str(bytes([lead, tail]).decode())[0][0]
            return shown[0 if lead == byte else 1]
        return spell.pre_tokenize_str(text)[0][0]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NEVER)

    def merge(self, words: list[str]) -> list[np.ndarray]:
        """Token ids of each word, given in the vocabulary's byte characters."""
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        ends = np.cumsum(sizes)
        total = int(ends[-1]) if len(ends) else 0
        letters = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)
        last = ends[sizes > 0] - 1
        ids = self.inner[letters]
        ids[last] = self.final[letters[last]]
        after = np.arange(1, total + 2, dtype=np.int64)
        before = np.arange(-1, total, dtype=np.int64)
        after[last] = total  # one slot past the end stands for "no neighbour"
        before[np.concatenate(([0], last + 1))[: len(last)]] = total
        ids = np.append(ids, np.int32(-1))
        rank = np.full(total + 1, NEVER, dtype=np.int32)
        inner = np.flatnonzero(after[:total] < total)
        rank[inner] = self._ranks(ids[inner], ids[after[inner]])

        # The index: positions by rank, first those of the layout, then those that merges add.
        found = inner[rank[inner] < NEVER]
        found = found[np.argsort(rank[found], kind="stable")]
        ranks, starts = np.unique(rank[found], return_index=True)
        stops = np.append(starts[1:], len(found))
        index = {int(r): found[a:b] for r, a, b in zip(ranks, starts, stops)}
        added: dict[int, list[int]] = {}
        heap = sorted(index)
        while heap:
            r = heapq.heappop(heap)
            at = index.pop(r, None)
            if r in added:
                more = np.array(added.pop(r), dtype=np.int64)
                at = more if at is None else np.concatenate((at, more))
            elif at is None:
                continue
            at = at[rank[at] == r]
            if not len(at):
                continue
            if self.twins[r]:  # in a run of one symbol, pairs overlap: take every other one from the left
                at, taken = np.unique(at), set()
                at = np.array([p for p in at.tolist() if before[p] not in taken and not taken.add(p)])
            gone = after[at]
            ids[at] = self.made[r]
            ids[gone] = -1
            rank[gone] = NEVER
            beyond = after[gone]
            after[at] = beyond
            before[beyond] = at
            left = before[at]
            both = np.concatenate((at, left[left < total]))
            new = np.where(after[both] < total, self._ranks(ids[both], ids[after[both]]), NEVER)
            rank[both] = new
            open_pairs = np.flatnonzero(new < NEVER)
            for q, p in zip(new[open_pairs].tolist(), both[open_pairs].tolist()):
                if q in added:
                    added[q].append(p)
                else:
                    added[q] = [p]
                    if q not in index:
                        heapq.heappush(heap, q)
        kept = ids[:total] >= 0
        counts = np.concatenate(([0], np.cumsum(kept)))[np.concatenate(([0], ends))]
        flat = ids[:total][kept]
        return [flat[a:b] for a, b in zip(counts[:-1].tolist(), counts[1:].tolist())]

    def split(self, chunk: str) -> list[str | int]:
        """Words of a piece of text in byte characters, and ids of special tokens, in order."""
        if "<|" in chunk and len(parts := self.find_special.split(chunk)) > 1:
            return [w for p in parts for w in ([self.special[p]] if p in self.special else self.split(p))]
        if PLAIN.fullmatch(chunk):
            words = PLAIN_WORD.findall(chunk.lower())
            return words if chunk.isascii() else [w.encode().decode("latin-1").translate(self.bytes) for w in words]
        return [w for w, _ in self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(chunk))]

    def _learn(self, chunks: set[str]) -> None:
        """Add the encodings of new pieces of text: token count, ids and tokens, each joined by spaces."""
        split = {c: self.split(c) for c in chunks}
        new = list({w for ws in split.values() for w in ws if type(w) is str}.difference(self.words))
        names, tokens = self.names, self.tokens
        for word, ids in zip(new, self.merge(new)):
            ids = ids.tolist()
            self.words[word] = len(ids), " ".join([names[i] for i in ids]), " ".join([tokens[i] for i in ids])
        for i in self.special.values():
            self.words[i] = 1, str(i), tokens[i]
        known = self.words
        for chunk, words in split.items():
            if len(words) == 1:
                self.chunks[chunk] = known[words[0]]
            else:
                found = [known[w] for w in words]
                self.chunks[chunk] = (
                    sum(f[0] for f in found), " ".join([f[1] for f in found]), " ".join([f[2] for f in found])
                )

    @property
    def names(self) -> dict[int, str]:
        return _names(len(self.tokens))

    def encode(self, texts: list[str]) -> list[tuple[int, str, str]]:
        """Per text: its token count, its ids joined by spaces, and its tokens joined by spaces.

        The latter is how the library decodes the ids of a vocabulary that has no decoder.  No word spans
        white space, so texts are put together from the encodings of their space-separated pieces.
        """
        pieces = [t.replace("\n", " ").split(" ") for t in texts]
        used = set().union(*pieces)
        if len(self.chunks) > CHUNKS_KEPT:  # keep what is still in use
            self.chunks = {c: f for c in used if (f := self.chunks.get(c))}
            self.words = {}
        self._learn(used.difference(self.chunks))
        chunks, out = self.chunks, []
        for words in pieces:
            found = [f for w in words if (f := chunks[w])[0]]
            out.append((sum([f[0] for f in found]), " ".join([f[1] for f in found]), " ".join([f[2] for f in found])))
        return out

    def encode_ids(self, texts: list[str]) -> list[bytes]:
        """Per text its ids alone, as 32-bit integers.  Much less is kept for them than for ``encode``."""
        pieces = [t.replace("\n", " ").split(" ") for t in texts]
        used = set().union(*pieces)
        if self.chunk_bytes > IDS_KEPT:
            self.chunk_ids, self.chunk_bytes = {}, 0
        split = {c: self.split(c) for c in used.difference(self.chunk_ids)}
        words = list({w for ws in split.values() for w in ws if type(w) is str})
        ids = {w: found.tobytes() for w, found in zip(words, self.merge(words))}
        ids |= {i: np.int32(i).tobytes() for i in self.special.values()}
        for chunk, own in split.items():
            self.chunk_ids[chunk] = found = b"".join([ids[w] for w in own])
            self.chunk_bytes += len(chunk) + len(found) + 180  # two objects and their place in the table
        known = self.chunk_ids
        return [b"".join([known[c] for c in own]) for own in pieces]


@lru_cache(maxsize=2)
def _names(n: int) -> dict[int, str]:
    return {i: str(i) for i in range(n)}


@lru_cache(maxsize=2)
def encoder(tokenizer_file: str) -> PairIndexEncoder:
    """The worker's own encoder for a tokenizer file, read once."""
    return PairIndexEncoder(tokenizer_file)


def _encoded_runs(texts: pa.Array, tokenizer_file: str) -> Iterator[list[tuple[int, str, str]]]:
    own = encoder(tokenizer_file)
    for run in text_runs(texts, TEXT_AT_ONCE):
        with collector_paused():
            yield own.encode(run)


def encoded(text: Column, tokenizer_file: str) -> Column:
    """``struct<ids: array<int>, decoded: string>`` per text: its token ids without added special tokens, and
    what they decode to.  Null counts as empty, which has no tokens."""

    @F.arrow_udf("ids array<int>, decoded string")
    def encode(texts: pa.Array) -> pa.Array:
        flat, sizes, decoded = [], [0], []
        for run in _encoded_runs(texts, tokenizer_file):
            flat += [np.array(ids.split(), dtype=np.int32) for _, ids, _ in run]
            sizes += [n for n, _, _ in run]
            decoded += [tokens for _, _, tokens in run]
        ids = pa.ListArray.from_arrays(
            pa.array(np.cumsum(sizes), type=pa.int32()),
            pa.array(np.concatenate(flat) if flat else [], type=pa.int32()),
        )
        return pa.StructArray.from_arrays([ids, pa.array(decoded, type=pa.string())], names=["ids", "decoded"])

    return encode(text)


def token_ids(text: Column, tokenizer_file: str) -> Column:
    """``array<int>`` per text: its token ids as in ``encoded``, without building what they decode to."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        own, found = encoder(tokenizer_file), []
        for run in text_runs(texts, IDS_AT_ONCE):
            with collector_paused():
                found += own.encode_ids(run)
        ends = np.cumsum([0] + [len(ids) // 4 for ids in found])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), dtype=np.int32)))

    return encode(text)


def encoded_digests(text: Column, tokenizer_file: str) -> Column:
    """As ``encoded``, but only the digests of both results, taken where they are made:
    ``struct<n_tokens, ids_sha256, decoded_sha256>``, the ids in decimal and joined by one space."""

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def encode(texts: pa.Array) -> pa.Array:
        rows = [
            (n, hashlib.sha256(ids.encode()).hexdigest(), hashlib.sha256(tokens.encode()).hexdigest())
            for run in _encoded_runs(texts, tokenizer_file) for n, ids, tokens in run
        ]
        kinds = {"n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string()}
        return pa.StructArray.from_arrays(
            [pa.array([r[i] for r in rows], type=t) for i, t in enumerate(kinds.values())], names=list(kinds)
        )

    return encode(text)
