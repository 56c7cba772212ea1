"""Token ids of many texts at once, for vocabularies whose words end in a suffix.

No token spans white space, so each distinct piece of text between blanks is encoded once per batch and its ids are
copied to all its places.  ``tiktoken`` merges the pieces: the end of a word is a blank there, which no word contains.
Pieces with other than plain Latin characters, and those that may hold special tokens, go to the ``tokenizers``
library itself.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Letters and digits of the first 256 code points, and contractions, as the vocabulary's word pattern has them.
LETTER = "A-Za-zªµºÀ-ÖØ-öø-ÿ"
DIGIT = "0-9²³¹¼½¾"
WORD = re.compile(f"\n|'s|'t|'re|'ve|'m|'ll|'d|[{LETTER}]+|[{DIGIT}]|[^\n {LETTER}{DIGIT}]+")
NOT_PLAIN = r"[^!-~ª²³µ¹º¼-ÿ]|<\|"
# The word pattern of the files that can be read, to which ``WORD`` is equal on plain text.
SUPPORTED = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


class WordEncoder:
    """Encodes texts like ``Tokenizer.from_file(path)`` without added special tokens."""

    def __init__(self, tokenizer_file: str):
        import tiktoken
        from tokenizers import Tokenizer

        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        model, end = spec["model"], spec["model"].get("end_of_word_suffix")
        if not end or spec["pre_tokenizer"]["pretokenizers"][0]["pattern"] != {"Regex": SUPPORTED}:
            raise ValueError(f"{tokenizer_file} does not split words as this encoder does")
        self.library = Tokenizer.from_file(tokenizer_file)
        letters, special = _byte_letters(), {t["content"] for t in spec["added_tokens"]}
        ranks = {}
        for token, i in model["vocab"].items():
            if token not in special:
                body = token.removesuffix(end)
                ranks[bytes(letters[c] for c in body) + (b" " if body != token else b"")] = i
        self.merges = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})
        self.border = ranks[b"\n "]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after the other, and where each text's ids end.  Null counts as empty."""
        split = pc.ascii_split_whitespace(texts.fill_null(""))
        pieces = split.flatten().dictionary_encode()
        flat, stops = self._distinct(pieces.dictionary)
        at = pieces.indices.to_numpy()
        starts = np.concatenate(([0], stops[:-1]))
        sizes = (stops - starts)[at]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        places = np.repeat(starts[at] - ends[:-1], sizes) + np.arange(ends[-1])
        offsets = split.offsets.to_numpy()
        return flat[places], ends[offsets[1:] - offsets[0]]

    def _distinct(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The same for pieces without ASCII white space."""
        if not len(pieces):
            return np.zeros(0, dtype=np.uint32), np.zeros(0, dtype=np.int64)
        odd = pc.match_substring_regex(pieces, NOT_PLAIN).to_numpy(zero_copy_only=False)
        plain = pc.if_else(pa.array(odd), "", pieces)
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(plain)], pa.int32()), plain), "\n")[0].as_py()
        ids = self.merges.encode_to_numpy(" ".join(WORD.findall(joined.lower() + "\n")) + " ")
        borders = np.flatnonzero(ids == self.border)
        flat = np.delete(ids, borders)
        stops = borders - np.arange(len(borders))
        if not odd.any():
            return flat, stops
        sizes = np.diff(stops, prepend=0)
        found = [e.ids for e in self.library.encode_batch(pieces.filter(pa.array(odd)).to_pylist(), add_special_tokens=False)]
        own = np.array([len(ids) for ids in found])
        into = np.repeat(stops[odd], own)  # odd pieces have no ids yet: put theirs where they stand
        flat = np.insert(flat, into, np.array([i for ids in found for i in ids], dtype=flat.dtype))
        sizes[odd] = own
        return flat, np.cumsum(sizes)


def _byte_letters() -> dict[str, int]:
    """The byte that each printable character of a byte-level vocabulary stands for."""
    from tokenizers import pre_tokenizers

    spell, letters = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False), {}
    for code in range(0x800):  # these characters' UTF-8 forms hold every byte that text can have up to 0xDF
        for byte, shown in zip(chr(code).encode(), spell.pre_tokenize_str(chr(code))[0][0]):
            letters[shown] = byte
    rest = sorted(set(pre_tokenizers.ByteLevel.alphabet()) - set(letters), key=ord)
    return letters | dict(zip(rest, sorted(set(range(256)) - set(letters.values()))))


@lru_cache(maxsize=2)
def encoder(tokenizer_file: str) -> WordEncoder:
    """The worker's own encoder for a tokenizer file, read once."""
    return WordEncoder(tokenizer_file)
