"""Exact token counts at every prefix of a text, for byte-pair models with a score per piece.

A byte-pair encoding is valid exactly when every pair of neighbouring pieces is valid, that is, when
encoding the two pieces' joined text gives the same two pieces.  So the last piece of each prefix, and with
it the prefix's count, follows from earlier prefixes: ``count[i] = count[i - len(piece)] + 1`` for the one
piece that ends at ``i`` and fits the last piece before it.  One pass over a text gives the counts of all its
prefixes, and truncation or budget questions are look-ups.

No piece of such a model spans the start of a word (a blank after a non-blank), so the count at the end of a
word is the count before it plus the word's own.  Whole texts are counted this way over their words, each new
word being counted once per worker with the recurrence above, which also serves prefixes that end inside a word.
"""

from __future__ import annotations

import bisect
import re
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from jobprep.llm.rows import collector_paused, text_runs

BLANK = "▁"  # stands for a space inside pieces
WORD_START = re.compile(f"{BLANK}(?<=[^{BLANK}]{BLANK})")
WORDS_KEPT = 600_000  # words whose counts a worker keeps before it drops those out of use
TEXT_AT_ONCE = 16_000_000  # characters of text whose words are looked up together, or one longer text


class PrefixCounter:
    """Token counts of prefixes under one sentencepiece byte-pair model with byte fallback."""

    def __init__(self, model_file: str):
        import sentencepiece

        sp = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.scores = {
            sp.id_to_piece(i): sp.get_score(i)
            for i in range(sp.get_piece_size())
            if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i))
        }
        self.longest = max(map(len, self.scores))
        inner = next((p for p in self.scores if re.search(f"[^{BLANK}]{BLANK}", p)), None)
        if inner:
            raise ValueError(f"pieces of this model span words: {inner!r}")
        self.fits = lru_cache(maxsize=500_000)(self._fits)
        self.totals: dict[str, int] = {}

    def _merge(self, text: str) -> list[str]:
        """Pieces of a short text: join the neighbours with the best score, leftmost first, until none joins."""
        parts = list(text)
        while True:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = self.scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if at < 0:
                return parts
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _fits(self, left: str, right: str) -> bool:
        return self._merge(left + right) == [left, right]

    def word_counts(self, word: str) -> list[int]:
        """``counts[i]``: tokens of ``word[:i]``, for a word with its leading blanks."""
        scores, fits, longest = self.scores, self.fits, self.longest
        counts, last = [0], [""]
        for end in range(1, len(word) + 1):
            for start in range(max(0, end - longest), end):
                piece = word[start:end]
                if piece in scores and (not start or not last[start] or fits(last[start], piece)):
                    counts.append(counts[start] + 1)
                    last.append(piece)
                    break
            else:  # a character without a piece is spelled in bytes and joins nothing
                counts.append(counts[end - 1] + len(word[end - 1].encode("utf-8", "surrogatepass")))
                last.append("")
        return counts

    @staticmethod
    def split(text: str) -> list[str]:
        """Words of a text, each without the one blank before it (the library puts one before the first)."""
        words = text.split(" ")
        if "" in words or BLANK in text:  # runs of blanks belong to the word after them
            return WORD_START.split(text.replace(" ", BLANK))
        return words

    def learn(self, texts: list[str]) -> None:
        """Count the words of some texts that are not known yet."""
        words = set().union(*map(self.split, texts))
        if len(self.totals) > WORDS_KEPT:  # keep what is still in use
            self.totals = {w: n for w in words if (n := self.totals.get(w))}
        self.totals[""] = self.word_counts(BLANK)[-1]  # the library adds no blank to an empty text
        self.totals.update((w, self.word_counts(BLANK + w)[-1]) for w in words.difference(self.totals))

    def word_totals(self, text: str) -> list[int]:
        """Tokens of each word of a text; the sum of the first n is the count of the prefix they make up."""
        words = self.split(text) if text else []
        try:
            return [self.totals[w] for w in words]
        except KeyError:
            self.learn([text])
            return [self.totals[w] for w in words]

    def count(self, text: str) -> int:
        """Tokens of a whole text."""
        return sum(self.word_totals(text))

    def prefix_counts(self, text: str) -> list[int]:
        """``counts[i]``: tokens of ``text[:i]``, for every ``i`` from 0 to the text's length."""
        counts, before = [0], 0
        for at, word in enumerate(self.split(text) if text else []):
            own = self.word_counts(BLANK + word)
            counts += [before + n for n in own[1 if at else 2 :]]
            before += own[-1]
        return counts

    def within(self, text: str, budget: int) -> tuple[int, int]:
        """Tokens of ``text``, and its most leading characters that take at most ``budget`` tokens."""
        totals = self.word_totals(text)
        whole = sum(totals)
        if whole <= budget:
            return whole, len(text)
        if budget < 1:
            return whole, 0
        before = list(accumulate(totals, initial=0))
        at = bisect.bisect_right(before, budget - 1) - 1  # the last word of which a part fits
        words = self.split(text)
        own = self.word_counts(BLANK + words[at])
        part = max(i for i, n in enumerate(own) if before[at] + n <= budget)
        return whole, sum(map(len, words[:at])) + at - 1 + part


@lru_cache(maxsize=2)
def counter(model_file: str) -> PrefixCounter:
    """The worker's own counter for a model file, read once."""
    return PrefixCounter(model_file)


def token_budget(text: Column, model_file: str, budget: int) -> Column:
    """``struct<n_tokens, fitting_chars>`` per text: its exact token count without begin and end tokens, and
    the length in characters of its longest prefix that takes at most ``budget`` tokens.  Null counts as empty.

    ``model_file`` is a sentencepiece model that every worker can read.
    """

    @F.arrow_udf("n_tokens long, fitting_chars long")
    def count(texts: pa.Array) -> pa.Array:
        prefixes, rows = counter(model_file), []
        for run in text_runs(texts, TEXT_AT_ONCE):
            with collector_paused():
                prefixes.learn(run)
                rows += [prefixes.within(x, budget) for x in run]
        return pa.StructArray.from_arrays(
            [pa.array([r[i] for r in rows], type=pa.int64()) for i in (0, 1)], names=["n_tokens", "fitting_chars"]
        )

    return count(text)
