"""Find stretches of text that repeat one period, and cut them down to it.

A run is a stretch of words with smallest period q, at least ``4 q`` and at least ``least`` words long, that no
neighbouring word extends.  Periods below ``SHORT`` words are found by comparing all words with those q places on.
For longer ones there is a scale for each doubling of w: a run with a period from w to 2w - 1 contains windows of w
grams, each of 2w words, whose smallest hash repeats exactly one period later.  So only such minimizers with an equal
one at that distance are compared word by word, in both directions, up to the run's ends.  Equal words always have
equal hashes, so no run is missed, and the comparison keeps out chance matches.

Many texts are searched together, each followed by a mark of its own that equals no word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from jobprep.llm.rows import text_slices

TIMES = 4  # a run holds its period at least so often; the search by scales relies on it
SHORT = 8
TEXT_AT_ONCE = 8_000_000  # bytes of text searched together, or one longer text


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """Smallest or largest of every ``width`` successive values; ``width`` is a power of two."""
    span = 1
    while span < width:
        values = pick(values[:-span], values[span:])
        span *= 2
    return values


def _stretches(at: np.ndarray) -> Iterator[tuple[int, int]]:
    """First and last of each group of successive numbers."""
    if len(at):
        breaks = np.flatnonzero(np.diff(at) > 1)
        yield from zip(at[np.append(0, breaks + 1)].tolist(), at[np.append(breaks, len(at) - 1)].tolist())


def _matching(a: np.ndarray, b: np.ndarray) -> int:
    """How many values at the start of both are equal."""
    at, step, most = 0, 64, min(len(a), len(b))
    while at < most:
        same = a[at : min(at + step, most)] == b[at : min(at + step, most)]
        if not same.all():
            return at + int(same.argmin())
        at, step = at + len(same), step * 2
    return most


def _seeds(words: np.ndarray, starts: np.ndarray, longest: int) -> Iterator[tuple[int, int]]:
    """``(place, distance)`` of minimizers that repeat at the distance of a possible period, by scale.

    ``starts`` holds where each text starts, and the end.
    """
    sizes = np.diff(starts)
    place = np.arange(len(words))
    factor = np.uint64(0x9E3779B97F4A7C15)
    with np.errstate(over="ignore"):
        gram = (words.astype(np.uint64) + np.uint64(1)) * factor
        gram ^= gram >> np.uint64(31)
        width, scale = 1, SHORT
        while TIMES * scale <= longest:
            while width < 2 * scale:
                gram = gram * factor + np.append(gram[width:], np.zeros(min(width, len(gram)), dtype=np.uint64))
                gram ^= gram >> np.uint64(29)
                factor, width = factor * factor + np.uint64(2), width * 2
            kept = np.repeat(sizes > TIMES * scale, sizes)  # shorter texts have no such run
            if not kept.all():
                place, gram, sizes = place[kept], gram[kept], sizes[sizes > TIMES * scale]
            lowest = _sliding(gram, scale, np.minimum)
            edge = np.zeros(scale - 1, dtype=np.uint64)
            chosen = np.flatnonzero(_sliding(np.concatenate((edge, lowest, edge)), scale, np.maximum) == gram)
            chosen = chosen[np.argsort(gram[chosen], kind="stable")]
            apart = np.diff(chosen)
            near = np.flatnonzero((gram[chosen[1:]] == gram[chosen[:-1]]) & (apart >= scale) & (apart < 2 * scale))
            yield from sorted(zip(place[chosen[near]].tolist(), apart[near].tolist()))
            scale *= 2


def _smallest(words: np.ndarray, period: int) -> bool:
    """Whether a stretch with this period has no smaller one, which would divide it."""
    rest, factor = period, 2
    while rest > 1:
        if rest % factor:
            factor = factor + 1 if factor * factor <= rest else rest
            continue
        part = period // factor
        if _matching(words, words[part:]) == len(words) - part:
            return False
        while rest % factor == 0:
            rest //= factor
    return True


def find_runs(words: np.ndarray, starts: np.ndarray, least: int = 6) -> np.ndarray:
    """``(start, length, period)`` of every run, sorted by start and period.

    ``words`` holds the numbers of all texts' words, each text followed by a number of its own.  ``starts`` holds
    where each text starts, and the end.
    """
    longest = int(np.diff(starts).max(initial=0)) - 1
    found = []
    for q in range(1, min(SHORT, longest // TIMES + 1)):
        need = max(least, TIMES * q) - q
        at = np.flatnonzero(words[q:] == words[:-q])
        found += [(a, b + 1 - a + q, q) for a, b in _stretches(at) if b + 1 - a >= need]
    reached: dict[int, int] = {}  # by distance, where the last stretch compared ends
    for at, q in _seeds(words, starts, longest):
        if at < reached.get(q, 0):
            continue
        after = _matching(words[at:], words[at + q :])
        before = _matching(words[:at][::-1], words[q : at + q][::-1])
        reached[q] = at + after
        if before + after + q >= max(least, TIMES * q):
            found.append((at - before, before + after + q, q))
    runs = [r for r in found if _smallest(words[r[0] : r[0] + r[1]], r[2])]
    return np.array(sorted(runs, key=lambda r: (r[0], r[2])), dtype=np.int64).reshape(-1, 3)


def _search(texts: pa.Array, least: int) -> pa.StructArray:
    split = pc.ascii_split_whitespace(texts.fill_null(""))
    words, offsets = split.flatten(), split.offsets.to_numpy().astype(np.int64)
    offsets = offsets - offsets[0]
    real = pc.not_equal(words, "").to_numpy(zero_copy_only=False)  # blanks at a text's ends leave empty strings
    offsets = np.concatenate(([0], np.cumsum(real)))[offsets]
    words = words.filter(pa.array(real)).dictionary_encode()
    n = len(offsets) - 1
    # The marks after the texts are numbered on from the words.
    numbers = np.insert(words.indices.to_numpy().astype(np.int64), offsets[1:], len(words.dictionary) + np.arange(n))
    starts = offsets + np.arange(n + 1)
    runs = find_runs(numbers, starts, least)
    text = np.searchsorted(starts, runs[:, 0], side="right") - 1
    gone = np.zeros(len(numbers), dtype=bool)
    gone[starts[1:] - 1] = True
    for start, length, period in runs.tolist():
        gone[start + period : start + length] = True
    kept = np.concatenate(([0], np.cumsum(~gone)))[starts]
    left = words.dictionary.take(pa.array(numbers[~gone]))
    collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(kept, pa.int32()), left), " ")
    own = [pa.array(c) for c in (runs[:, 0] - starts[text], runs[:, 1], runs[:, 2])]
    listed = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(n + 1)), pa.int32()),
                                      pa.StructArray.from_arrays(own, names=["start", "length", "period"]))
    return pa.StructArray.from_arrays([pa.array(np.diff(offsets)), listed, collapsed], names=["n_words", "runs", "collapsed"])


def periodic_runs(text: Column, least: int = 6) -> Column:
    """``struct<n_words, runs: array<struct<start, length, period>>, collapsed>`` per text.

    Words are runs of characters other than ASCII white space, numbered from 0.  ``runs`` is sorted by start and
    period.  ``collapsed`` has the words, joined by one blank, without those that a run repeats: of every run only the
    first period stays, unless another run repeats it.  Null counts as empty, which has no words and no runs.
    """

    @F.arrow_udf("n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
    def search(texts: pa.Array) -> pa.Array:
        parts = [_search(part, least) for _, part in text_slices(texts, TEXT_AT_ONCE)]
        return pa.concat_arrays(parts) if parts else _search(texts, least)

    return search(text)
