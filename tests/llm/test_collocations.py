"""Phrase mining against a count of every phrase, on made-up texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from jobprep.llm import collocations


def ranked_by_counting_all(rows, least, top):
    counts, total, found = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n\v\f\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    for lang, own in counts.items():
        frequent = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        covered = {p[i : i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                   if 100 * a >= 80 * own[p[i : i + k]]}
        scored = []
        for p, a in frequent.items():
            if p not in covered:
                score, k = min((2_000_000 * a // (own[p[:k]] + own[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(6)
    words = ["the", "of", "The", "river", "É", "é", "new", "york", "x y", "漢字"] + [f"w{i}" for i in range(40)]
    weights = [60, 40, 20] + [6] * 7 + [1] * 40
    made = [" ".join(w + draw.choice(["", "", "", ",", ".\n", "\t"]) for w in draw.choices(words, weights, k=draw.randint(1, 200))) for _ in range(120)]
    phrase = "New York city hall"
    texts = [None, "", " . ", phrase] + made + [f"{t} {phrase}" for t in made[:40]] + made[:3]
    return [([None, "en", "und", "de"][i % 4], t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("rows_per_bucket", [2_000_000, 300, 20])  # 300 and 20: frequent words split over buckets
def test_phrases_match_a_count_of_all(spark, rows, rows_per_bucket):
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, phrase int").repartition(4)
    found = collocations.collocations(docs, least=5, top=60, rows_per_bucket=rows_per_bucket).collect()
    assert sorted(map(tuple, found)) == ranked_by_counting_all(rows, 5, 60)


def test_no_documents_give_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_light_partitions_are_abandoned():
    key = np.array([5, 1, 5, 9, 5, 1, 7, 7], dtype=np.uint64)
    rows, sizes = collocations._equal_partitions(key, np.array([6, 2]), np.array([1, 1, 1, 9, 1, 1, 1, 1]), 3)
    assert sorted(map(tuple, (sorted(r.tolist()) for r in np.split(rows, np.cumsum(sizes)[:-1])))) == [(0, 2, 4), (3,)]
