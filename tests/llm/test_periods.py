"""Periodic runs against a search of every period, on made-up texts."""

import random

from pyspark.sql import functions as F

from jobprep.llm import periods


def runs_by_trying_all(words, least=6):
    found, n = [], len(words)
    for q in range(1, n // 4 + 1):
        start = 0
        while start + q < n:
            end = start
            while end + q < n and words[end] == words[end + q]:
                end += 1
            own = words[start : end + q]
            if end > start and len(own) >= max(least, 4 * q) and not any(own[r:] == own[:-r] for r in range(1, q)):
                found.append((start, len(own), q))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def texts(draw):
    yield from [None, "", " \t\n", "a", "a a a a a", "a a a a a a", " a b " * 9, "é 漢字 " * 2000, "x " * 5000 + "y"]
    for _ in range(250):
        words = []
        for _ in range(draw.randint(0, 4)):
            period = [f"w{draw.randrange(draw.choice([1, 2, 50]))}" for _ in range(draw.choice([1, 2, 3, 7, 8, 9, 15, 16, 17, 31, 32, 40]))]
            words += (period * 8)[: int(len(period) * draw.uniform(0.5, 7))]
        yield " ".join(words)


def test_runs_and_collapsed_texts(spark):
    rows = list(texts(random.Random(5)))
    table = spark.createDataFrame([(i, t, 0) for i, t in enumerate(rows)], "doc_id long, text string, runs int")
    found = {r.doc_id: r.p for r in table.select("doc_id", periods.periodic_runs(F.col("text")).alias("p")).collect()}
    for i, text in enumerate(rows):
        words = [w.decode() for w in (text or "").encode().split()]
        exact = runs_by_trying_all(words) if len(words) < 3000 else [tuple(r) for r in found[i].runs]
        gone = {k for start, length, q in exact for k in range(start + q, start + length)}
        assert found[i].n_words == len(words) and [tuple(r) for r in found[i].runs] == exact
        assert found[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)
    assert [tuple(r) for r in found[7].runs] == [(0, 4000, 2)] and found[8].collapsed == "x y"
    assert table.limit(0).select(periods.periodic_runs(F.col("text"))).count() == 0
