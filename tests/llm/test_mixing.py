import random

import numpy as np

from jobprep.llm import mixing


def plain_targets(sizes, weights, most=3):
    """Shares of the total by weight; what is over ``most`` times a source's size is shared out again."""
    full = set()
    while True:
        left = sum(sizes.values()) - sum(most * sizes[s] for s in full)
        open_weight = sum(weights[s] for s in sizes if s not in full)
        target = {s: most * sizes[s] if s in full else left * weights[s] / open_weight for s in sizes}
        above = {s for s in sizes if s not in full and target[s] > most * sizes[s]}
        if not above:
            return target
        full |= above


def test_each_source_comes_near_its_target(spark):
    # Made-up texts of 1 to some thousands of words; source "b" is so small that it stops at three times its size.
    draw = random.Random(5)
    rows, sizes = [], {}
    for source, n in (("a", 60), ("b", 4), ("c", 40), (None, 25)):
        for _ in range(n):
            words = 1 + int(draw.lognormvariate(4, 1.2))
            rows.append((len(rows), "w " * words, source))
            sizes[source] = sizes.get(source, 0) + words
    mix = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), [1.0, 2.0, 3.0]).collect()
    target = plain_targets(sizes, {"a": 1, "b": 2, "c": 3, None: 1})
    assert target["b"] == 3 * sizes["b"]
    for source in sizes:
        own = [r for r in mix if r.source == source]
        assert all(abs(r.target - target[source]) < 1e-6 * target[source] and r.source_size == sizes[source] for r in own)
        assert abs(sum(r.size * r.copies for r in own) - target[source]) <= 20


def test_long_documents_are_drawn_as_often_as_expected():
    sizes = np.array([900] * 3 + [40, 60, 75, 90] * 50 + [0, 0])
    chances = np.full(len(sizes), 0.3)
    drawn = np.array([mixing.cube(chances, sizes, random.Random(i), True) for i in range(600)])
    assert set(np.unique(drawn)) == {0.0, 1.0}
    assert np.abs(drawn @ sizes - chances @ sizes).max() <= 40
    assert abs(drawn[:, :3].mean() - 0.3) < 0.05 and abs(drawn[:, 3:203].mean() - 0.3) < 0.02


def test_flights_without_landing_keep_the_expected_words():
    sizes = np.random.default_rng(3).integers(0, 3000, 2000)
    chances = np.full(2000, 0.6)
    after = mixing.cube(chances, sizes, random.Random(1), False)
    assert abs(after @ sizes - chances @ sizes) < 1e-3 and ((after > 0) & (after < 1)).sum() <= 2 * 13
    assert len(mixing.cube(np.array([]), np.array([]), random.Random(1), True)) == 0
