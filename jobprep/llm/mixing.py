"""Mix sources to target weights by balanced sampling with the cube method.

Each source has a target number of words.  A document enters the mix as often as its source's target needs:
``floor(target / size)`` times for certain, and once more with the remaining probability.  Independent draws
would miss the targets, so the cube method decides: it moves the probabilities of undecided documents through
directions that change neither the expected words nor the expected number of documents, until each one is 0 or
1.  At most two documents of each class of sizes stay undecided.  Groups of a large source run apart; what they
leave goes into the next round, until one group per source is left to land, its long documents first.
"""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobprep.llm.rows import fresh, row_key, saved
from jobprep.operators.stats import one_row, ordered_positions

WORD = "[^\\x20\\x09-\\x0D]+"
EXACT = 1e-9
LANDING = 12  # documents of a source that are rounded together at the end


def n_words(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], most: float = 3.0) -> DataFrame:
    """Add ``target`` to one row per ``source`` with its ``source_size``.

    The sources, in code point order and null last, take the weights in turn, again and again.  They share the
    total size by weight, but none gets over ``most`` times its own size: what is over goes to the others by
    weight until none is above.
    """
    at = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("_pos") % len(weights) + 1).cast("int"))
    ranked = saved(
        ordered_positions(sizes, [F.asc_nulls_last("source")], "_pos").withColumn("_weight", at).drop("_pos"), "sources"
    )
    limit, total = F.col("source_size") * most, F.sum("source_size")
    rate, full = 0.0, F.lit(False)
    while True:
        sums = one_row(ranked, total.alias("all"), F.sum(F.when(full, limit)).alias("full"),
                       F.sum(F.when(~full, F.col("_weight"))).alias("open"))
        new = ((sums["all"] or 0) - (sums["full"] or 0.0)) / sums["open"] if sums["open"] else rate
        if new <= rate * (1 + 1e-12):  # sums of doubles may differ in their last bits
            break
        rate = new
        full = limit <= F.col("_weight") * rate
    return ranked.withColumn("target", F.least(limit, F.col("_weight") * rate)).drop("_weight")


def fly(chances: np.ndarray, sizes: np.ndarray, draw: random.Random) -> np.ndarray:
    """Chances after the flight: all 0 or 1 but for at most two.

    Moves keep the sums of chances and of chance times size, and leave every chance as it was on average.
    """
    p, size = chances.tolist(), sizes.tolist()
    held: list[int] = []

    def move(direction: list[float]) -> None:
        up = min((1 - p[i]) / d if d > 0 else p[i] / -d for i, d in zip(held, direction) if d)
        down = min(p[i] / d if d > 0 else (1 - p[i]) / -d for i, d in zip(held, direction) if d)
        step = up if draw.random() * (up + down) < down else -down
        for i, d in zip(held, direction):
            p[i] += step * d
            if p[i] < EXACT:
                p[i] = 0.0
            elif p[i] > 1 - EXACT:
                p[i] = 1.0
        held[:] = [i for i in held if 0 < p[i] < 1]

    for i in range(len(p)):
        if 0 < p[i] < 1:
            held.append(i)
            if len(held) == 3:
                a, b, c = (size[j] for j in held)
                scale = max(abs(b - c), abs(c - a), abs(a - b))
                move([(b - c) / scale, (c - a) / scale, (a - b) / scale] if scale else [1.0, -1.0, 0.0])
    return np.array(p)


def landed(chances: np.ndarray, sizes: np.ndarray, wanted: float, draw: random.Random) -> np.ndarray:
    """Of all ways to round a few chances, the one whose words are nearest to ``wanted``, then whose number is."""
    ways = (np.arange(2 ** len(chances))[:, None] >> np.arange(len(chances)) & 1).astype(float)
    off = np.abs(ways @ sizes - wanted)
    best = np.flatnonzero(off <= off.min() + EXACT)
    number = np.abs(ways[best].sum(axis=1) - chances.sum())
    return ways[draw.choice(best[number == number.min()].tolist())]


def shift(p: np.ndarray, at: np.ndarray, sizes: np.ndarray, words: float) -> float:
    """Change the chances ``p[at]`` so that they expect so many more or fewer words, or as near as they can get.

    Returns the change.  Small ones are linear in ``words``, so they cancel out on average.
    """
    before = p[at]
    for room in (before * (1 - before), 1 - before if words > 0 else before):
        most = (room * sizes).sum()
        if 0 < abs(words) <= most:
            break
    share = np.clip(words / most, -1, 1) if most > 0 else 0.0
    p[at] = np.clip(before + share * room, 0, 1)
    return float(((p[at] - before) * sizes).sum())


def cube(chances: np.ndarray, sizes: np.ndarray, draw: random.Random, land: bool) -> np.ndarray:
    """Chances after flights among documents of like size: all 0 or 1 if they are to ``land``, else nearly all.

    A long document hardly moves against short ones, so each class of sizes, one for every doubling, flies on its
    own, the longest first.  To land, its last two documents are drawn, and the words by which they miss their
    expectation change the chances of all shorter documents a little.  ``LANDING`` of the shorter documents wait
    to the end and are rounded together.
    """
    p, size = np.array(chances, dtype=float), np.asarray(sizes, dtype=float)
    undecided = np.flatnonzero((p > 0) & (p < 1))
    undecided = undecided[np.argsort(-size[undecided], kind="stable")]
    last = np.array([], dtype=int)
    if land:
        worded = undecided[size[undecided] > 0]
        begin = max(0, min(len(worded) // 2, len(worded) - LANDING))
        last = worded[np.unique(np.linspace(begin, len(worded) - 1, LANDING).astype(int))] if len(worded) else last
    flying = np.setdiff1d(undecided, last, assume_unique=True)
    flying = flying[np.argsort(-size[flying], kind="stable")]
    doubling = np.frexp(size)[1]
    missing = 0.0
    for members in np.split(flying, np.flatnonzero(np.diff(doubling[flying])) + 1):
        p[members] = fly(p[members], size[members], draw)
        if not land:
            continue
        shorter = np.concatenate([flying[doubling[flying] < doubling[members[:1]].sum()], last])
        below, above = (p[shorter] * size[shorter]).sum(), ((1 - p[shorter]) * size[shorter]).sum()
        for i in members[(p[members] > 0) & (p[members] < 1)]:
            misses = [missing + (p[i] - taken) * size[i] for taken in (0, 1)]
            over = [max(0.0, miss - above, -miss - below) for miss in misses]  # what shorter documents can't make up for
            taken = int(draw.random() < p[i]) if over[0] == over[1] else int(over[1] < over[0])
            missing, p[i] = misses[taken], taken
        missing -= shift(p, shorter, size[shorter], missing)
    if len(last):
        p[last] = landed(p[last], size[last], (p[last] * size[last]).sum() + missing, draw)
    return p


def sampled(units: DataFrame, seed: int = 1, rows_per_group: int = 20_000) -> DataFrame:
    """Decide the ``chance`` of every row of ``(key, source, size, chance)``: the same rows with ``chosen``, 0 or 1."""

    def decide(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "order"], ascending=[False, True], kind="stable")
        first = rows.iloc[0]
        draw = random.Random(f"{seed} {first['round']} {first['order']}")
        rows["chance"] = cube(rows["chance"].to_numpy(), rows["size"].to_numpy(), draw, bool(first["parts"] == 1))
        return rows

    now, decided, turn = units.withColumn("order", F.xxhash64("key", F.lit(seed))), None, 0
    while True:
        parts = now.groupBy("source").agg(F.ceil(F.count(F.lit(1)) / rows_per_group).cast("int").alias("parts"))
        # One row per source joins the documents' small rows; the planner broadcasts it when it is small.
        grouped = (
            now.join(parts.withColumnRenamed("source", "_of"), F.col("source").eqNullSafe(F.col("_of"))).drop("_of")
            .withColumn("part", F.pmod(F.xxhash64("order", F.lit(turn)), "parts")).withColumn("round", F.lit(turn))
        )
        flown = saved(grouped.groupBy("source", "part").applyInPandas(decide, grouped.schema), "mix")
        done = flown.where("chance in (0.0, 1.0)").select("key", "source", "size", F.col("chance").cast("int").alias("chosen"))
        decided = done if decided is None else decided.union(done)
        now = flown.where("chance not in (0.0, 1.0)").drop("parts", "part", "round")
        if now.isEmpty():
            return decided
        turn += 1


def mix(docs: DataFrame, weights: list[float], id_col: str = "doc_id", text: str = "text", source: str = "source",
        most: int = 3, seed: int = 1) -> DataFrame:
    """How often each document enters the mix: ``key, id, source, size, source_size, target, copies``, one row
    per row of ``docs``.

    ``size`` counts words.  ``key`` is ``row_key`` of id, text and source; rows that share it are taken
    together.  Null ids and a null source are like any other value.  Documents without words cost nothing and
    are drawn like others.  The same rows give the same mix.
    """
    key = row_key(F.col(id_col), F.col(text), F.col(source))
    units = saved(
        docs.select(key.alias("key"), F.col(id_col).alias("id"), F.col(source).cast("string").alias("source"),
                    n_words(F.col(text)).alias("size"))
        .groupBy("key", "id", "source", "size").agg(F.count(F.lit(1)).alias("rows")), "sizes"
    )
    whole = F.col("size") * F.col("rows")
    targets = source_targets(units.groupBy("source").agg(F.sum(whole).alias("source_size")), weights, most)
    ratio = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(most))))
    wanted = targets.select(F.col("source").alias("_of"), "source_size", "target", F.coalesce(ratio, F.lit(1.0)).alias("ratio"))
    drawn = sampled(
        units.join(wanted, F.col("source").eqNullSafe(F.col("_of"))).select(
            F.struct("key", "id", "size", "rows", "source_size", "target", F.floor("ratio").alias("sure")).alias("key"),
            "source", whole.alias("size"), (F.col("ratio") - F.floor("ratio")).alias("chance")), seed
    )
    return drawn.select(
        "key.key", "key.id", "source", "key.size", "key.source_size", "key.target",
        (F.col("key.sure") + F.col("chosen")).cast("int").alias("copies"),
        F.explode(F.sequence(F.lit(1).cast("long"), F.col("key.rows"))).alias("_row"),
    ).drop("_row")


def mixed(docs: DataFrame, weights: list[float], id_col: str = "doc_id", text: str = "text", source: str = "source",
          most: int = 3, seed: int = 1) -> DataFrame:
    """The documents of the mix, each row as often as it is taken, with the columns of ``docs``."""
    key, copies = fresh(docs, "_key"), fresh(docs, "_copies")
    taken = mix(docs, weights, id_col, text, source, most, seed).where("copies > 0")
    taken = taken.select(F.col("key").alias(key), F.col("copies").alias(copies)).distinct()
    keyed = docs.withColumn(key, row_key(F.col(id_col), F.col(text), F.col(source)))
    # ``array_repeat`` and ``explode`` write a row out once per copy.
    return keyed.join(taken, key).withColumn(
        copies, F.explode(F.array_repeat(F.lit(0), F.col(copies)))).select(*docs.columns)
