"""Nearest sets by shared elements, through an inverted index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobprep.context import reliable_checkpoint


def nearest_sets(sets: list[np.ndarray], queries: list[int], members: np.ndarray, wanted: int) -> Iterator[list[tuple[int, float]]]:
    """For each query, the sets most similar to it with a similarity over 0, until they hold ``wanted`` members.

    ``sets`` are distinct and hold numbers of elements, sorted.  No others are as similar as those with one element more
    or one less.  These are looked up by sums of random 64-bit numbers, one for each element, and are often enough.
    Else the query's elements are counted in every set that holds any of them.
    """
    sizes = np.array([len(s) for s in sets])
    owner, element = np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets)
    by_element = np.argsort(element, kind="stable")
    starts = np.searchsorted(element[by_element], np.arange(element.max() + 2))
    holders = [owner[by_element[a:b]] for a, b in zip(starts[:-1], starts[1:])]
    numbers = np.random.default_rng(0).integers(1, 2**63, element.max() + 1, dtype=np.uint64)[element]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    whole = np.add.reduceat(numbers, ends[:-1])
    less = np.repeat(whole, sizes) - numbers  # the sums without each element
    by_whole, by_less = np.argsort(whole), np.argsort(less)
    wholes, lesses = whole[by_whole], less[by_less]
    for q in queries:
        n, without = sizes[q], less[ends[q]:ends[q + 1]]
        larger = owner[by_less[np.searchsorted(lesses, whole[q]):np.searchsorted(lesses, whole[q], "right")]]
        at = np.minimum(np.searchsorted(wholes, without), len(sets) - 1)
        smaller = by_whole[at[wholes[at] == without]]
        close = np.concatenate([[q], larger, smaller])
        held = np.cumsum(members[close])
        if held[-1] >= wanted:
            enough = int(np.searchsorted(held, wanted)) + 1
            alike = np.repeat([1.0, n / (n + 1), (n - 1) / n], [1, len(larger), len(smaller)])
            yield list(zip(close[:enough].tolist(), alike[:enough].tolist()))
            continue
        shared = np.bincount(np.concatenate([holders[e] for e in sets[q]]), minlength=len(sets))
        found = np.flatnonzero(shared)
        alike = shared[found] / (n + sizes[found] - shared[found])
        if len(found) > wanted:
            best = np.argpartition(-alike, wanted)[:wanted]
            found, alike = found[best], alike[best]
        order = np.argsort(-alike, kind="stable")
        order = order[: int(np.searchsorted(np.cumsum(members[found[order]]), wanted)) + 1]
        yield list(zip(found[order].tolist(), alike[order].tolist()))


def most_similar(items: DataFrame, key: str, group: list[str], elements: str, k: int = 5, sets_per_task: int = 2_000) -> DataFrame:
    """``(key, rank, similar, similarity)``: up to ``k`` others of the same group with the most similar ``elements``.

    Similarity is the number of common elements by the number in either.  ``elements`` is an array of distinct values
    that aren't null; rows with an empty one match nothing.  Equal sets of a group are compared once, and ``k + 1`` of
    their rows stand for them all.  The sets of a large group are searched in parts of ``sets_per_task``, which are spread
    over tasks by their number: small tables of sets may take long to search.
    """
    rows = items.where(F.size(elements) > 0).select(key, *group, F.array_sort(elements).alias("_set"))
    by_set = [*group, "_set"]
    few = rows.withColumn("_n", F.row_number().over(Window.partitionBy(*by_set).orderBy(key))).where(F.col("_n") <= k + 1)
    sets = reliable_checkpoint(few.groupBy(*by_set).agg(F.collect_list(key).alias("_keys")))
    parts = sets.groupBy(*group).agg(F.ceil(F.count(F.lit(1)) / sets_per_task).cast("int").alias("_parts"))
    n_tasks = min(max(parts.agg(F.sum("_parts").alias("n")).first().n or 1, 1), 4_000)
    joined = sets.join(parts, group)
    asked = F.pmod(F.xxhash64("_set"), F.col("_parts")).cast("int")
    index = joined.select(*by_set, "_keys", asked.alias("_asked"), F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("_part"))

    def search(own: pd.DataFrame) -> pd.DataFrame:
        codes: dict[str, int] = {}
        numbered = [np.array(sorted(codes.setdefault(e, len(codes)) for e in s)) for s in own["_set"]]
        queries = np.flatnonzero((own["_asked"] == own["_part"]).to_numpy()).tolist()
        keys = own["_keys"].tolist()
        members = np.array([len(x) for x in keys])
        found = [[{"key": int(x), "similarity": alike} for s, alike in near for x in keys[s]][: 2 * k + 2]
                 for near in nearest_sets(numbered, queries, members, k + 1)]
        return own.iloc[queries][by_set].assign(_near=found)

    kinds = dict(sets.dtypes)
    ddl = ", ".join(f"`{c}` {kinds[c]}" for c in by_set) + ", _near array<struct<key:long,similarity:double>>"
    near = index.repartition(n_tasks, *group, "_part").groupBy(*group, "_part").applyInPandas(search, ddl)
    others = F.slice(F.filter("_near", lambda x: x["key"] != F.col(key)), 1, k)
    out = rows.join(near, by_set).select(key, F.posexplode(others).alias("_at", "_x"))
    return out.select(key, (F.col("_at") + 1).cast("int").alias("rank"), F.col("_x.key").alias("similar"), F.col("_x.similarity").alias("similarity"))
