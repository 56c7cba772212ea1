"""Nearest neighbours with an inverted multi-index.

Vectors are cut in two halves, and each half is quantised with its own centroids, so k centroids per half give k * k
cells.  A query visits cells in order of its summed distance to the two centroids, taken from a heap, until they
hold the wanted share of all vectors.  The vectors in those cells are then ranked by their true distance.

The centroids are fitted on at most ``fit_rows`` vectors, and every vector is indexed.  In data with little structure
true neighbours lie in many cells: ``share`` trades work for recall.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobprep.llm.rows import saved

CENTROIDS = 64  # per half; a row of cells is then a mask of 64 bits
BLOCK = 4_000_000  # distances computed together


def usable(rows: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is not null, empty or zero and has only finite components."""
    v = F.col(vector)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(v.isNotNull() & (F.size(v) > 0) & finite & F.exists(v, lambda x: x != 0))


def centroids(points: np.ndarray, k: int, seed: int = 3, rounds: int = 15) -> np.ndarray:
    """k-means centres of a sample; fewer if there are fewer distinct points."""
    rng = np.random.default_rng(seed)
    distinct = np.unique(points, axis=0)
    centres = distinct[rng.permutation(len(distinct))[:k]]
    for _ in range(rounds):
        own = squared(points, centres).argmin(axis=1)
        size = np.bincount(own, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, own, points)
        centres = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], centres)
    return centres


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of ``a`` and ``b``, up to rounding."""
    return (a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)[None, :]


def visited(near: np.ndarray, far: np.ndarray, counts: np.ndarray, wanted: float) -> np.ndarray:
    """Cells to search, as one mask of second-half centroids per first-half centroid.

    ``near`` and ``far`` are a query's distances to the centroids of each half.  Cells come off the heap in order of
    their sum; taking one opens the next in its row, and the next row when it is the first.
    """
    rows, cols = np.argsort(near, kind="stable"), np.argsort(far, kind="stable")
    masks, held = [0] * len(near), 0
    heap = [(near[rows[0]] + far[cols[0]], 0, 0)]
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        r, c = int(rows[i]), int(cols[j])
        masks[r] |= 1 << c
        held += counts[r, c]
        if j + 1 < len(cols):
            heapq.heappush(heap, (near[r] + far[cols[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(rows):
            heapq.heappush(heap, (near[rows[i + 1]] + far[cols[0]], i + 1, 0))
    return np.array(masks, dtype=np.uint64).view(np.int64)


def _matrix(vectors) -> np.ndarray:
    return np.stack([np.asarray(v, dtype=np.float64) for v in vectors])


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector: str = "embedding",
            share: float = 0.5, fit_rows: int = 20_000, rows_per_task: int = 20_000) -> DataFrame:
    """``(query_id, rank, id, score)``: the ``k`` nearest vectors found per query by Euclidean distance.

    A query never finds its own id.  Equal distances go to the smaller id.  Unusable vectors (see ``usable``), null
    ids and vectors of another length than most take no part, neither as queries nor as candidates.
    """
    def clean(rows: DataFrame) -> DataFrame:
        found = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"))
        return usable(found.where("id is not null"), "v")

    # Beyond k + 1 equal vectors, those with larger ids are never among the k nearest of anything.
    same = Window.partitionBy("v").orderBy("id")
    entries = clean(vectors).withColumn("_n", F.row_number().over(same)).where(F.col("_n") <= k + 1).drop("_n")
    sample = entries.orderBy(F.xxhash64("id"), "id").limit(fit_rows).toArrow()["v"].to_pylist()
    schema = "query_id long, rank int, id long, score double"
    if not sample:
        return vectors.sparkSession.createDataFrame([], schema)
    sizes = [len(v) for v in sample]
    length = max(set(sizes), key=sizes.count)
    points = _matrix([v for v in sample if len(v) == length])
    half = max(1, length // 2)
    first = centroids(points[:, :half], CENTROIDS)
    second = centroids(points[:, half:], CENTROIDS) if length > 1 else np.zeros((1, 0))

    @F.arrow_udf("c1 int, c2 int")
    def cell(v: pa.Array) -> pa.Array:
        x = _matrix(v.to_pylist()) if len(v) else np.zeros((0, length))
        own = [squared(x[:, :half], first).argmin(axis=1), squared(x[:, half:], second).argmin(axis=1)]
        return pa.StructArray.from_arrays([pa.array(c, type=pa.int32()) for c in own], names=["c1", "c2"])

    indexed = saved(entries.where(F.size("v") == length).select("id", "v", cell("v").alias("cell")).select("id", "v", "cell.*"), "index")
    counts = np.zeros((len(first), len(second)), dtype=np.int64)
    for c1, c2, n in indexed.groupBy("c1", "c2").count().collect():  # at most one row per cell
        counts[c1, c2] = n
    wanted = max(share * counts.sum(), 20 * k)

    @F.arrow_udf("array<long>")
    def route(v: pa.Array) -> pa.Array:
        x = _matrix(v.to_pylist()) if len(v) else np.zeros((0, length))
        near, far = squared(x[:, :half], first), squared(x[:, half:], second)
        return pa.array([visited(a, b, counts, wanted) for a, b in zip(near, far)], type=pa.list_(pa.int64()))

    asked = clean(queries).where(F.size("v") == length)
    blocks = max(1, math.ceil(asked.count() / rows_per_task))
    parts = F.element_at(F.array(*[F.lit(max(1, math.ceil(n / rows_per_task))) for n in counts.sum(axis=1)]), F.col("c1") + 1)
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    # A row of cells is split in parts and queries in blocks; every part meets every block once.
    searched = (
        asked.select("id", "v", block.alias("block"), F.posexplode(route("v")).alias("c1", "mask")).where("mask <> 0")
        .withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
    )
    held = indexed.withColumn("part", F.pmod(F.xxhash64("id"), parts).cast("int")).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def rank(q: pd.DataFrame, e: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(q) and len(e):
            x, ids, c2 = _matrix(e["v"]), e["id"].to_numpy(), e["c2"].to_numpy().astype(np.uint64)
            step = max(1, BLOCK // len(e))
            for at in range(0, len(q), step):
                part = q.iloc[at : at + step]
                y, own = _matrix(part["v"]), part["id"].to_numpy()
                d = squared(y, x)
                masks = part["mask"].to_numpy().view(np.uint64)
                d[((masks[:, None] >> c2[None, :]) & np.uint64(1)) == 0] = np.inf
                d[own[:, None] == ids[None, :]] = np.inf
                # Rounding can swap near ties, so all within its reach of the k-th are measured exactly.
                kth = np.partition(d, min(k, len(e)) - 1, axis=1)[:, min(k, len(e)) - 1]
                for i, edge in enumerate(kth):
                    at_most = edge + 1e-9 * (1 + abs(edge)) if np.isfinite(edge) else np.finfo(float).max
                    near = np.flatnonzero(d[i] <= at_most)
                    score = np.sqrt(((x[near] - y[i]) ** 2).sum(axis=1))
                    best = np.lexsort((ids[near], score))[:k]
                    found.append(pd.DataFrame({"query_id": own[i], "id": ids[near][best], "score": score[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "id": [], "score": []})

    keys = ["c1", "part", "block"]
    ranked = searched.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInPandas(rank, "query_id long, id long, score double")
    best = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return ranked.withColumn("rank", best).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
