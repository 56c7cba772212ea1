"""Isolation forest for one numeric column (Liu, Ting and Zhou, 2008).

Training is bounded: each of ``n_trees`` trees sees ``m = min(256, n)`` rows,
drawn from one hash-ordered pool of at most ``n_trees * m`` rows, so the training
input never grows with the table.  Trees are grown in parallel, one group per
tree (``applyInPandas``).  The forest (at most ``n_trees * (2m - 1)`` nodes) is
then shipped to every task and the whole table is scored with a vectorised
pandas UDF.  Outliers are the scores strictly above the interpolated
``1 - contamination`` percentile.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from jobprep.operators.stats import global_quantiles, one_row, sized

EULER_GAMMA = 0.5772156649015329
NODE_SCHEMA = "tree int, node int, split double, left int, right int, depth int, size long"


def average_path(n) -> np.ndarray:
    """Expected path length of an unsuccessful search in a binary tree of ``n`` points."""
    n = np.asarray(n, dtype=float)
    out = np.zeros_like(n)
    big = n > 2
    out[n == 2] = 1.0
    out[big] = 2.0 * (np.log(n[big] - 1.0) + EULER_GAMMA) - 2.0 * (n[big] - 1.0) / n[big]
    return out


def grow_tree(values: np.ndarray, tree: int, seed: int, max_depth: int) -> list[tuple]:
    """Grow one isolation tree on a 1-D sample; returns its nodes (leaves have ``left = -1``)."""
    rng = np.random.default_rng([seed, tree])
    nodes: list[list] = []

    def build(x: np.ndarray, depth: int) -> int:
        idx = len(nodes)
        nodes.append([tree, idx, 0.0, -1, -1, depth, int(len(x))])
        if depth >= max_depth or len(x) <= 1 or x.min() == x.max():
            return idx
        split = rng.uniform(x.min(), x.max())
        left = build(x[x < split], depth + 1)
        right = build(x[x >= split], depth + 1)
        nodes[idx][2:5] = [float(split), left, right]
        return idx

    build(np.asarray(values, dtype=float), 0)
    return [tuple(n) for n in nodes]


def fit_forest(df: DataFrame, value: str, key: str, n_trees: int = 100, sample: int = 256,
               seed: int = 42) -> tuple[DataFrame, int]:
    """Grow the forest; returns its node table and the per-tree sample size ``m``."""
    vals = df.where(F.col(value).isNotNull()).select(key, F.col(value).cast("double").alias("v"))
    n = one_row(vals, F.count(F.lit(1)).alias("n"))["n"]
    m = min(sample, n)
    if m == 0:
        return df.sparkSession.createDataFrame([], NODE_SCHEMA), 0
    pool = vals.orderBy(F.xxhash64(F.lit(seed), F.col(key)), key).limit(n_trees * m)
    # Each tree draws its own m rows from the pool (at most n_trees * m rows, times n_trees trees).
    per_tree = pool.select("*", F.explode(F.sequence(F.lit(0), F.lit(n_trees - 1))).alias("tree"))
    w = Window.partitionBy("tree").orderBy(F.xxhash64(F.lit(seed), F.col("tree"), F.col(key)), key)
    drawn = per_tree.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= m)
    max_depth = int(math.ceil(math.log2(max(m, 2))))

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        t = int(pdf["tree"].iloc[0])
        return pd.DataFrame(grow_tree(pdf["v"].to_numpy(), t, seed, max_depth),
                            columns=["tree", "node", "split", "left", "right", "depth", "size"])

    nodes = drawn.select("tree", "v").groupBy("tree").applyInPandas(grow, NODE_SCHEMA)
    return nodes, m


def score_forest(df: DataFrame, value: str, nodes: DataFrame, m: int, out: str = "score") -> DataFrame:
    """Add the anomaly score ``2^(-mean path / c(m))`` of every non-null value."""
    rows = nodes.orderBy("tree", "node").collect()  # bounded: n_trees * (2m - 1) nodes
    trees: dict[int, list] = {}
    for r in rows:
        trees.setdefault(r["tree"], []).append(r)
    packed = []
    for t in sorted(trees):
        ns = trees[t]
        leaf = np.array([x["left"] < 0 for x in ns])
        packed.append((
            np.array([x["split"] for x in ns]), np.array([x["left"] for x in ns]),
            np.array([x["right"] for x in ns]), leaf,
            np.array([x["depth"] for x in ns], dtype=float) + np.where(leaf, average_path([x["size"] for x in ns]), 0),
        ))
    norm = float(average_path([m])[0]) or 1.0

    @pandas_udf("double")
    def anomaly(v: pd.Series) -> pd.Series:
        x = v.to_numpy(dtype=float)
        total = np.zeros(len(x))
        for split, left, right, leaf, length in packed:
            node = np.zeros(len(x), dtype=int)
            while True:
                inner = ~leaf[node]
                if not inner.any():
                    break
                nxt = np.where(x < split[node], left[node], right[node])
                node = np.where(inner, nxt, node)
            total += length[node]
        res = np.power(2.0, -(total / max(len(packed), 1)) / norm)
        return pd.Series(np.where(np.isnan(x), np.nan, res))

    return df.withColumn(out, F.when(F.col(value).isNotNull(), anomaly(F.col(value).cast("double"))))


def flag_isolation_forest(df: DataFrame, value: str, key: str, contamination: float = 0.05,
                          n_trees: int = 100, seed: int = 42) -> DataFrame:
    """Rows with a value, their forest score and ``outlier`` = score above the cut."""
    nodes, m = fit_forest(df, value, key, n_trees=n_trees, seed=seed)
    rows = df.where(F.col(value).isNotNull())
    # The score depends on the value alone, so each distinct value is scored once and saved.
    scores = sized(score_forest(rows.select(value).distinct(), value, nodes, m))
    scored = rows.join(scores, value).select(*df.columns, "score")
    q = global_quantiles(scored, "score", [1.0 - contamination])
    cut = q[0] if q else None
    return scored.withColumn("outlier", F.coalesce(F.col("score") > F.lit(cut), F.lit(False)))
