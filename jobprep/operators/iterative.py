"""Iterative imputation with Bayesian ridge regression (round-robin over columns).

Start from column means.  Each round regresses every column, least-missing
first, on the current values of the others, using the rows where it was
observed, and refills its missing cells; rounds stop after ``max_iter`` or once
the largest change is below ``tol`` times the largest observed magnitude.

A Bayesian ridge fit needs only the (centred) Gram matrix of the regressors and
target, so each step is one Spark aggregate of shifted sums and products (the
shift by the starting means keeps the sums well conditioned); the evidence
updates for the noise and weight precisions run on the driver on a d-by-d
matrix, and the prediction is a column expression.  The state is checkpointed
every round so the plan does not grow; it carries the round's starting values,
so the change between rounds is one aggregate rather than a join.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobprep.context import reliable_checkpoint
from jobprep.operators.stats import one_row


def bayesian_ridge(xtx: np.ndarray, xty: np.ndarray, yty: float, n: int, max_iter: int = 300,
                   tol: float = 1e-3, a1: float = 1e-6, a2: float = 1e-6, l1: float = 1e-6,
                   l2: float = 1e-6) -> np.ndarray:
    """Coefficients of Bayesian ridge from centred sufficient statistics (evidence maximisation)."""
    eig, vec = np.linalg.eigh(xtx)
    eig = np.clip(eig, 0.0, None)
    proj = vec.T @ xty
    alpha = 1.0 / (yty / n + np.finfo(float).eps)
    lam = 1.0
    coef_old = None

    def solve(alpha_, lam_):
        c = vec @ (proj / (eig + lam_ / alpha_))
        rss = yty - 2 * c @ xty + c @ xtx @ c
        return c, max(rss, 0.0)

    for it in range(max_iter):
        coef, rss = solve(alpha, lam)
        gamma = float(np.sum(alpha * eig / (lam + alpha * eig)))
        lam = (gamma + 2 * l1) / (float(coef @ coef) + 2 * l2)
        alpha = (n - gamma + 2 * a1) / (rss + 2 * a2)
        if it and np.sum(np.abs(coef_old - coef)) < tol:
            break
        coef_old = coef
    return solve(alpha, lam)[0]


def impute_iterative(df: DataFrame, key: str, cols: list[str], max_iter: int = 10, tol: float = 1e-3) -> DataFrame:
    """Fill nulls in ``cols`` by rounds of Bayesian ridge regression of each column on the others."""
    r = one_row(
        df,
        *[F.avg(c).alias(f"m_{c}") for c in cols],
        *[F.count_if(F.col(c).isNull()).alias(f"n_{c}") for c in cols],
        F.max(F.greatest(*[F.abs(F.col(c).cast("double")) for c in cols])).alias("top"),
    )
    means = {c: r[f"m_{c}"] for c in cols}
    scale = (r["top"] or 0.0) * tol
    order = sorted(cols, key=lambda c: (r[f"n_{c}"], cols.index(c)))
    state = df.select(
        key,
        *[F.col(c).isNull().alias(f"_miss_{c}") for c in cols],
        *[F.coalesce(F.col(c).cast("double"), F.lit(means[c]).cast("double")).alias(c) for c in cols],
    )
    state = reliable_checkpoint(state)
    todo = [c for c in order if r[f"n_{c}"] and means[c] is not None]
    prev = {c: f"_prev_{c}" for c in cols}
    for _ in range(max_iter if todo else 0):
        # The round's starting values ride along in the same rows, so the change needs no join.
        state = state.withColumns({prev[c]: F.col(c) for c in cols})
        for c in todo:
            others = [o for o in cols if o != c]
            sh = {o: F.col(o) - F.lit(means[o] or 0.0) for o in cols}
            obs = state.where(~F.col(f"_miss_{c}"))
            aggs = [F.count(F.lit(1)).alias("n"), F.sum(sh[c]).alias("sy"), F.sum(sh[c] * sh[c]).alias("syy")]
            for i, a in enumerate(others):
                aggs += [F.sum(sh[a]).alias(f"sx{i}"), F.sum(sh[a] * sh[c]).alias(f"sxy{i}")]
                for j, b in enumerate(others):
                    if j >= i:
                        aggs.append(F.sum(sh[a] * sh[b]).alias(f"sxx{i}{j}"))
            s = one_row(obs, *aggs)
            n = s["n"]
            if not n:
                continue
            d = len(others)
            mx = np.array([s[f"sx{i}"] / n for i in range(d)])
            my = s["sy"] / n
            xtx = np.zeros((d, d))
            for i in range(d):
                for j in range(i, d):
                    xtx[i, j] = xtx[j, i] = s[f"sxx{i}{j}"] - n * mx[i] * mx[j]
            xty = np.array([s[f"sxy{i}"] - n * mx[i] * my for i in range(d)])
            yty = s["syy"] - n * my * my
            coef = bayesian_ridge(xtx, xty, yty, n)
            # Back to original units: y = means[c] + my + sum coef_i * (x_i - means[o_i] - mx_i).
            base = (means[c] or 0.0) + my
            pred = F.lit(float(base))
            for i, o in enumerate(others):
                pred = pred + F.lit(float(coef[i])) * (F.col(o) - F.lit(float((means[o] or 0.0) + mx[i])))
            state = state.withColumn(c, F.when(F.col(f"_miss_{c}"), pred).otherwise(F.col(c)))
        state = reliable_checkpoint(state)
        change = one_row(
            state, F.max(F.greatest(*[F.abs(F.col(c) - F.col(prev[c])) for c in cols])).alias("d")
        )["d"]
        state = state.drop(*prev.values())
        if change is not None and change < scale:
            break
    return state.select(key, *cols)
