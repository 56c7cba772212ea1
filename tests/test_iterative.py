"""Iterative Bayesian-ridge imputation against an independent NumPy version on raw rows."""

import numpy as np
import pytest

from jobprep.operators.iterative import impute_iterative


def _ridge_raw(X, y, iters=300, tol=1e-3, e=1e-6):
    """Evidence maximisation on raw (centred) rows via SVD."""
    xm, ym = X.mean(0), y.mean()
    Xc, yc = X - xm, y - ym
    _, S, Vt = np.linalg.svd(Xc, full_matrices=False)
    ev = S ** 2
    alpha, lam, old = 1 / (yc.var() + np.finfo(float).eps), 1.0, None
    n = len(y)
    for it in range(iters):
        coef = Vt.T @ ((Vt @ (Xc.T @ yc)) / (ev + lam / alpha))
        rss = np.sum((yc - Xc @ coef) ** 2)
        gamma = np.sum(alpha * ev / (lam + alpha * ev))
        lam = (gamma + 2 * e) / (coef @ coef + 2 * e)
        alpha = (n - gamma + 2 * e) / (rss + 2 * e)
        if it and np.sum(np.abs(old - coef)) < tol:
            break
        old = coef
    coef = Vt.T @ ((Vt @ (Xc.T @ yc)) / (ev + lam / alpha))
    return coef, ym - xm @ coef


def _iterate_raw(M, max_iter=10, tol=1e-3):
    miss = np.isnan(M)
    X = np.where(miss, np.nanmean(M, axis=0), M)
    order = np.argsort(miss.sum(0), kind="stable")
    scale = tol * np.nanmax(np.abs(M))
    for _ in range(max_iter):
        before = X.copy()
        for j in order:
            if not miss[:, j].any():
                continue
            others = [k for k in range(M.shape[1]) if k != j]
            obs = ~miss[:, j]
            coef, b = _ridge_raw(X[obs][:, others], X[obs, j])
            X[miss[:, j], j] = X[miss[:, j]][:, others] @ coef + b
        if np.max(np.abs(X - before)) < scale:
            break
    return X


def test_matches_numpy(spark):
    rng = np.random.default_rng(3)
    lo = rng.uniform(30_000, 150_000, 400).round()
    hi = lo + rng.uniform(5_000, 60_000, 400).round()
    mid = (lo + hi) / 2
    M = np.column_stack([lo, hi, mid])
    M[rng.random(400) < 0.3, 0] = np.nan
    M[rng.random(400) < 0.2, 1] = np.nan
    M[rng.random(400) < 0.1, 2] = np.nan
    rows = [(i, *[None if np.isnan(v) else float(v) for v in M[i]]) for i in range(400)]
    df = spark.createDataFrame(rows, "k long, a double, b double, c double")
    got = {r.k: (r.a, r.b, r.c) for r in impute_iterative(df, "k", ["a", "b", "c"]).collect()}
    want = _iterate_raw(M.copy())
    for i in range(400):
        assert got[i] == pytest.approx(tuple(want[i]), rel=1e-6)
    assert all(got[i][0] == M[i, 0] for i in range(400) if not np.isnan(M[i, 0]))
