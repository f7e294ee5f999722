"""Penalized linear regression on normalized features, from per-group moment statistics.

Features are centred by their fitting mean and divided by the L2 norm of the centred
column; the intercept is not penalized. Three objectives are supported:

* ridge:        sum (y - Xw - b)^2 + a * ||w||^2
* lasso:        sum (y - Xw - b)^2 / (2n) + a * ||w||_1
* elastic net:  sum (y - Xw - b)^2 / (2n) + a * r * ||w||_1 + a * (1 - r) / 2 * ||w||^2

Spark computes, in one ``groupBy`` over the rows, each group's count, means and population
covariances (numerically stable merge formulas, combined map-side). Everything a fit or a
held-out score needs follows from those few numbers per group: fitting on "all folds but
f" merges the other folds' moments, and a held-out error is a quadratic form in the
held-out fold's moments. The driver only ever holds k small matrices, whatever the row
count, and no fit is repeated per candidate penalty as a Spark job.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALPHAS = [0.0001, 0.001, 0.01, 0.1, 1.0, 10.0, 100.0]
L1_RATIOS = [0.1, 0.5, 0.9, 0.95, 0.99, 1.0]


@dataclass
class Moments:
    """Count, mean vector and population covariance matrix of [features..., label]."""

    n: float
    mean: np.ndarray
    cov: np.ndarray

    @staticmethod
    def merge(parts: Sequence["Moments"]) -> "Moments":
        parts = [p for p in parts if p.n > 0]
        n = float(sum(p.n for p in parts))
        if n == 0:
            dim = 0
            return Moments(0.0, np.zeros(dim), np.zeros((dim, dim)))
        mean = sum(p.n * p.mean for p in parts) / n
        m2 = sum(p.n * (p.cov + np.outer(p.mean - mean, p.mean - mean)) for p in parts)
        return Moments(n, mean, m2 / n)


def moments_by_group(
    df: DataFrame, features: Sequence[str], label: str, group: str | None = None
) -> dict[object, Moments]:
    """Per-group moments of [features..., label], computed by Spark in one aggregation."""
    cols = list(features) + [label]
    d = len(cols)
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.avg(F.col(c).cast("double")).alias(f"_m{i}") for i, c in enumerate(cols)]
    for i in range(d):
        for j in range(i, d):
            aggs.append(
                F.covar_pop(F.col(cols[i]).cast("double"), F.col(cols[j]).cast("double")).alias(
                    f"_c{i}_{j}"
                )
            )
    grouped = df.groupBy(group) if group else df.groupBy()
    out: dict[object, Moments] = {}
    for row in grouped.agg(*aggs).collect():
        n = float(row["_n"])
        if n == 0:
            continue
        mean = np.array([row[f"_m{i}"] for i in range(d)], dtype=float)
        cov = np.zeros((d, d))
        for i in range(d):
            for j in range(i, d):
                cov[i, j] = cov[j, i] = row[f"_c{i}_{j}"] or 0.0
        out[row[group] if group else None] = Moments(n, mean, cov)
    return out


@dataclass
class LinearFit:
    """A fitted model on the original feature scale: prediction = intercept + coef . x."""

    intercept: float
    coef: np.ndarray

    def heldout_sse(self, m: Moments) -> float:
        """Sum of squared errors of this model over rows with moments ``m``."""
        p = len(self.coef)
        mean_err = m.mean[p] - self.intercept - float(self.coef @ m.mean[:p])
        var_err = m.cov[p, p] - 2 * float(self.coef @ m.cov[:p, p]) + float(self.coef @ m.cov[:p, :p] @ self.coef)
        return m.n * (max(var_err, 0.0) + mean_err**2)

    def heldout_mse(self, m: Moments) -> float:
        return self.heldout_sse(m) / m.n

    def heldout_r2(self, m: Moments) -> float:
        p = len(self.coef)
        sst = m.n * m.cov[p, p]
        sse = self.heldout_sse(m)
        if sst <= 0:
            return 1.0 if sse <= 0 else float("-inf")
        return 1.0 - sse / sst


def _standardized(m: Moments):
    p = len(m.mean) - 1
    n = m.n
    xs = m.cov[:p, :p] * n  # centred Gram matrix
    xy = m.cov[:p, p] * n
    norms = np.sqrt(np.clip(np.diag(xs), 0.0, None))
    active = norms > 1e-12 * max(1.0, float(norms.max(initial=0.0)))
    scale = np.where(active, norms, 1.0)
    gram = xs / np.outer(scale, scale)
    corr = xy / scale
    gram[~active, :] = 0.0
    gram[:, ~active] = 0.0
    corr[~active] = 0.0
    return gram, corr, scale, active


def _to_original(m: Moments, w: np.ndarray, scale: np.ndarray) -> LinearFit:
    p = len(w)
    coef = w / scale
    intercept = float(m.mean[p] - coef @ m.mean[:p])
    return LinearFit(intercept, coef)


def fit_ridge(m: Moments, alpha: float) -> LinearFit:
    """Exact ridge solution: (G + a I) w = c on the normalized features."""
    gram, corr, scale, active = _standardized(m)
    p = len(corr)
    w = np.zeros(p)
    if active.any():
        idx = np.flatnonzero(active)
        a = gram[np.ix_(idx, idx)] + alpha * np.eye(len(idx))
        w[idx] = np.linalg.solve(a, corr[idx])
    return _to_original(m, w, scale)


def fit_elastic_net(
    m: Moments, alpha: float, l1_ratio: float = 1.0, tol: float = 1e-12, max_iter: int = 1_000_000
) -> LinearFit:
    """Coordinate descent on the Gram form of the elastic-net objective (lasso at r = 1)."""
    gram, corr, scale, active = _standardized(m)
    n = m.n
    p = len(corr)
    w = np.zeros(p)
    l1 = alpha * l1_ratio * n
    l2 = alpha * (1.0 - l1_ratio) * n
    for _ in range(max_iter):
        biggest = 0.0
        for j in range(p):
            if not active[j]:
                continue
            rho = corr[j] - gram[j] @ w + gram[j, j] * w[j]
            new = np.sign(rho) * max(abs(rho) - l1, 0.0) / (gram[j, j] + l2)
            biggest = max(biggest, abs(new - w[j]))
            w[j] = new
        if biggest <= tol * max(1.0, float(np.abs(w).max(initial=0.0))):
            break
    return _to_original(m, w, scale)


def fit_lasso(m: Moments, alpha: float, **kw) -> LinearFit:
    return fit_elastic_net(m, alpha, 1.0, **kw)


def cv_ridge(folds: dict[object, Moments], alphas: Sequence[float] = ALPHAS) -> list[dict]:
    """Mean held-out R^2 per penalty; the highest wins, the smaller penalty on ties."""
    rows = []
    for a in alphas:
        scores = []
        for f, held in folds.items():
            train = Moments.merge([m for g, m in folds.items() if g != f])
            scores.append(fit_ridge(train, a).heldout_r2(held))
        rows.append({"alpha": float(a), "mean_r2": float(np.mean(scores))})
    best = max(rows, key=lambda r: (r["mean_r2"], -r["alpha"]))
    for r in rows:
        r["chosen"] = r is best
    return rows


def cv_elastic_net(
    folds: dict[object, Moments],
    alphas: Sequence[float] = ALPHAS,
    l1_ratios: Sequence[float] = (1.0,),
) -> list[dict]:
    """Mean held-out MSE per (penalty, mix); lowest wins, ties to larger a, then smaller r."""
    rows = []
    trains = {f: Moments.merge([m for g, m in folds.items() if g != f]) for f in folds}
    for a in alphas:
        for r in l1_ratios:
            mses = [fit_elastic_net(trains[f], a, r).heldout_mse(held) for f, held in folds.items()]
            rows.append({"alpha": float(a), "l1_ratio": float(r), "mean_mse": float(np.mean(mses))})
    best = min(rows, key=lambda x: (x["mean_mse"], -x["alpha"], x["l1_ratio"]))
    for x in rows:
        x["chosen"] = x is best
    return rows
