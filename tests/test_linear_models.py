"""Moment-based linear fits and fold searches against direct NumPy solutions on the rows."""

from __future__ import annotations

import numpy as np
import pytest

from salescast.operators import linear
from salescast.operators.features import FEATURES, LABEL
from salescast.plans import linear_models
from salescast.plans.preparation import prepare


@pytest.fixture(scope="module")
def rows(spark, small):
    p = prepare(spark, small)
    data = p.fitting_rows.orderBy("date_block_num", "shop_id", "item_id").select(*FEATURES, LABEL).collect()
    arr = np.array([[float(v) for v in r] for r in data])
    return p, arr[:, :4], arr[:, 4]


def _normalized(x):
    mu = x.mean(axis=0)
    xc = x - mu
    norms = np.linalg.norm(xc, axis=0)
    norms[norms == 0] = 1.0
    return mu, norms, xc / norms


def ridge_direct(x, y, a):
    mu, norms, z = _normalized(x)
    w = np.linalg.solve(z.T @ z + a * np.eye(z.shape[1]), z.T @ (y - y.mean()))
    coef = w / norms
    return y.mean() - mu @ coef, coef


def enet_direct(x, y, a, r, iters=20000):
    """Plain coordinate descent over the rows (no Gram matrix)."""
    mu, norms, z = _normalized(x)
    yc = y - y.mean()
    n, p = z.shape
    w = np.zeros(p)
    resid = yc.copy()
    for _ in range(iters):
        old = w.copy()
        for j in range(p):
            resid += z[:, j] * w[j]
            rho = z[:, j] @ resid
            w[j] = np.sign(rho) * max(abs(rho) - n * a * r, 0) / (z[:, j] @ z[:, j] + n * a * (1 - r))
            resid -= z[:, j] * w[j]
        if np.max(np.abs(w - old)) < 1e-14:
            break
    coef = w / norms
    return y.mean() - mu @ coef, coef


def folds_of(n, k=5):
    sizes = [n // k + (1 if i < n % k else 0) for i in range(k)]
    return np.repeat(np.arange(k), sizes)


def test_ridge_matches_direct_solution(rows):
    p, x, y = rows
    m = linear_models.all_moments(p.fitting_rows)
    fit = linear.fit_ridge(m, 1.0)
    b, coef = ridge_direct(x, y, 1.0)
    assert fit.intercept == pytest.approx(b, rel=1e-8, abs=1e-8)
    assert fit.coef == pytest.approx(coef, rel=1e-7, abs=1e-10)


@pytest.mark.parametrize("a,r", [(0.0001, 1.0), (0.001, 0.5), (0.01, 0.9)])
def test_elastic_net_matches_direct_solution(rows, a, r):
    p, x, y = rows
    m = linear_models.all_moments(p.fitting_rows)
    fit = linear.fit_elastic_net(m, a, r)
    b, coef = enet_direct(x, y, a, r)
    assert fit.coef == pytest.approx(coef, rel=1e-6, abs=1e-9)
    assert fit.intercept == pytest.approx(b, rel=1e-7)


def test_ridge_search_matches_direct_cross_validation(spark, small, rows):
    _, x, y = rows
    fold = folds_of(len(y))
    expected = []
    for a in linear.ALPHAS:
        scores = []
        for f in range(5):
            tr, te = fold != f, fold == f
            b, coef = ridge_direct(x[tr], y[tr], a)
            pred = b + x[te] @ coef
            scores.append(1 - np.sum((y[te] - pred) ** 2) / np.sum((y[te] - y[te].mean()) ** 2))
        expected.append(np.mean(scores))
    got = {r.alpha: (r.mean_r2, r.chosen) for r in linear_models.ridge_alpha_search(spark, small).collect()}
    for a, e in zip(linear.ALPHAS, expected):
        assert got[a][0] == pytest.approx(e, rel=1e-8)
    best = linear.ALPHAS[int(np.argmax(expected))]
    assert got[best][1] and sum(v[1] for v in got.values()) == 1


def test_lasso_search_matches_direct_cross_validation(spark, small, rows):
    _, x, y = rows
    fold = folds_of(len(y))
    expected = []
    for a in linear.ALPHAS:
        mses = []
        for f in range(5):
            tr, te = fold != f, fold == f
            b, coef = enet_direct(x[tr], y[tr], a, 1.0, iters=5000)
            mses.append(np.mean((y[te] - b - x[te] @ coef) ** 2))
        expected.append(np.mean(mses))
    got = {r.alpha: r.mean_mse for r in linear_models.lasso_alpha_search(spark, small).collect()}
    for a, e in zip(linear.ALPHAS, expected):
        assert got[a] == pytest.approx(e, rel=1e-7)


def test_forecast_has_one_row_per_template_id(spark, small):
    out = linear_models.ridge_fixed_alpha_forecast(spark, small)
    template = spark.read.parquet(f"{small}/submission_template.parquet")
    assert out.count() == template.count()
    assert out.select("ID").distinct().count() == template.count()
    assert out.columns == ["ID", "item_cnt_month"]
