"""The rolling backtest against fits on the rows themselves, and selection of keys by position."""

from __future__ import annotations

import numpy as np
import pytest

from salescast.operators import linear
from salescast.operators.aggregates import KEY
from salescast.operators.features import FEATURES, LABEL
from salescast.operators.folds import assign_folds, keys_at
from salescast.plans import linear_models
from salescast.plans.preparation import prepare


def test_keys_at_positions(spark):
    rows = sorted({(i * 7 % 5, i * 11 % 13, i) for i in range(300)})
    df = spark.createDataFrame(rows[::-1], "a int, b long, c long")
    wanted = [0, 1, 59, 60, 61, 150, 299]
    assert keys_at(df, ["a", "b", "c"], wanted) == [rows[p] for p in wanted]
    assert keys_at(df, ["a", "b", "c"], []) == []
    few = assign_folds(df.limit(3), ["a", "b", "c"], 5)
    assert sorted(r.fold for r in few.collect()) == [0, 1, 2]
    assert assign_folds(df.limit(0), ["a", "b", "c"], 5).count() == 0


def direct_moments(rows: np.ndarray) -> linear.Moments:
    return linear.Moments(len(rows), rows.mean(0), np.cov(rows.T, bias=True))


def test_backtest_matches_direct_fits(spark, small):
    stored = prepare(spark, small).fitting_rows
    data = stored.select(*KEY, *[c for c in FEATURES if c not in KEY], LABEL).toPandas().sort_values(KEY)
    found = {(r.date_block_num, r.model): r for r in linear_models.rolling_backtest(spark, small).collect()}
    assert len(found) == 12 * 5 and {m for m, _ in found} == set(range(22, 34))
    for month in (22, 33):
        fit, held = data[data.date_block_num < month], data[data.date_block_num == month]
        x, y = held[FEATURES].to_numpy(float), held[LABEL].to_numpy(float)
        folds = np.array_split(fit[[*FEATURES, LABEL]].to_numpy(float), 5)
        fits = linear_models.best_fits({i: direct_moments(f) for i, f in enumerate(folds)})
        wanted = {name: f.intercept + x @ f.coef for name, f in fits.items()} | {"train_mean": fit[LABEL].mean()}
        last = data[data.date_block_num == month - 1].set_index(["shop_id", "item_id"])[LABEL]
        wanted["last_month"] = last.reindex(held.set_index(["shop_id", "item_id"]).index).fillna(0).to_numpy()
        for model, prediction in wanted.items():
            assert found[month, model].n == len(held)
            assert found[month, model].rmse == pytest.approx(float(np.sqrt(np.mean((y - prediction) ** 2))), rel=1e-6)


def test_later_months_change_no_earlier_score(spark, small):
    rows = prepare(spark, small).fitting_rows
    early, all_rows = linear_models.backtest(rows.where("date_block_num <= 25"), [24, 25, 26]), linear_models.backtest(rows, [24, 25])
    assert [x[:3] for x in early] == [x[:3] for x in all_rows]
    assert [x[3] for x in early] == pytest.approx([x[3] for x in all_rows])
