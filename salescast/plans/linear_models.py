"""Penalized linear forecasts: fixed-penalty ridge, cross-validated ridge, lasso and
elastic net, their penalty searches, coefficients and a held-out check.

All fits come from per-fold moment statistics (one Spark aggregation over the training
rows, see :mod:`salescast.operators.linear`); scoring is a plain column expression, so
forecasting every request is a narrow map inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescast.functions.numeric import linear_combination
from salescast.operators import linear
from salescast.operators.aggregates import KEY, MONTH
from salescast.operators.features import FEATURES, LABEL, VALID_MONTH
from salescast.operators.folds import assign_folds, block_of, fold_sql, fold_starts, keys_at
from salescast.plans.preparation import TRAINING_FEATURES_SQL, Prepared, forecast_path, prepare
from salescast.sources.publish import attach_predictions, publish

FOLDS = 5


def score(df: DataFrame, fit: linear.LinearFit, out: str = "prediction") -> DataFrame:
    """Add the model's prediction as a column expression (NULL when a feature is NULL)."""
    return df.withColumn(out, linear_combination(fit.intercept, dict(zip(FEATURES, fit.coef))))


def forecast_from_fit(p: Prepared, fit: linear.LinearFit, path: str) -> DataFrame:
    scored = score(p.requests, fit)
    return publish(attach_predictions(p.tables.template, scored), path)


def fold_moments(p: Prepared, k: int = FOLDS) -> dict[object, linear.Moments]:
    folded = assign_folds(p.fitting_rows, KEY, k)
    return linear.moments_by_group(folded, FEATURES, LABEL, "fold")


def all_moments(rows: DataFrame) -> linear.Moments:
    return linear.moments_by_group(rows, FEATURES, LABEL)[None]


def ridge_fixed_alpha_forecast(spark: SparkSession, data_dir: str, alpha: float = 1.0) -> DataFrame:
    """From the raw tables: clean, encode, build features, fit ridge at ``alpha``, forecast."""
    p = prepare(spark, data_dir)
    fit = linear.fit_ridge(all_moments(p.fitting_rows), alpha)
    return forecast_from_fit(p, fit, forecast_path(spark, data_dir, "ridge_fixed_alpha"))


def assign_cv_folds(spark: SparkSession, data_dir: str, k: int = FOLDS) -> DataFrame:
    """Five contiguous folds of the complete training rows in (month, shop, item) order."""
    p = prepare(spark, data_dir)
    return assign_folds(p.fitting_rows, KEY, k).select(*KEY, "fold")


def _search_frame(spark: SparkSession, rows: list[dict], schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in rows], schema)


RIDGE_SEARCH_SCHEMA = T.StructType(
    [
        T.StructField("alpha", T.DoubleType()),
        T.StructField("mean_r2", T.DoubleType()),
        T.StructField("chosen", T.BooleanType()),
    ]
)
LASSO_SEARCH_SCHEMA = T.StructType(
    [
        T.StructField("alpha", T.DoubleType()),
        T.StructField("mean_mse", T.DoubleType()),
        T.StructField("chosen", T.BooleanType()),
    ]
)
ELASTIC_SEARCH_SCHEMA = T.StructType(
    [
        T.StructField("alpha", T.DoubleType()),
        T.StructField("l1_ratio", T.DoubleType()),
        T.StructField("mean_mse", T.DoubleType()),
        T.StructField("chosen", T.BooleanType()),
    ]
)


def _chosen(rows: list[dict]) -> dict:
    return next(r for r in rows if r["chosen"])


def ridge_alpha_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean held-out R^2 of each ridge penalty over five folds; the best one marked."""
    rows = linear.cv_ridge(fold_moments(prepare(spark, data_dir)))
    return _search_frame(spark, rows, RIDGE_SEARCH_SCHEMA)


def lasso_alpha_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean held-out MSE of each lasso penalty over five folds; the best one marked."""
    rows = linear.cv_elastic_net(fold_moments(prepare(spark, data_dir)), linear.ALPHAS, [1.0])
    return _search_frame(spark, rows, LASSO_SEARCH_SCHEMA)


def elastic_net_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean held-out MSE of each elastic-net (penalty, mix) over five folds; best marked."""
    rows = linear.cv_elastic_net(
        fold_moments(prepare(spark, data_dir)), linear.ALPHAS, linear.L1_RATIOS
    )
    return _search_frame(spark, rows, ELASTIC_SEARCH_SCHEMA)


def chosen_fits(p: Prepared) -> dict[str, linear.LinearFit]:
    """Ridge, lasso and elastic net refitted on all rows at their cross-validated settings."""
    return best_fits(fold_moments(p))


def best_fits(folds: dict[object, linear.Moments]) -> dict[str, linear.LinearFit]:
    """The three linear models with settings chosen over ``folds``, refitted on all of them."""
    total = linear.Moments.merge(list(folds.values()))
    ridge = _chosen(linear.cv_ridge(folds))
    lasso = _chosen(linear.cv_elastic_net(folds, linear.ALPHAS, [1.0]))
    enet = _chosen(linear.cv_elastic_net(folds, linear.ALPHAS, linear.L1_RATIOS))
    return {
        "ridge": linear.fit_ridge(total, ridge["alpha"]),
        "lasso": linear.fit_lasso(total, lasso["alpha"]),
        "elastic_net": linear.fit_elastic_net(total, enet["alpha"], enet["l1_ratio"]),
    }


def _cv_forecast(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    p = prepare(spark, data_dir)
    folds = fold_moments(p)
    total = linear.Moments.merge(list(folds.values()))
    if model == "ridge":
        best = _chosen(linear.cv_ridge(folds))
        fit = linear.fit_ridge(total, best["alpha"])
    elif model == "lasso":
        best = _chosen(linear.cv_elastic_net(folds, linear.ALPHAS, [1.0]))
        fit = linear.fit_lasso(total, best["alpha"])
    else:
        best = _chosen(linear.cv_elastic_net(folds, linear.ALPHAS, linear.L1_RATIOS))
        fit = linear.fit_elastic_net(total, best["alpha"], best["l1_ratio"])
    return forecast_from_fit(p, fit, forecast_path(spark, data_dir, f"{model}_cv"))


def ridge_cv_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge with the penalty chosen by five-fold R^2, refitted on all rows, per template id."""
    return _cv_forecast(spark, data_dir, "ridge")


def lasso_cv_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasso with the penalty chosen by five-fold MSE, refitted on all rows, per template id."""
    return _cv_forecast(spark, data_dir, "lasso")


def elastic_net_cv_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elastic net with penalty and mix chosen by five-fold MSE, per template id."""
    return _cv_forecast(spark, data_dir, "elastic_net")


COEFFICIENT_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("term", T.StringType()),
        T.StructField("coefficient", T.DoubleType()),
    ]
)


def linear_model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercept and original-scale feature weights of the three refitted linear models."""
    fits = chosen_fits(prepare(spark, data_dir))
    rows = []
    for model, fit in fits.items():
        rows.append((model, "intercept", float(fit.intercept)))
        rows += [(model, name, float(c)) for name, c in zip(FEATURES, fit.coef)]
    return spark.createDataFrame(rows, COEFFICIENT_SCHEMA)


HOLDOUT_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("rmse", T.DoubleType()),
    ]
)


def ridge_holdout_evaluation(spark: SparkSession, data_dir: str, alpha: float = 1.0) -> DataFrame:
    """Ridge fitted on months before 33, scored on month 33, beside the training-mean forecast."""
    rows = prepare(spark, data_dir).fitting_rows
    split = rows.withColumn(
        "_part",
        F.when(F.col("date_block_num") < VALID_MONTH, F.lit("fit")).when(
            F.col("date_block_num") == VALID_MONTH, F.lit("held")
        ),
    ).where(F.col("_part").isNotNull())
    m = linear.moments_by_group(split, FEATURES, LABEL, "_part")
    fit_m, held = m.get("fit"), m.get("held")
    if fit_m is None or held is None:
        return spark.createDataFrame([], HOLDOUT_SCHEMA)
    ridge = linear.fit_ridge(fit_m, alpha)
    mean_only = linear.LinearFit(float(fit_m.mean[-1]), np.zeros(len(FEATURES)))
    out = [
        ("ridge", int(held.n), float(np.sqrt(ridge.heldout_mse(held)))),
        ("train_mean", int(held.n), float(np.sqrt(mean_only.heldout_mse(held)))),
    ]
    return spark.createDataFrame(out, HOLDOUT_SCHEMA)


BACKTEST_MONTHS = range(VALID_MONTH - 11, VALID_MONTH + 1)
BACKTEST_SCHEMA = T.StructType([T.StructField("date_block_num", T.IntegerType()), *HOLDOUT_SCHEMA.fields])


def backtest(rows: DataFrame, months: Sequence[int] = BACKTEST_MONTHS) -> list[tuple[int, str, int, float]]:
    """``(month, model, n, rmse)`` of the linear models and the mean, each fitted on earlier months only.

    The fits of all months share the order of their rows, so their folds and the scored months cut
    it into a few pieces. One aggregation gives the moments of every piece; each fit, held-out score
    and penalty search merges those it covers. A month without rows, or without any before it, is
    left out.
    """
    sizes = {r[MONTH]: r["count"] for r in rows.groupBy(MONTH).count().collect()}
    before = {m: sum(n for x, n in sizes.items() if x < m) for m in months}
    months = [m for m in months if before[m] and m in sizes]
    cuts = {p for m in months for p in (*fold_starts(before[m], FOLDS), before[m], before[m] + sizes[m])}
    cuts = sorted(p for p in cuts if 0 < p < sum(sizes.values()))
    pieces = rows.withColumn("piece", block_of(rows, KEY, keys_at(rows, KEY, cuts)))
    moments = linear.moments_by_group(pieces, FEATURES, LABEL, "piece")

    def between(start: int, end: int) -> linear.Moments:
        return linear.Moments.merge([moments[i] for i, p in enumerate([0, *cuts]) if start <= p < end])

    found = []
    for m in months:
        begins = [*fold_starts(before[m], FOLDS), before[m]]
        folds = {i: between(a, b) for i, (a, b) in enumerate(zip(begins, begins[1:])) if a < b}
        held, total = between(before[m], before[m] + sizes[m]), between(0, before[m])
        fits = best_fits(folds) | {"train_mean": linear.LinearFit(float(total.mean[-1]), np.zeros(len(FEATURES)))}
        found += [(m, model, sizes[m], float(np.sqrt(fit.heldout_mse(held)))) for model, fit in fits.items()]
    return found


def last_month_errors(rows: DataFrame, months: Sequence[int] = BACKTEST_MONTHS) -> DataFrame:
    """Error by month of repeating the pair's units of the month before, 0 where it has no row there."""
    last = rows.select((F.col(MONTH) + 1).alias(MONTH), "shop_id", "item_id", F.col(LABEL).alias("last"))
    error = F.col(LABEL) - F.coalesce("last", F.lit(0.0))
    both = rows.where(F.col(MONTH).isin(list(months))).join(last, KEY, "left")
    return both.groupBy(MONTH).agg(F.lit("last_month").alias("model"), F.count("*").alias("n"), F.sqrt(F.avg(error * error)).alias("rmse"))


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each linear model and two simple forecasts would have done in each of the last twelve months."""
    rows = prepare(spark, data_dir).fitting_rows
    found = spark.createDataFrame(backtest(rows), BACKTEST_SCHEMA)
    return found.unionByName(last_month_errors(rows).join(found.select(MONTH).distinct(), MONTH, "left_semi"))


# Reference SQL (DuckDB) for the fold assignment: one window over the ordered rows.
ASSIGN_CV_FOLDS_SQL = fold_sql(
    f"SELECT * FROM ({TRAINING_FEATURES_SQL}) WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in FEATURES),
    KEY,
    FOLDS,
)
