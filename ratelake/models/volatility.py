"""GARCH(1,1) volatility models, one per source and pair (Bollerslev, 1986).

Spark collects each series into an array, bounded by the number of dates, and all series in an Arrow batch are
fitted together. Heavy-tailed models use a score-driven variance update, as in Harvey and Chakravarty (2008),
so that a single outlier doesn't cause a volatility spike. The long-run variance is estimated first; the degrees of
freedom and the two other parameters are chosen by a likelihood grid search, which can't fail to converge.
"""

import math
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelake.schemas import SERIES_KEY
from ratelake.session import register_module_by_value

# Candidate degrees of freedom for the Student-t return distribution. The first is effectively Gaussian.
_DEGREES_OF_FREEDOM = (1e8, 8, 4)
_VARIANCE_STEPS = 30

# Grid points pair an ARCH coefficient (alpha) with a persistence (alpha + beta). The first has constant variance.
_ALPHAS = (0.02, 0.05, 0.1, 0.15, 0.25, 0.4)
_PERSISTENCES = (0.5, 0.8, 0.9, 0.95, 0.98)
_PARAM_GRID = np.array([(0, 0), *product(_ALPHAS, _PERSISTENCES)])

_SERIES_PER_BATCH = 1000
_FIT_COLUMNS = ("observations", "alpha", "beta", "long_run_variance", "next_variance")


def fit_garch(rates: DataFrame) -> DataFrame:
    """Return the fitted parameters and one-step variance forecast for each series with at least one return."""
    series = (
        rates.groupBy(*SERIES_KEY)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(rate_date, ln(double(exchange_rate)) AS log_rate))) AS history"
            )
        )
        .filter("size(history) > 1")
        .selectExpr(
            *SERIES_KEY,
            "element_at(history, -1).rate_date AS last_date",
            "history.log_rate AS log_rates",
        )
    )
    register_module_by_value(__name__)
    return series.mapInArrow(
        _fit_batches,
        "source_id bigint, base_currency string, quote_currency string, last_date date, observations int, "
        "alpha double, beta double, long_run_variance double, next_variance double",
    )


def forecast_volatility(models: DataFrame, horizon: int = 5) -> DataFrame:
    """Forecast the standard deviation, in percent, of each series' next `horizon` daily returns."""
    variance = "long_run_variance + pow(alpha + beta, days_ahead - 1) * (next_variance - long_run_variance)"
    return models.selectExpr(
        "*", f"explode(sequence(1, {horizon:d})) AS days_ahead"
    ).selectExpr(
        *SERIES_KEY,
        "last_date",
        "days_ahead",
        f"100 * sqrt({variance}) AS volatility_pct",
        "100 * sqrt(long_run_variance) AS long_run_volatility_pct",
        "alpha",
        "beta",
        "observations",
    )


def _fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _SERIES_PER_BATCH):
            chunk = batch.slice(start, _SERIES_PER_BATCH)
            keys = chunk.drop_columns("log_rates")
            fitted = map(pa.array, _fit(_build_padded_returns(chunk["log_rates"])))
            yield pa.RecordBatch.from_arrays(
                [*keys.columns, *fitted], [*keys.schema.names, *_FIT_COLUMNS]
            )


def _build_padded_returns(log_rates: pa.ListArray) -> np.ndarray:
    """Build a matrix of log returns with one row per series, left-padding shorter series with NaN."""
    lengths = log_rates.value_lengths().to_numpy()
    levels = np.full((len(lengths), lengths.max()), np.nan)
    levels[np.arange(lengths.max()) >= (lengths.max() - lengths)[:, None]] = (
        log_rates.flatten().to_numpy()
    )
    return np.diff(levels, axis=1)


def _fit(returns: np.ndarray) -> tuple[np.ndarray, ...]:
    squared_returns = returns**2
    deviance, long_run_var, next_var = (
        np.hstack(arrays)
        for arrays in zip(
            *(_run_garch_filter(squared_returns, dof) for dof in _DEGREES_OF_FREEDOM)
        )
    )
    alpha, persistence = np.tile(_PARAM_GRID, (len(_DEGREES_OF_FREEDOM), 1)).T

    # Select by AIC, penalising each parameter added to the constant-variance Gaussian model.
    num_params = 2 * (alpha > 0) + (
        np.repeat(_DEGREES_OF_FREEDOM, len(_PARAM_GRID)) < _DEGREES_OF_FREEDOM[0]
    )
    best = np.where(
        long_run_var[:, 0] > 0, (deviance + 2 * num_params).argmin(axis=1), 0
    )
    best_indices = (np.arange(len(best)), best)
    observations = np.isfinite(returns).sum(axis=1, dtype=np.int32)
    return (
        observations,
        alpha[best],
        persistence[best] - alpha[best],
        long_run_var[best_indices],
        next_var[best_indices],
    )


def _run_garch_filter(
    squared_returns: np.ndarray, dof: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the deviance, long-run variance and one-step variance forecast for each series and grid point."""

    def weight_shock(shock: np.ndarray, variance: np.ndarray) -> np.ndarray:
        """Apply the Student-t score weight to a squared return, bounding its influence under heavy tails."""
        return (
            (dof + 1) * shock / (dof - 2 + shock / np.where(variance > 0, variance, 1))
        )

    long_run_var = np.nanmean(squared_returns, axis=1, keepdims=True)
    for _ in range(_VARIANCE_STEPS):
        long_run_var = np.nanmean(
            weight_shock(squared_returns, long_run_var), axis=1, keepdims=True
        )
    scale = np.where(long_run_var > 0, long_run_var, 1)
    log_norm = np.log(scale * (dof - 2)) + 2 * (
        math.lgamma(dof / 2) - math.lgamma((dof + 1) / 2)
    )

    # Track one variance per series and model, normalised by the long-run variance.
    alpha, persistence = _PARAM_GRID.T
    variance = np.ones((len(squared_returns), len(_PARAM_GRID)))
    deviance = np.zeros_like(variance)
    for shock in (squared_returns / scale).T:
        is_valid = np.isfinite(shock)
        current_var = variance[is_valid]
        valid_shock = shock[is_valid, None]
        deviance[is_valid] += (
            log_norm[is_valid]
            + np.log(current_var)
            + (dof + 1) * np.log1p(valid_shock / current_var / (dof - 2))
        )
        variance[is_valid] = (
            1
            - persistence
            + alpha * weight_shock(valid_shock, current_var)
            + (persistence - alpha) * current_var
        )
    return (
        deviance,
        np.broadcast_to(long_run_var, variance.shape),
        long_run_var * variance,
    )
