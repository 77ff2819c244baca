"""Fit an outlier-resistant linear trend to each series using Huber regression (Huber, 1964).

The least-squares line is refined by damped Newton steps. A normal-sized series is collected into one
row and fitted within a single task, at the cost of one shuffle. Larger series stay split into chunks:
their medians come from a distributed sort, and each step aggregates partial sums over the chunks.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.operators.joins import join_lookup
from gaugeline.operators.moments import (
    detrend,
    compute_series_moments,
    compute_trend_lines,
    nullify_non_finite,
)
from gaugeline.operators.ordering import compute_exact_medians
from gaugeline.operators.scoring import MAD_PER_SIGMA
from gaugeline.storage import materialize

# The loss is linear for standardised residuals beyond this cutoff, giving 95% efficiency on Gaussian noise.
HUBER_CUTOFF = 1.345

# Readings are divided by this before fitting so that slopes cannot overflow. Division by a power of two is exact.
_SCALING_FACTOR = 2.0**128
MIN_SCALE = 1e-6 / _SCALING_FACTOR

# Layout of the optimiser state vector (``search``): trial coefficients, best coefficients so far, the sums at
# the best coefficients (loss, gradient, Hessian and reweighted Hessian), damping factor and convergence flag.
_TRIAL = slice(0, 2)
_BEST = slice(2, 4)
_SUMS = slice(4, 15)
_LOSS = 4
_DAMPING = 15
_IS_SETTLED = 16
_INITIAL_SEARCH_STATE = (0.0,) * 4 + (np.inf,) + (0.0,) * 10 + (1.0, 0.0)
_TOLERANCE = 1e-11

_FIT_SCHEMA = "shift double, scale double, search array<double>"


def _sums(days: np.ndarray, values: np.ndarray, line: np.ndarray) -> np.ndarray:
    """Return the Huber loss, gradient and Hessian terms at ``line``. They are additive across chunks."""
    design = np.stack([np.ones_like(days), days])
    errors = values - line @ design
    clipped_errors = errors.clip(-HUBER_CUTOFF, HUBER_CUTOFF)
    weights = HUBER_CUTOFF / np.maximum(np.abs(errors), HUBER_CUTOFF)
    hessians = (design * (weights == 1)) @ design.T, (design * weights) @ design.T
    return np.concatenate(
        [
            [clipped_errors @ (errors - clipped_errors / 2)],
            design @ clipped_errors,
            np.ravel(hessians),
        ]
    )


def _step_optimiser(search: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Accept or reject the trial coefficients and return the state with the next trial.

    A damping of 1 gives a reweighted least-squares step, which cannot increase the loss; 0 gives a Newton step.
    """
    search = np.array(search)
    if sums[0] < search[_LOSS]:
        search[_BEST], search[_SUMS] = search[_TRIAL], sums
        search[_DAMPING] = max(search[_DAMPING] / 10, 1e-8)
    else:
        search[_IS_SETTLED] = search[_DAMPING] == 1
        search[_DAMPING] = min(search[_DAMPING] * 10, 1)
    gradient, (hessian, reweighted_hessian) = search[_SUMS][1:3], search[_SUMS][
        3:
    ].reshape(2, 2, 2)
    (a, b), (_, d) = hessian + search[_DAMPING] * (reweighted_hessian - hessian)
    step = np.array([[d, -b], [-b, a]]) @ gradient / (a * d - b * b)
    search[_TRIAL] = search[_BEST] + step
    search[_IS_SETTLED] = (
        search[_IS_SETTLED] or not step @ gradient > _TOLERANCE * search[_LOSS]
    )
    return search


def _fit_series(
    days: np.ndarray, residuals: np.ndarray
) -> tuple[float, float, np.ndarray]:
    shift = np.median(residuals)
    scale = np.median(np.abs(residuals - shift)) / MAD_PER_SIGMA
    search = np.array(_INITIAL_SEARCH_STATE)
    while scale > MIN_SCALE and not search[_IS_SETTLED]:
        search = _step_optimiser(
            search, _sums(days, (residuals - shift) / scale, search[_TRIAL])
        )
    return shift, scale, search


def _collect_points(points: DataFrame, *keys: str) -> DataFrame:
    grouped_df = points.groupBy(*keys).agg(
        F.expr("collect_list(struct(days, residual)) AS points")
    )
    return grouped_df.selectExpr(
        *keys, "points.days AS days", "points.residual AS residuals"
    )


def _fit_in_one_task(points: DataFrame) -> DataFrame:
    @F.pandas_udf(_FIT_SCHEMA)
    def fit_batch(days: pd.Series, residuals: pd.Series) -> pd.DataFrame:
        with np.errstate(all="ignore"):
            return pd.DataFrame(
                map(_fit_series, days, residuals), columns=["shift", "scale", "search"]
            )

    fits = _collect_points(points, "instrument_id").withColumn(
        "fit", fit_batch("days", "residuals")
    )
    return fits.select("instrument_id", "fit.*")


def _fit_distributed(points: DataFrame, rows_per_chunk: int) -> DataFrame:
    @F.pandas_udf("array<double>")
    def compute_chunk_sums(
        days: pd.Series, values: pd.Series, states: pd.Series
    ) -> pd.Series:
        return pd.Series(
            map(_sums, days, values, (search[_TRIAL] for search in states))
        )

    @F.pandas_udf("array<double>")
    def update_states(states: pd.Series, sums: pd.Series) -> pd.Series:
        return pd.Series(map(_step_optimiser, states, sums))

    keys = ["instrument_id"]
    points = join_lookup(
        points, compute_exact_medians(points, keys, "residual", "shift"), keys
    )
    deviations = points.withColumn(
        "distance", F.expr(f"abs(residual - shift) / {MAD_PER_SIGMA}")
    )
    scales = compute_exact_medians(
        deviations, [*keys, "shift"], "distance", "scale"
    ).where(f"scale > {MIN_SCALE}")
    states = materialize(
        scales.withColumn("search", F.lit(list(_INITIAL_SEARCH_STATE)))
    )
    scaled_df = join_lookup(
        points, states.select(*keys, "scale"), keys, "inner"
    ).withColumns(
        {
            "residual": F.expr("(residual - shift) / scale"),
            "chunk": F.expr(f"monotonically_increasing_id() div {rows_per_chunk:d}"),
        }
    )
    chunks = materialize(_collect_points(scaled_df, *keys, "chunk"))
    totals = F.array(
        *(
            F.expr(f"sum(sums[{index}])")
            for index in range(len(_INITIAL_SEARCH_STATE[_SUMS]))
        )
    )
    is_converged = f"search[{_IS_SETTLED}] = 1"
    while not (active_states := states.where(f"NOT {is_converged}")).isEmpty():
        updated_states = (
            join_lookup(chunks, active_states, keys, "inner")
            .withColumn("sums", compute_chunk_sums("days", "residuals", "search"))
            .groupBy(*states.columns)
            .agg(totals.alias("sums"))
            .withColumn("search", update_states("search", "sums"))
        )
        states = materialize(
            states.where(is_converged).unionByName(updated_states.drop("sums"))
        )
    return states


def fit_robust_trend(
    readings: DataFrame, min_readings: int = 10, max_task_rows: int = 2**20
) -> DataFrame:
    """Return the trend line that minimises each series' Huber ``loss``, with time in days since its first reading.

    ``scale`` is the normalised MAD of the least-squares residuals. Series that are too short, have a single
    distinct timestamp or have near-zero scale are excluded, and values that overflow are null. No task holds
    more than ``max_task_rows`` readings of one series.
    """
    readings = readings.withColumn("reading", F.col("reading") / _SCALING_FACTOR)
    moments = compute_series_moments(readings).where(f"n >= {min_readings:d}")
    ols_fits = materialize(
        compute_trend_lines(moments).where("slope_per_day IS NOT NULL")
    )

    def compute_residuals(trend_lines: DataFrame) -> DataFrame:
        return detrend(readings, trend_lines).selectExpr(
            "instrument_id", "elapsed_days - mean_days AS days", "detrended AS residual"
        )

    fits = _fit_in_one_task(
        compute_residuals(ols_fits.where(f"n <= {max_task_rows:d}"))
    )
    if not (large_series := ols_fits.where(f"n > {max_task_rows:d}")).isEmpty():
        fits = fits.unionByName(
            _fit_distributed(
                materialize(compute_residuals(large_series)), max_task_rows // 16
            )
        )
    intercept_delta, slope_delta = (
        f"scale * search[{index}]" for index in range(_BEST.start, _BEST.stop)
    )
    robust_fits = (
        materialize(fits)
        .where(f"scale > {MIN_SCALE}")
        .join(ols_fits, "instrument_id")
        .selectExpr(
            "instrument_id",
            "n",
            f"scale * {_SCALING_FACTOR}D AS scale",
            f"(intercept + shift + {intercept_delta} - {slope_delta} * mean_days) * {_SCALING_FACTOR}D AS intercept",
            f"(slope_per_day + {slope_delta}) * {_SCALING_FACTOR}D AS slope_per_day",
            f"pow(scale * {_SCALING_FACTOR}D, 2) * search[{_LOSS}] AS loss",
        )
    )
    return nullify_non_finite(
        robust_fits, "scale", "intercept", "slope_per_day", "loss"
    )
