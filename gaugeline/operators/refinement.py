"""Iterative per-series algorithms: spike removal and segmentation at level shifts.

Each iteration depends on the previous one, and the number of iterations varies by series. Spark therefore
aggregates the readings to buckets and collects each series' means into one array, whose size is bounded by
the time range. NumPy iterates over that array within the task, so no iteration requires a shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.operators.baseline import FLAT_SPAN
from gaugeline.operators.scoring import MAD_PER_SIGMA, ROUNDING_NOISE
from gaugeline.parameters import DEFAULTS

_SCORE_TIE_TOLERANCE = 1e-9
_COST_TIE_REL_TOLERANCE = 1e-12


def _collect_series_arrays(buckets: DataFrame) -> DataFrame:
    """Return one row per series with its bucket ``starts`` and ``means`` in time order."""
    sorted_buckets = F.expr(
        "sort_array(collect_list(struct(timestamp, mean))) AS buckets"
    )
    return (
        buckets.groupBy("instrument_id")
        .agg(sorted_buckets)
        .selectExpr(
            "instrument_id", "buckets.timestamp AS starts", "buckets.mean AS means"
        )
    )


def _iter_spikes(
    means: np.ndarray, window: int, threshold: float, max_spikes: int
) -> Iterator[tuple[int, float]]:
    """Yield the index and robust z-score of the most anomalous bucket in each iteration."""
    remaining = np.arange(len(means))
    for _ in range(min(max_spikes, len(means) - window)):
        rolling_means = np.convolve(means[remaining] / window, np.ones(window), "valid")
        residuals = means[remaining[window - 1 :]] - rolling_means
        deviations = residuals - np.median(residuals)
        abs_deviations = np.abs(deviations)
        mad = np.median(
            np.where(
                abs_deviations <= ROUNDING_NOISE * np.abs(rolling_means),
                0,
                abs_deviations,
            )
        )
        if not 0 < mad < np.inf:
            return
        abs_scores = MAD_PER_SIGMA * abs_deviations / mad
        if abs_scores.max() < threshold:
            return
        peak_idx = np.argmax(abs_scores >= abs_scores.max() - _SCORE_TIE_TOLERANCE)
        yield remaining[peak_idx + window - 1], np.copysign(
            abs_scores[peak_idx], deviations[peak_idx]
        )
        remaining = np.delete(remaining, peak_idx + window - 1)


def remove_spikes_iteratively(
    buckets: DataFrame,
    window: int = DEFAULTS.rolling_window,
    threshold: float = DEFAULTS.anomaly_z,
    max_spikes: int = 10,
) -> DataFrame:
    """Remove each series' most anomalous bucket and rescore, up to ``max_spikes`` times.

    Returns the removed buckets. A spike distorts the rolling means of the buckets after it, so a single
    pass would flag those as well.
    """

    @F.pandas_udf("array<struct<place int, robust_z double>>")
    def find_spikes_udf(series: pd.Series) -> pd.Series:
        with np.errstate(over="ignore", invalid="ignore"):
            return series.map(
                lambda means: list(_iter_spikes(means, window, threshold, max_spikes))
            )

    return (
        _collect_series_arrays(buckets)
        .select("*", F.posexplode(find_spikes_udf("means")).alias("earlier", "spike"))
        .selectExpr(
            "instrument_id",
            "earlier + 1 AS round_no",
            "starts[spike.place] AS timestamp",
            "means[spike.place] AS mean",
            "spike.robust_z",
        )
    )


def _find_best_split(means: np.ndarray, min_length: int, min_gain: float) -> int | None:
    """Return the split index that most reduces the sum of squares, or ``None`` if no split qualifies."""
    n = len(means)
    if n < 2 * min_length or np.ptp(means) <= FLAT_SPAN:
        return None
    scaled = np.ldexp(means, -np.frexp(np.abs(means).max())[1])
    centred = scaled - scaled.mean()
    left_sizes = np.arange(min_length, n - min_length + 1)
    gains = (
        np.cumsum(centred)[left_sizes - 1] ** 2 * n / (left_sizes * (n - left_sizes))
    )
    best_idx = np.argmax(gains >= gains.max() * (1 - _COST_TIE_REL_TOLERANCE))
    return (
        left_sizes[best_idx]
        if gains[best_idx] > min_gain * (centred @ centred)
        else None
    )


def _segments(
    means: np.ndarray, min_length: int, min_gain: float
) -> Iterator[tuple[int, int, float]]:
    """Yield the start, length and mean level of each segment that cannot be split further."""
    stack = [(0, means)]
    while stack:
        start, segment = stack.pop()
        if split_idx := _find_best_split(segment, min_length, min_gain):
            stack += [
                (start, segment[:split_idx]),
                (start + split_idx, segment[split_idx:]),
            ]
        else:
            yield start, len(segment), np.clip(
                (segment / len(segment)).sum(), segment.min(), segment.max()
            )


def split_at_level_shifts(
    buckets: DataFrame, min_length: int = 8, min_gain: float = 0.3
) -> DataFrame:
    """Split each series into constant-level segments by binary segmentation.

    A split must leave at least ``min_length`` buckets on each side and reduce the segment's sum of
    squares by more than the fraction ``min_gain``.
    """

    @F.pandas_udf("array<struct<start int, n_buckets bigint, level double>>")
    def find_segments_udf(series: pd.Series) -> pd.Series:
        with np.errstate(over="ignore"):
            return series.map(
                lambda means: list(_segments(means, min_length, min_gain))
            )

    return (
        _collect_series_arrays(buckets)
        .select("instrument_id", "starts", F.inline(find_segments_udf("means")))
        .selectExpr(
            "instrument_id",
            "starts[start] AS first_bucket",
            "starts[int(start + n_buckets - 1)] AS last_bucket",
            "n_buckets",
            "level",
        )
    )
