"""Backtest anomaly detection by replaying the analysis as it would have run at the end of each day.

Readings are aggregated into buckets per arrival day and shuffled once, by series. Each task then replays a
series' nightly runs in order and keeps only the current bucket state, so additional runs do not duplicate
or store any extra data.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.numbers import SUM_HEADROOM
from gaugeline.operators.buckets import resample
from gaugeline.operators.scoring import MAD_PER_SIGMA, ROUNDING_NOISE
from gaugeline.parameters import DEFAULTS, Parameters
from gaugeline.storage import materialize

_HISTORY = """instrument_id string, timestamp timestamp_ntz,
    first_seen_day date, first_flagged_day date, last_flagged_day date,
    n_runs_flagged bigint, n_withdrawals bigint, first_z double, final_z double"""


def _median(values: np.ndarray) -> float:
    sorted_values = np.sort(values)
    return (
        sorted_values[(len(values) - 1) // 2] / 2 + sorted_values[len(values) // 2] / 2
    )


def _score_series(means: np.ndarray, window: int) -> np.ndarray:
    """Return robust z-scores for a series' buckets after the warm-up, matching ``scoring.score_buckets``."""
    rolling_means = (
        np.convolve(means / SUM_HEADROOM, np.ones(window), "valid")
        / window
        * SUM_HEADROOM
    )
    residuals = means[window - 1 :] - rolling_means
    deviations = residuals - _median(residuals)
    abs_deviations = np.abs(deviations)
    mad = _median(
        np.where(
            abs_deviations <= ROUNDING_NOISE * np.abs(rolling_means), 0, abs_deviations
        )
    )
    return (
        MAD_PER_SIGMA * deviations / mad
        if 0 < mad < np.inf
        else np.zeros(len(residuals))
    )


def _replay_series(
    daily_buckets: pa.Table, run_dates: np.ndarray, window: int, threshold: float
) -> pa.Table:
    """Rescore a series on each run with new data for it, carrying results forward between those runs."""
    daily_buckets = daily_buckets.sort_by("day")
    days, timestamps, row_means, row_mins, row_maxes, row_counts = (
        daily_buckets[name].to_numpy()
        for name in ("day", "timestamp", "mean", "min", "max", "n")
    )
    bucket_starts, first_rows, bucket_indices = np.unique(
        timestamps, return_index=True, return_inverse=True
    )
    active_runs, offsets = np.unique(
        np.searchsorted(run_dates, days), return_index=True
    )
    sums, counts, scores, first_z = np.zeros((4, len(bucket_starts)))
    mins = np.full(len(bucket_starts), np.inf)
    maxes = np.full(len(bucket_starts), -np.inf)
    first_flagged_run, last_flagged_run, n_flagged, n_withdrawals = np.zeros(
        (4, len(bucket_starts)), np.int64
    )
    was_flagged = np.zeros(len(bucket_starts), bool)
    for run, next_run, rows in zip(
        active_runs,
        [*active_runs[1:], len(run_dates)],
        map(slice, offsets, [*offsets[1:], None]),
        strict=True,
    ):
        updated = bucket_indices[rows]
        sums[updated] += row_means[rows] / SUM_HEADROOM * row_counts[rows]
        counts[updated] += row_counts[rows]
        mins[updated], maxes[updated] = np.minimum(
            mins[updated], row_mins[rows]
        ), np.maximum(maxes[updated], row_maxes[rows])
        if len(non_empty := np.flatnonzero(counts)) < window:
            continue
        means = np.minimum(np.maximum(sums / counts * SUM_HEADROOM, mins), maxes)
        scores[non_empty[window - 1 :]] = _score_series(means[non_empty], window)
        is_flagged = np.abs(scores) >= threshold
        is_first_flag = is_flagged & (n_flagged == 0)
        first_flagged_run[is_first_flag], first_z[is_first_flag] = (
            run,
            scores[is_first_flag],
        )
        last_flagged_run[is_flagged] = next_run - 1
        n_flagged[is_flagged] += next_run - run
        n_withdrawals += was_flagged & ~is_flagged
        was_flagged = is_flagged
    history = {
        "instrument_id": pa.repeat(
            daily_buckets["instrument_id"][0], len(bucket_starts)
        ),
        "timestamp": bucket_starts,
        "first_seen_day": days[first_rows],
        "first_flagged_day": run_dates[first_flagged_run],
        "last_flagged_day": run_dates[last_flagged_run],
        "n_runs_flagged": n_flagged,
        "n_withdrawals": n_withdrawals,
        "first_z": first_z,
        "final_z": scores,
    }
    return pa.table(history).filter(n_flagged > 0)


def replay_nightly_runs(
    readings: DataFrame, parameters: Parameters = DEFAULTS
) -> DataFrame:
    """Return the flag and withdrawal history of every bucket flagged by at least one nightly run.

    One run is simulated per distinct date in ``received_at``, using the readings received up to that date.
    The run dates are safe to collect because there is at most one per calendar day.
    """
    dated_readings = readings.withColumn("day", F.expr("date(received_at)"))
    daily_buckets = materialize(
        resample(dated_readings, parameters.resample_interval, ["day"])
    )
    run_dates = np.sort(
        daily_buckets.select("day").distinct().toArrow()["day"].to_numpy()
    )
    window = parameters.rolling_window
    threshold = parameters.anomaly_z

    def replay(series: pa.Table) -> pa.Table:
        with np.errstate(all="ignore"):
            return _replay_series(series, run_dates, window, threshold)

    return daily_buckets.groupBy("instrument_id").applyInArrow(replay, _HISTORY)
