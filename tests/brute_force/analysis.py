"""Reference implementation of the standard analysis over lists of ``(timestamp, series_id, value)``."""

from collections import Counter, defaultdict
from collections.abc import Iterable
from datetime import datetime
from statistics import fmean, median
from typing import NamedTuple

from gaugeline.parameters import DEFAULTS, INTERVAL_HOURS, Parameters

VERDICTS = ("reported", "cut", "below_threshold", "zero_mad", "warmup")


class SeriesResult(NamedTuple):
    n: int
    n_buckets: int
    n_scored: int
    n_flagged: int
    n_anomalies: int
    is_baseline: bool
    mean_vs_baseline: float
    mean: float


def group_by_series(
    readings: Iterable[tuple],
) -> dict[str, list[tuple[datetime, float]]]:
    series = defaultdict(list)
    for time, key, value in sorted(readings):
        series[key].append((time, value))
    return dict(sorted(series.items()))


def bucket_means(
    points: list[tuple[datetime, float]], hours: int = 6
) -> dict[datetime, float]:
    buckets = defaultdict(list)
    for time, value in points:
        buckets[
            datetime(time.year, time.month, time.day, time.hour // hours * hours)
        ].append(value)
    return {start: fmean(values) for start, values in buckets.items()}


def scores(means: dict[datetime, float], window: int = 4) -> dict[datetime, float]:
    """Return the robust z-score of every bucket after the warm-up period."""
    values = list(means.values())
    residuals = {
        start: values[index] - fmean(values[index + 1 - window : index + 1])
        for index, start in enumerate(means)
        if index + 1 >= window
    }
    if not residuals:
        return {}
    median_residual = median(residuals.values())
    mad = median(abs(residual - median_residual) for residual in residuals.values())
    return {
        start: 0.6745 * (residual - median_residual) / mad if mad > 1e-12 else 0.0
        for start, residual in residuals.items()
    }


def classify_buckets(
    readings: Iterable[tuple], parameters: Parameters = DEFAULTS
) -> dict[tuple, tuple]:
    """Map each ``(series_id, bucket_start)`` to its label from ``VERDICTS`` and its z-score."""
    results = {}
    for key, points in group_by_series(readings).items():
        means = bucket_means(points, INTERVAL_HOURS[parameters.resample_interval])
        z_scores = scores(means, parameters.rolling_window)
        unflagged_label = "below_threshold" if any(z_scores.values()) else "zero_mad"
        for start in means:
            score = z_scores.get(start)
            results[key, start] = (
                (
                    "warmup"
                    if score is None
                    else (
                        "cut" if abs(score) >= parameters.anomaly_z else unflagged_label
                    )
                ),
                score,
            )
    flagged = sorted(
        (-abs(score), bucket)
        for bucket, (label, score) in results.items()
        if label == "cut"
    )
    return results | {
        bucket: ("reported", results[bucket][1])
        for _, bucket in flagged[: parameters.top_n_anomalies]
    }


def analyze(
    readings: Iterable[tuple], parameters: Parameters = DEFAULTS
) -> dict[str, SeriesResult]:
    series = group_by_series(readings)
    hours = INTERVAL_HOURS[parameters.resample_interval]
    buckets = {key: bucket_means(points, hours) for key, points in series.items()}
    z_scores = {
        key: scores(means, parameters.rolling_window) for key, means in buckets.items()
    }
    flagged = sorted(
        (-abs(score), key, start)
        for key in series
        for start, score in z_scores[key].items()
        if abs(score) >= parameters.anomaly_z
    )
    n_flagged = Counter(key for _, key, _ in flagged)
    n_reported = Counter(key for _, key, _ in flagged[: parameters.top_n_anomalies])
    means = {key: fmean(value for _, value in points) for key, points in series.items()}
    requested_baseline = parameters.baseline_instrument.lower()
    baseline = min(
        series, key=lambda key: key.lower() != requested_baseline, default=None
    )
    return {
        key: SeriesResult(
            len(series[key]),
            len(buckets[key]),
            len(z_scores[key]),
            n_flagged[key],
            n_reported[key],
            key == baseline,
            means[key] - means[baseline],
            means[key],
        )
        for key in series
    }
