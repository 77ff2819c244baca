"""Score buckets by their deviation from the series' rolling mean.

The score is a robust z-score: a residual's distance from the series' median residual, scaled by the
median absolute deviation (MAD). Unlike the standard deviation, the MAD is not inflated by outliers.
All steps share one partitioning by series and one sort.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.numbers import is_finite
from gaugeline.operators.buckets import (
    bucket_no_sql,
    series_over_clause,
    resample_at_all_intervals,
    rolling_mean_sql,
    with_rolling_mean,
)
from gaugeline.parameters import DEFAULTS, INTERVAL_HOURS
from gaugeline.storage import create_local_df

# The MAD of normally distributed values, in standard deviations.
MAD_PER_SIGMA = 0.6745

# Deviations below this fraction of the series' level are treated as rounding error. Without this
# tolerance, a stuck or perfectly linear sensor would be scored against floating-point noise.
ROUNDING_NOISE = 2.0**-47


def has_scale(mad: str = "mad") -> str:
    """Return a SQL predicate that checks whether the MAD is positive and finite, so usable as a divisor."""
    return f"coalesce({mad} > 0 AND {is_finite(mad)}, false)"


def robust_z(deviation: str = "residual - median_residual", mad: str = "mad") -> str:
    """Return SQL for the robust z-score of a deviation from the median, or 0 if the MAD is unusable."""
    return f"IF({has_scale(mad)}, {MAD_PER_SIGMA}D * ({deviation}) / {mad}, 0)"


def _mad_sql(deviation: str, level: str) -> str:
    """Return SQL that aggregates deviations to their MAD."""
    return f"median(IF(abs({deviation}) <= {ROUNDING_NOISE}D * abs({level}), 0, abs({deviation})))"


def with_residual(
    buckets: DataFrame,
    window: int | Column = DEFAULTS.rolling_window,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the rolling mean, ``residual`` and ``is_warmup`` to each bucket.

    A series' first ``window - 1`` buckets are warm-up. Their rolling mean covers fewer points, so
    on a drifting series they would look like outliers.
    """
    smoothed_df = with_rolling_mean(buckets, window, by)
    return smoothed_df.withColumns(
        {
            "residual": F.expr("mean - rolling_mean"),
            "is_warmup": smoothed_df["bucket_no"] < window,
        }
    )


def score_buckets(
    buckets: DataFrame,
    window: int | Column = DEFAULTS.rolling_window,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the series' exact ``median_residual`` and ``mad``, and each bucket's ``robust_z``.

    The score is null during warm-up, and 0 throughout a series whose MAD is zero or not finite.
    """
    over_clause = series_over_clause(by)
    scored_residual = "IF(is_warmup, NULL, residual)"
    mad = _mad_sql(f"{scored_residual} - median_residual", "rolling_mean")
    return (
        with_residual(buckets, window, by)
        .selectExpr("*", f"median({scored_residual}) {over_clause} AS median_residual")
        .selectExpr("*", f"{mad} {over_clause} AS mad")
        .selectExpr("*", f"IF(is_warmup, NULL, {robust_z()}) AS robust_z")
    )


def is_flagged(threshold: float | Column = DEFAULTS.anomaly_z) -> Column:
    """Return whether a bucket's absolute score is at least the threshold. Null during warm-up."""
    return F.abs("robust_z") >= threshold


def scoring_aggregates() -> list[Column]:
    """Return the aggregate columns that summarize the scoring of one series."""
    agg_exprs = (
        "count(*) AS n_buckets",
        "count_if(NOT is_warmup) AS n_scored",
        "max(median_residual) AS median_residual",
        "max(mad) AS mad",
        f"bool_or({has_scale()}) AS has_scale",
    )
    return [F.expr(expr) for expr in agg_exprs]


def compute_series_scales(scored_df: DataFrame) -> DataFrame:
    """Return one row of ``scoring_aggregates`` per series."""
    return scored_df.groupBy("instrument_id").agg(*scoring_aggregates())


def unscored_columns(window: int | str) -> list[str]:
    """Return select expressions over ``scoring_aggregates`` that report why a series has no usable MAD."""
    return [
        "instrument_id",
        "n_buckets",
        "n_scored AS n_buckets_scored",
        f"{window} - 1L AS warmup_buckets_excluded",
        "IF(n_scored = 0, 'warmup', 'zero_mad') AS reason",
    ]


def find_unscored_series(
    scales_df: DataFrame, window: int = DEFAULTS.rolling_window
) -> DataFrame:
    """Return the series that could not be scored, with the reason for each."""
    return scales_df.filter("NOT has_scale").selectExpr(*unscored_columns(window))


def _compute_totals_per_window(
    buckets: DataFrame,
    windows: Sequence[int],
    thresholds: Sequence[float],
    by: Sequence[str],
) -> DataFrame:
    """Score all window sizes in a single sort and return totals per series, window and threshold."""
    over_clause = series_over_clause(by)
    expr_builders = (
        lambda w: f"IF(bucket_no >= {w}, mean - rolling_{w}, NULL) AS residual_{w}",
        lambda w: f"residual_{w} - median(residual_{w}) {over_clause} AS deviation_{w}",
        lambda w: f"{_mad_sql(f'deviation_{w}', f'rolling_{w}')} {over_clause} AS mad_{w}",
        lambda w: f"abs({robust_z(f'deviation_{w}', f'mad_{w}')}) AS size_{w}",
    )
    rolling_exprs = (f"{rolling_mean_sql(w, by)} AS rolling_{w}" for w in windows)
    scored_df = buckets.selectExpr(
        "*", f"{bucket_no_sql(by)} AS bucket_no", *rolling_exprs
    )
    for build_expr in expr_builders:
        scored_df = scored_df.selectExpr("*", *map(build_expr, windows))
    # Counting ``n`` prevents it from being pruned from the finest buckets, which the coarser ones roll up.
    combinations_sql = ", ".join(
        f"""struct({w} AS rolling_window, {z}D AS anomaly_z, count(n) AS n_buckets,
            count(residual_{w}) AS n_scored, count_if(size_{w} >= {z}D) AS n_flagged,
            bool_or({has_scale(f"mad_{w}")}) AS has_scale)"""
        for w in windows
        for z in thresholds
    )
    per_series_df = scored_df.groupBy(*by, "instrument_id").agg(
        F.expr(f"array({combinations_sql}) AS totals")
    )
    return per_series_df.selectExpr(*by, "inline(totals)")


def sweep_parameters(
    readings: DataFrame,
    windows: Sequence[int],
    thresholds: Sequence[float],
    top_n: int = DEFAULTS.top_n_anomalies,
) -> DataFrame:
    """Return the scoring totals for every interval, window and threshold, computed in a single scan."""
    totals_df = _compute_totals_per_window(
        resample_at_all_intervals(readings), windows, thresholds, ["resample_interval"]
    )
    grid_df = create_local_df(
        readings.sparkSession,
        [
            (interval, w, float(z))
            for interval in INTERVAL_HOURS
            for w in windows
            for z in thresholds
        ],
        "resample_interval string, rolling_window int, anomaly_z double",
    )
    agg_exprs = (
        "coalesce(sum(n_buckets), 0) AS n_buckets",
        "coalesce(sum(n_scored), 0) AS n_scored",
        "coalesce(sum(n_flagged), 0) AS n_flagged",
        f"least(coalesce(sum(n_flagged), 0), {top_n:d}) AS n_kept",
        "count_if(NOT has_scale) AS n_unscored_series",
    )
    return (
        totals_df.unionByName(grid_df, allowMissingColumns=True)
        .groupBy(*grid_df.columns)
        .agg(*map(F.expr, agg_exprs))
    )
