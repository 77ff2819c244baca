"""Resampling, scoring and anomaly detection jobs for the typed feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.operators import anomalies, buckets, refinement, scoring, sketches
from gaugeline.operators.anomalies import ANOMALY_COLUMNS
from gaugeline.operators.buckets import BUCKET_KEYS, resample
from gaugeline.operators.backtest import replay_nightly_runs
from gaugeline.operators.cleaning import select_valid_readings
from gaugeline.queries.inputs import load_feed, load_scored_feed
from gaugeline.sources.tables import load_table


def resample_all_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample every series at all four intervals, so that a chart can switch between them."""
    return buckets.resample_at_all_intervals(load_feed(spark, data_dir))


def rolling_mean_wide(
    spark: SparkSession, data_dir: str, window: int = 100
) -> DataFrame:
    """Smooth hourly buckets with a wide rolling mean to show each series' long-term trend."""
    smoothed = buckets.with_rolling_mean(
        resample(load_feed(spark, data_dir), "1H"), window
    )
    n_window_expr = f"bigint(least(bucket_no, {window:d})) AS n_window"
    return smoothed.selectExpr(*BUCKET_KEYS, "mean", "rolling_mean", n_window_expr)


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the gaps in each series, which resampling and smoothing would otherwise hide."""
    return buckets.find_gaps(resample(load_feed(spark, data_dir)))


def robust_z_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each 6-hour bucket's robust z-score from its series' rolling mean and residual scale."""
    return load_scored_feed(spark, data_dir).select(
        *BUCKET_KEYS, "mean", "rolling_mean", "residual", "is_warmup", "robust_z"
    )


def residual_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' median residual and MAD, and whether the series can be scored."""
    return scoring.compute_series_scales(load_scored_feed(spark, data_dir)).drop(
        "n_buckets"
    )


def approx_residual_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each series' scale from sketches of its hourly buckets, and count the flagged buckets."""
    return sketches.estimate_scales(resample(load_feed(spark, data_dir), "1H"))


def unscored_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the series that could not be scored, so that they are not mistaken for anomaly-free ones."""
    return scoring.find_unscored_series(
        scoring.compute_series_scales(load_scored_feed(spark, data_dir))
    )


def parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scored and flagged buckets for each of 48 parameter combinations."""
    return scoring.sweep_parameters(
        load_feed(spark, data_dir), (1, 2, 4, 100), (2, 2.5, 3)
    )


def flag_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all daily buckets with an absolute robust z-score of at least 2.5, with no top-N limit."""
    daily_scores = scoring.score_buckets(resample(load_feed(spark, data_dir), "1D"))
    return anomalies.select_flagged_buckets(daily_scores, threshold=2.5).select(
        *BUCKET_KEYS, "reading", "expected", "residual", "robust_z"
    )


def anomaly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each series' flagged buckets and how many of them fall outside the global top N."""
    scored = load_scored_feed(spark, data_dir)
    series_counts = scored.groupBy("instrument_id").agg(
        F.expr("count_if(NOT is_warmup) AS n_scored"),
        F.count_if(scoring.is_flagged()).alias("n_flagged"),
    )
    top_anomalies = anomalies.get_top_anomalies(
        anomalies.select_flagged_buckets(scored)
    )
    counts = anomalies.with_anomaly_count(series_counts, top_anomalies)
    return counts.withColumn("n_hidden", F.expr("n_flagged - n_anomalies"))


def top_anomalies_per_instrument(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three anomalies per series, which a global ranking might omit."""
    flagged = anomalies.select_flagged_buckets(load_scored_feed(spark, data_dir))
    return anomalies.get_top_anomalies(
        flagged, limit=3, by=["instrument_id"]
    ).selectExpr(
        *BUCKET_KEYS, "int(position) AS position", "reading", "expected", "robust_z"
    )


def anomaly_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings in the top anomalous buckets, to distinguish outliers from sustained deviations."""
    top_anomalies = anomalies.get_top_anomalies(
        anomalies.select_flagged_buckets(load_scored_feed(spark, data_dir))
    )
    return anomalies.get_anomaly_readings(top_anomalies, load_feed(spark, data_dir))


def nightly_run_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the nightly runs to show when each anomaly was first flagged and whether it was later withdrawn."""
    return replay_nightly_runs(load_feed(spark, data_dir, keep=["received_at"]))


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive flagged buckets, so that a disturbance and its after-effects form one episode."""
    return anomalies.merge_episodes(load_scored_feed(spark, data_dir))


def iterative_spike_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove each series' most anomalous buckets one at a time, rescoring after each removal."""
    return refinement.remove_spikes_iteratively(resample(load_feed(spark, data_dir)))


def level_shift_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each series at level shifts, such as recalibrations, that a linear trend would obscure."""
    return refinement.split_at_level_shifts(resample(load_feed(spark, data_dir)))


def event_series_anomalies(
    spark: SparkSession,
    data_dir: str,
    table: str = "events",
    time_col: str = "ts",
    key_col: str = "user_id",
    value_col: str = "value",
) -> DataFrame:
    """Rank the anomalies in any table, given the names of its time, key and value columns."""
    readings = select_valid_readings(
        load_table(spark, data_dir, table), time_col, key_col, value_col
    )
    flagged = anomalies.select_flagged_buckets(
        scoring.score_buckets(resample(readings))
    )
    return anomalies.get_top_anomalies(flagged).select("position", *ANOMALY_COLUMNS)
