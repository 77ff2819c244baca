"""Incremental and streaming queries, backfilled from the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from gaugeline.functions.timeline import timestamp_literal
from gaugeline.operators.cleaning import select_valid_readings
from gaugeline.plans.incremental import BucketStore, SummaryStore
from gaugeline.plans.withdrawals import RevisableAnalysis
from gaugeline.queries.inputs import load_feed
from gaugeline.sources.tables import load_table
from gaugeline.storage import new_shared_path
from gaugeline.streaming.alerts import AnomalyLeaderboard, FixedScaleAlerts
from gaugeline.streaming.coverage import (
    CoverageSessions,
    InstrumentStatus,
    LiveResample,
)
from gaugeline.streaming.ingest import CleanIngest, QualityMonitor, SourceSelection
from gaugeline.streaming.job import replay


def incremental_bucket_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each weekly batch, including late-arriving rows, into a stored table of smoothed buckets."""
    store = BucketStore(spark, new_shared_path(spark, "bucket-store"))
    store.catch_up(load_feed(spark, data_dir, keep=["received_at"]))
    return store.table.read()


def incremental_summary_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each series' statistics and trend, using only the new rows of each weekly batch."""
    store = SummaryStore(spark, new_shared_path(spark, "summary-store"))
    store.catch_up(load_feed(spark, data_dir, keep=["received_at"]))
    return store.history()


def withdraw_dropped_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retract the readings dropped by QC from a stored analysis and return the changed buckets."""
    qc_flags_df = load_table(spark, data_dir, "qc_flags")
    analysis = RevisableAnalysis(spark, new_shared_path(spark, "revisable"))
    analysis.load(select_valid_readings(qc_flags_df, keep=["flag_id", "qc_reason"]))
    return analysis.withdraw(qc_flags_df.filter("qc_status = 'dropped'"))


def stream_clean_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean incoming raw rows and write each exactly once to either a typed table or a quarantine table."""
    job = CleanIngest(spark, new_shared_path(spark, "clean-ingest"))
    return replay(job, load_table(spark, data_dir, "raw_readings"), "received_at")


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dropped rows, relabelled rows and rows with ambiguous timestamps per arrival hour."""
    job = QualityMonitor(spark, new_shared_path(spark, "quality-monitor"))
    return replay(job, load_table(spark, data_dir, "raw_readings"), "received_at")


def stream_source_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate files as they arrive and update the selected readings file for each input tree."""
    job = SourceSelection(spark, new_shared_path(spark, "source-selection"))
    return replay(job, load_table(spark, data_dir, "input_files"), "landed_at")


def stream_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly buckets, finalising each one day after it ends and separating out later arrivals."""
    job = LiveResample(spark, new_shared_path(spark, "live-resample"))
    return replay(job, load_table(spark, data_dir, "readings"), "received_at")


def stream_instrument_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each instrument's latest reading and running mean, and flag those that stopped reporting."""
    job = InstrumentStatus(spark, new_shared_path(spark, "instrument-status"))
    return replay(job, load_table(spark, data_dir, "readings"), "received_at")


def stream_coverage_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each instrument's readings, merging sessions when late data fills the gap between them."""
    job = CoverageSessions(spark, new_shared_path(spark, "coverage-sessions"))
    return replay(job, load_table(spark, data_dir, "readings"), "received_at")


def stream_anomaly_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top 20 anomalies across all instruments, rescoring as new or late rows arrive."""
    job = AnomalyLeaderboard(spark, new_shared_path(spark, "leaderboard"))
    return replay(job, load_table(spark, data_dir, "readings"), "received_at")


def stream_fixed_scale_alerts(
    spark: SparkSession, data_dir: str, since: str = "2025-03-24"
) -> DataFrame:
    """Alert on buckets from ``since`` onwards, using a noise scale estimated from rows received earlier."""
    readings_df = load_table(spark, data_dir, "readings")
    is_history = f"received_at < {timestamp_literal(since)}"
    job = FixedScaleAlerts(spark, new_shared_path(spark, "alerts"), since)
    job.load_history(readings_df.filter(is_history))
    return replay(job, readings_df.filter(f"NOT {is_history}"), "received_at")
