"""Tests for incrementally updated tables: late-arriving data, idempotent updates and restarts."""

import random
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from gaugeline.operators.buckets import resample, with_rolling_mean
from gaugeline.operators.cleaning import select_valid_readings
from gaugeline.plans.incremental import BucketStore, SummaryStore
from gaugeline.sources.tables import SCHEMAS
from gaugeline.sources.versioned import VersionedTable
from gaugeline.storage import create_local_df
from gaugeline.streaming.alerts import AnomalyLeaderboard, FixedScaleAlerts
from gaugeline.streaming.coverage import (
    CoverageSessions,
    InstrumentStatus,
    LiveResample,
)
from gaugeline.streaming.ingest import CleanIngest, QualityMonitor
from tests.support import START, assert_same_rows, at_hour, collect_rows, write_tree

KEY_VALUE_SCHEMA = "key string, value bigint"
HOURS_PER_WEEK = 7 * 24

# Twenty buckets of low-noise readings, each received with no delay.
STABLE_READINGS = [
    ("A", 6 * step, 10 + step * step % 7 / 10, 6 * step) for step in range(20)
]


def make_feed_df(spark, rows):
    """Build a readings DataFrame from ``(instrument_id, event_hour, value, received_hour)`` tuples."""
    typed_rows = [
        (key, at_hour(hour), float(value), at_hour(received))
        for key, hour, value, received in rows
    ]
    return create_local_df(spark, typed_rows, SCHEMAS["readings"])


def process_batch(job, df):
    """Append a DataFrame to the job's input directory and process all available data."""
    input_path = f"{job.folder}/inbox"
    df.coalesce(1).write.parquet(input_path, mode="append")
    stream_df = df.sparkSession.readStream.schema(df.schema).parquet(input_path)
    job.start(stream_df, availableNow=True).awaitTermination()


def process_batch_and_crash(job, df):
    """Simulate a crash after the tables are updated but before Spark commits the micro-batch."""
    apply_batch = job.apply_batch

    def apply_batch_and_fail(batch_df, batch_id):
        apply_batch(batch_df, batch_id)
        raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="on purpose"
    ):
        patch.setattr(job, "apply_batch", apply_batch_and_fail)
        process_batch(job, df)


def test_updates_upsert_delete_and_aggregate_across_compactions(spark, tmp_path):
    agg_exprs = [F.sum("value").alias("value")]
    latest = VersionedTable(
        spark, str(tmp_path / "latest"), KEY_VALUE_SCHEMA, ["key"], fold_every=2
    )
    summed = VersionedTable(
        spark,
        str(tmp_path / "summed"),
        KEY_VALUE_SCHEMA,
        ["key"],
        agg_exprs,
        fold_every=2,
    )
    for version, keys in enumerate(["aab", "c", "bd", "e", "ee"], start=1):
        updates_df = create_local_df(
            spark, [(key, version) for key in keys], KEY_VALUE_SCHEMA
        )
        deletes_df = (
            create_local_df(spark, [("c",)], "key string") if version == 4 else None
        )
        latest.update(10 * version, updates_df, deletes_df)
        summed.update(10 * version, updates_df)
        summed.update(10 * version, updates_df)
    assert_same_rows(
        latest.read(), [("a", 1), ("a", 1), ("b", 3), ("d", 3), ("e", 5), ("e", 5)]
    )
    assert_same_rows(
        latest.read(before=40), [("a", 1), ("a", 1), ("b", 3), ("c", 2), ("d", 3)]
    )
    assert_same_rows(summed.read(), [("a", 2), ("b", 4), ("c", 2), ("d", 3), ("e", 14)])
    with pytest.raises(ValueError, match="comes after"):
        latest.update(15, updates_df)


def test_partially_written_update_is_ignored_and_rewritten(spark, tmp_path):
    path = write_tree(tmp_path, {"updates-0-0/part-0.parquet": b"cut"})
    table = VersionedTable(spark, path, KEY_VALUE_SCHEMA, ["key"])
    assert table.read().isEmpty()
    table.update(0, create_local_df(spark, [("a", 1)], KEY_VALUE_SCHEMA))
    assert collect_rows(table.read()) == [("a", 1)]


def test_weekly_loads_are_idempotent_and_late_bucket_updates_subsequent_rolling_means(
    spark, tmp_path
):
    first_load = [
        ("A", hour, value, hour)
        for hour, value in [(0, 4), (12, 4), (18, 4), (24, 4), (30, 4)]
    ]
    second_load = [("A", 6, 8, HOURS_PER_WEEK), ("A", 30, 4, HOURS_PER_WEEK)]
    bucket_store = BucketStore(spark, str(tmp_path))
    summary_store = SummaryStore(spark, str(tmp_path))
    for rows in (first_load, first_load + second_load, first_load + second_load):
        readings_df = select_valid_readings(
            make_feed_df(spark, rows), keep=["received_at"]
        )
        bucket_store.catch_up(readings_df)
        summary_store.catch_up(readings_df)
    buckets_df = (
        bucket_store.table.read()
        .orderBy("timestamp")
        .select("n", "rolling_mean", "n_loads")
    )
    assert collect_rows(buckets_df) == [
        (1, 4, 1),
        (1, 6, 1),
        (1, 16 / 3, 1),
        (1, 5, 1),
        (1, 5, 1),
        (2, 4, 2),
    ]
    history_df = summary_store.history().select("load_week", "n_new", "n", "mean")
    assert_same_rows(
        history_df, [(date(2026, 6, 1), 5, 5, 4.0), (date(2026, 6, 8), 2, 7, 32 / 7)]
    )


@pytest.mark.parametrize("store_type", [BucketStore, SummaryStore])
def test_modified_or_out_of_order_load_is_rejected_without_writing(
    spark, tmp_path, store_type
):
    store = store_type(spark, str(tmp_path))
    applied_rows = [("A", 0, 1, HOURS_PER_WEEK)]

    def apply_loads(rows):
        store.catch_up(
            select_valid_readings(make_feed_df(spark, rows), keep=["received_at"])
        )

    apply_loads(applied_rows)
    with pytest.raises(ValueError, match="is not the one that was applied"):
        apply_loads([("A", 6, 2, HOURS_PER_WEEK + 1)])
    with pytest.raises(ValueError, match="load of 2026-06-01 .* comes after"):
        apply_loads([*applied_rows, ("A", 12, 3, 0), ("A", 18, 4, 2 * HOURS_PER_WEEK)])
    assert len(store.table.versions()) == 1


@pytest.mark.parametrize("store_type", [BucketStore, SummaryStore])
def test_load_fingerprint_covers_values_and_timestamps_and_ignores_row_order(
    spark, tmp_path, store_type
):
    store = store_type(spark, str(tmp_path))

    def apply_load(*points):
        rows = [("A", hour, value, 30) for hour, value in points]
        store.catch_up(
            select_valid_readings(make_feed_df(spark, rows), keep=["received_at"])
        )

    apply_load((0, 1), (1, 2), (2, 9))
    apply_load((2, 9), (0, 1), (1, 2))
    for modified_points in (
        [(0, 1), (1, 8), (2, 9)],
        [(24, 1), (25, 2), (26, 9)],
        [(0, 2), (1, 1), (2, 9)],
    ):
        with pytest.raises(ValueError, match="is not the one that was applied"):
            apply_load(*modified_points)
    assert collect_rows(store.table.read().select("n", "mean")) == [(3, 4.0)]


def test_incremental_rolling_mean_matches_full_recompute_with_late_rows_and_long_gaps(
    spark, tmp_path
):
    rng = random.Random(7)
    rows = [
        (
            f"I{series}",
            week * HOURS_PER_WEEK - rng.expovariate(1 / 80),
            rng.random(),
            week * HOURS_PER_WEEK,
        )
        for series in range(30)
        for week in range(3)
        for _ in range(rng.randint(0, series))
    ]
    readings_df = select_valid_readings(make_feed_df(spark, rows), keep=["received_at"])
    store = BucketStore(spark, str(tmp_path))
    store.catch_up(readings_df)
    columns = ("instrument_id", "timestamp", "n", "rolling_mean")
    assert_same_rows(
        store.table.read().select(*columns),
        collect_rows(with_rolling_mean(resample(readings_df)).select(*columns)),
    )


def test_only_rows_past_their_own_bucket_deadline_are_late(spark, tmp_path):
    job = LiveResample(spark, str(tmp_path))
    process_batch_and_crash(
        job, make_feed_df(spark, [("A", 0, 1, 0), ("A", 900_000, 9, 0)])
    )
    process_batch(
        job, make_feed_df(spark, [("A", 0.5, 3, 25), ("A", 0.5, 100, 25.001)])
    )
    assert_same_rows(
        job.result().select("timestamp", "mean", "n"),
        [(START, 2.0, 2), (at_hour(900_000), 9.0, 1)],
    )
    assert collect_rows(
        spark.read.parquet(str(tmp_path / "late")).select("reading")
    ) == [(100,)]


def test_status_recovers_from_crash_and_late_reading_does_not_overwrite_latest(
    spark, tmp_path
):
    job = InstrumentStatus(spark, str(tmp_path))
    process_batch_and_crash(
        job, make_feed_df(spark, [("A", 5, 1, 5), ("B", 5, 2, 5), ("C", 6, 2, 6)])
    )
    process_batch(job, make_feed_df(spark, [("A", 1, 3, 30)]))
    status_df = job.result().select(
        "instrument_id", "n", "mean", "last_reading", "is_silent"
    )
    assert_same_rows(
        status_df,
        [
            ("A", 2, 2.0, 1.0, False),
            ("B", 1, 2.0, 2.0, True),
            ("C", 1, 2.0, 2.0, False),
        ],
    )


def test_late_reading_merges_adjacent_sessions(spark, tmp_path):
    job = CoverageSessions(spark, str(tmp_path))
    process_batch(
        job,
        make_feed_df(spark, [("A", 0, 1, 0), ("A", 24, 2, 24), ("A", 36.001, 7, 37)]),
    )
    assert job.result().count() == 3
    process_batch(job, make_feed_df(spark, [("A", 12, 3, 500)]))
    assert_same_rows(
        job.result(),
        [
            ("A", at_hour(0), at_hour(24), 3, 2.0),
            ("A", at_hour(36.001), at_hour(36.001), 1, 7.0),
        ],
    )


def test_later_rows_retract_leaderboard_entries_and_alerts(spark, tmp_path):
    leaderboard = AnomalyLeaderboard(spark, str(tmp_path / "leaders"))
    alerts = FixedScaleAlerts(
        spark, str(tmp_path / "alerts"), since=at_hour(120).isoformat()
    )
    alerts.load_history(make_feed_df(spark, STABLE_READINGS))
    for job, history in ((leaderboard, STABLE_READINGS), (alerts, [])):
        process_batch(job, make_feed_df(spark, [*history, ("A", 120, 30.2, 120)]))
        assert collect_rows(job.result().select("timestamp", "reading")) == [
            (at_hour(120), 30.2)
        ]
        process_batch(job, make_feed_df(spark, [("A", 121, -9.8, 200)]))
        assert job.result().isEmpty()


def test_future_dated_history_bucket_triggers_alert_without_streaming_update(
    spark, tmp_path
):
    alerts = FixedScaleAlerts(spark, str(tmp_path), since=at_hour(120).isoformat())
    alerts.load_history(make_feed_df(spark, [*STABLE_READINGS, ("A", 90_000, 50, 100)]))
    assert collect_rows(alerts.result().select("timestamp")) == [(at_hour(90_000),)]


def test_hourly_counts_accumulate_across_batches_despite_collector_clock_skew(
    spark, tmp_path
):
    job = QualityMonitor(spark, str(tmp_path))
    for received_hours in ((-900_000, 0.25), (0.75, 264), (1,)):
        rows = [
            (1, "1/2/2026", "A", "1", "g", at_hour(hour)) for hour in received_hours
        ]
        process_batch(job, create_local_df(spark, rows, SCHEMAS["raw_readings"]))
    counts_df = job.result().select("hour_start", "rows_ambiguous_timestamp")
    assert_same_rows(
        counts_df,
        [(at_hour(-900_000), 1), (at_hour(0), 2), (at_hour(1), 1), (at_hour(264), 1)],
    )


def test_raw_rows_are_ingested_exactly_once_after_crash(spark, tmp_path):
    job = CleanIngest(spark, str(tmp_path))
    rows = [
        (1, "2026-06-01", "A", "1", "g", START),
        (2, " soon ", None, "", "g", START),
    ]
    process_batch(job, create_local_df(spark, rows, SCHEMAS["raw_readings"]))
    # Delete the checkpoint's commit log so that Spark replays the first micro-batch.
    for commit_file in (tmp_path / "checkpoint" / "commits").iterdir():
        commit_file.unlink()
    process_batch(
        job, create_local_df(spark, [(3, *rows[0][1:])], SCHEMAS["raw_readings"])
    )
    assert_same_rows(job.clean(), [(1, START, "A", 1.0), (3, START, "A", 1.0)])
    assert collect_rows(job.quarantine()) == [
        (2, "g", " soon ", None, "", "unparsed", "missing")
    ]
