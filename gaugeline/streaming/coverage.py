"""Streaming jobs that track per-instrument coverage: time buckets, status and sessions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeline.functions.numbers import safe_mean
from gaugeline.functions.timeline import hours_interval, period_start
from gaugeline.operators import buckets
from gaugeline.operators.buckets import BUCKET_KEYS, BUCKET_SCHEMA
from gaugeline.operators.cleaning import select_valid_readings
from gaugeline.parameters import INTERVAL_HOURS
from gaugeline.sources.sinks import write_parquet
from gaugeline.sources.timelines import TimelineTable
from gaugeline.sources.versioned import VersionedTable
from gaugeline.storage import materialize
from gaugeline.streaming.job import IncrementalMergeJob, store_changed_rows


def create_bucket_table[Table](
    spark: SparkSession, folder: str, table_cls: type[Table] = VersionedTable
) -> Table:
    """Return a job's bucket table, which merges each update's statistics into the stored aggregates."""
    return table_cls(
        spark,
        f"{folder}/buckets",
        BUCKET_SCHEMA,
        BUCKET_KEYS,
        merge=buckets.rollup_aggregates(),
    )


class LiveResample(IncrementalMergeJob):
    """Maintains time buckets, closing each ``grace_hours`` after its end. Late rows are written to ``late``.

    Lateness is determined per row by comparing its arrival time with its bucket's close time. With an
    event-time watermark, a single reading with a far-future timestamp would make all other rows late.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        interval: str = "1H",
        grace_hours: int = 24,
    ):
        super().__init__(folder)
        self._buckets = create_bucket_table(spark, folder)
        self._interval = interval
        self._grace_hours = grace_hours

    def prepare(self, stream: DataFrame) -> DataFrame:
        bucket_hours = INTERVAL_HOURS[self._interval]
        closes_at = f"{period_start('timestamp', bucket_hours)} + {hours_interval(bucket_hours + self._grace_hours)}"
        readings = select_valid_readings(stream, keep=["received_at"])
        return readings.selectExpr("*", f"received_at > {closes_at} AS is_late")

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        write_parquet(
            batch.filter("is_late").drop("is_late"),
            self.folder,
            f"late/batch={batch_id}",
        )
        self._buckets.update(
            batch_id, buckets.resample(batch.filter("NOT is_late"), self._interval)
        )

    def result(self) -> DataFrame:
        return self._buckets.read()


class InstrumentStatus(IncrementalMergeJob):
    """Maintains one row per instrument with its running mean and latest reading.

    State is bounded to one row per instrument, so no watermark is needed and late data is never dropped.
    An instrument is marked silent if it has no arrivals in the ``silence_hours`` before the stream's
    latest arrival time.
    """

    _SCHEMA = """instrument_id string, n bigint, mean double,
        last_timestamp timestamp_ntz, last_reading double, last_received_at timestamp_ntz"""

    def __init__(self, spark: SparkSession, folder: str, silence_hours: int = 24):
        super().__init__(folder, state_partitions=spark.sparkContext.defaultParallelism)
        self._status = VersionedTable(
            spark, f"{folder}/status", self._SCHEMA, ["instrument_id"]
        )
        self._silence_hours = silence_hours

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            select_valid_readings(stream, keep=["received_at"])
            .groupBy("instrument_id")
            .agg(
                F.expr("count(*) AS n"),
                F.expr(f"{safe_mean('reading')} AS mean"),
                F.expr("max(struct(timestamp, received_at, reading)) AS latest"),
                F.expr("max(received_at) AS last_received_at"),
            )
            .selectExpr(
                "*",
                "latest.timestamp AS last_timestamp",
                "latest.reading AS last_reading",
            )
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        store_changed_rows(self._status, batch, batch_id)

    def result(self) -> DataFrame:
        status = self._status.read()
        cutoff = status.agg(
            F.expr(f"max(last_received_at) - {hours_interval(self._silence_hours)}")
        ).scalar()
        return status.withColumn("is_silent", F.col("last_received_at") < cutoff)


class CoverageSessions(IncrementalMergeJob):
    """Sessionizes each instrument's readings into runs with gaps of at most ``gap_hours``.

    Spark's session window requires a watermark and drops late data. In this job, arbitrarily late
    readings can still extend a session or merge two sessions.
    """

    _SCHEMA = """instrument_id string, first_timestamp timestamp_ntz, last_timestamp timestamp_ntz,
        n bigint, mean double, min double, max double"""
    _KEYS = ("instrument_id", "last_timestamp")
    _EXTENT = (
        "min(first_timestamp) AS first_timestamp",
        "max(last_timestamp) AS last_timestamp",
    )

    def __init__(self, spark: SparkSession, folder: str, gap_hours: int = 12):
        super().__init__(folder)
        self._sessions = TimelineTable(
            spark, f"{folder}/sessions", self._SCHEMA, self._KEYS
        )
        self._gap_hours = gap_hours

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            select_valid_readings(stream)
            .withColumn("period", F.expr(period_start("timestamp", self._gap_hours)))
            .selectExpr(
                "*", "timestamp AS first_timestamp", "timestamp AS last_timestamp"
            )
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Readings in the same gap-length period always share a session, so pre-aggregate them
        # into one partial session before the per-instrument sort.
        partial_sessions = materialize(
            batch.groupBy("instrument_id", "period")
            .agg(*map(F.expr, self._EXTENT), *buckets.reading_aggregates())
            .drop("period")
        )
        # Stored sessions are more than one gap apart, so a partial session can only merge with the
        # first three that end at or after earliest_end.
        earliest_end = F.expr(f"first_timestamp - {hours_interval(self._gap_hours)}")
        lookup_keys = partial_sessions.withColumn("last_timestamp", earliest_end)
        existing = self._sessions.read_around(
            lookup_keys, earlier=0, later=3, before=batch_id
        )
        self._sessions.update(
            batch_id,
            self._join_up(partial_sessions.unionByName(existing)),
            existing.select(*self._KEYS),
        )

    def result(self) -> DataFrame:
        return self._sessions.read().drop("min", "max")

    def _join_up(self, sessions: DataFrame) -> DataFrame:
        window = Window.partitionBy("instrument_id").orderBy("first_timestamp")
        prev_max_end = F.max("last_timestamp").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        follows_gap = F.col("first_timestamp") > prev_max_end + F.expr(
            hours_interval(self._gap_hours)
        )
        return (
            sessions.withColumn("follows_gap", follows_gap)
            .withColumn("session", F.count_if("follows_gap").over(window))
            .groupBy("instrument_id", "session")
            .agg(*map(F.expr, self._EXTENT), *buckets.rollup_aggregates())
        )
