"""Incrementally update buckets and summaries from weekly loads.

A load consists of the readings whose ``received_at`` falls in one calendar week; pass only complete
weeks. An unchanged load that was already applied is skipped, so reruns are idempotent and a restart
resumes at the unfinished load. A changed load, or a new one older than an applied load, is rejected.
"""

from collections.abc import Callable, Iterator
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.functions.timeline import week_start
from gaugeline.operators import buckets, moments
from gaugeline.operators.buckets import BUCKET_KEYS, BUCKET_SCHEMA
from gaugeline.parameters import DEFAULTS, Parameters
from gaugeline.sources.sinks import write_parquet
from gaugeline.sources.timelines import TimelineTable
from gaugeline.sources.versioned import VersionedTable
from gaugeline.storage import (
    write_text_atomically,
    read_text,
    new_scratch_path,
    scratch_scope,
)

# A load's receipt is its row count plus an order-independent checksum of each row's instrument, time and value.
_ROW_HASH = (
    "CAST(xxhash64(instrument_id, timestamp, reading + 0) AS DECIMAL(19)) AS checksum"
)
_CHECKSUM_AGG = "sum(checksum) AS checksum"
_RECEIPT_EXPR = "concat(sum(n), ' rows, checksum ', sum(checksum))"


def _iter_pending_loads(
    readings: DataFrame,
    table: VersionedTable,
    receipts_dir: str,
    aggregate_fn: Callable[[DataFrame], DataFrame],
) -> Iterator[tuple[date, DataFrame]]:
    """Aggregate and validate the loads in one scan, then yield those not yet in ``table``, oldest first."""
    spark = readings.sparkSession
    staging_path = new_scratch_path(readings.sparkSession)
    loads = aggregate_fn(
        readings.selectExpr(
            "*", _ROW_HASH, f"date({week_start('received_at')}) AS load_week"
        )
    )
    loads.write.partitionBy("load_week").parquet(staging_path)
    loads = spark.read.schema(loads.schema).parquet(staging_path)
    receipts = dict(loads.groupBy("load_week").agg(F.expr(_RECEIPT_EXPR)).collect())
    applied_weeks = set(map(date.fromordinal, table.versions()))
    for week, receipt in receipts.items():
        if week not in applied_weeks and week < max(applied_weeks, default=week):
            raise ValueError(
                f"the load of {week} ({receipt}) comes after that of {max(applied_weeks)} was applied"
            )
        if (
            week in applied_weeks
            and (stored_receipt := read_text(spark, f"{receipts_dir}/{week}"))
            != receipt
        ):
            raise ValueError(
                f"the load of {week} ({receipt}) is not the one that was applied ({stored_receipt})"
            )
    for week in sorted(receipts.keys() - applied_weeks):
        write_text_atomically(spark, f"{receipts_dir}/{week}", receipts[week])
        yield week, loads.filter(F.col("load_week") == week).drop("checksum")


class BucketStore:
    """A persisted table of smoothed buckets that upserts each load, including late-arriving rows."""

    def __init__(
        self, spark: SparkSession, folder: str, parameters: Parameters = DEFAULTS
    ):
        schema = f"{BUCKET_SCHEMA}, rolling_mean double, n_loads bigint, last_load date"
        self.table = TimelineTable(spark, f"{folder}/buckets", schema, BUCKET_KEYS)
        self._parameters = parameters
        self._receipts = f"{folder}/bucket-receipts"

    def catch_up(self, readings: DataFrame) -> None:
        """Apply all pending loads in ``readings``."""
        for week, load in _iter_pending_loads(
            readings, self.table, self._receipts, self._resample
        ):
            with scratch_scope(readings.sparkSession):
                self.table.update(week.toordinal(), self._changed_buckets(load))

    def _resample(self, readings: DataFrame) -> DataFrame:
        interval = self._parameters.resample_interval
        return buckets.resample(
            readings, interval, ["load_week"], [F.expr(_CHECKSUM_AGG)]
        )

    def _changed_buckets(self, load: DataFrame) -> DataFrame:
        """Return the buckets updated by a load and those whose rolling window includes an updated bucket."""
        window = self._parameters.rolling_window
        existing = self.table.read_around(load, window - 1, window - 1)
        incoming = load.selectExpr("*", "1L AS n_loads", "load_week AS last_load")
        load_aggs = (
            "sum(n_loads) AS n_loads",
            "max(last_load) AS last_load",
            "count(load_week) AS new",
        )
        merged = (
            incoming.unionByName(existing, allowMissingColumns=True)
            .repartition("instrument_id")
            .groupBy(*BUCKET_KEYS)
            .agg(*buckets.rollup_aggregates(), *map(F.expr, load_aggs))
        )
        smoothed = buckets.with_rolling_mean(merged, window)
        return smoothed.withColumn(
            "is_changed", buckets.any_in_window("new > 0", window)
        ).filter("is_changed")


class SummaryStore:
    """Running moments per instrument, with a snapshot of the updated summaries after each load."""

    _HISTORY = """instrument_id string, load_week date, n_new bigint, n bigint,
        mean double, sd double, min double, max double, slope_per_day double"""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        schema = f"instrument_id string, {moments.MOMENTS_SCHEMA}"
        self.table = VersionedTable(
            spark, f"{folder}/moments", schema, ["instrument_id"]
        )

    def catch_up(self, readings: DataFrame) -> None:
        """Apply all pending loads in ``readings``."""
        load_aggs = (
            "max(load_week) AS load_week",
            "sum(nvl2(load_week, n, 0)) AS n_new",
        )
        receipts_dir = f"{self._folder}/moment-receipts"
        for week, load in _iter_pending_loads(
            readings, self.table, receipts_dir, self._moments
        ):
            existing = self.table.read(matching=load.select("instrument_id"))
            merged = moments.merge_moments(
                load.unionByName(existing, allowMissingColumns=True),
                ["instrument_id"],
                extra=[F.expr(aggregate) for aggregate in load_aggs],
            )
            summaries = write_parquet(
                moments.with_finite_trend(merged), self._folder, f"history/{week}"
            )
            self.table.update(week.toordinal(), summaries)

    def history(self) -> DataFrame:
        """Return the cumulative statistics and trend after each load, for the instruments in that load."""
        paths = [
            f"{self._folder}/history/{date.fromordinal(version)}"
            for version in self.table.versions()
        ]
        return self._spark.read.schema(self._HISTORY).parquet(*paths)

    @staticmethod
    def _moments(readings: DataFrame) -> DataFrame:
        return moments.compute_series_moments(
            readings, ["load_week"], [F.expr(_CHECKSUM_AGG)]
        )
