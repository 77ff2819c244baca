"""Streaming anomaly scoring. Each micro-batch rescores only the instruments it contains readings for."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.functions.timeline import timestamp_literal
from gaugeline.operators import scoring
from gaugeline.operators.anomalies import select_flagged_buckets, get_top_anomalies
from gaugeline.operators.buckets import BUCKET_KEYS, any_in_window, resample
from gaugeline.operators.cleaning import select_valid_readings
from gaugeline.parameters import DEFAULTS, Parameters
from gaugeline.sources.timelines import TimelineTable
from gaugeline.sources.versioned import VersionedTable
from gaugeline.storage import materialize
from gaugeline.streaming.coverage import create_bucket_table
from gaugeline.streaming.job import IncrementalMergeJob


class AnomalyLeaderboard(IncrementalMergeJob):
    """Maintains the top N anomalies across all instruments.

    Scores depend on an instrument's full history, so new readings can change or remove existing entries.
    The top N per instrument are also stored, since any of them may enter the global top N when another
    instrument's entries drop out.
    """

    _SCHEMA = """position bigint, timestamp timestamp_ntz, instrument_id string,
        reading double, expected double, residual double, robust_z double"""

    def __init__(
        self, spark: SparkSession, folder: str, parameters: Parameters = DEFAULTS
    ):
        super().__init__(folder)
        self._parameters = parameters
        self._buckets = create_bucket_table(spark, folder)
        self._contenders = VersionedTable(
            spark, f"{folder}/contenders", self._SCHEMA, ["instrument_id"]
        )
        self._leaders = VersionedTable(
            spark, f"{folder}/leaders", self._SCHEMA, keys=()
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return select_valid_readings(stream)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        params = self._parameters
        limit = self._parameters.top_n_anomalies
        self._buckets.update(batch_id, resample(batch, params.resample_interval))
        updated_ids = batch.select("instrument_id").distinct()
        scored = scoring.score_buckets(
            self._buckets.read(matching=updated_ids), params.rolling_window
        )
        candidates = get_top_anomalies(
            select_flagged_buckets(scored, params.anomaly_z), limit, ["instrument_id"]
        )
        self._contenders.update(batch_id, candidates, cleared=updated_ids)
        self._leaders.update(
            batch_id, get_top_anomalies(self._contenders.read(), limit)
        )

    def result(self) -> DataFrame:
        return self._leaders.read()


class FixedScaleAlerts(IncrementalMergeJob):
    """Maintains alerts for buckets at or after ``since``, scored with fixed scales from historical data.

    Call ``load_history`` before starting the stream. Later readings can update or retract stored alerts.
    """

    _SCALES = "instrument_id string, median_residual double, mad double"
    _ALERTS = """instrument_id string, timestamp timestamp_ntz,
        reading double, expected double, robust_z double"""
    _HISTORY = 0

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        since: str,
        parameters: Parameters = DEFAULTS,
    ):
        super().__init__(folder)
        self._is_watched = f"NOT is_warmup AND timestamp >= {timestamp_literal(since)}"
        self._parameters = parameters
        self._buckets = create_bucket_table(spark, folder, TimelineTable)
        self._scales = VersionedTable(
            spark, f"{folder}/scales", self._SCALES, ["instrument_id"]
        )
        self._alerts = VersionedTable(
            spark, f"{folder}/alerts", self._ALERTS, BUCKET_KEYS
        )

    def load_history(self, history: DataFrame) -> None:
        """Initialize the bucket, alert and scale tables from ``history``, unless already initialized."""
        if self._scales.versions():
            return
        params = self._parameters
        self._buckets.update(
            self._HISTORY,
            resample(select_valid_readings(history), params.resample_interval),
        )
        scored = scoring.score_buckets(self._buckets.read(), params.rolling_window)
        alerts = select_flagged_buckets(
            scored.filter(self._is_watched), params.anomaly_z
        )
        self._alerts.update(self._HISTORY, alerts)
        self._scales.update(
            self._HISTORY, scoring.compute_series_scales(scored).filter("has_scale")
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        if not self._scales.versions():
            raise RuntimeError("load the history before starting the stream")
        return select_valid_readings(stream)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        params = self._parameters
        version = self._HISTORY + 1 + batch_id
        window = params.rolling_window
        batch_buckets = materialize(resample(batch, params.resample_interval))
        self._buckets.update(version, batch_buckets)
        updated_keys = batch_buckets.selectExpr(*BUCKET_KEYS, "true AS is_touched")
        nearby_buckets = self._buckets.read_around(updated_keys, window - 1, window - 1)
        rescored = materialize(
            scoring.with_residual(
                nearby_buckets.join(updated_keys, list(BUCKET_KEYS), "left"), window
            )
            .withColumn("is_changed", any_in_window("is_touched", window))
            .filter(f"is_changed AND {self._is_watched}")
            .join(self._scales.read(matching=updated_keys), "instrument_id")
            .withColumn("robust_z", F.expr(scoring.robust_z()))
        )
        existing_keys = self._alerts.read(before=version, matching=updated_keys).select(
            *BUCKET_KEYS
        )
        stale_keys = existing_keys.join(rescored, list(BUCKET_KEYS), "left_semi")
        self._alerts.update(
            version,
            select_flagged_buckets(rescored, params.anomaly_z),
            cleared=stale_keys,
        )

    def result(self) -> DataFrame:
        return self._alerts.read()
