"""A persisted analysis that supports withdrawing individual readings.

Min and max cannot be updated by subtraction, so the store keeps the readings and rebuilds the affected buckets.
Scores depend on the whole series, so each affected instrument is rescored from its stored buckets.
Other instruments are not rewritten. A withdrawal is committed once its bucket update completes. Until then
none of it is visible to readers, and an interrupted withdrawal can safely be retried.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.operators.buckets import (
    BUCKET_KEYS,
    BUCKET_SCHEMA,
    any_in_window,
    bucket_start,
    resample,
)
from gaugeline.operators.joins import join_lookup
from gaugeline.operators.scoring import is_flagged, score_buckets
from gaugeline.parameters import DEFAULTS, Parameters
from gaugeline.sources.sinks import write_parquet
from gaugeline.sources.versioned import VersionedTable
from gaugeline.storage import materialize

_READINGS_SCHEMA = "flag_id bigint, instrument_id string, timestamp timestamp_ntz, reading double, qc_reason string"
_SCORED_SCHEMA = (
    f"{BUCKET_SCHEMA}, rolling_mean double, robust_z double, is_flagged boolean"
)
_STATISTIC_COLUMNS = ("n", "mean", "min", "max")
_INITIAL_LOAD_ID = 0


class RevisableAnalysis:
    """Scored buckets stored in ``folder``, along with their source readings and any withdrawn readings."""

    def __init__(
        self, spark: SparkSession, folder: str, parameters: Parameters = DEFAULTS
    ):
        self._spark = spark
        self._folder = folder
        self._parameters = parameters
        self._readings = VersionedTable(
            spark, f"{folder}/readings", _READINGS_SCHEMA, ["instrument_id"]
        )
        self._buckets = VersionedTable(
            spark, f"{folder}/buckets", _SCORED_SCHEMA, ["instrument_id"]
        )

    def load(self, readings: DataFrame) -> None:
        """Run the one-time initial load: store and score valid readings with a unique ``flag_id`` and a ``qc_reason``."""
        self._readings.update(_INITIAL_LOAD_ID, readings)
        buckets = resample(self._readings.read(), self._parameters.resample_interval)
        self._buckets.update(_INITIAL_LOAD_ID, self._scored(buckets))

    def buckets(self) -> DataFrame:
        """Return the scored buckets, which match a full recomputation over the remaining readings."""
        return self._buckets.read()

    def withdrawn(self) -> DataFrame:
        """Return the readings from all committed withdrawals, with their ``qc_reason``."""
        paths = [
            f"{self._folder}/withdrawn/{version}"
            for version in self._buckets.versions()[1:]
        ]
        return self._spark.read.schema(_READINGS_SCHEMA).parquet(*paths)

    def withdraw(self, flag_ids: DataFrame) -> DataFrame:
        """Withdraw the readings whose ``flag_id`` is in ``flag_ids`` and return the changed buckets.

        Unknown, duplicate and already withdrawn IDs are ignored. A bucket's ``change`` is the first match
        among ``deleted``, ``reduced``, ``resmoothed`` (its rolling window included a withdrawn reading) and
        ``reflagged``. Each row also has ``n_withdrawn``, the new values, and the old and new anomaly flags.
        """
        if not (versions := self._buckets.versions()):
            raise RuntimeError("load the readings before withdrawing any")
        version = versions[-1] + 1
        new_ids = (
            flag_ids.select("flag_id")
            .distinct()
            .join(self.withdrawn(), "flag_id", "left_anti")
        )
        to_withdraw = join_lookup(
            self._readings.read(), new_ids, ["flag_id"], "left_semi"
        )
        to_withdraw = write_parquet(to_withdraw, self._folder, f"withdrawn/{version}")

        interval = self._parameters.resample_interval
        withdrawn_counts = resample(to_withdraw, interval).selectExpr(
            *BUCKET_KEYS, "n AS n_withdrawn"
        )
        previous = materialize(
            self._buckets.read(matching=to_withdraw).join(
                withdrawn_counts, list(BUCKET_KEYS), "left"
            )
        )
        unaffected = previous.filter("n_withdrawn IS NULL").select(
            *BUCKET_KEYS, *_STATISTIC_COLUMNS
        )
        rescored = materialize(
            self._scored(
                unaffected.unionByName(self._rebuilt(withdrawn_counts, to_withdraw))
            )
        )
        changes = write_parquet(
            self._changes(previous, rescored), self._folder, f"changes/{version}"
        )
        self._buckets.update(
            version, rescored, cleared=to_withdraw.select("instrument_id").distinct()
        )
        return changes

    def _scored(self, buckets: DataFrame) -> DataFrame:
        flag = F.coalesce(is_flagged(self._parameters.anomaly_z), F.lit(False))
        return score_buckets(buckets, self._parameters.rolling_window).withColumn(
            "is_flagged", flag
        )

    def _rebuilt(
        self, withdrawn_counts: DataFrame, to_withdraw: DataFrame
    ) -> DataFrame:
        """Recompute the buckets listed in ``withdrawn_counts`` from their remaining readings."""
        interval = self._parameters.resample_interval
        readings = self._readings.read(matching=to_withdraw).withColumn(
            "timestamp", bucket_start(interval)
        )
        affected = join_lookup(
            readings, withdrawn_counts.select(*BUCKET_KEYS), BUCKET_KEYS, "left_semi"
        )
        return resample(
            affected.join(
                self.withdrawn().unionByName(to_withdraw), "flag_id", "left_anti"
            ),
            interval,
        )

    def _changes(self, previous: DataFrame, rescored: DataFrame) -> DataFrame:
        withdrawal_in_window = any_in_window(
            "n_withdrawn > 0", self._parameters.rolling_window
        )
        before = previous.select(
            *BUCKET_KEYS,
            "n_withdrawn",
            withdrawal_in_window.alias("covers_loss"),
            F.expr("is_flagged AS was_flagged"),
        )
        change_expr = """CASE WHEN n IS NULL THEN 'deleted' WHEN n_withdrawn > 0 THEN 'reduced'
            WHEN covers_loss THEN 'resmoothed'
            WHEN was_flagged != is_flagged THEN 'reflagged' END AS change"""
        value_columns = (*_STATISTIC_COLUMNS, "rolling_mean", "robust_z")
        return (
            before.join(rescored, list(BUCKET_KEYS), "left")
            .selectExpr(
                *BUCKET_KEYS,
                change_expr,
                "n_withdrawn",
                *value_columns,
                "was_flagged",
                "is_flagged",
            )
            .filter("change IS NOT NULL")
            .fillna({"n_withdrawn": 0, "n": 0, "is_flagged": False})
        )
