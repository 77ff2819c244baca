"""Streaming ingestion jobs for row cleaning, data quality monitoring and file validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gaugeline.functions.time_text import AMBIGUOUS_SHAPES
from gaugeline.functions.timeline import period_start
from gaugeline.operators import quality
from gaugeline.operators.cleaning import (
    QUARANTINE_COLUMNS,
    READING_COLUMNS,
    validate_rows,
    select_raw_columns,
)
from gaugeline.sources import csv_files, selection
from gaugeline.sources.files import StoredFiles
from gaugeline.sources.versioned import VersionedTable
from gaugeline.storage import Folder
from gaugeline.streaming.job import StreamJob, IncrementalMergeJob


class CleanIngest(StreamJob):
    """Appends each raw row to either the clean table or the quarantine table, exactly once.

    Both are partitions of a single file sink, so each row is parsed once and both commit atomically.
    """

    _STORED = """row_id bigint, gateway string,
        timestamp timestamp_ntz, instrument_id string, reading double,
        raw_timestamp string, raw_instrument_id string, raw_reading string,
        time_status string, reading_status string, destination string"""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        self._spark, self._path = spark, f"{folder}/rows"

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        routed = validate_rows(select_raw_columns(stream)).selectExpr(
            "row_id",
            "gateway",
            *(f"IF(is_usable, {name}, NULL) AS {name}" for name in READING_COLUMNS),
            *(f"IF(is_usable, NULL, {name}) AS {name}" for name in QUARANTINE_COLUMNS),
            "IF(is_usable, 'clean', 'quarantine') AS destination",
        )
        return (
            routed.writeStream.format("parquet")
            .partitionBy("destination")
            .option("path", self._path)
        )

    def clean(self) -> DataFrame:
        """Return the valid rows ingested so far."""
        return (
            self._stored()
            .filter("destination = 'clean'")
            .select("row_id", *READING_COLUMNS)
        )

    def quarantine(self) -> DataFrame:
        """Return the rows quarantined so far, with their raw values and validation statuses."""
        quarantined = self._stored().filter("destination = 'quarantine'")
        return quarantined.select("row_id", "gateway", *QUARANTINE_COLUMNS)

    def result(self) -> DataFrame:
        return self._stored().select("row_id", "destination", *READING_COLUMNS)

    def _stored(self) -> DataFrame:
        paths = [self._path] if Folder(self._spark, self._path).exists() else []
        return self._spark.read.schema(self._STORED).parquet(*paths)


class QualityMonitor(IncrementalMergeJob):
    """Counts dropped rows, relabelled rows and ambiguous timestamps per arrival hour.

    Each micro-batch adds its counts to the stored totals, so late rows are always counted.
    """

    _COUNTS = {
        name: condition
        for name, condition in quality.ROW_COUNTS.items()
        if name != "rows_literal_unknown"
    } | {"rows_ambiguous_timestamp": f"shape IN {AMBIGUOUS_SHAPES}"}

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        schema = ", ".join(
            ["hour_start timestamp_ntz", *(f"{name} bigint" for name in self._COUNTS)]
        )
        self._hours = VersionedTable(
            spark,
            f"{folder}/hours",
            schema,
            ["hour_start"],
            quality.sums_of(self._COUNTS),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        validated = quality.with_shape(validate_rows(select_raw_columns(batch)))
        by_hour = validated.withColumn(
            "hour_start", F.expr(period_start("received_at", 1))
        ).groupBy("hour_start")
        self._hours.update(batch_id, by_hour.agg(*quality.counts_of(self._COUNTS)))

    def result(self) -> DataFrame:
        return self._hours.read()


class SourceSelection(IncrementalMergeJob):
    """Validates incoming files and maintains the selected readings file for each directory tree."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        self._merge = [
            *selection.selection_state_aggs(),
            F.expr("max(last_landed_at) AS last_landed_at"),
        ]
        schema = f"{selection.SELECTION_STATE_SCHEMA}, last_landed_at timestamp_ntz"
        self._standings = VersionedTable(
            spark, f"{folder}/standings", schema, ["tree_id"], self._merge
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.withColumnRenamed("landed_at", "last_landed_at")

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        file_results = csv_files.aggregate_by_file(
            csv_files.validate_csv_files(StoredFiles(batch))
        )
        arrivals = batch.select("tree_id", "last_landed_at")
        states = selection.to_selection_states(file_results).unionByName(
            arrivals, allowMissingColumns=True
        )
        self._standings.update(batch_id, states.groupBy("tree_id").agg(*self._merge))

    def result(self) -> DataFrame:
        return selection.with_selected_source(self._standings.read()).select(
            "tree_id",
            "source_file",
            "chosen_by",
            "n_csv_files",
            "n_unreadable",
            "n_rejected",
            "last_landed_at",
        )
