"""Base classes for streaming jobs, and a helper to replay stored rows through a job."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gaugeline.functions.timeline import epoch_micros
from gaugeline.sources.versioned import VersionedTable
from gaugeline.storage import Folder, new_scratch_path, scratch_scope

_START_LOCK = threading.Lock()


class StreamJob(ABC):
    """A streaming query that stores its tables and checkpoint in ``folder``.

    Jobs that aggregate in Spark's state store should set ``state_partitions``. Each state partition writes
    one file per micro-batch, and the partition count cannot change after the first run.
    """

    def __init__(self, folder: str, state_partitions: int | None = None):
        self.folder = folder
        # Every micro-batch writes to a table, so disable no-data batches that would only evict old state.
        self._settings = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
        if state_partitions:
            self._settings["spark.sql.shuffle.partitions"] = str(state_partitions)

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Transform the input stream and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def start(self, stream: DataFrame, **trigger_options: str | bool) -> StreamingQuery:
        """Start or resume the job with the given trigger options, such as ``availableNow=True``."""
        writer = self.writer(stream).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        # A query copies the session config at startup, so the overrides can be reverted afterwards.
        with _START_LOCK, _temporary_settings(stream.sparkSession, self._settings):
            return writer.trigger(**trigger_options).start()


class IncrementalMergeJob(StreamJob):
    """A job that merges each micro-batch into stored tables."""

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the input stream."""

    @abstractmethod
    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Update the stored tables from one prepared micro-batch. Must be idempotent."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope(batch.sparkSession):
                self.apply_batch(batch, batch_id)

        return (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .foreachBatch(process_batch)
        )


@contextmanager
def _temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def store_changed_rows(table: VersionedTable, batch: DataFrame, batch_id: int) -> None:
    """Upsert the rows updated by a streaming aggregation.

    A retried batch is evaluated even if it is already stored, because Spark only commits its state store
    when the batch runs.
    """
    if batch_id in table.versions():
        batch.write.format("noop").mode("append").save()
    else:
        table.update(batch_id, batch)


def replay(
    job: StreamJob, df: DataFrame, arrival_col: str, n_batches: int = 3
) -> DataFrame:
    """Backfill a new job from ``df`` in ``arrival_col`` order and return the job's result.

    Rows are split into equal-width ranges of arrival time. Each non-empty range is moved to the input
    directory and processed as one micro-batch, with the job resuming from its checkpoint between batches.
    """
    spark = df.sparkSession
    start, end = df.selectExpr(
        epoch_micros(f"min({arrival_col})"), epoch_micros(f"max({arrival_col})")
    ).first()
    if start is None:
        return job.result()
    folder = Folder(spark, new_scratch_path(spark))
    batch_micros = (end - start) // n_batches + 1
    batched_df = df.selectExpr(
        "*", f"({epoch_micros(arrival_col)} - {start}) div {batch_micros} AS delivery"
    )
    # Small row groups let many tasks read a batch in parallel even if it was written as only a few files.
    writer = batched_df.write.option("parquet.block.size", 8 * 2**20)
    writer.partitionBy("delivery").parquet(f"{folder.path}/waiting")
    stream = spark.readStream.schema(df.schema).parquet(f"{folder.path}/inbox/*")
    for batch_index in range(n_batches):
        if folder.glob(f"waiting/delivery={batch_index}"):
            folder.move(f"waiting/delivery={batch_index}", f"inbox/{batch_index}")
            job.start(stream, availableNow=True).awaitTermination()
    return job.result()
