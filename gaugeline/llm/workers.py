"""Helpers for processing text in Python workers with low memory usage."""

import ctypes
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]

_BATCH_LIMIT_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_LIMIT = "4m"


def _release_free_memory() -> None:
    """Return unused memory to the OS. Workers are reused, and Arrow and malloc would retain a task's peak."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def _limit_arrow_batch_size(texts: DataFrame) -> None:
    """Cap the Arrow batch size for the whole session, unless a limit is already configured.

    Default batches would use tens of megabytes off-heap, several times over. The limit is session-level only.
    """
    conf = texts.sparkSession.conf
    if conf.get(_BATCH_LIMIT_SETTING, None) is None:
        conf.set(_BATCH_LIMIT_SETTING, _BATCH_LIMIT)


def map_texts(
    texts: DataFrame, function: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    """Apply ``mapInArrow`` to potentially large rows, capping batch size and releasing memory afterwards."""
    _limit_arrow_batch_size(texts)

    def map_partition(batches: Batches) -> Batches:
        yield from function(batches)
        _release_free_memory()

    return texts.mapInArrow(map_partition, schema)


def filter_texts(
    docs: DataFrame, predicate: Callable[[Batches], Iterator[pa.Array]]
) -> DataFrame:
    """Keep the rows whose binary ``text`` satisfies the batch ``predicate``, without a join or shuffle."""
    _limit_arrow_batch_size(docs)

    @F.arrow_udf("boolean")
    def should_keep(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from predicate(
            pa.record_batch({"text": text_array}) for text_array in texts
        )
        _release_free_memory()

    return docs.filter(should_keep(F.col("text").cast("string").cast("binary")))
