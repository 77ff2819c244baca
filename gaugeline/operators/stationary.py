"""Joins that avoid shuffling wide rows, such as whole files or documents.

A lookup whose measured size is small enough is broadcast. Otherwise, each task writes its rows to a few
buckets of a bucketed table, which is reused for all lookups; the ``home`` column is the bucketing key. Only
the join keys are shuffled to find which buckets need a lookup entry, and only those entries are sent there.
Rows are never repartitioned by join key, so a skewed key stays spread across the tasks that read it.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.operators.joins import skew_aware_join, entry_bytes_sql, fits_broadcast
from gaugeline.storage import (
    get_bucket_count,
    materialize_in_buckets,
    materialize_with_total,
)

# Partition keys (``home``) are hashed into buckets, so an even distribution needs several per bucket.
_PARTITION_KEYS_PER_TASK = 8
_JOIN_TYPE_FILTERS = {
    "left": "true",
    "inner": "entry IS NOT NULL",
    "left_semi": "entry IS NOT NULL",
    "left_anti": "entry IS NULL",
}


class PrepartitionedTable:
    """Join lookups to ``rows`` on ``keys`` without shuffling ``rows``.

    The names ``home``, ``row`` and ``entry`` are reserved and cannot be used as join keys.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self.rows, self._keys = rows, list(keys)
        self._n_buckets = get_bucket_count(rows.sparkSession)

    def join(self, lookup_df: DataFrame, how: str = "left") -> DataFrame:
        """Join to ``lookup_df``, which is materialized eagerly. Null keys never match.

        For a ``left`` or ``inner`` join, the lookup must have at most one row per key. For a ``left_semi``
        or ``left_anti`` join, it may contain duplicate keys.
        """
        if how not in _JOIN_TYPE_FILTERS:
            raise ValueError(f"how must be one of {', '.join(_JOIN_TYPE_FILTERS)}")
        materialized_df, n_bytes = materialize_with_total(
            lookup_df, entry_bytes_sql(lookup_df, self._keys)
        )
        if fits_broadcast(n_bytes):
            return self.rows.join(F.broadcast(materialized_df), self._keys, how)
        if how in ("left_semi", "left_anti"):
            materialized_df = materialized_df.select(*self._keys).distinct()
        # A join would shuffle both sides on all its keys, whereas a window can reuse the bucketing on one.
        entry = F.first("entry", ignorenulls=True).over(
            Window.partitionBy("home", *self._keys)
        )
        return (
            self._housed.unionByName(
                self._delivered(materialized_df), allowMissingColumns=True
            )
            .withColumn("entry", entry)
            .filter(f"row IS NOT NULL AND {_JOIN_TYPE_FILTERS[how]}")
            .select(
                *self._keys,
                *self._unpacked("row", self.rows),
                *self._unpacked("entry", materialized_df),
            )
        )

    @cached_property
    def _housed(self) -> DataFrame:
        partition_key = F.spark_partition_id() * _PARTITION_KEYS_PER_TASK + F.pmod(
            F.hash(*self._keys), F.lit(_PARTITION_KEYS_PER_TASK)
        )
        keyed_df = self.rows.select(
            partition_key.alias("stored_home"), *self._keys, F.struct("*").alias("row")
        )
        # A union would not preserve the partitioning of a column that is still qualified by its table name.
        bucketed_df = materialize_in_buckets(keyed_df, "stored_home", self._n_buckets)
        return bucketed_df.withColumnRenamed("stored_home", "home")

    def _delivered(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each lookup ``entry`` to every ``home`` with its key, co-partitioned with the buckets."""
        key_locations_df = self._housed.select("home", *self._keys).distinct()
        entries_df = lookup_df.select(*self._keys, F.struct("*").alias("entry")).hint(
            "merge"
        )
        return skew_aware_join(
            key_locations_df, entries_df, self._keys, "inner"
        ).repartition(self._n_buckets, "home")

    def _unpacked(self, struct_col: str, df: DataFrame) -> list[Column]:
        return [
            F.col(struct_col)[name].alias(name)
            for name in df.columns
            if name not in self._keys
        ]
