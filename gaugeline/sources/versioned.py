"""A versioned Parquet table with idempotent updates.

Each update writes a new segment directory containing only the changed rows, so its cost does not grow with
the table and readers never see a partial write. Every 16th update compacts the previous 15, every 256th
the previous 255, and so on, which keeps the number of segments to merge on read small.

Files are sorted by a hash slot of the first key column, then by all key columns. Key lookups push a slot
predicate down to Parquet, which uses its statistics to skip pages that cannot contain those keys.
"""

import re
from collections.abc import Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugeline.storage import Folder, create_local_df

_NUM_SLOTS = 4096
# Parquet checks every page against every range predicate, so nearby slots are coalesced above this limit.
_MAX_RANGES = 64


class Segment(NamedTuple):
    last: int
    first: int
    path: str


class VersionedTable:
    """A table keyed by ``keys`` and stored at ``path``.

    With ``merge``, those aggregate expressions combine the new and existing rows of each key. Without it,
    an update replaces all existing rows for its keys, or overwrites the table if there are no key columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        merge: Sequence[Column] = (),
        fold_every: int = 16,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._columns = StructType.fromDDL(schema).names
        self._stored_schema = f"{schema}, _version bigint, _is_cleared boolean"
        self._keys = list(keys)
        self._merge = merge
        self._fold_every = fold_every
        self._written: list[Segment] = []

    def versions(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        return [segment.last for segment in self._segments()]

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the snapshot prior to version ``before``, filtered to the first-key values in ``matching``."""
        return self._live(self._combined(self._current(before), matching))

    def update(
        self, version: int, df: DataFrame, cleared: DataFrame | None = None
    ) -> None:
        """Write ``version`` unless already committed, deleting existing rows for the keys in ``cleared``."""
        segments = self._segments()
        if any(segment.last == version for segment in segments):
            return
        if segments and version < segments[-1].last:
            raise ValueError(
                f"update {version} comes after {segments[-1].last} in {self._folder.path}"
            )

        changes = df.select(*self._columns, F.expr("false AS _is_cleared"))
        if cleared is not None:
            tombstones = cleared.withColumn("_is_cleared", F.lit(True))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        changes = changes.withColumn("_version", F.expr(f"{version:d}L"))

        compaction_size = 1
        while (
            self._keys
            and (len(segments) + 1) % (compaction_size * self._fold_every) == 0
        ):
            compaction_size *= self._fold_every
        to_compact = segments[len(segments) + 1 - compaction_size :]
        if to_compact:
            changes = self._resolve(
                changes.unionByName(self._combined(self._unfolded(to_compact)))
            )
        min_version = to_compact[0].first if to_compact else version
        new_segment = Segment(
            version,
            min_version,
            self._folder.vacate(f"updates-{min_version}-{version}"),
        )
        self._store(changes, new_segment)
        self._written = [*segments, new_segment]

    def _store(self, changes: DataFrame, segment: Segment) -> None:
        if self._keys:
            changes = changes.withColumn("_slot", self._slot()).sortWithinPartitions(
                "_slot", *self._keys
            )
        self._complete(changes, segment)

    @staticmethod
    def _complete(df: DataFrame, segment: Segment) -> None:
        df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(segment.path)

    def _scan(self, segments: Sequence[Segment]) -> DataFrame:
        reader = self._spark.read.schema(f"{self._stored_schema}, _slot int")
        return reader.parquet(*(segment.path for segment in segments))

    def _segments(self) -> list[Segment]:
        """List the committed segments. A table has a single writer, so that writer can cache the listing."""
        if self._written:
            return self._written
        matches = (
            re.fullmatch(r"(.*/updates-(\d+)-(\d+))/_SUCCESS", marker)
            for marker in self._folder.glob("updates-*/_SUCCESS")
        )
        return sorted(
            Segment(int(match[3]), int(match[2]), match[1]) for match in matches
        )

    def _current(self, before: int | None) -> list[Segment]:
        return self._unfolded(
            [seg for seg in self._segments() if before is None or seg.last < before]
        )

    def _unfolded(self, segments: Sequence[Segment]) -> list[Segment]:
        """Return the segments that have not been superseded by a later compaction or overwrite."""
        active = list(segments[-1:])
        for segment in reversed(segments if self._keys else []):
            if segment.last < active[-1].first:
                active.append(segment)
        return active

    def _combined(
        self, segments: Sequence[Segment], matching: DataFrame | None = None
    ) -> DataFrame:
        if not segments:
            return create_local_df(self._spark, [], self._stored_schema)
        df = self._scan(segments)
        if matching is not None:
            df = self._matching(df, matching)
        return (
            self._resolve(df.drop("_slot")) if len(segments) > 1 else df.drop("_slot")
        )

    def _live(self, resolved_df: DataFrame) -> DataFrame:
        return resolved_df.filter("NOT _is_cleared").select(*self._columns)

    def _slot(self) -> Column:
        return F.pmod(F.hash(self._keys[0]), F.lit(_NUM_SLOTS))

    def _matching(self, df: DataFrame, keys_df: DataFrame) -> DataFrame:
        slots = sorted(
            slot for (slot,) in keys_df.select(self._slot()).distinct().collect()
        )
        range_width = 1 if len(slots) <= _MAX_RANGES else _NUM_SLOTS // _MAX_RANGES
        groups = (
            list(slot_group)
            for _, slot_group in groupby(slots, lambda slot: slot // range_width)
        )
        predicate = " OR ".join(
            f"_slot >= {group[0]} AND _slot <= {group[-1]}" for group in groups
        )
        return df.filter(predicate or "false").join(keys_df, self._keys[0], "left_semi")

    def _resolve(self, df: DataFrame) -> DataFrame:
        if self._merge:
            latest_version = F.expr("max(_version) AS _version")
            return df.groupBy(*self._keys, "_is_cleared").agg(
                *self._merge, latest_version
            )
        version_rank = F.rank().over(
            Window.partitionBy(*self._keys).orderBy(F.desc("_version"))
        )
        return (
            df.withColumn("_recency", version_rank)
            .filter("_recency = 1")
            .drop("_recency")
        )
