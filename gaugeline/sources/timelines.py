"""A versioned time series table that lets an update read only the rows around its timestamps.

Each segment is partitioned by week and is committed by writing an index of row counts per series and week.
From the index alone, a reader determines which weeks of each series contain an updated timestamp or its
nearest neighbours. A row with an incorrect timestamp therefore reads only a few pages of its own series,
gaps from outages are skipped, and a new series reads no stored rows.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.timeline import MICROS_PER_HOUR, epoch_micros
from gaugeline.sources.versioned import Segment, VersionedTable
from gaugeline.storage import materialize

_WEEK_MICROS = 7 * 24 * MICROS_PER_HOUR
_PAGE_ROWS = 1000
# Adjacent slots are written by the same task, so that a series spans few files even in a large week.
_SLOTS_PER_FILE = 64
# Parquet tests every page against every lookup. Above this limit, the weeks with the most requested slots
# are read in full.
_MOST_LOOKUPS = 256


def _build_lookup_ranges(
    slots_by_week: Mapping[int, Sequence[int]], excluded_weeks: set[int]
) -> list[list[int]]:
    """Return ``[slot, first week, last week]`` for each run of successive weeks that request a slot."""
    runs, previous_week = defaultdict(list), None
    for week in sorted(slots_by_week.keys() - excluded_weeks):
        for slot in slots_by_week[week]:
            if runs[slot] and runs[slot][-1][2] == previous_week:
                runs[slot][-1][2] = week
            else:
                runs[slot].append([slot, week, week])
        previous_week = week
    return [run for slot_runs in runs.values() for run in slot_runs]


def _build_page_filter(slots_by_week: Mapping[int, Sequence[int]]) -> str:
    """Return a predicate for Parquet page pruning that matches all requested rows of these weeks.

    It filters on week numbers, because Spark does not push down predicates on ``timestamp_ntz`` columns.
    """
    full_scan_weeks, max_slots = set(), 2 * _MOST_LOOKUPS
    while (
        len(lookups := _build_lookup_ranges(slots_by_week, full_scan_weeks))
        > _MOST_LOOKUPS
    ):
        max_slots //= 2
        full_scan_weeks = {
            week for week, slots in slots_by_week.items() if len(slots) > max_slots
        }
    week_ranges = _build_lookup_ranges(
        {week: [0] * (week in full_scan_weeks) for week in slots_by_week}, set()
    )
    terms = [f"_week >= {first} AND _week <= {last}" for _, first, last in week_ranges]
    terms += [
        f"_slot = {slot} AND _week >= {first} AND _week <= {last}"
        for slot, first, last in lookups
    ]
    return " OR ".join(terms)


class TimelineTable(VersionedTable):
    """A ``VersionedTable`` keyed by series and timestamp. An update has at most one row per key."""

    def read_around(
        self,
        updated_keys: DataFrame,
        earlier: int,
        later: int,
        before: int | None = None,
    ) -> DataFrame:
        """Return the rows at ``updated_keys``, plus at least ``earlier`` preceding and ``later`` following rows.

        Neighbours are counted within a series, regardless of their distance in time. Whole weeks of a series
        are returned, as they were prior to update ``before``. Only a bounded list of slots per week is
        collected to the driver.
        """
        series_col = self._keys[0]
        segments = self._current(before)
        if not segments:
            return self.read(before)
        required_weeks = materialize(
            self._wanted_weeks(segments, updated_keys, earlier, later)
        )
        aggs = (
            "collect_set(folder)",
            f"slice(collect_set(_slot), 1, {_MOST_LOOKUPS + 1})",
        )
        locations = required_weeks.select(
            "_week", self._slot().alias("_slot"), F.explode("folders").alias("folder")
        )
        weeks = locations.groupBy("_week").agg(*map(F.expr, aggs)).collect()
        if not weeks:
            return self._live(self._combined([]))
        stored_df = self._rows_in(
            [
                f"{folder}/week={week}"
                for week, folders, _ in weeks
                for folder in folders
            ]
        )
        pruned_df = stored_df.filter(
            _build_page_filter({week: slots for week, _, slots in weeks})
        )
        rows = pruned_df.join(required_weeks, [series_col, "_week"], "left_semi")
        return self._live(
            self._resolve(rows.drop("_week", "_slot")) if len(segments) > 1 else rows
        )

    def _wanted_weeks(
        self,
        segments: Sequence[Segment],
        updated_keys: DataFrame,
        earlier: int,
        later: int,
    ) -> DataFrame:
        """Return each series' weeks that may hold an updated key or its neighbours, with their ``folders``."""
        series_col = self._keys[0]
        key_type = updated_keys.schema[series_col].dataType.simpleString()
        index = self._spark.read.schema(
            f"{series_col} {key_type}, _week int, n_rows bigint, clears boolean, version bigint, folder string, "
            "_slot int"
        ).parquet(*(segment.path for segment in segments))
        updated_weeks = updated_keys.select(
            series_col, self._week().alias("_week"), F.lit(True).alias("is_touched")
        )
        aggs = (
            "coalesce(bool_or(is_touched), false) AS is_touched",
            "IF(sum(n_rows) > 0, collect_list(folder), NULL) AS folders",
            # Segments can overwrite or delete each other's rows, so this is a lower bound on live rows.
            "coalesce(IF(bool_or(clears), max_by(n_rows, version), max(n_rows)), 0) AS n_sure",
        )
        weeks = (
            self._matching(index, updated_keys)
            .unionByName(updated_weeks.distinct(), allowMissingColumns=True)
            .repartition(series_col)
            .groupBy(series_col, "_week")
            .agg(*map(F.expr, aggs))
        )
        over_asc, over_desc = (
            f"OVER (PARTITION BY {series_col} ORDER BY _week {order})"
            for order in ("", "DESC")
        )
        rows_since_update = (
            f"upto - n_sure - max(IF(is_touched, upto, NULL)) {over_asc}"
        )
        rows_until_update = (
            f"min(IF(is_touched, upto - n_sure, NULL)) {over_desc} - upto"
        )
        return (
            weeks.selectExpr("*", f"sum(n_sure) {over_asc} AS upto")
            .selectExpr(
                "*",
                f"{rows_since_update} < {later:d} OR {rows_until_update} < {earlier:d} AS is_near",
            )
            .filter("(is_touched OR is_near) AND folders IS NOT NULL")
            .select(series_col, "_week", "folders")
        )

    def _week(self) -> Column:
        micros = epoch_micros(self._keys[1])
        return F.expr(
            f"int(({micros} - pmod({micros}, {_WEEK_MICROS})) div {_WEEK_MICROS})"
        )

    def _store(self, changes: DataFrame, segment: Segment) -> None:
        """Write the rows, then commit the segment by writing its index."""
        folder = _segment_folder_name(segment)
        series_col = self._keys[0]
        bucketed_df = changes.withColumns(
            {"_week": self._week(), "_slot": self._slot()}
        )
        (
            bucketed_df.selectExpr(
                "*", "_week AS week", f"_slot div {_SLOTS_PER_FILE} AS _file"
            )
            .hint("rebalance", "week", "_file")
            .drop("_file")
            .sortWithinPartitions("week", "_slot", *self._keys)
            .write.option("parquet.page.row.count.limit", _PAGE_ROWS)
            .partitionBy("week")
            .parquet(self._folder.vacate(folder))
        )
        aggs = ("count_if(NOT _is_cleared) AS n_rows", "bool_or(_is_cleared) AS clears")
        index = (
            self._rows_in([folder])
            .groupBy("_slot", series_col, "_week")
            .agg(*map(F.expr, aggs))
            .selectExpr("*", f"{segment.last:d}L AS version", f"'{folder}' AS folder")
            .sortWithinPartitions("_slot", series_col, "_week")
        )
        self._complete(index, segment)

    def _scan(self, segments: Sequence[Segment]) -> DataFrame:
        return self._rows_in(list(map(_segment_folder_name, segments))).drop("_week")

    def _rows_in(self, folders: Sequence[str]) -> DataFrame:
        reader = self._spark.read.schema(f"{self._stored_schema}, _week int, _slot int")
        return reader.parquet(
            *(f"{self._folder.path}/{name}" for name in folders),
            recursiveFileLookup=True,
        )


def _segment_folder_name(segment: Segment) -> str:
    return f"rows-{segment.first}-{segment.last}"
