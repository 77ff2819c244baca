"""Inventory of a set of input trees: their files, validation results and readings."""

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.operators.cleaning import (
    RAW_COLUMNS,
    block_filter_pushdown,
    validate_rows,
    select_valid_rows,
)
from gaugeline.operators.joins import join_sized_lookup, entry_bytes_sql, salted_join
from gaugeline.operators.overlap import compare_points
from gaugeline.operators.provenance import scrub
from gaugeline.sources import csv_blocks, csv_files, selection
from gaugeline.sources.csv_files import HAS_READINGS
from gaugeline.sources.files import FILE_KEYS, IS_CSV_FILE, IS_MANIFEST_FILE, FileSet
from gaugeline.storage import materialize, materialize_with_total, estimate_task_count

# A task holds the summaries of all its input in memory, and sparse series produce nearly one per row.
SUMMARISED_BYTES_PER_TASK = 32 * 2**20


def upstream_manifests(files: FileSet) -> DataFrame:
    """Return the manifests written to the trees by upstream steps, validated and converted to strict JSON."""
    manifests = files.contents(IS_MANIFEST_FILE).selectExpr(
        *FILE_KEYS, "try_validate_utf8(string(file_bytes)) AS text"
    )
    return scrub(manifests, "text", FILE_KEYS)


class FileInventory:
    """Validates the files of a ``FileSet`` once, on first use, and exposes the results.

    One source file is selected per tree. With ``as_export``, all eligible files are selected as parts of one
    table. Each is still validated and read using its own header, so an invalid part does not affect the rest.
    """

    def __init__(self, files: FileSet, as_export: bool = False):
        self.files, self.as_export = files, as_export

    @cached_property
    def verdicts(self) -> DataFrame:
        """One row per CSV file, with its validation result, its tree's source selection and ``is_chosen``."""
        return csv_files.aggregate_by_file(self._decided)

    @cached_property
    def sources(self) -> DataFrame:
        """One row per tree that has a source, with how it was selected and its ``n_rows``."""
        aggs = (
            "max(source_file) AS source_file",
            "max(chosen_by) AS chosen_by",
            "sum(n_rows) AS n_rows",
        )
        return (
            self.verdicts.filter("is_chosen").groupBy("tree_id").agg(*map(F.expr, aggs))
        )

    @cached_property
    def choices(self) -> DataFrame:
        """One row per tree, with the columns of ``sources`` (null if the tree has no source)."""
        return self.files.trees().join(self.sources, "tree_id", "left")

    @cached_property
    def lineage(self) -> DataFrame:
        """The materialized result of ``upstream_manifests``."""
        return materialize(upstream_manifests(self.files))

    def records(self, only_epoch: bool = False) -> DataFrame:
        """Return the raw rows of all readings files, or only of those with a numeric time column."""
        blocks = self._census.filter(HAS_READINGS)
        return csv_files.read_records(
            self.files, blocks.filter("is_epoch") if only_epoch else blocks
        )

    def chosen_rows(self, layouts: Sequence[str] = ()) -> DataFrame:
        """Return the rows of the selected files with their validation results."""
        return self._judged(self._decided.filter("is_chosen"), layouts)

    def summarise_chosen(
        self, summarise: Callable[[DataFrame], DataFrame]
    ) -> tuple[DataFrame, DataFrame]:
        """Eagerly validate the files and ``summarise`` their speculatively parsed rows in a single pass.

        Returns the summary and the blocks of the selected files. Summary rows for which
        ``parse_blocks_speculatively`` assumed the wrong time format are excluded.
        """
        listing = self.files.listing().filter(IS_CSV_FILE)
        (total_bytes,) = listing.agg(F.expr("coalesce(sum(size_bytes), 0)")).first()
        scan_df = csv_blocks.scan_blocks(
            self.files,
            lambda blocks: summarise(csv_blocks.parse_blocks_speculatively(blocks)),
            estimate_task_count(
                listing.sparkSession, total_bytes, SUMMARISED_BYTES_PER_TASK
            ),
        )
        outcomes = self._with_outcomes(csv_files.classify_blocks(scan_df))
        lookup_cols = [*FILE_KEYS, "is_epoch"]
        size_expr = f"IF(is_chosen AND start = 0, {entry_bytes_sql(outcomes.select(lookup_cols), FILE_KEYS)}, 0)"
        self._decided, n_bytes = materialize_with_total(outcomes, size_expr)
        blocks = self._decided.filter("is_chosen")
        lookup_df = csv_files.aggregate_by_file(blocks).select(lookup_cols)
        rows = join_sized_lookup(
            scan_df.filter("facts.start IS NULL"),
            lookup_df,
            n_bytes,
            FILE_KEYS,
            "inner",
        )
        confirmed = rows.filter("coalesce(assumes_epoch = is_epoch, true)")
        return confirmed.drop("stretch", "facts", "assumes_epoch", "is_epoch"), blocks

    def compare_rivals(self) -> DataFrame:
        """Count the shared, extra and missing points of each unselected candidate relative to the source."""
        candidate_rows = self._judged(
            self._decided.filter(f"{HAS_READINGS} AND n_candidates > 1")
        )
        readings = select_valid_rows(candidate_rows, [*FILE_KEYS, "is_chosen"])
        return compare_points(
            readings, self.verdicts.filter("is_passed_over").select(*FILE_KEYS)
        )

    @cached_property
    def _census(self) -> DataFrame:
        return csv_files.validate_csv_files(self.files)

    @cached_property
    def _decided(self) -> DataFrame:
        return materialize(self._with_outcomes(self._census))

    def _with_outcomes(self, blocks: DataFrame) -> DataFrame:
        selections = selection.select_sources(csv_files.aggregate_by_file(blocks)).drop(
            "n_rows"
        )
        return selection.with_selection_outcome(
            salted_join(blocks, selections, ["tree_id"]), self.as_export
        )

    def _judged(self, blocks: DataFrame, layouts: Sequence[str] = ()) -> DataFrame:
        records = csv_files.read_records(
            self.files, blocks, keep=["is_epoch", "is_chosen"]
        )
        # Splitting and parsing in one generated method would make it too large for the JVM to compile.
        return validate_rows(
            block_filter_pushdown(records, *RAW_COLUMNS), "is_epoch", layouts
        )
