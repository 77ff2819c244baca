"""Jobs that discover, validate, select and load CSV files from multiple input trees."""

from pyspark.sql import DataFrame, SparkSession

from gaugeline.functions.time_text import from_epoch_nanos
from gaugeline.operators.cleaning import RAW_COLUMNS, READING_COLUMNS, with_time_text
from gaugeline.plans.consolidation import consolidate
from gaugeline.plans.findings import file_findings
from gaugeline.plans.loading import TreeStore
from gaugeline.queries.inputs import load_input_trees
from gaugeline.sources import csv_files, selection
from gaugeline.sources.files import FILE_KEYS, FileSet
from gaugeline.sources.inventory import FileInventory
from gaugeline.sources.tables import load_table
from gaugeline.storage import new_shared_path


def _validate_files(files: FileSet) -> DataFrame:
    return csv_files.aggregate_by_file(csv_files.validate_csv_files(files))


def file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each tree's CSV files recursively, excluding hidden files and lock files."""
    return csv_files.catalog(load_input_trees(spark, data_dir))


def unreadable_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unreadable CSV files with the cause, so that none is silently skipped."""
    unreadable = _validate_files(load_input_trees(spark, data_dir)).filter(
        "status = 'unreadable'"
    )
    return unreadable.select(*FILE_KEYS, "cause", "size_bytes", "error")


def schema_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify readable files by header as lookup tables, rejected files, QC output or candidate sources."""
    readable = _validate_files(load_input_trees(spark, data_dir)).filter(
        "status != 'unreadable'"
    )
    return readable.selectExpr(
        *FILE_KEYS,
        "status",
        "array_join(array_distinct(names), ',') AS columns_present",
        "array_join(missing_columns, ',') AS missing_columns",
        "n_rows",
    )


def select_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select one source file per tree by name, then size, deprioritising QC output."""
    files = load_input_trees(spark, data_dir)
    return selection.select_sources(_validate_files(files), files.trees()).select(
        "tree_id", "source_file", "chosen_by", "is_qc_source", "n_rows", "n_candidates"
    )


def sources_not_chosen(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unselected readings files, distinguishing expected companion files from competing sources."""
    unselected = FileInventory(load_input_trees(spark, data_dir)).verdicts.filter(
        "is_passed_over"
    )
    return unselected.select(
        *FILE_KEYS, "source_file", "n_rows", "is_qc_output", "reason"
    )


def duplicate_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the columns dropped from each selected file because their normalized names collide."""
    file_statuses = FileInventory(load_input_trees(spark, data_dir)).verdicts
    return file_statuses.selectExpr(*FILE_KEYS, "inline(dropped_columns)").selectExpr(
        "tree_id",
        "position",
        "file_path",
        "column AS column_name",
        "normalized_name",
        "kept_column",
    )


def source_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-tree warnings about unreadable, rejected and unselected files and broken provenance."""
    return file_findings(FileInventory(load_input_trees(spark, data_dir)))


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all readings files into three string columns, regardless of column order or quoting."""
    records = FileInventory(load_input_trees(spark, data_dir)).records()
    return records.withColumnsRenamed(
        dict(zip(RAW_COLUMNS, READING_COLUMNS, strict=True))
    )


def parse_epoch_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse timestamps as epoch nanoseconds in files whose timestamp column is entirely numeric."""
    records = with_time_text(
        FileInventory(load_input_trees(spark, data_dir)).records(only_epoch=True)
    )
    timestamp_expr = f"{from_epoch_nanos('time_text')} AS timestamp"
    return records.selectExpr(*FILE_KEYS, "record_no", "raw_timestamp", timestamp_expr)


def load_chosen_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each tree's selected file into a single clean table with row-level lineage."""
    store = TreeStore(spark, new_shared_path(spark, "trees"))
    store.load(FileInventory(load_input_trees(spark, data_dir)))
    return store.readings()


def rival_source_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each unselected file with the selected source, reporting extra and conflicting readings."""
    return FileInventory(load_input_trees(spark, data_dir)).compare_rivals()


def consolidate_folder_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all trees' exports into one history, keeping the latest records and counting those superseded."""
    inventory = FileInventory(load_input_trees(spark, data_dir))
    landing_times = load_table(spark, data_dir, "input_files")
    return consolidate(
        inventory, landing_times, new_shared_path(spark, "history")
    ).history
