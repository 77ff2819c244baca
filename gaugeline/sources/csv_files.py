"""Block-wise validation and reading of CSV files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions import csv_text
from gaugeline.operators.cleaning import READING_COLUMNS, block_filter_pushdown
from gaugeline.operators.ordering import (
    with_position,
    with_position_in_group,
    write_sorted,
)
from gaugeline.sources import csv_blocks
from gaugeline.sources.files import (
    BLOCK_KEYS,
    FILE_KEYS,
    FILE_NAME,
    IS_CSV_FILE,
    FileSet,
)
from gaugeline.storage import new_scratch_path

# Either column identifies quality-check (QC) output, which still contains the rows that QC dropped.
QC_COLUMNS = ("qc_status", "qc_reason")

HAS_READINGS = "status IN ('candidate', 'qc_output')"

# The columns of a validated file that are dropped because an earlier column has the same normalised name.
COLLIDING_COLUMNS = """filter(
    transform(names, (name, position) -> named_struct(
        'column', written[position],
        'position', position,
        'normalized_name', name,
        'kept_column', element_at(written, int(array_position(names, name))))),
    found -> array_position(names, found.normalized_name) <= found.position)"""


def catalog(files: FileSet) -> DataFrame:
    """List the CSV files, numbered within each tree in order of their path components."""
    listing = (
        files.listing()
        .filter(IS_CSV_FILE)
        .withColumn("names", F.split("file_path", "/"))
    )
    sorted_df = write_sorted(
        listing, ["tree_id", "names"], new_scratch_path(listing.sparkSession)
    )
    return with_position_in_group(
        with_position(sorted_df), ["tree_id"], "position"
    ).selectExpr(*FILE_KEYS, f"{FILE_NAME} AS file_name", "size_bytes", "position")


def validate_csv_files(files: FileSet) -> DataFrame:
    """Eagerly validate all CSV files and return the result of ``classify_blocks``."""
    return classify_blocks(csv_blocks.scan_blocks(files))


def classify_blocks(scan_df: DataFrame) -> DataFrame:
    """Return one row per block from ``csv_blocks.scan_blocks``, with its file's validation result.

    ``status`` is ``unreadable`` (see ``cause`` and ``error``), ``ignored`` if there is no reading column,
    ``rejected`` if another required column is missing, ``qc_output`` or ``candidate``. One malformed record
    makes the whole file unreadable. ``is_epoch`` is true if the time column is entirely numeric.
    """
    window = "PARTITION BY tree_id, file_path ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND"
    over_preceding = f"OVER ({window} 1 PRECEDING)"
    over_file = f"OVER ({window} UNBOUNDED FOLLOWING)"
    stat_cols = (
        "is_inaccessible",
        "is_garbled",
        "is_unclosed",
        "most_fields",
        "has_time",
        "has_time_text",
    )
    block_stats = csv_blocks.extract_block_stats(scan_df)
    return (
        block_stats.selectExpr(
            f"* EXCEPT ({', '.join(stat_cols)})",
            *csv_blocks.header_name_exprs("header"),
            f"sum(n_records) {over_preceding} AS records_before",
            f"sum(n_records) {over_file} AS n_rows",
            *(f"max({name}) {over_file} AS {name}" for name in stat_cols),
        )
        .selectExpr(
            "*",
            f"array_except(array{READING_COLUMNS}, names) AS missing_columns",
            """CASE WHEN is_inaccessible THEN ('access', 'the file is gone or may not be read')
                    WHEN is_garbled THEN ('encoding', 'the bytes are not valid UTF-8')
                    WHEN header = '' THEN ('empty', 'the file has no header')
                    WHEN is_unclosed THEN ('malformed', 'a quoted field never closes')
                    WHEN most_fields > size(names) THEN ('malformed', format_string(
                        'a record has %d fields but the header only %d', most_fields, size(names)))
               END AS fault""",
        )
        .selectExpr(
            *BLOCK_KEYS,
            *{"examples"}.intersection(block_stats.columns),
            "stop",
            "size_bytes",
            "written",
            "names",
            "missing_columns",
            "n_rows",
            "coalesce(records_before, 0) AS records_before",
            "has_time IS TRUE AND has_time_text IS NOT TRUE AS is_epoch",
            "fault.col1 AS cause",
            "fault.col2 AS error",
            f"""CASE WHEN fault IS NOT NULL THEN 'unreadable'
                     WHEN array_contains(missing_columns, 'reading') THEN 'ignored'
                     WHEN size(missing_columns) > 0 THEN 'rejected'
                     WHEN arrays_overlap(names, array{QC_COLUMNS}) THEN 'qc_output'
                     ELSE 'candidate' END AS status""",
        )
    )


def aggregate_by_file(blocks: DataFrame) -> DataFrame:
    """Reduce the blocks from ``validate_csv_files`` to one row per file."""
    return blocks.filter("start = 0").drop(
        "start", "stop", "records_before", "examples"
    )


def read_records(
    files: FileSet, blocks: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the raw rows of the given validated blocks, with ``record_no`` and the ``keep`` columns.

    ``blocks`` comes from ``validate_csv_files``. CSV columns are resolved by name in any order; if a name is
    duplicated, the leftmost column is used.
    """
    ranges = blocks.selectExpr(
        *BLOCK_KEYS, "stop", "records_before", *keep, *csv_blocks.column_index_exprs()
    )
    return csv_blocks.with_raw_values(
        block_filter_pushdown(
            csv_blocks.with_records(files.csv_blocks(ranges)), "records"
        )
        .selectExpr(
            "* EXCEPT (start, stop, text, records)",
            "posexplode(records) AS (place, record)",
        )
        .selectExpr(
            "* EXCEPT (records_before, place, record)",
            "records_before + place + 1 AS record_no",
            f"{csv_text.fields('record')} AS cells",
        )
    )
