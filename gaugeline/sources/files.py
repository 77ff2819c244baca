"""The ``FileSet`` interface for input folders ("trees"), and a table-backed implementation."""

from copy import copy
from typing import Protocol, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions import csv_text
from gaugeline.functions.text import let
from gaugeline.operators.stationary import PrepartitionedTable
from gaugeline.storage import task_count

FILE_KEYS = ("tree_id", "file_path")
BLOCK_KEYS = (*FILE_KEYS, "start")

# Bytes of a large file to search for the header. A file whose header ends beyond this is not split.
HEAD_BYTES = 2**16
# Bytes to search for a quote that identifies a record boundary before falling back to any line break.
LOOK_AHEAD_BYTES = 2**12

FILE_NAME = "substring_index(file_path, '/', -1)"
_IS_VISIBLE = "NOT startswith(file_path, '.') AND NOT contains(file_path, '/.')"

# Input file filters. Hidden files and the lock files left by office applications are excluded.
IS_CSV_FILE = f"""right(file_path, 4) RLIKE '(?i)[.]csv'
    AND {_IS_VISIBLE} AND NOT startswith({FILE_NAME}, '~$')"""
IS_MANIFEST_FILE = f"{FILE_NAME} = 'manifest.json' AND {_IS_VISIBLE}"


class FileSet(Protocol):
    """The files of any number of trees. Paths are relative to the tree root and use ``/`` as separator."""

    def trees(self) -> DataFrame:
        """Return the distinct ``tree_id`` values."""

    def listing(self) -> DataFrame:
        """Return ``tree_id``, ``file_path`` and ``size_bytes`` of every file."""

    def contents(self, condition: str) -> DataFrame:
        """Return ``tree_id``, ``file_path`` and ``file_bytes`` of files whose path matches ``condition``."""

    def within(self, trees: DataFrame) -> Self:
        """Return a file set filtered to the ``tree_id`` values in ``trees``."""

    def csv_blocks(
        self, block_ranges: DataFrame | None = None, least_tasks: int = 1
    ) -> DataFrame:
        """Split the CSV files into line-aligned blocks, so that a file can be processed in parallel.

        Each block has the undecoded ``file_bytes`` from ``start`` up to ``stop`` (null if inaccessible) and
        its file's ``size_bytes``. Every file has a block at offset 0 containing the whole header; its other
        blocks carry it in the ``header`` column. If ``block_ranges`` is given, those exact ranges are
        returned instead, with ``file_bytes`` added. The result has at least ``least_tasks`` partitions.
        """


def with_header(files: DataFrame, head_expr: str) -> DataFrame:
    """Add ``header`` and ``header_stop``, given SQL for the first bytes of each splittable file.

    Split points must come after ``header_stop``, which equals the file size for all other files.
    """
    header = csv_text.extract_first_record(csv_text.strip_bom("head"))
    return (
        files.selectExpr("*", f"string({head_expr}) AS head")
        .selectExpr(
            "*",
            f"{header} AS header",
            f"{csv_text.first_record_end_offset('head')} AS found",
        )
        .selectExpr(
            "* EXCEPT (head, found)",
            "IF(found > 0 AND found < octet_length(head), found, size_bytes) AS header_stop",
        )
    )


class StoredFiles:
    """A ``FileSet`` backed by a table with ``tree_id``, ``file_path`` and ``file_bytes``.

    The task that scans a large file only looks for line breaks in its bytes. Other tasks decode the blocks.
    """

    def __init__(self, table: DataFrame, block_bytes: int = 2**18):
        self._table = self._whole_table = table
        self._block_bytes = block_bytes

    def trees(self) -> DataFrame:
        return self._table.select("tree_id").distinct()

    def listing(self) -> DataFrame:
        return self._table.selectExpr(
            *FILE_KEYS, "bigint(length(file_bytes)) AS size_bytes"
        )

    def contents(self, condition: str) -> DataFrame:
        return self._table.filter(condition).select(*FILE_KEYS, "file_bytes")

    def within(self, trees: DataFrame) -> Self:
        subset = copy(self)
        subset._table = PrepartitionedTable(self._table, ["tree_id"]).join(
            trees, "left_semi"
        )
        return subset

    def csv_blocks(
        self, block_ranges: DataFrame | None = None, least_tasks: int = 1
    ) -> DataFrame:
        files = self.contents(IS_CSV_FILE)
        is_large = f"length(file_bytes) > {self._block_bytes:d}"
        if block_ranges is None:
            sized_df = files.selectExpr("*", "bigint(length(file_bytes)) AS size_bytes")
            header_df = with_header(
                sized_df, f"IF({is_large}, substr(file_bytes, 1, {HEAD_BYTES}), NULL)"
            )
            files = header_df.selectExpr(
                "* EXCEPT (header_stop)", f"{self._line_ranges()} AS ranges"
            )
        else:
            value_cols = [
                name for name in block_ranges.columns if name not in FILE_KEYS
            ]
            ranges = block_ranges.groupBy(*FILE_KEYS).agg(
                F.collect_list(F.struct(*value_cols)).alias("ranges")
            )
            files = PrepartitionedTable(files, FILE_KEYS).join(ranges, "inner")

        spark = self._table.sparkSession
        n_partitions = max(task_count(spark), least_tasks)
        # Single-block files skip the shuffle, unless the scan has too few partitions.
        if self._whole_table.rdd.getNumPartitions() < max(
            spark.sparkContext.defaultParallelism, least_tasks
        ):
            return _split_into_ranges(files).repartition(n_partitions, *BLOCK_KEYS)
        large_file_blocks = _split_into_ranges(files.filter(is_large)).repartition(
            n_partitions, *BLOCK_KEYS
        )
        return _split_into_ranges(files.filter(f"NOT {is_large}")).unionByName(
            large_file_blocks
        )

    def _line_ranges(self) -> str:
        """Return SQL for byte ranges split at the likeliest record start after each block size multiple."""
        size = self._block_bytes
        look_ahead = f"decode(substr(bytes, int(mark), {min(size, LOOK_AHEAD_BYTES):d}), 'ISO-8859-1')"
        boundary = f"nullif(length(regexp_extract({look_ahead}, r'{csv_text.RECORD_BOUNDARY_PATTERN}', 0)), 0)"
        line_lengths = (
            f"octet_length(substring_index(chunk, '{eol}', 1))"
            for eol in (r"\n", r"\r")
        )
        first_break = f"nullif(least({', '.join(line_lengths)}), octet_length(chunk))"
        fallback = let(
            "chunk", f"string(substr(bytes, int(mark), {size:d}))", first_break
        )
        offsets = (
            f"filter(sequence(0L, size_bytes, {size:d}L), mark -> mark > header_stop)"
        )
        split_point = f"mark + coalesce({boundary} - 1, {fallback})"
        split_points = let(
            "bytes", "file_bytes", f"transform({offsets}, mark -> {split_point})"
        )
        ranges = "zip_with(array(0L) || cuts, cuts || array(size_bytes), (a, b) -> (a AS start, b AS stop))"
        return let("cuts", f"filter({split_points}, cut -> cut < size_bytes)", ranges)


def _split_into_ranges(files: DataFrame) -> DataFrame:
    """Explode each file into one row per entry in its ``ranges``.

    ``file_bytes`` is bound once, because every reference to a binary column would copy the whole value.
    """
    slice_expr = "substr(bytes, int(wanted.start) + 1, int(wanted.stop - wanted.start))"
    blocks = let(
        "bytes", "file_bytes", f"transform(ranges, wanted -> (wanted, {slice_expr}))"
    )
    exploded = files.selectExpr(
        "* EXCEPT (file_bytes, ranges)", f"inline({blocks}) AS (block, content)"
    )
    return exploded.selectExpr(
        "* EXCEPT (block, content)", "block.*", "content AS file_bytes"
    )
