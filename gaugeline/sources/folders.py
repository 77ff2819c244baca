"""Trees backed by folders on any file system that the executors can access through ``pyarrow.fs``.

Listing and byte-range reads are distributed across tasks, so neither a wide tree nor a huge file passes
through a single process. Spark's own listing would skip empty files and names that start with ``_``.
"""

import os
import re
from collections.abc import Iterator, Mapping
from contextlib import suppress
from copy import copy
from functools import cache, cached_property, partial, reduce
from itertools import batched, chain
from typing import Self
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, LongType, StructType

from gaugeline.functions.csv_text import RECORD_BOUNDARY_PATTERN
from gaugeline.sources.files import (
    FILE_KEYS,
    HEAD_BYTES,
    IS_CSV_FILE,
    LOOK_AHEAD_BYTES,
    with_header,
)
from gaugeline.storage import materialize_with_total, create_local_df, task_count

# ``is_folder`` is null for an entry whose metadata has not been fetched yet.
_ENTRY_SCHEMA = "tree_id bigint, root string, file_path string, size_bytes bigint, is_folder boolean"
_IS_FOLDER = {
    fs.FileType.Directory: True,
    fs.FileType.File: False,
    fs.FileType.Unknown: None,
}
_IS_PENDING = "is_folder IS NOT FALSE"
_LINE_BREAK = re.compile(rb"[\r\n]")
_UP_TO_SAFE_BOUNDARY = re.compile(RECORD_BOUNDARY_PATTERN.encode())

# Errors caused by the input. Any other error fails the task, so that Spark retries it.
_ACCESS_ERRORS = (FileNotFoundError, NotADirectoryError, PermissionError)


def as_uri(root: str) -> str:
    """Return a local or Hadoop-style path as a URI that ``pyarrow.fs`` accepts."""
    if not re.match(r"\w+:/", root):
        root = f"file://{os.path.abspath(root)}"
    return quote(re.sub("^s3[an]:", "s3:", root), safe="/:@")


def _get_file_info(files: fs.FileSystem, path: str) -> fs.FileInfo:
    """Return the metadata of a path. Inaccessible paths and non-UTF-8 names are reported as not found."""
    try:
        return files.get_file_info(path)
    except (*_ACCESS_ERRORS, UnicodeError):
        return fs.FileInfo("", fs.FileType.NotFound)


def _list_children(
    files: fs.FileSystem, folder: str, page_entries: int
) -> Iterator[fs.FileInfo]:
    """Yield the direct children of a folder. A missing or inaccessible folder is treated as empty.

    A mounted folder is listed incrementally, and metadata is fetched only for the first ``page_entries``.
    """
    with suppress(*_ACCESS_ERRORS):
        if not isinstance(files, fs.LocalFileSystem):
            yield from files.get_file_info(fs.FileSelector(folder))
            return
        with os.scandir(folder) as entries:
            for index, entry in enumerate(entries):
                with suppress(UnicodeError):
                    yield (
                        _get_file_info(files, entry.path)
                        if index < page_entries
                        else fs.FileInfo(entry.path)
                    )


def _expand_entries(
    page_entries: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each folder with its children, and fetch the metadata of entries of unknown type."""
    resolve_uri = cache(fs.FileSystem.from_uri)

    def expand_entry(entry: dict) -> Iterator[dict]:
        filesystem, root = resolve_uri(entry["root"])
        path = f"{root}/{entry['file_path']}"
        parent = entry["file_path"]
        if entry["is_folder"]:
            infos = _list_children(filesystem, path, page_entries)
        else:
            infos = [_get_file_info(filesystem, path)]
            parent = parent.rpartition("/")[0]
        for info in infos:
            if info.type in _IS_FOLDER:
                name = f"{parent}/{info.base_name}".lstrip("/")
                yield entry | {
                    "file_path": name,
                    "size_bytes": info.size,
                    "is_folder": _IS_FOLDER[info.type],
                }

    for batch in batches:
        for page in batched(
            chain.from_iterable(map(expand_entry, batch.to_pylist())), page_entries
        ):
            yield pa.RecordBatch.from_pylist(page, batch.schema)


def _find_next_split(stream: pa.NativeFile, offset: int, look_ahead: int) -> int:
    """Return an unambiguous record start shortly after ``offset``, else the next line start or EOF."""
    if offset == 0:
        return 0
    offset -= 1
    if boundary := _UP_TO_SAFE_BOUNDARY.match(stream.read_at(look_ahead, offset)):
        return offset + boundary.end()
    while chunk := stream.read_at(2**14, offset):
        if line_break := _LINE_BREAK.search(chunk):
            return offset + line_break.end()
        offset += len(chunk)
    return offset


def _read_range(
    files: fs.FileSystem, path: str, start: int, stop: int, look_ahead: int
) -> tuple[int, bytes | None]:
    try:
        with files.open_input_file(path) as stream:
            if look_ahead:
                start, stop = (
                    _find_next_split(stream, offset, look_ahead)
                    for offset in (start, stop)
                )
            return start, stream.read_at(stop - start, start)
    except _ACCESS_ERRORS:
        return start, None


def _read_ranges(
    ranges: DataFrame, look_ahead: int = 0, least_tasks: int = 1
) -> DataFrame:
    """Add the ``file_bytes`` from ``start`` up to ``stop``, or null if the file is inaccessible.

    With ``look_ahead``, both ends of each range are first aligned using ``_find_next_split``.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        resolve_uri = cache(fs.FileSystem.from_uri)
        for batch in batches:
            for index, row in enumerate(batch.to_pylist()):
                filesystem, root = resolve_uri(row["root"])
                path = f"{root}/{row['file_path']}"
                start, content = _read_range(
                    filesystem, path, row["start"], row["stop"], look_ahead
                )
                yield (
                    batch.slice(index, 1)
                    .append_column("offset", pa.array([start], pa.int64()))
                    .append_column("file_bytes", pa.array([content], pa.binary()))
                )

    schema = (
        StructType(list(ranges.schema))
        .add("offset", LongType())
        .add("file_bytes", BinaryType())
    )
    partitioned = ranges.repartition(
        max(task_count(ranges.sparkSession), least_tasks), *FILE_KEYS, "start"
    )
    return partitioned.mapInArrow(read_partition, schema).selectExpr(
        "* EXCEPT (start, stop, offset)",
        "offset AS start",
        "coalesce(offset + length(file_bytes), stop) AS stop",
    )


class FolderFiles:
    """A ``FileSet`` backed by folders, keyed by tree id. A missing folder is treated as an empty tree.

    A task holds at most ``page_entries`` entries of a mounted folder at a time, and metadata lookups for
    larger folders are distributed across all tasks. Remote stores return all direct children of a folder at
    once. If there are too many, pass ``paths`` to skip listing: the ``tree_id`` and ``file_path`` of every
    file, for example from the store's inventory report.
    """

    def __init__(
        self,
        spark: SparkSession,
        roots: Mapping[int, str],
        block_bytes: int = 2 * 2**20,
        page_entries: int = 10_000,
        paths: DataFrame | None = None,
    ):
        entries = [
            (tree_id, as_uri(root), "", None, True) for tree_id, root in roots.items()
        ]
        self._roots = create_local_df(spark, entries, _ENTRY_SCHEMA)
        self._block_bytes = block_bytes
        self._page_entries = page_entries
        self._paths = paths

    def trees(self) -> DataFrame:
        return self._roots.select("tree_id")

    def listing(self) -> DataFrame:
        return self._files.drop("root")

    def contents(self, condition: str) -> DataFrame:
        ranges = self._files.filter(condition).selectExpr(
            "*", "0L AS start", "size_bytes AS stop"
        )
        return _read_ranges(ranges).select(*FILE_KEYS, "file_bytes")

    def within(self, trees: DataFrame) -> Self:
        subset = copy(self)
        subset._roots = self._roots.join(trees, "tree_id", "left_semi")
        vars(subset).pop("_files", None)
        return subset

    def csv_blocks(
        self, block_ranges: DataFrame | None = None, least_tasks: int = 1
    ) -> DataFrame:
        if block_ranges is not None:
            ranges_with_root = block_ranges.join(
                self._roots.select("tree_id", "root"), "tree_id"
            )
            return _read_ranges(ranges_with_root, least_tasks=least_tasks).drop("root")
        files = self._files.filter(IS_CSV_FILE)
        size = self._block_bytes
        head_ranges = files.filter(f"size_bytes > {size:d}").selectExpr(
            "*", "0L AS start", f"{HEAD_BYTES}L AS stop"
        )
        large_files = with_header(_read_ranges(head_ranges), "file_bytes").drop(
            "start", "stop", "file_bytes"
        )
        small_files = files.filter(f"size_bytes <= {size:d}").selectExpr(
            "*", "size_bytes AS header_stop"
        )
        ranges = (
            large_files.unionByName(small_files, allowMissingColumns=True)
            .selectExpr(
                "*",
                f"explode(sequence(0L, greatest(size_bytes - 1, 0), {size}L)) AS start",
            )
            .filter("start = 0 OR start > header_stop")
            .selectExpr(
                "* EXCEPT (header_stop)",
                f"least((greatest(start, header_stop) div {size} + 1) * {size}, size_bytes) AS stop",
            )
        )
        blocks = _read_ranges(ranges, min(size, LOOK_AHEAD_BYTES), least_tasks)
        return blocks.filter("start = 0 OR start < stop").drop("root")

    @cached_property
    def _files(self) -> DataFrame:
        """List the trees breadth-first, running one Spark job per level."""
        n_partitions = task_count(self._roots.sparkSession)
        pending = self._roots
        levels = []
        n_pending = 1
        if self._paths is not None:
            paths_with_root = self._paths.join(
                self._roots.select("tree_id", "root"), "tree_id"
            )
            null_metadata = ("bigint(NULL) AS size_bytes", "boolean(NULL) AS is_folder")
            pending = paths_with_root.selectExpr(
                "tree_id", "root", "file_path", *null_metadata
            )
            pending = pending.repartition(n_partitions, *FILE_KEYS)
        while n_pending:
            expanded = pending.mapInArrow(
                partial(_expand_entries, self._page_entries), _ENTRY_SCHEMA
            )
            level, n_pending = materialize_with_total(
                expanded, _IS_PENDING if self._paths is None else "0"
            )
            levels.append(level)
            pending = level.filter(_IS_PENDING).repartition(n_partitions, *FILE_KEYS)
        return (
            reduce(DataFrame.unionByName, levels)
            .filter("NOT is_folder")
            .drop("is_folder")
        )
