"""Writers for plot-ready CSV tables: ISO timestamps, six decimals, and empty cells for non-finite values.

A table is a folder of part files, each with a header. Writers replace only the named table and leave the
rest of the results folder untouched. Nothing is deleted: any previous table with the same name is kept
under ``.superseded``.
"""

import csv
import io
import logging
from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gaugeline.functions.numbers import finite_or_null, is_infinite, round_output
from gaugeline.functions.text import quote_identifier
from gaugeline.functions.timeline import format_iso
from gaugeline.sources.keyed_files import write_texts_per_key
from gaugeline.storage import Folder, task_count

logger = logging.getLogger(__name__)

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Spark zero-pads task numbers and file counters in part file names only up to these limits.
_PADDED_TASKS, _PADDED_FILES = 100_000, 1000
_ROW_IDS_PER_TASK = 2**33


def get_double_columns(df: DataFrame) -> list[str]:
    """Return the names of the double columns, which can contain infinite values."""
    return [name for name, dtype in df.dtypes if dtype == "double"]


def format_for_output(df: DataFrame) -> DataFrame:
    """Format every timestamp and double column for output."""
    formatters = {
        "timestamp_ntz": format_iso,
        "double": lambda value: round_output(finite_or_null(value)),
    }
    columns = (
        (quote_identifier(name), formatters.get(dtype, str))
        for name, dtype in df.dtypes
    )
    return df.selectExpr(
        *(f"{formatter(name)} AS {name}" for name, formatter in columns)
    )


def _infinite_count_aggs(df: DataFrame) -> list[Column]:
    names = map(quote_identifier, get_double_columns(df))
    return [F.expr(f"count_if({is_infinite(name)}) AS {name}") for name in names]


def count_infinite_cells(df: DataFrame) -> DataFrame:
    """Count the infinite values per column, which are written as empty cells. NaN and null are excluded."""
    counts = df.agg(*_infinite_count_aggs(df)).unpivot(
        [], None, "column_name", "n_cells"
    )
    return counts.filter("n_cells > 0")


def write_csv(df: DataFrame, results_dir: str, name: str) -> None:
    """Write ``df`` in its current order, with a header even if it has no rows."""
    path = Folder(df.sparkSession, results_dir).vacate(name)
    format_for_output(df).write.options(**CSV_OPTIONS).csv(path)
    Folder(df.sparkSession, path).name_parts_in_order()


def export_csv(df: DataFrame, results_dir: str, name: str) -> dict[str, int]:
    """Write ``df`` and return the number of blanked infinite values per column, counted in the same pass."""
    observation = Observation()
    observed_df = df.observe(
        observation, F.expr("count(*) AS _rows"), *_infinite_count_aggs(df)
    )
    write_csv(observed_df, results_dir, name)
    counts = dict(observation.get)
    n_rows = counts.pop("_rows")
    logger.info(
        "wrote %d rows to %s/%s; infinite cells blanked: %s",
        n_rows,
        results_dir,
        name,
        counts,
    )
    return counts


def _get_max_records_per_file(spark: SparkSession) -> int:
    return int(
        CSV_OPTIONS.get(
            "maxRecordsPerFile", spark.conf.get("spark.sql.files.maxRecordsPerFile")
        )
    )


def _format_header_line(columns: Sequence[str]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerow(columns)
    return buffer.getvalue()


def _observe_part_number_overflow(
    sorted_df: DataFrame, key: str, n_partitions: int
) -> tuple[DataFrame, Callable[[], set[int]]]:
    """Observe a key-sorted write to find the keys whose part file numbers may overflow their zero-padding.

    Task numbers gain a digit within at most one key per power of ten. File counters overflow only for a key
    with so many rows in one task that sampling the task's rows at half that interval hits it at least twice.
    """
    stride = _get_max_records_per_file(sorted_df.sparkSession) * _PADDED_FILES // 2
    boundary_tasks = (
        10**digits for digits in range(10) if _PADDED_TASKS <= 10**digits < n_partitions
    )
    first_ids = (task * _ROW_IDS_PER_TASK for task in boundary_tasks)
    boundary_key_aggs = ", ".join(
        f"min(IF(_row_id >= {first_id}, {key}, NULL))" for first_id in first_ids
    )
    if stride <= 0 and not boundary_key_aggs:
        return sorted_df, set
    is_sampled = (
        f"_row_id % {_ROW_IDS_PER_TASK} % {stride:d} = 0" if stride > 0 else "false"
    )
    observation = Observation()
    observed_df = sorted_df.withColumn(
        "_row_id", F.monotonically_increasing_id()
    ).observe(
        observation,
        F.expr(f"array({boundary_key_aggs}) AS straddling"),
        F.expr(f"collect_list(IF({is_sampled}, {key}, NULL)) AS sampled"),
    )

    def get_overflow_keys() -> set[int]:
        repeated_keys = {
            value
            for value, count in Counter(observation.get["sampled"]).items()
            if count > 1
        }
        return (repeated_keys | set(observation.get["straddling"])) - {None}

    return observed_df, get_overflow_keys


def write_csv_per_key(
    df: DataFrame,
    results_dir: str,
    name: str,
    columns: Sequence[str],
    sort_cols: Sequence[str],
    empty_keys: DataFrame,
) -> None:
    """Write one sorted table per integer key to ``<name>/<key>=<value>``; ``empty_keys`` get only a header.

    Rows are range-partitioned, so a large key is spread over many tasks and part files. Regardless of the
    number of keys, only folders flagged during the write for part number overflow are revisited afterwards.
    """
    (key,), spark = empty_keys.columns, df.sparkSession
    results = Folder(spark, results_dir)
    path = results.vacate(name)
    n_partitions = task_count(spark)
    sorted_df = df.repartitionByRange(
        n_partitions, key, *sort_cols
    ).sortWithinPartitions(key, *sort_cols)
    observed_df, get_overflow_keys = _observe_part_number_overflow(
        sorted_df, key, n_partitions
    )
    rows = format_for_output(observed_df.select(key, *columns))
    empty_keys = empty_keys.repartition(n_partitions, key)
    if results.mounted_path():
        names = rows.columns[1:]
        line = F.concat(
            F.to_csv(F.struct(*map(quote_identifier, names)), CSV_OPTIONS), F.lit("\n")
        )
        lines = rows.select(key, line.alias("text")).union(
            empty_keys.withColumn("text", F.lit(""))
        )
        write_texts_per_key(
            lines,
            key,
            results,
            name,
            ".csv",
            _format_header_line(names),
            _get_max_records_per_file(spark),
        )
    else:
        rows.write.options(**CSV_OPTIONS).partitionBy(key).csv(path)
        # The header is written as a single cell; a tab separator keeps its commas from triggering quoting.
        headers = empty_keys.withColumn("header", F.lit(",".join(columns)))
        headers.write.partitionBy(key).csv(path, mode="append", sep="\t")
    for value in get_overflow_keys():
        Folder(spark, f"{path}/{key}={value}").name_parts_in_order()


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV table written by this module. Empty cells are read as null."""
    return spark.read.options(**CSV_OPTIONS).csv(path, schema=schema, multiLine=True)


def write_parquet(df: DataFrame, results_dir: str, name: str) -> DataFrame:
    """Write ``df`` as Parquet with its types and values unchanged, then read it back."""
    path = Folder(df.sparkSession, results_dir).vacate(name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
