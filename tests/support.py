"""Test helpers for building small DataFrames and comparing results."""

import csv
import json
import math
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from gaugeline.sources.files import StoredFiles
from gaugeline.storage import create_local_df

START = datetime(2026, 6, 1)
READINGS_SCHEMA = "instrument_id string, timestamp timestamp_ntz, reading double"

# A has a gap and a spike, B is constant, C has one reading and D has two readings at the same timestamp.
FLEET_READINGS = [
    *zip(
        "A" * 8,
        (0, 3, 6, 12, 24, 30, 36, 42),
        (9, 11, 12, 11, 15, 13, 33, 14),
        strict=True,
    ),
    *zip("BBB", (0, 6, 12), (5, 5, 5), strict=True),
    ("C", 0, 7),
    ("D", 0, 1),
    ("D", 0, 3),
]


def at_hour(hours: float) -> datetime:
    return START + timedelta(hours=hours)


def make_readings_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition readings DataFrame from ``(id, hours after START, value)`` tuples."""
    typed_rows = [
        (instrument_id, at_hour(hours), float(value))
        for instrument_id, hours, value in rows
    ]
    return create_local_df(spark, typed_rows, READINGS_SCHEMA).repartition(3)


def make_stored_files(
    spark: SparkSession, trees: dict[int, dict[str, bytes]], **options
) -> StoredFiles:
    rows = [
        (tree_id, path, content)
        for tree_id, files in trees.items()
        for path, content in files.items()
    ]
    files_df = create_local_df(
        spark, rows, "tree_id bigint, file_path string, file_bytes binary"
    )
    return StoredFiles(files_df, **options)


def write_tree(root: Path, files: dict[str, bytes]) -> str:
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return str(root)


def read_csv_parts(output_dir: Path) -> tuple[list[str], list[list[str]]]:
    """Return the header and records of a CSV output directory, reading part files in filename order."""
    parts = []
    for path in sorted(output_dir.glob("part-*")):
        with path.open(newline="", encoding="utf-8") as file:
            parts.append(list(csv.reader(file)))
    (header,) = {tuple(part[0]) for part in parts}
    return list(header), [record for part in parts for record in part[1:]]


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def get_node_metrics(df: DataFrame, node_type: str, metric: str) -> list[int]:
    """Return ``metric`` for each ``node_type`` node in the executed plan. ``df`` must already be collected."""

    def collect_metrics(plan) -> list[int]:
        class_name = plan.getClass().getSimpleName()
        if class_name == "AdaptiveSparkPlanExec" or class_name.endswith(
            "QueryStageExec"
        ):
            return collect_metrics(
                plan.plan()
                if class_name.endswith("QueryStageExec")
                else plan.executedPlan()
            )
        children = (plan.children().apply(i) for i in range(plan.children().size()))
        node_values = (
            [plan.metrics().apply(metric).value()] if class_name == node_type else []
        )
        return node_values + [
            value for child in children for value in collect_metrics(child)
        ]

    return collect_metrics(df._jdf.queryExecution().executedPlan())


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        float(f"{value:.8g}") for value in row if isinstance(value, float)
    ]


def _values_match(first, second) -> bool:
    if isinstance(first, float) and isinstance(second, float):
        return math.isclose(first, second, rel_tol=1e-8, abs_tol=1e-9)
    return first == second


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows match, ignoring row order and comparing floats with a tolerance."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def parse_strict_json(text: str):
    """Parse JSON, rejecting NaN and Infinity literals."""

    def reject_constant(literal: str):
        raise AssertionError(f"{literal} is not JSON")

    return json.loads(text, parse_constant=reject_constant)
