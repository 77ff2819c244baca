"""Tests for writing plot-ready CSV output."""

import itertools
import math
from datetime import datetime

import pytest

from gaugeline.operators.cleaning import RAW_COLUMNS
from gaugeline.sources import sinks
from gaugeline.sources.folders import FolderFiles
from gaugeline.sources.inventory import FileInventory
from gaugeline.storage import Folder, create_local_df
from tests.support import assert_same_rows, read_csv_parts, write_tree


def test_export_formats_timestamps_and_numbers_and_reports_infinities(spark, tmp_path):
    cases = [
        (datetime(2025, 3, 9, 2, 30), 0.0000025, "2025-03-09T02:30:00", 0.000002),
        (
            datetime(1753, 1, 1, 0, 0, 0, 120_000),
            1.0000005,
            "1753-01-01T00:00:00.120000",
            1.000001,
        ),
        (None, 1e308, None, 1e308),
        *((None, value, None, None) for value in (math.inf, -math.inf, math.nan, None)),
    ]
    df = create_local_df(
        spark, [case[:2] for case in cases], "time timestamp_ntz, `a b` double"
    )
    assert sinks.export_csv(df, str(tmp_path), "out") == {"a b": 2}
    written_df = sinks.read_csv(
        spark, str(tmp_path / "out"), "time string, `a b` double"
    )
    assert_same_rows(written_df, [case[2:] for case in cases])


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    characters = '",\n\r \\a\0#'
    texts = [
        "".join(text)
        for length in range(1, 5)
        for text in itertools.product(characters, repeat=length)
    ]
    rows = [(text, text, text) for text in texts]
    schema = "timestamp string, instrument_id string, reading string"
    sinks.write_csv(create_local_df(spark, rows, schema), str(tmp_path), "out")
    assert_same_rows(map(tuple, read_csv_parts(tmp_path / "out")[1]), rows)
    assert_same_rows(sinks.read_csv(spark, str(tmp_path / "out"), schema), rows)
    inventory = FileInventory(
        FolderFiles(spark, {1: str(tmp_path / "out")}), as_export=True
    )
    assert_same_rows(inventory.chosen_rows().select(*RAW_COLUMNS), rows)


def test_overwrite_replaces_only_target_table_and_empty_df_writes_header(
    spark, tmp_path
):
    (tmp_path / "notes.txt").write_text("keep")
    for rows in ([(1.0,), (2.0,)], []):
        sinks.export_csv(create_local_df(spark, rows, "x double"), str(tmp_path), "out")
    assert read_csv_parts(tmp_path / "out") == (["x"], [])
    assert (tmp_path / "notes.txt").read_text() == "keep"
    (backup_path,) = tmp_path.glob(".superseded/*/out")
    assert read_csv_parts(backup_path) == (["x"], [["1.0"], ["2.0"]])


def test_unrelated_file_at_output_path_is_backed_up(spark, tmp_path):
    write_tree(tmp_path, {"loads/first": b"mine"})
    assert_same_rows(
        sinks.write_parquet(spark.range(2), str(tmp_path), "loads/first"), [(0,), (1,)]
    )
    assert [
        path.read_bytes() for path in tmp_path.glob(".superseded/*/loads/first")
    ] == [b"mine"]


def test_part_file_names_preserve_row_order_beyond_1000_files_per_key(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setitem(sinks.CSV_OPTIONS, "maxRecordsPerFile", "1")
    monkeypatch.setattr(sinks, "task_count", lambda _: 1)
    df = spark.range(1010).selectExpr("1 AS run_id", "id")
    sinks.write_csv_per_key(
        df, str(tmp_path), "out", ["id"], ["id"], df.select("run_id").limit(0)
    )
    assert read_csv_parts(tmp_path / "out/run_id=1") == (
        ["id"],
        [[str(number)] for number in range(1010)],
    )


@pytest.mark.parametrize("n_keys", [3, 300])
def test_only_partitions_with_many_files_are_listed_regardless_of_key_count(
    spark, tmp_path, monkeypatch, n_keys
):
    listed_paths, original_glob = [], Folder.glob
    monkeypatch.setattr(
        Folder,
        "glob",
        lambda *args: listed_paths.append(args[0].path) or original_glob(*args),
    )
    df = spark.range(n_keys + 2000).selectExpr(
        f"IF(id < {n_keys}, id, 1) AS run_id", "-id AS id"
    )

    def write_and_get_listed_dirs(name: str) -> list[str]:
        listed_paths.clear()
        sinks.write_csv_per_key(
            df, str(tmp_path), name, ["id"], ["id"], df.select("run_id").limit(0)
        )
        ids = [
            int(record[0]) for record in read_csv_parts(tmp_path / name / "run_id=1")[1]
        ]
        assert ids == sorted(ids) and len(ids) == 2001
        return [path.rpartition("/")[2] for path in listed_paths]

    assert write_and_get_listed_dirs("plain") == []
    with monkeypatch.context() as patch:
        patch.setitem(sinks.CSV_OPTIONS, "maxRecordsPerFile", "20")
        patch.setattr(sinks, "_PADDED_FILES", 10)
        assert write_and_get_listed_dirs("many_files") == ["run_id=1"]
    monkeypatch.setattr(sinks, "task_count", lambda _: 20)
    monkeypatch.setattr(sinks, "_PADDED_TASKS", 10)
    assert write_and_get_listed_dirs("many_tasks") == ["run_id=1"]
