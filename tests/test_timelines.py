"""Tests for reading only the rows around given timestamps from a timeline table."""

import random
from bisect import bisect_left, bisect_right
from datetime import datetime

import pytest

from gaugeline.sources import timelines
from gaugeline.sources.timelines import TimelineTable
from gaugeline.storage import create_local_df
from tests.support import (
    START,
    assert_same_rows,
    at_hour,
    get_node_metrics,
    collect_rows,
    write_tree,
)

KEY_SCHEMA = "instrument_id string, timestamp timestamp_ntz"
SCHEMA = f"{KEY_SCHEMA}, value bigint"
N_INSTRUMENTS, N_BUCKETS = 5000, 728
LATEST_TIMESTAMP = at_hour(6 * (N_BUCKETS - 1))


def make_timeline_table(spark, folder, **options) -> TimelineTable:
    return TimelineTable(
        spark, str(folder), SCHEMA, ["instrument_id", "timestamp"], **options
    )


@pytest.fixture(scope="module")
def half_a_year(spark, tmp_path_factory) -> TimelineTable:
    table = make_timeline_table(spark, tmp_path_factory.mktemp("history"))
    history_df = spark.range(N_INSTRUMENTS * N_BUCKETS).selectExpr(
        f"concat('I', id % {N_INSTRUMENTS}) AS instrument_id",
        f"TIMESTAMP_NTZ '{START}' + INTERVAL 6 HOURS * (id div {N_INSTRUMENTS}) AS timestamp",
        "1L AS value",
    )
    table.update(0, history_df)
    return table


def run_lookup_with_metrics(
    spark, table: TimelineTable, keys: list[tuple], instrument_id: str
) -> tuple[int, set]:
    neighbours_df = table.read_around(create_local_df(spark, keys, KEY_SCHEMA), 3, 3)
    timestamps_df = neighbours_df.selectExpr(
        f"collect_set(IF(instrument_id = '{instrument_id}', timestamp, NULL))"
    )
    ((timestamps,),) = timestamps_df.collect()
    return sum(
        get_node_metrics(timestamps_df, "FileSourceScanExec", "numOutputRows")
    ), set(timestamps)


def test_single_bucket_lookup_scans_few_pages_of_large_table(spark, half_a_year):
    n_scanned, timestamps = run_lookup_with_metrics(
        spark, half_a_year, [("I7", LATEST_TIMESTAMP)], "I7"
    )
    assert {
        at_hour(6 * (N_BUCKETS - offset)) for offset in range(1, 5)
    } <= timestamps and len(timestamps) <= 56
    assert 0 < n_scanned < 5000


def test_outlier_timestamps_and_new_ids_do_not_widen_scan_for_other_instruments(
    spark, half_a_year
):
    current_keys = [(f"I{n}", LATEST_TIMESTAMP) for n in range(N_INSTRUMENTS)]
    outlier_keys = [
        (f"I{n}", datetime(2036 if n % 200 else 1970, 1, 1))
        for n in range(0, N_INSTRUMENTS, 100)
    ]
    new_keys = [(f"new {n}", LATEST_TIMESTAMP) for n in range(200)]
    n_baseline, expected = run_lookup_with_metrics(
        spark, half_a_year, current_keys, "I7"
    )
    n_scanned, actual = run_lookup_with_metrics(
        spark, half_a_year, current_keys + outlier_keys + new_keys, "I7"
    )
    assert (
        actual == expected
        and n_scanned
        <= n_baseline + 1000 * len(outlier_keys)
        < 0.08 * N_INSTRUMENTS * N_BUCKETS
    )
    assert {at_hour(0), at_hour(6), at_hour(12)} <= run_lookup_with_metrics(
        spark, half_a_year, outlier_keys, "I0"
    )[1]
    assert run_lookup_with_metrics(spark, half_a_year, new_keys, "new 1") == (0, set())


@pytest.mark.parametrize("most_lookups", [3, 256])
def test_finds_all_neighbours_across_gaps_deletes_and_compactions(
    spark, tmp_path, monkeypatch, most_lookups
):
    monkeypatch.setattr(timelines, "_MOST_LOOKUPS", most_lookups)
    rng, table, expected = (
        random.Random(most_lookups),
        make_timeline_table(spark, tmp_path, fold_every=2),
        {},
    )

    def generate_keys(count: int) -> list[tuple]:
        hours = (
            rng.choice([0, 0, 0, -500_000]) + 60 * rng.randrange(25)
            for _ in range(count)
        )
        return sorted({(f"I{rng.randrange(30)}", at_hour(hour)) for hour in hours})

    for version in range(3):
        deleted_keys, upserted_keys = rng.sample(
            sorted(expected), len(expected) // 2
        ), generate_keys(300)
        expected = {
            key: value for key, value in expected.items() if key not in deleted_keys
        }
        expected |= dict.fromkeys(upserted_keys, version)
        updates_df = create_local_df(
            spark, [(*key, version) for key in upserted_keys], SCHEMA
        )
        table.update(
            version, updates_df, create_local_df(spark, deleted_keys, KEY_SCHEMA)
        )
    assert_same_rows(table.read(), [(*key, value) for key, value in expected.items()])

    lookup_keys = generate_keys(25)
    actual = collect_rows(
        make_timeline_table(spark, tmp_path).read_around(
            create_local_df(spark, lookup_keys, KEY_SCHEMA), 2, 1
        )
    )
    assert (
        all(expected[row[:2]] == row[2] for row in actual)
        and len(set(actual)) == len(actual) < len(expected) / 2
    )
    for key in lookup_keys:
        series = sorted(
            stored_key for stored_key in expected if stored_key[0] == key[0]
        )
        required_keys = series[
            max(bisect_left(series, key) - 2, 0) : bisect_right(series, key) + 1
        ]
        assert set(required_keys) <= {row[:2] for row in actual}


def test_data_files_without_index_are_ignored_and_rewritten(spark, tmp_path):
    table = make_timeline_table(
        spark, write_tree(tmp_path, {"rows-0-0/_week=1/part-0.parquet": b"cut"})
    )
    df = create_local_df(spark, [("A", START, 1)], SCHEMA)
    assert table.read_around(df, 1, 1).isEmpty()
    table.update(0, df)
    table.update(1, df.limit(0))
    assert (
        collect_rows(table.read())
        == collect_rows(table.read_around(df, 0, 0))
        == [("A", START, 1)]
    )
