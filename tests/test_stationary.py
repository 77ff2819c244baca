"""Tests for joins that avoid shuffling wide rows, with broadcast joins disabled as they would be at scale."""

import pytest
from pyspark.sql import functions as F

from gaugeline.operators import joins
from gaugeline.operators.stationary import PrepartitionedTable
from gaugeline.sources.inventory import FileInventory
from gaugeline.storage import create_local_df
from tests.support import (
    assert_same_rows,
    get_node_metrics,
    collect_rows,
    make_stored_files,
)
from tests.test_sources import HEADER, ROW, make_quoted_multiline_files


@pytest.fixture(autouse=True)
def no_broadcasts(monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)


@pytest.fixture
def counted_ids(spark):
    """Return a DataFrame of 1,000 IDs and an accumulator that counts the rows computed."""
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    return (
        spark.range(0, 1000, numPartitions=2).mapInArrow(count_rows, "id bigint"),
        row_counter,
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_matches_native_join_with_nulls_duplicates_name_collisions_and_empty_inputs(
    spark, how
):
    rows = [
        (n % 7 or None, "ab"[n % 2], None if n % 5 else "x", n % 3) for n in range(300)
    ]
    df = create_local_df(
        spark, [*rows, (None,) * 4], "id bigint, part string, home string, `a.row` int"
    )
    lookup_rows = [
        (1, "a", "one"),
        (2, "b", None),
        (None, "a", "none"),
        (9, "a", "nine"),
    ]
    lookup_df = create_local_df(
        spark,
        lookup_rows * (2 if "_" in how else 1),
        "id bigint, part string, entry string",
    )
    for left_df, right_df in (
        (df.repartition(3), lookup_df),
        (df.limit(0), lookup_df),
        (df, lookup_df.limit(0)),
    ):
        joined_df = PrepartitionedTable(left_df, ["id", "part"]).join(right_df, how)
        expected_df = left_df.join(right_df, ["id", "part"], how)
        assert joined_df.dtypes == expected_df.dtypes
        assert_same_rows(joined_df, collect_rows(expected_df))


def test_shuffles_only_keys_and_lookup_rows_and_keeps_skewed_key_distributed(spark):
    wide_df = spark.range(0, 3000, numPartitions=24).selectExpr(
        "IF(id % 3 = 0, 0, id) AS id", "repeat(sha2(string(id), 256), 200) AS text"
    )
    lookup_df = spark.range(0, 3000, 2).selectExpr("id", "-id AS value")
    joined_df = (
        PrepartitionedTable(wide_df, ["id"])
        .join(lookup_df)
        .withColumn("task", F.spark_partition_id())
    )
    actual = collect_rows(joined_df)
    assert_same_rows(
        [row[:3] for row in actual], collect_rows(wide_df.join(lookup_df, "id", "left"))
    )
    assert (
        0
        < sum(get_node_metrics(joined_df, "ShuffleExchangeExec", "dataSize"))
        < 0.02 * 3000 * 64 * 200
    )
    assert len({partition_id for key, _, _, partition_id in actual if key == 0}) > 4


def test_input_is_computed_once_across_joins_without_leaking_catalog_tables(
    spark, counted_ids
):
    ids_df, row_counter = counted_ids
    prepartitioned = PrepartitionedTable(ids_df, ["id"])
    tables_before = spark.catalog.listTables()
    assert [
        prepartitioned.join(spark.range(100), how).count()
        for how in ("left_semi", "left_anti")
    ] == [100, 900]
    assert row_counter.value == 1000
    assert spark.catalog.listTables() == tables_before


def test_join_lookup_computes_expensive_narrow_input_once(spark, counted_ids):
    ids_df, row_counter = counted_ids
    assert (
        joins.join_lookup(
            ids_df, spark.range(100), ["id"], "inner", costly=True
        ).count()
        == 100
    )
    assert row_counter.value == 1000


def test_lookup_over_broadcast_threshold_is_not_broadcast_despite_small_files(spark):
    joined_df = joins.join_lookup(
        spark.range(10**7), spark.range(10), ["id"], "left_semi"
    )
    assert len(collect_rows(joined_df)) == 10
    assert get_node_metrics(joined_df, "BroadcastExchangeExec", "dataSize") == []


def test_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="how must be"):
        PrepartitionedTable(spark.range(1), ["id"]).join(spark.range(1), "full")


def test_stored_files_return_same_records_with_and_without_broadcast(
    spark, monkeypatch
):
    trees = {
        1: make_quoted_multiline_files(),
        2: {"a.csv": HEADER + ROW},
        3: {"a.csv": HEADER + ROW * 9},
    }

    def read_records() -> list[tuple]:
        ids_df = create_local_df(spark, [(1,), (3,)], "tree_id bigint")
        return collect_rows(
            FileInventory(
                make_stored_files(spark, trees, block_bytes=23).within(ids_df)
            ).records()
        )

    records_without_broadcast = read_records()
    monkeypatch.undo()
    assert {row[0] for row in records_without_broadcast} == {1, 3}
    assert_same_rows(records_without_broadcast, read_records())
