"""Test that duplicate timestamp detection keeps task size bounded, even with a heavily skewed key."""

import pytest

from gaugeline.operators import series
from gaugeline.storage import materialize
from tests.support import assert_same_rows, at_hour, get_node_metrics


@pytest.mark.parametrize("n_crowded", [0, 30_000])
def test_partition_count_scales_with_input_and_all_duplicates_are_found(
    spark, monkeypatch, n_crowded
):
    n_cores = spark.sparkContext.defaultParallelism
    unique_df = spark.range(4000 * n_cores).selectExpr(
        "'A' AS instrument_id", "id AS hour", "1D AS reading"
    )
    duplicates_df = spark.range(200).selectExpr("'A'", "id", "double(1 + id % 2)")
    skewed_df = spark.range(n_crowded).selectExpr("'B'", "0L", "double(id % 7)")
    readings_df = (
        unique_df.union(duplicates_df)
        .union(skewed_df)
        .selectExpr(
            "* EXCEPT (hour)",
            "timestamp_ntz'2026-06-01' + hour * INTERVAL 1 HOUR AS timestamp",
            "timestamp_ntz'2026-06-01' + int(reading) * INTERVAL 1 HOUR AS received_at",
        )
    )
    materialized_dfs = []
    monkeypatch.setattr(
        series, "materialize", lambda df: materialized_dfs.append(df) or materialize(df)
    )
    monkeypatch.setattr(series, "INSTANTS_PER_TASK", 1000, raising=False)
    expected = [
        (
            "A",
            at_hour(n),
            2,
            1 + n % 2,
            1.0,
            1.0 + n % 2,
            at_hour(1),
            at_hour(1 + n % 2),
        )
        for n in range(200)
    ]
    if n_crowded:
        expected.append(
            ("B", at_hour(0), n_crowded, 7, 0.0, 6.0, at_hour(0), at_hour(6))
        )
    assert_same_rows(series.find_duplicate_timestamps(readings_df), expected)

    (duplicate_keys_df,), n_readings = materialized_dfs, readings_df.count()
    duplicate_keys_df.collect()
    assert (
        get_node_metrics(duplicate_keys_df, "ShuffleExchangeExec", "numPartitions")[-1]
        >= n_readings / 1000
    )
    *later_shuffle_records, first_shuffle_records = get_node_metrics(
        duplicate_keys_df, "ShuffleExchangeExec", "shuffleRecordsWritten"
    )
    assert (
        first_shuffle_records == n_readings
        and sum(later_shuffle_records) < n_readings / 10
    )
