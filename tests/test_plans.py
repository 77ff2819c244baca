"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from gaugeline.queries import anomalies, cleaning
from gaugeline.queries.inputs import load_input_trees
from gaugeline.sources import csv_blocks
from gaugeline.sources.files import StoredFiles
from gaugeline.sources.inventory import FileInventory
from gaugeline.storage import materialize, create_local_df
from tests.support import assert_same_rows

# The JVM interprets methods with more bytecode than this instead of JIT-compiling them.
HUGE_METHOD_LIMIT = 8000


def get_executed_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (cleaning.parse_timestamps, 0),
        (anomalies.robust_z_scores, 2),
        (anomalies.anomaly_episodes, 2),
        (anomalies.anomaly_counts, 2),
        (anomalies.resample_all_intervals, 2),
        (anomalies.parameter_sweep, 4),
    ],
)
def test_plan_has_single_scan_expected_shuffles_and_no_python_udfs(
    spark, data_dir, query, shuffles
):
    plan = get_executed_plan(query(spark, data_dir))
    assert plan.count("FileScan") == 1
    assert len(re.findall(r"- Exchange ", plan)) == shuffles
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_column_pruning_filter_pushdown_and_partial_aggregation_precede_shuffle(
    spark, data_dir
):
    plan = get_executed_plan(anomalies.robust_z_scores(spark, data_dir))
    first_stage = plan.rpartition("- Exchange ")[2]
    assert "partial_avg" in first_stage and "Window" not in first_stage
    assert (
        "PushedFilters: [IsNotNull" in first_stage and "received_at" not in first_stage
    )
    assert plan.count(" Sort ") == 1


def test_filters_do_not_reevaluate_parsing_expressions(spark, data_dir):
    plan = get_executed_plan(cleaning.parse_mixed_dates(spark, data_dir))
    assert not re.search(r"Filter .*(RLIKE|regexp)", plan)


def test_file_parsing_codegen_stays_below_huge_method_limit(spark, data_dir, capsys):
    rows_df = FileInventory(load_input_trees(spark, data_dir)).chosen_rows()
    rows_df.collect()
    rows_df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < HUGE_METHOD_LIMIT


def test_decodes_only_requested_files_and_shuffles_only_multi_block_files(spark):
    n_files = 4 * spark.sparkContext.defaultParallelism
    files_df = spark.range(n_files, numPartitions=n_files).selectExpr(
        "id AS tree_id",
        "'a.csv' AS file_path",
        r"binary(repeat('reading\n', IF(id = 0, 100, 1))) AS file_bytes",
    )
    requested_blocks = [(0, "a.csv", 16, 24, "large"), (1, "a.csv", 0, 8, "small")]
    blocks_df = StoredFiles(materialize(files_df), block_bytes=128).csv_blocks(
        create_local_df(
            spark,
            requested_blocks,
            "tree_id bigint, file_path string, start bigint, stop bigint, note string",
        )
    )
    decoded_df = csv_blocks.with_records(blocks_df).drop("records")
    assert_same_rows(decoded_df, [(*block, "reading\n") for block in requested_blocks])
    unshuffled_plan, shuffled_plan = get_executed_plan(decoded_df).split("- Exchange ")
    assert "<= 128" in unshuffled_plan and "> 128" in shuffled_plan
    assert unshuffled_plan.index("tryValidateUTF8String") < unshuffled_plan.index(
        "BroadcastHashJoin"
    )
    assert (
        "BroadcastHashJoin" in shuffled_plan
        and "tryValidateUTF8String" not in shuffled_plan
    )


def test_large_stored_file_is_split_before_decoding(spark):
    files_df = spark.range(1).selectExpr(
        "id AS tree_id",
        "'a.csv' AS file_path",
        r"binary(repeat('r\u00e9ading\r\n', 90000)) AS file_bytes",
    )
    blocks_df = StoredFiles(materialize(files_df), block_bytes=10_001).csv_blocks()
    decoded_df = csv_blocks.with_records(blocks_df).selectExpr(
        "octet_length(text)", "size(records)"
    )
    block_sizes, record_counts = zip(*decoded_df.collect())
    assert (
        max(block_sizes) <= 10_010
        and sum(block_sizes) == 900_000
        and sum(record_counts) == 89_999
    )
    assert (
        "tryValidateUTF8String"
        not in get_executed_plan(decoded_df).rpartition("- Exchange ")[2]
    )
