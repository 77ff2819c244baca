"""Tests that file aggregation tasks have a bounded input size, regardless of compression ratio."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from gaugeline.sources import inventory
from gaugeline.sources.csv_blocks import SPECULATION_KEYS
from gaugeline.sources.files import StoredFiles
from gaugeline.sources.folders import FolderFiles
from gaugeline.storage import materialize, create_local_df, task_count
from tests.support import collect_rows, write_tree
from tests.test_sources import HEADER, ROW


@pytest.mark.parametrize("place", ["table", "folder"])
def test_input_size_per_aggregation_task_is_bounded(
    spark, tmp_path, monkeypatch, place
):
    content = HEADER + ROW * 2
    n_tasks = task_count(spark)
    paths = [f"{file_index}.csv" for file_index in range(120 * n_tasks)]
    if place == "table":
        rows = [(1, path, content) for path in paths]
        files_df = create_local_df(
            spark, rows, "tree_id bigint, file_path string, file_bytes binary"
        )
        files = StoredFiles(materialize(files_df.repartition(n_tasks)))
    else:
        files = FolderFiles(
            spark, {1: write_tree(tmp_path, dict.fromkeys(paths, content))}
        )
    monkeypatch.setattr(
        inventory, "SUMMARISED_BYTES_PER_TASK", 40 * len(content), raising=False
    )
    summaries_df, _ = inventory.FileInventory(files, as_export=True).summarise_chosen(
        lambda raw_df: raw_df.withColumn("task", F.spark_partition_id())
        .groupBy(*SPECULATION_KEYS, "task")
        .count()
    )
    actual = collect_rows(summaries_df.select("task", "file_path", "count"))
    assert max(Counter(partition_id for partition_id, _, _ in actual).values()) < 80
    assert sorted(row[1:] for row in actual) == [(path, 2) for path in sorted(paths)]
