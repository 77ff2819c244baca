"""Test listing on-disk folders that have too many entries for a single task."""

import tracemalloc

import pyarrow as pa
from pyarrow import fs

from gaugeline.sources import folders
from gaugeline.sources.folders import FolderFiles, as_uri
from gaugeline.storage import create_local_df
from tests.support import assert_same_rows, write_tree


def test_entries_beyond_first_page_are_listed_recursively_by_other_tasks(
    spark, tmp_path
):
    files = {
        f"{n}.csv" if n % 5 else f"{n}/deeper/{n}.csv": b"x" * n for n in range(60)
    }
    root = write_tree(tmp_path, files)
    (tmp_path / "dangling").symlink_to(tmp_path / "nowhere")
    listing_df = FolderFiles(spark, {1: root}, page_entries=4).listing()
    assert_same_rows(
        listing_df, [(1, path, len(content)) for path, content in files.items()]
    )


def test_task_keeps_one_page_of_flat_folder_in_memory(spark, tmp_path):
    names = {f"{number:0200d}.csv" for number in range(10_000)}
    root_entries = [
        (1, as_uri(write_tree(tmp_path, dict.fromkeys(names, b""))), "", None, True)
    ]
    pending_batches = (
        create_local_df(spark, root_entries, folders._ENTRY_SCHEMA)
        .toArrow()
        .to_batches()
    )
    n_examined = 0
    baseline_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    for page in folders._expand_entries(100, pending_batches):
        assert (
            len(page) <= 100 and pa.total_allocated_bytes() - baseline_bytes < 200_000
        )
        names.difference_update(page["file_path"].to_pylist())
        n_examined += len(page) - page["is_folder"].null_count
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert not names and n_examined == 100 and peak_bytes < 500_000


def test_no_extra_stat_needed_when_listing_includes_sizes(tmp_path):
    filesystem = fs.SubTreeFileSystem(
        write_tree(tmp_path, {"a/1": b"x", "a/2": b"xx"}), fs.LocalFileSystem()
    )
    assert sorted(
        info.size for info in folders._list_children(filesystem, "a", page_entries=1)
    ) == [1, 2]
    assert not list(folders._list_children(filesystem, "gone", page_entries=1))


def test_explicit_paths_replace_listing_and_trees_can_be_filtered(spark, tmp_path):
    root = write_tree(
        tmp_path, {"a.csv": b"x", "sub/b.csv": b"xx", "sub/unnamed.csv": b""}
    )
    path_rows = [
        (1, "a.csv"),
        (1, "sub"),
        (1, "sub/b.csv"),
        (1, "gone.csv"),
        (2, "a.csv"),
        (3, "a.csv"),
    ]
    paths_df = create_local_df(spark, path_rows, "tree_id bigint, file_path string")
    files = FolderFiles(spark, {1: root, 2: root}, paths=paths_df)
    assert_same_rows(
        files.listing(), [(1, "a.csv", 1), (1, "sub/b.csv", 2), (2, "a.csv", 1)]
    )
    assert_same_rows(
        files.within(spark.range(2, 9).toDF("tree_id")).listing(), [(2, "a.csv", 1)]
    )
