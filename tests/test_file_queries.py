"""Test the jobs that read input trees against a brute-force reference over the same files."""

from collections import Counter, defaultdict
from pathlib import Path

import pytest
from gaugeline.queries import files, live, provenance
from tests.brute_force.files import load_trees
from tests.brute_force.manifests import validate_manifest
from tests.brute_force.text import parse_epoch
from tests.support import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def trees(data_dir):
    return load_trees(data_dir).items()


def manifest_statuses(tree) -> dict[str, str]:
    manifests = {
        path: content
        for path, content in tree.visible.items()
        if Path(path).name == "manifest.json"
    }
    return {
        path: validate_manifest(content).status for path, content in manifests.items()
    }


def test_file_catalog(spark, data_dir, trees):
    expected = [
        (tree_id, file.path, Path(file.path).name, file.size, position)
        for tree_id, tree in trees
        for position, file in enumerate(tree.csvs, start=1)
    ]
    assert_same_rows(files.file_catalog(spark, data_dir), expected)


def test_unreadable_files(spark, data_dir, trees):
    expected = [
        (tree_id, file.path, file.cause, file.size)
        for tree_id, tree in trees
        for file in tree.csvs
        if file.cause
    ]
    assert_same_rows(
        files.unreadable_files(spark, data_dir).filter("error != ''").drop("error"),
        expected,
    )


def test_schema_validation(spark, data_dir, trees):
    expected = [
        (
            tree_id,
            file.path,
            file.status,
            ",".join(dict.fromkeys(file.names)),
            ",".join(file.missing),
            len(file.records),
        )
        for tree_id, tree in trees
        for file in tree.csvs
        if not file.cause
    ]
    assert_same_rows(files.schema_gate(spark, data_dir), expected)


def test_select_source(spark, data_dir, trees):
    def get_expected_selection(tree):
        if not (source := tree.source):
            return None, None, None, None
        return (
            source.path,
            tree.chosen_by,
            source.status == "qc_output",
            len(source.records),
        )

    expected = [
        (tree_id, *get_expected_selection(tree), len(tree.candidates))
        for tree_id, tree in trees
    ]
    assert_same_rows(files.select_source(spark, data_dir), expected)


def test_final_streaming_selection_matches_batch(spark, data_dir, trees):
    last_landed_at = dict(
        run_sql(data_dir, "SELECT tree_id, max(landed_at) FROM input_files GROUP BY 1")[
            1
        ]
    )
    expected = [
        (
            tree_id,
            tree.source and tree.source.path,
            tree.chosen_by,
            len(tree.csvs),
            sum(file.status == "unreadable" for file in tree.csvs),
            sum(file.status == "rejected" for file in tree.csvs),
            last_landed_at[tree_id],
        )
        for tree_id, tree in trees
    ]
    assert_same_rows(live.stream_source_selection(spark, data_dir), expected)


def test_sources_not_chosen(spark, data_dir, trees):
    expected = [
        (
            tree_id,
            file.path,
            tree.source.path,
            len(file.records),
            file.status != tree.source.status,
        )
        for tree_id, tree in trees
        for file in tree.rivals
    ]
    result_df = files.sources_not_chosen(spark, data_dir)
    assert_same_rows(result_df.filter("reason != ''").drop("reason"), expected)


def test_duplicate_columns(spark, data_dir, trees):
    expected = [
        (
            tree_id,
            position,
            file.path,
            file.header[position],
            name,
            file.header[file.names.index(name)],
        )
        for tree_id, tree in trees
        if (file := tree.source)
        for position, name in enumerate(file.names)
        if name in file.names[:position]
    ]
    assert_same_rows(files.duplicate_columns(spark, data_dir), expected)


def test_csv_scan(spark, data_dir, trees):
    expected = [
        (tree_id, file.path, record_no, *cells)
        for tree_id, tree in trees
        for file in tree.candidates
        for record_no, cells in enumerate(file.cells, start=1)
    ]
    assert_same_rows(files.csv_scan(spark, data_dir), expected)


def test_parse_epoch_columns(spark, data_dir, trees):
    expected = [
        (tree_id, file.path, record_no, raw_timestamp, parse_epoch(raw_timestamp))
        for tree_id, tree in trees
        for file in tree.candidates
        if file.is_epoch
        for record_no, (raw_timestamp, _, _) in enumerate(file.cells, start=1)
    ]
    assert_same_rows(files.parse_epoch_columns(spark, data_dir), expected)


def test_load_chosen_sources(spark, data_dir, trees):
    expected = [
        (tree_id, record_no, tree.source.path, *reading)
        for tree_id, tree in trees
        if tree.source
        for record_no, reading in tree.source.readings.items()
    ]
    assert_same_rows(files.load_chosen_sources(spark, data_dir), expected)


def test_alternative_source_comparison(spark, data_dir, trees):
    def group_values_by_key(file):
        values = defaultdict(set)
        for timestamp, instrument_id, value in file.readings.values():
            values[instrument_id, timestamp].add(value)
        return values

    def compare(alternative, chosen):
        shared_keys = alternative.keys() & chosen.keys()
        n_conflicts = sum(alternative[key] != chosen[key] for key in shared_keys)
        return (
            len(shared_keys),
            len(alternative) - len(shared_keys),
            len(chosen) - len(shared_keys),
            n_conflicts,
        )

    expected = [
        (
            tree_id,
            file.path,
            *compare(group_values_by_key(file), group_values_by_key(tree.source)),
        )
        for tree_id, tree in trees
        for file in tree.rivals
    ]
    assert_same_rows(files.rival_source_comparison(spark, data_dir), expected)


def test_upstream_lineage(spark, data_dir, trees):
    expected = [
        (tree_id, *path_and_status)
        for tree_id, tree in trees
        for path_and_status in manifest_statuses(tree).items()
    ]
    result_df = provenance.upstream_lineage(spark, data_dir)
    assert_same_rows(result_df.select("tree_id", "file_path", "status"), expected)


def test_source_diagnostics(spark, data_dir, trees):
    def count_diagnostics(tree):
        source = tree.source
        counts = Counter(
            (f"{file.status}_file", "warning") for file in tree.csvs if file.missing
        )
        counts += Counter(
            (f"lineage_{status}", "note") for status in manifest_statuses(tree).values()
        )
        del counts["ignored_file", "warning"], counts["lineage_kept", "note"]
        counts["no_source", "note"] = int(not source)
        if source:
            has_same_status_alternative = any(
                file.status == source.status for file in tree.rivals
            )
            counts[
                "source_not_chosen",
                "warning" if has_same_status_alternative else "note",
            ] = len(tree.rivals)
            counts["duplicate_columns", "warning"] = len(source.names) - len(
                set(source.names)
            )
            counts["qc_source_used", "note"] = int(source.status == "qc_output")
        return +counts

    expected = [
        (tree_id, *kind, n)
        for tree_id, tree in trees
        for kind, n in count_diagnostics(tree).items()
    ]
    result_df = files.source_diagnostics(spark, data_dir)
    assert_same_rows(result_df.filter("message != ''").drop("message"), expected)
