"""Test merging overlapping exports against a brute-force reference over the stored files."""

from collections import defaultdict
from gaugeline.plans.consolidation import consolidate
from gaugeline.queries.files import consolidate_folder_history
from gaugeline.sources.inventory import FileInventory
from gaugeline.storage import create_local_df
from tests.brute_force.files import load_trees
from tests.support import assert_same_rows, at_hour, run_sql, make_stored_files


def run_consolidation(spark, output_dir, exports: dict[int, tuple[int, str]]):
    """Consolidate exports given as a mapping of tree ID to landing hour and ``day,id,reading`` records."""
    trees = {
        tree_id: {
            "a.csv": "\n2026-06-0".join(
                ["timestamp,instrument_id,reading", *records.split()]
            ).encode()
        }
        for tree_id, (_, records) in exports.items()
    }
    landing_rows = [
        (tree_id, "a.csv", at_hour(hour)) for tree_id, (hour, _) in exports.items()
    ]
    landings_df = create_local_df(
        spark, landing_rows, "tree_id bigint, file_path string, landed_at timestamp_ntz"
    )
    return consolidate(
        FileInventory(make_stored_files(spark, trees)), landings_df, str(output_dir)
    )


def test_consolidate_folder_history(spark, data_dir):
    _, landing_rows = run_sql(
        data_dir, "SELECT tree_id, file_path, landed_at FROM input_files"
    )
    landed_at_by_file = {row[:2]: row[2] for row in landing_rows}
    records_by_key = defaultdict(list)
    for tree_id, tree in load_trees(data_dir).items():
        for record_no, (timestamp, instrument_id, value) in (
            tree.source.readings.items() if tree.source else ()
        ):
            dedup_key = (
                (tree_id, record_no)
                if instrument_id == "(unknown)"
                else (instrument_id, timestamp)
            )
            records_by_key[dedup_key].append(
                (tree_id, record_no, tree.source.path, timestamp, instrument_id, value)
            )
    expected = []
    for records in records_by_key.values():
        _, latest_tree_id = max(
            (landed_at_by_file[record[0], record[2]], record[0]) for record in records
        )
        latest_records = [record for record in records if record[0] == latest_tree_id]
        is_revised = {record[-1] for record in records} != {
            record[-1] for record in latest_records
        }
        expected += [
            (*record, len(records) - len(latest_records), is_revised)
            for record in latest_records
        ]
    assert_same_rows(consolidate_folder_history(spark, data_dir), expected)
