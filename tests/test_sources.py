"""Listing, validating, splitting and choosing files. The broken files are made up for the tests."""

import random

import pytest

from gaugeline.operators.cleaning import RAW_COLUMNS
from gaugeline.plans.loading import TreeStore
from gaugeline.sources import csv_files
from gaugeline.sources.folders import FolderFiles
from gaugeline.sources.inventory import FileInventory
from tests.brute_force.files import Tree
from tests.support import assert_same_rows, make_stored_files, write_tree

HEADER = b"timestamp,instrument_id,reading\n"
ROW = b"2026-06-01,A,1\n"
QC_HEADER = b"timestamp,instrument_id,reading,QC_Status\n"


def make_quoted_multiline_files() -> dict[str, bytes]:
    """Return a mix of valid and invalid CSV files with quoted fields and embedded line breaks."""
    rng = random.Random(2)
    unquoted_cells = ["", "7", "NA", " é", 'a"b']
    cells = [
        *unquoted_cells,
        '""',
        '"a,\n\n"',
        '"\r\n""\n"x',
        '"\n,"',
        '",\n"""',
        '"\n\n\n\n\n\n"',
    ]
    files = {"empty.csv": b"", "blank.csv": b"\xef\xbb\xbf \n\t\r\n" + b"\n" * 300}
    for file_index in range(120):
        lines = [
            rng.choice(["", "\N{BYTE ORDER MARK}", "\n \n\n\n\n\n\n\n\n\n"])
            + rng.choice(
                [
                    "timestamp,instrument_id,reading",
                    '"Reading\n", TIMESTAMP ,"instrument_id"',
                ]
            ),
            *(
                ",".join(rng.choices(cells, k=rng.randint(1, 3)))
                for _ in range(rng.randint(0, 25))
            ),
        ]
        if file_index % 4 == 0:
            lines.insert(rng.randint(1, len(lines)), "".join(rng.choices('",a\n', k=6)))
        text = "".join(
            line + rng.choice(["\n", "\r\n", "\r", "\n \t\n"]) for line in lines
        )
        files[f"{file_index}.csv"] = (
            text if file_index % 2 else text.rstrip()
        ).encode()
    files["garbled.csv"] = files["1.csv"] + b"\xff" + ROW * 20
    return files


@pytest.mark.parametrize("holder", ["table", "folder"])
def test_parsing_with_small_blocks_matches_brute_force(spark, tmp_path, holder):
    files = make_quoted_multiline_files()
    if holder == "table":
        inventory = FileInventory(make_stored_files(spark, {1: files}, block_bytes=5))
    else:
        inventory = FileInventory(
            FolderFiles(spark, {1: write_tree(tmp_path, files)}, block_bytes=5)
        )
    tree = Tree(files)
    assert {file.cause for file in tree.csvs} == {
        None,
        "encoding",
        "empty",
        "malformed",
    }
    expected_statuses = [(file.path, file.status, file.cause) for file in tree.csvs]
    assert_same_rows(
        inventory.verdicts.select("file_path", "status", "cause"), expected_statuses
    )
    expected_records = [
        (1, file.path, record_no, *cells)
        for file in tree.candidates
        for record_no, cells in enumerate(file.cells, start=1)
    ]
    assert_same_rows(inventory.records(), expected_records)


def test_folder_listing_applies_catalog_rules_and_treats_missing_folder_as_empty(
    spark, tmp_path
):
    listed = [
        "Messwerte März [neu] 5%.CSV",
        "_staging/_export.csv",
        "a/x.csv",
        "a-b/x.csv",
        "~$drafts/y.csv",
    ]
    skipped = [
        ".readings.csv",
        "a/.old/x.csv",
        "~$lock.csv",
        "old.csv/notes.txt",
        "readings.csv.bak",
    ]
    root = write_tree(tmp_path / "März 100%", dict.fromkeys(listed + skipped, b""))
    catalog_df = csv_files.catalog(
        FolderFiles(spark, {1: root, 2: str(tmp_path / "gone")})
    )
    expected = [(1, path, position) for position, path in enumerate(listed, start=1)]
    assert_same_rows(catalog_df.select("tree_id", "file_path", "position"), expected)


def test_file_deleted_after_listing_is_reported_as_unreadable(spark, tmp_path):
    files = FolderFiles(
        spark, {1: write_tree(tmp_path, {"readings.csv": HEADER, "other.csv": HEADER})}
    )
    assert files.listing().count() == 2
    (tmp_path / "readings.csv").unlink()
    status_df = csv_files.aggregate_by_file(csv_files.validate_csv_files(files)).select(
        "file_path", "status", "cause"
    )
    assert_same_rows(
        status_df,
        [("readings.csv", "unreadable", "access"), ("other.csv", "candidate", None)],
    )


def test_source_file_is_selected_in_priority_order(spark):
    files = {
        "a/clean_readings.csv": HEADER,
        "a-b/Clean_Readings.csv": HEADER + ROW,
        "READINGS.CSV": HEADER + ROW,
        "z/archive.csv": HEADER + ROW * 9,
        "z-old/archive.csv": HEADER + ROW * 9,
        "small.csv": HEADER + ROW * 2,
        "qc/readings.csv": QC_HEADER + ROW,
        "qc/flags.csv": QC_HEADER + ROW * 30,
    }
    priority = list(files)
    ineligible = {
        "no_time.csv": b"instrument_id,reading\n",
        "sites.csv": b"instrument_id,site\n",
    }
    trees = {
        i: ineligible | {path: files[path] for path in priority[i:]}
        for i in range(len(priority) + 1)
    }
    selected_df = FileInventory(make_stored_files(spark, trees)).choices.orderBy(
        "tree_id"
    )
    assert [row.source_file for row in selected_df.collect()] == [*priority, None]


def test_candidate_files_are_compared_by_distinct_readings(spark):
    files = {
        "readings.csv": HEADER
        + b"2026-06-01,A,1\n2026-06-01,A,2\n2026-06-02,A,0\n2026-06-03,A,5\n",
        "rival.csv": HEADER
        + b"6/1/2026,A,1\n6/1/2026,A,1\n6/2/2026, A,-0.0\n6/4/2026,A,5\n",
        "empty.csv": HEADER,
    }
    comparison_df = FileInventory(make_stored_files(spark, {1: files})).compare_rivals()
    assert_same_rows(
        comparison_df, [(1, "rival.csv", 2, 1, 1, 1), (1, "empty.csv", 0, 0, 3, 0)]
    )


def test_reloading_a_tree_overwrites_only_its_rows(spark, tmp_path):
    store = TreeStore(spark, str(tmp_path))
    store.load(
        FileInventory(
            make_stored_files(
                spark, {tree_id: {"a.csv": HEADER + ROW * 2} for tree_id in (1, 2, 3)}
            )
        )
    )
    store.load(
        FileInventory(
            make_stored_files(
                spark, {2: {"b.csv": HEADER + b"x,A,1\n" + ROW}, 3: {"a.csv": b""}}
            )
        )
    )
    lineage_df = store.readings().select("tree_id", "source_file", "record_no")
    assert_same_rows(lineage_df, [(1, "a.csv", 1), (1, "a.csv", 2), (2, "b.csv", 2)])
    assert_same_rows(
        store.counts().drop("load_no"), [(1, 2, 2, 0), (2, 2, 1, 1), (3, 0, 0, 0)]
    )


def test_export_columns_are_resolved_by_header_name(spark, tmp_path):
    header = b'\xef\xbb\xbfReading, Timestamp ,"instrument_id",reading\r\n'
    parts = {
        "1.csv": header + b'1,t,"a\n""b""",9\r\n \r\nN/A,u\r\n',
        "2.CSV": header + b"007,v,NULL,9",
    }
    files = FolderFiles(spark, {1: write_tree(tmp_path, parts | {"notes.txt": b"x"})})
    raw_df = FileInventory(files, as_export=True).chosen_rows()
    assert_same_rows(
        raw_df.select(*RAW_COLUMNS),
        [("t", 'a\n"b"', "1"), ("u", None, None), ("v", None, "007")],
    )
