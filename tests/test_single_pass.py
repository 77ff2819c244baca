"""The pass that validates and tallies files at once. The broken files are made up for the tests."""

import random

import pytest

from gaugeline.operators.examples import (
    select_candidates_per_partition,
    merge_candidates,
)
from gaugeline.sources import csv_blocks, folders
from gaugeline.sources.folders import FolderFiles
from gaugeline.sources.inventory import FileInventory
from gaugeline.storage import create_local_df
from tests.brute_force.text import parse_time
from tests.support import assert_same_rows, collect_rows, make_stored_files, write_tree
from tests.test_sources import HEADER, ROW

RAW_SCHEMA = "record_no bigint, raw_timestamp string, raw_instrument_id string, raw_reading string"


@pytest.fixture(params=["table", "folder"])
def export_of(request, spark, tmp_path):
    def make_inventory(files: dict[str, bytes], block_bytes: int) -> FileInventory:
        if request.param == "table":
            return FileInventory(
                make_stored_files(spark, {1: files}, block_bytes=block_bytes),
                as_export=True,
            )
        return FileInventory(
            FolderFiles(spark, {1: write_tree(tmp_path, files)}, block_bytes),
            as_export=True,
        )

    return make_inventory


@pytest.fixture
def bytes_read(spark, monkeypatch):
    """Return an accumulator that counts the bytes tasks read from files on disk."""
    total_bytes = spark.sparkContext.accumulator(0)
    original_read_range = folders._read_range

    def read_range_and_count(*args):
        start, content = original_read_range(*args)
        total_bytes.add(len(content))
        return start, content

    monkeypatch.setattr(folders, "_read_range", read_range_and_count)
    return total_bytes


def test_block_boundaries_avoid_newlines_in_short_quoted_fields(export_of):
    record = '2026-06-01,"é\n2026-06-01,""B"",1\r\nC",1\n'.encode()
    blocks_df = export_of(
        {"a.csv": HEADER + (record + ROW) * 500}, block_bytes=211
    ).files.csv_blocks()
    starts = [
        start - len(HEADER)
        for (start,) in collect_rows(blocks_df.filter("start > 0").select("start"))
    ]
    assert len(starts) > 100 and {start % len(record + ROW) for start in starts} <= {
        0,
        len(record),
    }


def test_each_partition_emits_three_candidates_per_format_regardless_of_cardinality(
    spark,
):
    rng = random.Random(4)
    templates = {
        "numeric": "{}",
        "day_month_ambiguous": "1/2/{:04d}",
        "other_text": "day {}",
    }
    samples = [
        (rng.choice(list(templates)), 1 + rng.randint(0, record_no // 40))
        for record_no in range(60_000)
    ]
    rows = [
        (record_no, templates[format_name].format(value), "A", "1")
        for record_no, (format_name, value) in enumerate(samples)
    ]
    expected = []
    for format_name, template in templates.items():
        texts = list(
            dict.fromkeys(
                template.format(value)
                for sample_format, value in samples
                if sample_format == format_name
            )
        )
        expected += [
            (format_name, position, text, parse_time(text))
            for position, text in enumerate(texts[:3], 1)
        ]
    rng.shuffle(rows)
    candidates_df = select_candidates_per_partition(
        create_local_df(spark, rows, RAW_SCHEMA).repartition(2), "record_no"
    )
    assert len(collect_rows(candidates_df)) == 2 * 9
    assert_same_rows(merge_candidates(candidates_df), expected)
