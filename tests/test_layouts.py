"""Test declared timestamp layouts against hand-computed results and Python's datetime parser."""

import re
from datetime import datetime, timedelta
from operator import itemgetter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gaugeline.functions.layouts import parse_with_layout
from gaugeline.operators.cleaning import validate_rows, select_raw_columns
from gaugeline.plans.loading import reparse_timestamps, write_inferred_layouts
from gaugeline.queries.cleaning import (
    DECLARED_LAYOUTS,
    parse_timestamps,
    recover_declared_layouts,
)
from gaugeline.queries.cleaning_sql import INFER_TIME_LAYOUTS
from gaugeline.sources.tables import SCHEMAS
from gaugeline.storage import create_local_df
from tests.brute_force.text import parse_time, trim_whitespace
from tests.support import START, assert_same_rows, collect_rows, run_sql

CASES = {
    "4/1/25 10:00": (3, "2025-04-01T10:00", "recovered"),
    "2025-04-01 3:05 PM": (4, "2025-04-01T15:05", "recovered"),
    "2025-04-01 12:05 AM": (4, "2025-04-01T00:05", "recovered"),
    " 2025-04-01 10:00:00 UTC\n": (5, "2025-04-01T10:00", "recovered"),
    "20250401T100000": (6, "2025-04-01T10:00", "recovered"),
    "01-Apr-2025": (7, "2025-04-01", "recovered"),
    "2025-04-01T10:00+02": (8, "2025-04-01T08:00", "recovered"),
    "2025-04-01T10:00-18": (8, "2025-04-02T04:00", "recovered"),
    "1743501600": (9, "2025-04-01T10:00", "recovered"),
    "1743501600123": (10, "2025-04-01T10:00:00.123", "recovered"),
    "1743501600123456999": (11, "2025-04-01T10:00:00.123456", "recovered"),
    "01.04.2025 10:00": (1, "2025-04-01T10:00", "moved"),
    "04.04.2025 10:00": (1, "2025-04-04T10:00", "same"),
    "04.13.2025 10:00": (None, "2025-04-13T10:00", "same"),
    "2025\\04'01": (12, "2025-04-01", "recovered"),
    "01-Apr-1899": (7, None, "same"),
    **dict.fromkeys(
        (
            "01-APR-2025",
            "2025-04-01 0:05 AM",
            "2025-04-01T10:00+19",
            "20250401T100060",
            "2/30/25 1:00",
            None,
        ),
        (None, None, "same"),
    ),
}


def test_layouts_parse_matching_timestamps_and_record_usage_counts(spark, tmp_path):
    raw_df = select_raw_columns(
        create_local_df(
            spark,
            [(text, "A", "1") for text in CASES],
            "ts string, instrument_id string, reading string",
        )
    )
    parsed_df = reparse_timestamps(
        raw_df, [*DECLARED_LAYOUTS, "YYYY\\MM'DD"], str(tmp_path), ["raw_timestamp"]
    )
    expected = [
        (text, layout_no, iso_time and datetime.fromisoformat(iso_time), change)
        for text, (layout_no, iso_time, change) in CASES.items()
    ]
    assert_same_rows(
        parsed_df.select("raw_timestamp", "layout_no", "timestamp", "time_change"),
        expected,
    )
    usage = collect_rows(spark.read.parquet(str(tmp_path / "layouts")))
    assert {
        ("DD.MM.YYYY hh:mm", 2, 0, 1),
        ("DD-MM-YYYY hh:mm:ss", 0, 0, 0),
        ("DD-Mon-YYYY", 2, 1, 0),
    } < set(usage)


def test_stored_rows_change_only_when_a_layout_matches(spark, data_dir):
    formats = {1: "%d.%m.%Y %H:%M", 2: "%d-%m-%Y %H:%M:%S"}
    raw_timestamps = dict(run_sql(data_dir, "SELECT row_id, ts FROM raw_readings")[1])
    for row_id, layout_no, timestamp, *_ in collect_rows(
        recover_declared_layouts(spark, data_dir)
    ):
        text = trim_whitespace(raw_timestamps.pop(row_id))
        if re.fullmatch(r"\d{10}(\d{3}|\d{9})?", text, re.ASCII):
            expected = datetime(1970, 1, 1) + timedelta(
                microseconds=int(text.ljust(16, "0")[:16])
            )
        else:
            expected = (
                datetime.strptime(text, formats[layout_no])
                if layout_no
                else parse_time(text)
            )
        assert timestamp == (
            expected if expected and 1900 <= expected.year < 2200 else None
        )
    assert not raw_timestamps


def test_empty_layout_list_leaves_timestamps_unchanged(spark, data_dir):
    reparsed_df = recover_declared_layouts(spark, data_dir, layouts=()).filter(
        "change = 'same' AND layout_no IS NULL"
    )
    assert_same_rows(
        reparsed_df.select("row_id", "timestamp", "status"),
        collect_rows(parse_timestamps(spark, data_dir)),
    )


def test_rejects_layout_without_date():
    with pytest.raises(ValueError, match="needs a year"):
        parse_with_layout("text", "hh:mm")


@pytest.mark.parametrize(
    "layout", ["DD/MM/YYYY hh:mm -hh:mm", "YY YYYY M D", "D Mon YY M", "YYMMDD+hh+hhmm"]
)
def test_rejects_layout_with_duplicate_field(layout):
    with pytest.raises(ValueError, match="twice"):
        parse_with_layout("text", layout)


def test_parses_offset_minutes_fractional_seconds_and_month_names(spark):
    cases = [
        ("DD/MM/YYYY hh:mm +hh:mm", "01/04/2025 10:00 +05:30", "2025-04-01T04:30"),
        ("DD/MM/YYYY hh:mm +hh:mm", "01/04/2025 10:45 +02:00", "2025-04-01T08:45"),
        ("DD/MM/YYYY hh:mm +hh:mm", "01/04/2025 10:45 +18:01", None),
        ("DD/MM/YYYY hh:mm+hhmm", "01/04/2025 23:45-0030", "2025-04-02T00:15"),
        ("DD/MM/YYYY hh:mm+hhmm", "01/04/2025 23:45+0160", None),
        ("DD.MM.YYYY hh:mm:ss.f", "01.04.2025 10:00:00.250", "2025-04-01T10:00:00.25"),
        (
            "DD.MM.YYYY hh:mm:ss,fff",
            "01.04.2025 10:00:59,99999999",
            "2025-04-01T10:00:59.999999",
        ),
        ("D of Month, YYYY", "1 of SEPTEMBER, 2025", "2025-09-01"),
        ("D of Month, YYYY", "1 of Sep, 2025", None),
        ("Mon D YY", "apr 31 25", None),
        ("Mon D YY", "apr 30 25", "2025-04-30"),
    ]
    input_df = create_local_df(
        spark, [([text for _, text, _ in cases],)], "texts array<string>"
    )
    parsed_df = input_df.selectExpr(
        *(
            parse_with_layout(f"texts[{index}]", case[0])
            for index, case in enumerate(cases)
        )
    )
    assert list(parsed_df.first()) == [
        iso_time and datetime.fromisoformat(iso_time) for _, _, iso_time in cases
    ]


def test_day_month_order_is_inferred_per_gateway_and_layouts_round_trip(
    spark, tmp_path
):
    texts_by_gateway = {
        "day": [
            "1/4/2025 9:00 +05:30",
            "13/4/2025 9:00 -00:30",
            "4/4/2025 9:00 +00:00",
            " 1.4.2025\n",
        ],
        "both": ["2-3-2025", "13-3-2025", "14-3-2025", "3-15-2025"],
        None: [
            "3 MAY 2025T1:02:03.1234567z",
            "apr 3, 2025 1:02 Z",
            "1899-12-31 23:00-0100",
            "1899-12-31 1:00-0100",
        ],
        "junk": [
            None,
            "",
            "31/4/2025",
            "1/4/2025 24:00",
            "1/4/2025Z",
            "0000-01-01",
            "1/4.2025",
            "2025-4-1",
        ],
    }
    expected = {
        "day": [
            ("D/M/YYYY h:mm +hh:mm", 3, 1, "2025-04-01T03:30", "2025-04-13T09:30"),
            ("M.D.YYYY", 1, 1, "2025-01-04", "2025-01-04"),
        ],
        "both": [
            ("D-M-YYYY", 3, 1, "2025-03-02", "2025-03-14"),
            ("M-D-YYYY", 1, 0, "2025-03-15", "2025-03-15"),
        ],
        None: [
            ("YYYY-MM-DD h:mm+hhmm", 2, 0, "1900-01-01", "1900-01-01"),
            (
                "D Month YYYYTh:mm:ss.fz",
                1,
                0,
                "2025-05-03T01:02:03.123456",
                "2025-05-03T01:02:03.123456",
            ),
            ("Mon D, YYYY h:mm Z", 1, 0, "2025-04-03T01:02", "2025-04-03T01:02"),
        ],
    }
    rows = [
        (text, "A", "1", gateway)
        for gateway, texts in texts_by_gateway.items()
        for text in texts
    ]
    raw_df = create_local_df(
        spark, [(n, *row, START) for n, row in enumerate(rows)], SCHEMAS["raw_readings"]
    )
    matched_rows = [
        (
            gateway,
            *layout_and_counts,
            datetime.fromisoformat(first),
            datetime.fromisoformat(last),
        )
        for gateway, layouts in expected.items()
        for *layout_and_counts, first, last in layouts
    ]
    expected_rows = [*matched_rows, ("junk", "none", 8, 0, None, None)]
    assert_same_rows(
        write_inferred_layouts(select_raw_columns(raw_df), "gateway", str(tmp_path)),
        expected_rows,
    )
    pq.write_table(raw_df.toArrow(), tmp_path / "raw_readings.parquet")
    assert_same_rows(run_sql(str(tmp_path), INFER_TIME_LAYOUTS)[1], expected_rows)

    declared_layouts = dict(
        collect_rows(spark.read.parquet(str(tmp_path / "declarations")))
    )
    assert declared_layouts == {
        gateway: [row[0] for row in expected.get(gateway, [])]
        for gateway in texts_by_gateway
    }
    for gateway, layouts in filter(itemgetter(1), declared_layouts.items()):
        gateway_df = select_raw_columns(
            raw_df.filter(raw_df["gateway"].eqNullSafe(gateway))
        )
        grouped_by_layout = validate_rows(gateway_df, layouts=layouts).groupBy(
            "layout_no"
        )
        assert_same_rows(
            grouped_by_layout.agg(F.count("*"), F.min("timestamp"), F.max("timestamp")),
            [
                (layouts.index(row[1]) + 1, row[2], *row[4:])
                for row in matched_rows
                if row[0] == gateway
            ],
        )
