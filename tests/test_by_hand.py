"""Test jobs on small inputs with hand-computed results, including ties and boundary cases."""

from datetime import date, datetime
from math import inf, nan, sqrt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugeline.queries import anomalies, cleaning, sites
from gaugeline.sources.tables import SCHEMAS
from tests.support import START, assert_same_rows, at_hour

MONDAY = START.date()


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on tables given as rows. Readings are ``(id, hour, value)``, with no arrival delay by default."""

    def run_job(job, readings=(), **tables):
        tables["readings"] = [
            (key, at_hour(hour), float(value), at_hour(*(received_hour or [hour])))
            for key, hour, value, *received_hour in readings
        ]
        for name, ddl in SCHEMAS.items():
            schema = to_arrow_schema(StructType.fromDDL(ddl))
            records = [dict(zip(schema.names, row)) for row in tables.get(name, ())]
            pq.write_table(
                pa.Table.from_pylist(records, schema), tmp_path / f"{name}.parquet"
            )
        return job(spark, str(tmp_path))

    return run_job


def make_alternating_series(key: str, *spikes: int, length: int = 40) -> list[tuple]:
    """Build a series alternating between 0 and 2 (residuals -1 and 1), with 400 added at the ``spikes`` indices.

    A spike at an odd index has a residual of 301, and the next three buckets have -101, -99 and -101. With
    an odd number of scored buckets, the median residual is then -1 and the MAD is 2.
    """
    return [
        (key, 6 * index, index % 2 * 2 + 400 * (index in spikes))
        for index in range(length)
    ]


SPIKE_Z_SCORE = 0.6745 * 302 / 2


def make_raw_rows(*records: tuple) -> list[tuple]:
    """Build raw rows from ``(timestamp, gateway)`` pairs, with row IDs starting at 0."""
    return [
        (row_id, text, "A", "1", gateway, START)
        for row_id, (text, gateway) in enumerate(records)
    ]


def test_coverage_gap_requires_a_fully_empty_bucket(run):
    readings = [
        ("A", 0, 1),
        ("A", 11.9, 2),
        ("A", 18, 6),
        ("A", 23, 8),
        ("A", 48, 3),
        ("B", 100, 1),
    ]
    expected = [
        ("A", at_hour(12), at_hour(18), 1, 5.0),
        ("A", at_hour(24), at_hour(48), 4, -4.0),
    ]
    assert_same_rows(run(anomalies.coverage_gaps, readings), expected)


def test_episode_spans_sign_change_and_gap(run):
    readings = [
        (key, hour + 60 * (hour > 72), value)
        for key, hour, value in make_alternating_series("A", 11, 21)
    ]
    expected = [
        ("A", at_hour(66), at_hour(150), 4, 5, SPIKE_Z_SCORE),
        ("A", at_hour(186), at_hour(210), 4, 4, SPIKE_Z_SCORE),
    ]
    assert_same_rows(
        run(anomalies.anomaly_episodes, [*readings, readings[11]]), expected
    )


def test_drilldown_uses_half_open_buckets_and_breaks_ties_by_earliest_time(run):
    readings = [*make_alternating_series("A", 11), ("A", 70, 401), ("A", 71.9, 403)]
    expected = [
        *(
            (1, "A", at_hour(66), at_hour(hour), value, value - 101)
            for hour, value in ((66, 402.0), (70, 401.0), (71.9, 403.0))
        ),
        (2, "A", at_hour(72), at_hour(72), 0.0, -101.0),
        (3, "A", at_hour(84), at_hour(84), 0.0, -101.0),
        (4, "A", at_hour(78), at_hour(78), 2.0, -99.0),
    ]
    assert_same_rows(run(anomalies.anomaly_drilldown, readings), expected)


def test_parameter_sweep_counts_reflect_warmup_zero_mad_and_cap(run):
    readings = [
        *(row for key in "ABCDEF" for row in make_alternating_series(key, 11)),
        ("short", 0, 1),
    ]
    result_df = run(anomalies.parameter_sweep, readings).where(
        "resample_interval = '6H' AND anomaly_z = 3"
    )
    expected = [
        (1, 241, 241, 0, 0, 7),
        (4, 241, 222, 24, 20, 1),
        (100, 241, 0, 0, 0, 7),
    ]
    assert_same_rows(
        result_df.where("rolling_window != 2").drop("resample_interval", "anomaly_z"),
        expected,
    )


def test_anomaly_wave_requires_half_of_site_and_multiple_instruments(run):
    readings = (
        [row for key in "ABEF" for row in make_alternating_series(key, 11)]
        + make_alternating_series("C")
        + make_alternating_series("D")
    )
    lookup = [
        *((key, "north") for key in "AABCD"),
        ("A", "south"),
        ("E", "south"),
        ("F", None),
    ]
    result_df = run(sites.site_anomaly_waves, readings, instruments=lookup).where(
        "peak_abs_z > 100"
    )
    assert_same_rows(
        result_df,
        [
            ("north", at_hour(66), 4, 2, SPIKE_Z_SCORE, True),
            ("south", at_hour(66), 1, 1, SPIKE_Z_SCORE, False),
        ],
    )


def test_two_shared_anomalies_group_instruments_transitively_within_site(run):
    spikes = {"A": 11, "B": 13, "C": 15, "D": 18, "E": 11}
    readings = [
        row
        for key, index in spikes.items()
        for row in make_alternating_series(key, index)
    ]
    lookup = [*((key, "north") for key in "ABCD"), ("E", "south")]
    expected = [
        ("A", "north", "A", 3, 1),
        ("B", "north", "A", 3, 2),
        ("C", "north", "A", 3, 1),
    ]
    expected += [("D", "north", "D", 1, 0), ("E", "south", "E", 1, 0)]
    assert_same_rows(
        run(sites.co_anomaly_groups, readings, instruments=lookup), expected
    )


SPARSE_READINGS = [
    ("A", 0, 1),
    ("A", 9, 3),
    ("A", 99, inf),
    ("flat", 0, 5),
    ("flat", 1, 5),
    ("one", 2, 7),
    *[("twice", 3, 2)] * 2,
]


def test_utc_offsets_are_grouped_by_notation_ignoring_case(run):
    raw_rows = make_raw_rows(
        ("10:00Z", "g"),
        ("quiz ", "G"),
        ("z", None),
        ("1+00:00", "g"),
        ("1+0000", None),
        ("1+00", "g"),
        (None, "g"),
    )
    assert_same_rows(
        run(cleaning.offset_census, raw_readings=raw_rows),
        [("Z", 3, 2), ("+00:00", 1, 1), ("+0000", 1, 0)],
    )


def test_timestamps_are_profiled_by_format_regardless_of_validity(run):
    raw_rows = make_raw_rows(
        ("2026-99-99T99:99 z", "g"),
        (" NaT", "g"),
        (None, "g"),
        ("1.2e3", None),
        ("1.2.33", None),
        ("1.2.3", None),
    )
    expected = [("g", 1, 0, 0, 0, 2, True), (None, 0, 1, 1, 1, 0, False)]
    assert_same_rows(run(cleaning.timestamp_profile, raw_readings=raw_rows), expected)


def test_date_is_ambiguous_only_if_day_month_swap_gives_different_valid_date(run):
    raw_rows = make_raw_rows(
        *(
            (text, "g")
            for text in (
                "1/12/2026",
                "12.12.2026",
                "13-1-2026 7:05",
                "1 feb 2026",
                "2/30/2026",
            )
        )
    )
    expected = [
        (0, datetime(2026, 1, 12), "month_first", True),
        (1, datetime(2026, 12, 12), "month_first", False),
        (2, datetime(2026, 1, 13, 7, 5), "day_first", False),
        (3, datetime(2026, 2, 1), "explicit", False),
    ]
    assert_same_rows(run(cleaning.parse_mixed_dates, raw_readings=raw_rows), expected)
