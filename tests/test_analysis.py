"""Test the standard analysis on a fleet small enough to verify by hand."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from gaugeline.operators import anomalies, buckets, moments, scoring
from gaugeline.operators.cleaning import select_valid_readings
from gaugeline.parameters import Parameters
from gaugeline.storage import create_local_df
from tests.support import (
    FLEET_READINGS,
    READINGS_SCHEMA,
    START,
    assert_same_rows,
    at_hour,
    make_readings_df,
    collect_rows,
)


@pytest.fixture
def fleet(spark):
    return make_readings_df(spark, FLEET_READINGS)


def approx_rows(rows):
    return [pytest.approx(row, abs=1e-6) for row in rows]


def test_scoring_spans_gaps_and_skips_warmup(fleet):
    scored_df = scoring.score_buckets(buckets.resample(fleet), window=2).filter(
        "instrument_id = 'A'"
    )
    actual_df = scored_df.orderBy("timestamp").select(
        "n", "mean", "rolling_mean", "residual", "robust_z"
    )
    assert collect_rows(actual_df) == approx_rows(
        [
            (2, 10, 10, 0, None),
            (1, 12, 11, 1, 0.33725),
            (1, 11, 11.5, -0.5, -0.33725),
            (1, 15, 13, 2, 0.786917),
            (1, 13, 14, -1, -0.562083),
            (1, 33, 23, 10, 4.38425),
            (1, 14, 23.5, -9.5, -4.38425),
        ]
    )


@pytest.mark.parametrize(
    ("window", "reasons"),
    [
        (1, dict.fromkeys("ABCD", "zero_mad")),
        (2, {"B": "zero_mad", "C": "warmup", "D": "warmup"}),
        (7, {"A": "zero_mad"} | dict.fromkeys("BCD", "warmup")),
        (100_000, dict.fromkeys("ABCD", "warmup")),
    ],
)
def test_unscored_series_report_a_reason(fleet, window, reasons):
    scales_df = scoring.compute_series_scales(
        scoring.score_buckets(buckets.resample(fleet), window)
    )
    assert (
        dict(
            collect_rows(
                scoring.find_unscored_series(scales_df, window).select(
                    "instrument_id", "reason"
                )
            )
        )
        == reasons
    )


def test_floating_point_noise_yields_zero_mad(spark):
    constant_rows = [
        ("stuck", 6 * step + offset / 100, 0.1)
        for step in range(30)
        for offset in range(step + 1)
    ]
    linear_rows = [("linear", 6 * step, 0.1 * step + 7) for step in range(30)]
    scored_df = scoring.score_buckets(
        buckets.resample(make_readings_df(spark, constant_rows + linear_rows))
    )
    assert (
        collect_rows(
            scoring.compute_series_scales(scored_df).select("mad", "has_scale")
        )
        == [(0, False)] * 2
    )


def test_extreme_readings_preserve_mean_and_null_only_overflowing_statistics(spark):
    readings_df = make_readings_df(
        spark, [("A", 0, 1.7e308), ("A", 1, 1.5e308), ("A", 6, 1.6e308)]
    )
    smoothed_df = buckets.with_rolling_mean(buckets.resample(readings_df))
    assert_same_rows(
        smoothed_df.select("mean", "rolling_mean"), [(1.6e308, 1.6e308)] * 2
    )
    trend_df = moments.with_finite_trend(moments.compute_series_moments(readings_df))
    assert_same_rows(trend_df.select("mean", "sd", "r2"), [(1.6e308, None, None)])


def test_rolling_mean_accepts_window_size_column_and_recovers_after_extreme_value(
    spark,
):
    values = [1e300 if step == 4 else float(step * step % 17) for step in range(40)]
    window_sizes = (1, 2, 3, 7, 40, 1000)
    rows = [
        (str(size), 6 * step, value)
        for size in window_sizes
        for step, value in enumerate(values)
    ]
    smoothed_df = buckets.with_rolling_mean(
        buckets.resample(make_readings_df(spark, rows)),
        F.col("instrument_id").cast("int"),
    )
    expected = [
        (str(size), at_hour(6 * step), sum(window_values) / len(window_values))
        for size in window_sizes
        for step in range(len(values))
        if (window_values := values[: step + 1][-size:])
    ]
    assert_same_rows(
        smoothed_df.select("instrument_id", "timestamp", "rolling_mean"), expected
    )


def test_buckets_align_with_midnight_before_1970(spark):
    readings_df = create_local_df(
        spark,
        [("A", datetime(1969, 12, 31, 23, 59, 59, 999_999), 1.0)],
        READINGS_SCHEMA,
    )
    bucket_starts_df = buckets.resample_at_all_intervals(readings_df).select(
        "resample_interval", "timestamp"
    )
    start_hours = {"1H": 23, "6H": 18, "12H": 12, "1D": 0}
    assert dict(collect_rows(bucket_starts_df)) == {
        interval: datetime(1969, 12, 31, hour) for interval, hour in start_hours.items()
    }


@pytest.mark.parametrize("step", [timedelta(milliseconds=1), timedelta(days=20_000)])
def test_trend_is_precise_over_milliseconds_and_centuries(spark, step):
    rows = [("A", START + step * index, 5.0 + index) for index in range(-2, 3)]
    trend_df = moments.with_finite_trend(
        moments.compute_series_moments(create_local_df(spark, rows, READINGS_SCHEMA))
    )
    assert collect_rows(trend_df.select("slope_per_day", "r2")) == [
        pytest.approx((timedelta(days=1) / step, 1))
    ]


def test_top_anomalies_supports_per_group_limit(spark):
    rows = [
        (limit, "AB"[step % 2], at_hour(step), float(step // 2))
        for limit in (1, 45)
        for step in range(200)
    ]
    schema = "limit int, instrument_id string, timestamp timestamp_ntz, robust_z double"
    top_df = anomalies.get_top_anomalies(
        create_local_df(spark, rows, schema), F.col("limit"), ["limit"]
    )
    ranked_steps = sorted(range(200), key=lambda step: (-(step // 2), step))
    expected = [
        (n, rank + 1, at_hour(step))
        for n in (1, 45)
        for rank, step in enumerate(ranked_steps[:n])
    ]
    assert_same_rows(top_df.select("limit", "position", "timestamp"), expected)


def test_select_valid_readings_accepts_custom_column_names_and_converts_timestamps_to_utc(
    spark,
):
    df = spark.sql(
        "SELECT timestamp'2025-03-09T02:30:00Z' AS `seen at`, 7 AS `a.b`, 3 AS v"
    )
    assert collect_rows(select_valid_readings(df, "seen at", "a.b", "v")) == [
        (datetime(2025, 3, 9, 2, 30), "7", 3)
    ]


@pytest.mark.parametrize(
    "bad",
    [
        {"resample_interval": "2H"},
        {"rolling_window": 0},
        {"anomaly_z": float("nan")},
        {"top_n_anomalies": 0},
    ],
)
def test_invalid_parameters_raise_value_error(bad):
    with pytest.raises(ValueError, match=next(iter(bad))):
        Parameters(**bad)
