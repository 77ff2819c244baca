"""Compute series statistics and linear trends from mergeable partial aggregates.

The moments of a set of readings are ``n``, ``mean``, ``min``, ``max``, ``first_timestamp``,
``last_timestamp``, ``mean_days`` (the mean time, in days since the first reading) and the centred sums of
squares and products ``ss_time``, ``ss_cross`` and ``ss_reading``. Time is always measured from a
nearby origin, so a series that spans seconds is fitted as precisely as one that spans centuries.
Merging follows Chan, Golub and LeVeque (1979).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.functions.numbers import SUM_HEADROOM, finite_or_null
from gaugeline.functions.timeline import days_between, week_start
from gaugeline.operators.buckets import (
    bucket_start,
    rollup_aggregates,
    reading_aggregates,
)
from gaugeline.operators.joins import join_lookup

MOMENTS_SCHEMA = """mean double, min double, max double, n bigint,
    first_timestamp timestamp_ntz, last_timestamp timestamp_ntz,
    mean_days double, ss_time double, ss_cross double, ss_reading double"""
MOMENT_COLUMNS = tuple(field.split()[0] for field in MOMENTS_SCHEMA.split(","))

# A series is degenerate if it has a single distinct timestamp. The columns report which statistics are
# null as a result, and why.
IS_DEGENERATE = "first_timestamp = last_timestamp"
DEGENERATE_COLUMNS = (
    "IF(n = 1, 'single_reading', 'single_instant') AS reason",
    "IF(n = 1, 'sd,slope_per_day,r2', 'slope_per_day,r2') AS blank_columns",
)


def compute_period_moments(
    readings: DataFrame,
    period_start: Column,
    by: Sequence[str] = (),
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Return the moments and ``extra`` aggregates per series and period, keyed by ``period_start``."""
    moment_exprs = (
        "min(timestamp) AS first_timestamp",
        "max(timestamp) AS last_timestamp",
        "avg(days) - min(days) AS mean_days",
        "var_pop(days) * count(*) AS ss_time",
        "covar_pop(days, reading) * count(*) AS ss_cross",
        "var_pop(reading) * count(*) AS ss_reading",
    )
    return (
        readings.withColumn("period", period_start)
        .withColumn("days", F.expr(days_between("period", "timestamp")))
        .groupBy(*by, "instrument_id", "period")
        .agg(*reading_aggregates(), *map(F.expr, moment_exprs), *extra)
        .withColumnRenamed("period", "timestamp")
    )


def compute_bucket_moments(
    readings: DataFrame, interval: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return buckets with their moments, so that scoring and summaries can share one scan."""
    return compute_period_moments(readings, bucket_start(interval), by)


def compute_weekly_moments(
    readings: DataFrame, by: Sequence[str] = (), extra: Sequence[Column] = ()
) -> DataFrame:
    """Return the moments and ``extra`` aggregates per series and calendar week."""
    return compute_period_moments(readings, F.expr(week_start("timestamp")), by, extra)


def merge_moments(
    partial_moments: DataFrame, keys: Sequence[str], extra: Sequence[Column] = ()
) -> DataFrame:
    """Merge partial moments by ``keys``, computing the ``extra`` aggregates in the same aggregation."""
    over_clause = f"OVER (PARTITION BY {', '.join(keys)})"
    centred_df = partial_moments.selectExpr(
        "*",
        f"n / sum(n) {over_clause} AS share",
        f"mean - sum(mean / {SUM_HEADROOM} * n) {over_clause} / sum(n) {over_clause} * {SUM_HEADROOM} AS reading_gap",
        f"{days_between(f'min(first_timestamp) {over_clause}', 'first_timestamp')} + mean_days AS days",
    ).selectExpr("*", f"days - sum(days * share) {over_clause} AS time_gap")
    moment_exprs = (
        "min(first_timestamp) AS first_timestamp",
        "max(last_timestamp) AS last_timestamp",
        "sum(days * share) AS mean_days",
        "sum(ss_time + n * time_gap * time_gap) AS ss_time",
        "sum(ss_cross + n * time_gap * reading_gap) AS ss_cross",
        "sum(ss_reading + n * reading_gap * reading_gap) AS ss_reading",
    )
    return centred_df.groupBy(*keys).agg(
        *rollup_aggregates(), *map(F.expr, moment_exprs), *extra
    )


def compute_series_moments(
    readings: DataFrame, by: Sequence[str] = (), extra: Sequence[Column] = ()
) -> DataFrame:
    """Return the moments and ``extra`` aggregates per series.

    ``extra`` is applied per week and again to the weekly results, so it must be able to merge its own output.
    """
    return merge_moments(
        compute_weekly_moments(readings, by, extra), [*by, "instrument_id"], extra
    )


def with_trend(moments: DataFrame) -> DataFrame:
    """Add the sample standard deviation ``sd``, the least-squares ``slope_per_day``, and ``r2``.

    The trend is null if all readings share one timestamp. A constant series has a slope and ``r2`` of 0.
    A statistic that overflows is left infinite here, so that writers can report it.
    """
    return moments.selectExpr(
        "*",
        """CASE WHEN n < 2 THEN NULL
                WHEN min = max THEN 0
                ELSE nanvl(sqrt(ss_reading / (n - 1)), double('inf')) END AS sd""",
        """CASE WHEN first_timestamp = last_timestamp THEN NULL
                WHEN min = max THEN 0
                ELSE nanvl(try_divide(ss_cross, ss_time), double('inf')) END AS slope_per_day""",
        """CASE WHEN first_timestamp = last_timestamp THEN NULL
                WHEN min = max THEN 0
                WHEN ss_reading > 0 AND ss_reading < double('inf')
                THEN least(1, pow(try_divide(ss_cross, sqrt(ss_time) * sqrt(ss_reading)), 2))
           END AS r2""",
    )


def nullify_non_finite(df: DataFrame, *columns: str) -> DataFrame:
    """Replace NaN and infinities in ``columns`` with null."""
    return df.withColumns(
        {column: F.expr(finite_or_null(column)) for column in columns}
    )


def with_finite_trend(moments: DataFrame) -> DataFrame:
    """Add the ``with_trend`` columns, replacing overflowed values with null."""
    return nullify_non_finite(with_trend(moments), "sd", "slope_per_day", "r2")


def describe_series(readings: DataFrame) -> DataFrame:
    """Return each series' count, mean, standard deviation, min, max and time range, in one aggregation."""
    stats_df = readings.groupBy("instrument_id").agg(
        *reading_aggregates(),
        F.expr("stddev_samp(reading) AS sd"),
        F.expr("min(timestamp) AS first_timestamp"),
        F.expr("max(timestamp) AS last_timestamp"),
    )
    return nullify_non_finite(
        stats_df.withColumn("sd", F.expr("IF(n > 1 AND min = max, 0, sd)")), "sd"
    )


def find_degenerate_series(stats_df: DataFrame) -> DataFrame:
    """Return the series whose readings all share one timestamp, listing their undefined statistics."""
    return stats_df.filter(IS_DEGENERATE).selectExpr(
        "instrument_id", "n", "first_timestamp AS timestamp", *DEGENERATE_COLUMNS
    )


def compute_trend_lines(moments: DataFrame) -> DataFrame:
    """Return each series' least-squares line; ``intercept`` is its value at the first reading."""
    return with_finite_trend(moments).selectExpr(
        "instrument_id",
        "n",
        "first_timestamp",
        "mean_days",
        "mean - slope_per_day * mean_days AS intercept",
        "slope_per_day",
    )


def detrend(readings: DataFrame, trend_lines: DataFrame) -> DataFrame:
    """Add ``elapsed_days``, ``fitted`` and ``detrended``, keeping only the series in ``trend_lines``."""
    return (
        join_lookup(readings, trend_lines, ["instrument_id"], "inner")
        .withColumn(
            "elapsed_days", F.expr(days_between("first_timestamp", "timestamp"))
        )
        .withColumn("fitted", F.expr("intercept + slope_per_day * elapsed_days"))
        .withColumn("detrended", F.expr("reading - fitted"))
    )


def compute_weekly_trends(readings: DataFrame) -> DataFrame:
    """Return each series' trend per calendar week and its week-over-week change in slope."""
    weekly_df = with_finite_trend(compute_weekly_moments(readings)).selectExpr(
        "*", "date(timestamp) AS week_start"
    )
    window_spec = Window.partitionBy("instrument_id").orderBy("week_start")
    is_consecutive_week = (
        F.datediff("week_start", F.lag("week_start").over(window_spec)) == 7
    )
    slope_change = weekly_df["slope_per_day"] - F.lag("slope_per_day").over(window_spec)
    return weekly_df.select(
        "instrument_id",
        "week_start",
        "n",
        "mean",
        "slope_per_day",
        F.when(is_consecutive_week, slope_change).alias("slope_change"),
    )


def compare_before_after_filter(readings: DataFrame, is_dropped: Column) -> DataFrame:
    """Return each series' statistics before and after filtering out the readings that match ``is_dropped``."""
    weekly_df = compute_weekly_moments(
        readings.withColumn("is_dropped", is_dropped), ["is_dropped"]
    )
    subsets_df = weekly_df.repartition("instrument_id").withColumn(
        "subset", F.expr("explode(IF(is_dropped, array('all'), array('all', 'kept')))")
    )
    pivot_exprs = [
        f"max({statistic}) FILTER (WHERE subset = '{subset}') AS {name}_{subset}"
        for name, statistic in {
            "mean": "mean",
            "sd": "sd",
            "slope": "slope_per_day",
        }.items()
        for subset in ("all", "kept")
    ]
    count_exprs = ["max(n) AS n_all", "sum(IF(subset = 'all', n, -n)) AS n_dropped"]
    return (
        with_finite_trend(merge_moments(subsets_df, ["instrument_id", "subset"]))
        .groupBy("instrument_id")
        .agg(*map(F.expr, count_exprs + pivot_exprs))
    )
