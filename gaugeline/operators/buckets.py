"""Resample series into time buckets and compute rolling means.

A bucket is identified by its start time. Buckets without readings are omitted; gaps are never filled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gaugeline.functions.numbers import SUM_HEADROOM, safe_mean, pooled_mean
from gaugeline.functions.timeline import (
    MICROS_PER_HOUR,
    hours_interval,
    micros_between,
    period_start,
)
from gaugeline.parameters import DEFAULTS, INTERVAL_HOURS

BUCKET_KEYS = ("instrument_id", "timestamp")
BUCKET_SCHEMA = """instrument_id string, timestamp timestamp_ntz,
    mean double, min double, max double, n bigint"""

# Spark recomputes a sliding frame for every row. Above this size, the block-based algorithm is cheaper
# despite its three extra sorts.
_MAX_SLIDING_FRAME_ROWS = 128


def series_over_clause(by: Sequence[str] = (), frame: str = "") -> str:
    """Return an ``OVER`` clause partitioned by series."""
    return f"OVER (PARTITION BY {', '.join([*by, 'instrument_id'])} {frame})"


def series_window() -> WindowSpec:
    """Return a window partitioned by series and ordered by ascending timestamp."""
    return Window.partitionBy("instrument_id").orderBy("timestamp")


def bucket_start(interval: str | None = None) -> Column:
    """Truncate ``timestamp`` to ``interval``, which defaults to the row's ``resample_interval``."""
    if interval:
        return F.expr(period_start("timestamp", INTERVAL_HOURS[interval]))
    return F.expr(period_start("timestamp", _interval_hours()))


def _interval_hours() -> str:
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {hours}" for name, hours in INTERVAL_HOURS.items()
    )
    return f"CASE resample_interval {when_clauses} END"


def interval_length_sql() -> str:
    """Return SQL for the length of the row's ``resample_interval``."""
    return f"{hours_interval(1)} * {_interval_hours()}"


def reading_aggregates() -> list[Column]:
    """Return the aggregates ``mean``, ``min``, ``max`` and ``n`` of ``reading``."""
    mean_sql = f"{safe_mean('reading')} AS mean"
    return list(
        map(
            F.expr,
            (mean_sql, "min(reading) AS min", "max(reading) AS max", "count(*) AS n"),
        )
    )


def rollup_aggregates() -> list[Column]:
    """Return the aggregates that roll up several rows of ``reading_aggregates`` results into one."""
    mean_sql = f"{pooled_mean('mean', 'n', 'min', 'max')} AS mean"
    return list(
        map(F.expr, (mean_sql, "min(min) AS min", "max(max) AS max", "sum(n) AS n"))
    )


def resample(
    readings: DataFrame,
    interval: str = DEFAULTS.resample_interval,
    by: Sequence[str] = (),
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Return the mean, min, max, count and ``extra`` aggregates of the readings per series and bucket."""
    return (
        readings.withColumn("timestamp", bucket_start(interval))
        .groupBy(*by, *BUCKET_KEYS)
        .agg(*reading_aggregates(), *extra)
    )


def resample_at_all_intervals(readings: DataFrame) -> DataFrame:
    """Return the buckets for every supported interval, labelled by ``resample_interval``.

    The readings are aggregated once, at the finest interval. Coarser buckets are rolled up from finer
    ones while partitioned by series, which avoids a separate shuffle per interval.
    """
    finest, intermediate, *coarser = INTERVAL_HOURS
    finest_buckets = resample(readings, finest)
    rollup_df = (
        finest_buckets.repartition("instrument_id")
        .withColumn("timestamp", bucket_start(intermediate))
        .groupBy(*BUCKET_KEYS)
        .agg(*rollup_aggregates())
    )
    stack_args = [f"'{intermediate}', timestamp"]
    for interval in coarser:
        rollup_df = rollup_df.withColumn(f"start_{interval}", bucket_start(interval))
        stack_args.append(f"'{interval}', start_{interval}")
    stack_sql = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (resample_interval, timestamp)"
    return (
        rollup_df.selectExpr("* EXCEPT (timestamp)", stack_sql)
        .groupBy("resample_interval", *BUCKET_KEYS)
        .agg(*rollup_aggregates())
        .unionByName(finest_buckets.withColumn("resample_interval", F.lit(finest)))
    )


def rolling_mean_sql(window: int, by: Sequence[str] = ()) -> str:
    """Return SQL for the average of a series' last ``window`` bucket means."""
    over_clause = series_over_clause(
        by, f"ORDER BY timestamp ROWS {window - 1:d} PRECEDING"
    )
    return f"avg(mean / {SUM_HEADROOM}) {over_clause} * {SUM_HEADROOM}"


def any_in_window(condition: str, window: int) -> Column:
    """Return whether any bucket in the trailing rolling window satisfies ``condition``."""
    return (
        F.count_if(F.expr(condition)).over(series_window().rowsBetween(1 - window, 0))
        > 0
    )


def bucket_no_sql(by: Sequence[str] = ()) -> str:
    """Return SQL for a bucket's 1-based row number within its series."""
    return f"row_number() {series_over_clause(by, 'ORDER BY timestamp')}"


def with_rolling_mean(
    buckets: DataFrame,
    window: int | Column = DEFAULTS.rolling_window,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``bucket_no`` and ``rolling_mean``, the average of the last ``window`` means.

    The window includes the current bucket and spans gaps; early buckets use a partial window.
    ``window`` may be a column, provided it is constant within each series.
    """
    select_exprs = ("*", f"{bucket_no_sql(by)} AS bucket_no")
    if isinstance(window, Column) or window > _MAX_SLIDING_FRAME_ROWS:
        return _rolling_mean_by_blocks(
            buckets.selectExpr(*select_exprs).withColumn("width", F.lit(window)), by
        )
    return buckets.selectExpr(
        *select_exprs, f"{rolling_mean_sql(window, by)} AS rolling_mean"
    )


def _rolling_mean_by_blocks(numbered_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute trailing means at a cost independent of the window ``width``.

    Each series is split into blocks of ``width`` buckets, so every window sum is a suffix sum of one
    block plus a prefix sum of the next. Unlike differencing cumulative sums, this never subtracts, so
    one very large value cannot cause a loss of precision in later windows.
    """
    series_keys = [*by, "instrument_id"]
    block_window = Window.partitionBy(*series_keys, "block").rowsBetween(
        Window.unboundedPreceding, 0
    )
    suffix_window = block_window.orderBy(F.desc("place")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    same_offset_window = Window.partitionBy(*series_keys, "place").orderBy("block")
    mean_sql = (
        f"(head + coalesce(earlier_tail, 0)) / least(bucket_no, width) * {SUM_HEADROOM}"
    )
    return (
        numbered_df.selectExpr(
            "*",
            f"mean / {SUM_HEADROOM} AS term",
            "(bucket_no - 1) div width AS block",
            "(bucket_no - 1) % width AS place",
        )
        .withColumn("head", F.sum("term").over(block_window.orderBy("place")))
        .withColumn("tail", F.sum("term").over(suffix_window))
        .withColumn("earlier_tail", F.lag("tail").over(same_offset_window))
        .withColumn("rolling_mean", F.expr(mean_sql))
        .drop("width", "term", "block", "place", "head", "tail", "earlier_tail")
    )


def find_gaps(
    buckets: DataFrame, interval: str = DEFAULTS.resample_interval
) -> DataFrame:
    """Return one row per gap between consecutive buckets of a series."""
    interval_hours = INTERVAL_HOURS[interval]
    window_spec = series_window()
    lagged_df = buckets.withColumns(
        {
            "gap_start": F.expr(
                f"lag(timestamp + {hours_interval(interval_hours)})"
            ).over(window_spec),
            "mean_before": F.lag("mean").over(window_spec),
        }
    )
    return lagged_df.filter("gap_start < timestamp").selectExpr(
        "instrument_id",
        "gap_start",
        "timestamp AS gap_end",
        f"{micros_between('gap_start', 'timestamp')} div {interval_hours * MICROS_PER_HOUR} AS n_missing",
        "mean - mean_before AS level_change",
    )
