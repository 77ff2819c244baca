"""Flag, rank and explain anomalies in scored buckets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.timeline import hours_interval
from gaugeline.operators.buckets import BUCKET_KEYS, bucket_start, series_window
from gaugeline.operators.ordering import top_n_per_group
from gaugeline.operators.scoring import is_flagged
from gaugeline.parameters import DEFAULTS, INTERVAL_HOURS

ANOMALY_COLUMNS = (
    "timestamp",
    "instrument_id",
    "reading",
    "expected",
    "residual",
    "robust_z",
)
_ANOMALY_SELECT_EXPRS = (
    "timestamp",
    "instrument_id",
    "mean AS reading",
    "rolling_mean AS expected",
    "residual",
    "robust_z",
)

# Spark pushes a per-group limit below the shuffle only if it is a constant no larger than this.
_MAX_PUSHDOWN_LIMIT = 1000
_TOP_N_SALTS = 32


def select_flagged_buckets(
    scored_df: DataFrame,
    threshold: float | Column = DEFAULTS.anomaly_z,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the buckets that reach the anomaly threshold, with their observed and expected values."""
    return scored_df.filter(is_flagged(threshold)).selectExpr(
        *extra_cols, *_ANOMALY_SELECT_EXPRS
    )


def collect_flagged(threshold: float | Column = DEFAULTS.anomaly_z) -> Column:
    """Aggregate a series' flagged buckets into an array of structs with the ``select_flagged_buckets`` schema."""
    return F.collect_list(
        F.when(
            is_flagged(threshold), F.expr(f"struct({', '.join(_ANOMALY_SELECT_EXPRS)})")
        )
    )


def get_top_anomalies(
    flagged_df: DataFrame,
    limit: int | Column = DEFAULTS.top_n_anomalies,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``limit`` rows by absolute score in each ``by`` group, with a 1-based ``position``.

    Ties are broken by lowest instrument id, then earliest bucket. With ``by``, the limit may be a column.
    """
    sort_keys = [F.abs("robust_z").desc(), *BUCKET_KEYS]
    if by and (isinstance(limit, Column) or limit > _MAX_PUSHDOWN_LIMIT):
        salt = F.pmod(F.xxhash64(*BUCKET_KEYS), F.lit(_TOP_N_SALTS))
        flagged_df = top_n_per_group(flagged_df, [*by, salt], sort_keys, limit).drop(
            "position"
        )
    return top_n_per_group(flagged_df, by, sort_keys, limit).withColumn(
        "position", F.expr("bigint(position)")
    )


def with_anomaly_count(
    series: DataFrame, top_anomalies: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``n_anomalies``, the number of rows that each series has in ``top_anomalies``."""
    join_keys = [*by, "instrument_id"]
    counts = top_anomalies.groupBy(*join_keys).agg(F.expr("count(*) AS n_anomalies"))
    return series.join(counts, join_keys, "left").fillna(0, ["n_anomalies"])


def get_anomaly_readings(
    top_anomalies: DataFrame,
    readings: DataFrame,
    interval: str = DEFAULTS.resample_interval,
) -> DataFrame:
    """Return the readings in each bucket of ``top_anomalies``, with their deviation from the expected value.

    ``top_anomalies`` is broadcast because its size is bounded by the top-N limit.
    """
    anomaly_buckets = top_anomalies.select("position", *BUCKET_KEYS, "expected")
    return (
        readings.withColumn("ts", readings["timestamp"])
        .withColumn("timestamp", bucket_start(interval))
        .join(F.broadcast(anomaly_buckets), list(BUCKET_KEYS))
        .selectExpr(
            "position", *BUCKET_KEYS, "ts", "reading", "reading - expected AS deviation"
        )
    )


def merge_episodes(
    scored_df: DataFrame,
    threshold: float = DEFAULTS.anomaly_z,
    interval: str = DEFAULTS.resample_interval,
) -> DataFrame:
    """Merge each series' flagged buckets with consecutive ``bucket_no`` into episodes (gaps and islands)."""
    episode_id = scored_df["bucket_no"] - F.row_number().over(series_window())
    return (
        scored_df.filter(is_flagged(threshold))
        .withColumn("episode", episode_id)
        .groupBy("instrument_id", "episode")
        .agg(
            F.expr("min(timestamp) AS episode_start"),
            F.expr(
                f"max(timestamp) + {hours_interval(INTERVAL_HOURS[interval])} AS episode_end"
            ),
            F.expr("count(*) AS n_buckets"),
            F.expr("sum(n) AS n_readings"),
            F.expr("max(abs(robust_z)) AS peak_abs_z"),
        )
        .drop("episode")
    )
