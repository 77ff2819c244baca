"""Profile, archive and downsample the readings of each series before resampling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.text import is_missing_id, strip
from gaugeline.operators.joins import join_lookup, measure_key_skew, salted_join
from gaugeline.operators.ordering import (
    with_position,
    with_position_in_group,
    write_sorted,
)
from gaugeline.storage import materialize, new_scratch_path, estimate_task_count

# Readings per task when grouping by timestamp. Nearly every reading is its own group, held in memory.
INSTANTS_PER_TASK = 400_000


def list_series(readings: DataFrame, raw_id_col: str) -> DataFrame:
    """Number the series in id order, with statistics on their raw id variants in ``raw_id_col``."""
    raw_id_counts_df = readings.groupBy("instrument_id", raw_id_col).agg(
        F.expr("count(*) AS n")
    )
    series_df = (
        raw_id_counts_df.groupBy("instrument_id")
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("count(*) AS n_spellings"),
            F.expr(
                f"sum(IF({is_missing_id(strip(raw_id_col))}, n, 0)) AS n_relabelled"
            ),
        )
        .withColumn("folded", F.lower("instrument_id"))
    )
    sorted_df = write_sorted(
        series_df, ["instrument_id"], new_scratch_path(readings.sparkSession)
    )
    case_variants_df = sorted_df.groupBy("folded").agg(
        F.expr("count(*) - 1 AS n_case_twins")
    )
    return salted_join(with_position(sorted_df), case_variants_df, ["folded"]).select(
        "instrument_id", "position", "n", "n_spellings", "n_relabelled", "n_case_twins"
    )


def write_sorted_archive(readings: DataFrame, path: str) -> DataFrame:
    """Write the readings to the new directory ``path``, sorted by id, timestamp and value.

    Returns the readings with their ``position`` in the archive and their ``series_position``.
    """
    archive_df = write_sorted(readings, ["instrument_id", "timestamp", "reading"], path)
    return with_position_in_group(
        with_position(archive_df), ["instrument_id"], "series_position"
    )


def find_duplicate_timestamps(readings: DataFrame) -> DataFrame:
    """Return the timestamps that occur more than once in a series. Requires a ``received_at`` column.

    Most timestamps have one reading, so map-side aggregation would hold a whole input partition in memory
    without shrinking the shuffle. The readings are first repartitioned into tasks of bounded size, and
    skewed keys are salted across several tasks.

    A distinct count would shuffle all readings a second time. The min and max already determine that
    count unless a key has more than two readings and they differ, so only those keys are looked up again.
    """
    keys = ["instrument_id", "timestamp"]
    min_max_aggs = {
        "min_reading": (F.min, "reading"),
        "max_reading": (F.max, "reading"),
        "first_received_at": (F.min, "received_at"),
        "last_received_at": (F.max, "received_at"),
    }
    n_readings, n_salts = measure_key_skew(readings, keys)
    partial_aggs_df = (
        readings.withColumn("salt", F.expr(f"spark_partition_id() % {n_salts}"))
        .repartition(
            estimate_task_count(readings.sparkSession, n_readings, INSTANTS_PER_TASK),
            *keys,
            "salt",
        )
        .groupBy(*keys, "salt")
        .agg(
            F.expr("count(*) AS n"),
            *(
                agg_fn(column).alias(name)
                for name, (agg_fn, column) in min_max_aggs.items()
            ),
        )
    )
    duplicates_df = materialize(
        partial_aggs_df.filter(f"n > 1 OR {n_salts} > 1")
        .groupBy(*keys)
        .agg(
            F.expr("sum(n) AS n"),
            *(agg_fn(name).alias(name) for name, (agg_fn, _) in min_max_aggs.items()),
        )
        .filter("n > 1")
    )
    conflicting_keys_df = duplicates_df.filter(
        "n > 2 AND min_reading < max_reading"
    ).select(*keys)
    distinct_counts_df = (
        join_lookup(readings, conflicting_keys_df, keys, "left_semi")
        .groupBy(*keys)
        .agg(F.expr("count(DISTINCT reading) AS counted"))
    )
    n_values_sql = "coalesce(counted, IF(min_reading < max_reading, 2, 1)) AS n_values"
    return duplicates_df.join(distinct_counts_df, keys, "left").selectExpr(
        *keys, "n", n_values_sql, *min_max_aggs
    )


def downsample_daily_m4(readings: DataFrame) -> DataFrame:
    """Return each day's first, last, minimum and maximum reading per series.

    These four points render the same line chart as the full data (M4, Jugel et al., 2014). Timestamp
    ties are broken by the lower reading, and value ties by the earlier timestamp.
    """
    m4_exprs = (
        "min(struct(timestamp, reading)) AS first",
        "max(struct(timestamp, -reading AS negated)) AS last",
        "min(struct(reading, timestamp)) AS lowest",
        "min(struct(-reading AS negated, timestamp)) AS highest",
    )
    grouped_by_day = readings.groupBy(
        "instrument_id", F.expr("cast(timestamp AS date) AS day")
    )
    return grouped_by_day.agg(*map(F.expr, m4_exprs)).selectExpr(
        "instrument_id",
        "day",
        """stack(4,
            'first', first.timestamp, first.reading,
            'last', last.timestamp, -last.negated,
            'min', lowest.timestamp, lowest.reading,
            'max', highest.timestamp, -highest.negated) AS (role, timestamp, reading)""",
    )
