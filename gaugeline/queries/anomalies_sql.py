"""DuckDB SQL reference queries for the jobs in ``anomalies``."""

from gaugeline.parameters import INTERVAL_HOURS
from gaugeline.queries.inputs_sql import (
    BUCKETS,
    FEED,
    SCORED,
    buckets,
    score_buckets_sql,
    rolling_mean_sql,
    top_anomalies_sql,
    valid_rows_sql,
)

RESAMPLE_ALL_INTERVALS = " UNION ALL ".join(
    f"SELECT '{interval}' AS resample_interval, * FROM {buckets(FEED, hours)}"
    for interval, hours in INTERVAL_HOURS.items()
)

ROLLING_MEAN_WIDE = f"""
    SELECT instrument_id, timestamp, mean, rolling_mean, least(bucket_no, 100) AS n_window
    FROM {rolling_mean_sql(buckets(FEED, 1), 100)}"""

COVERAGE_GAPS = f"""
    SELECT instrument_id, lag(timestamp) OVER series + INTERVAL 6 HOUR AS gap_start,
        timestamp AS gap_end, date_diff('hour', gap_start, gap_end) // 6 AS n_missing,
        mean - lag(mean) OVER series AS level_change
    FROM {BUCKETS}
    WINDOW series AS (PARTITION BY instrument_id ORDER BY timestamp)
    QUALIFY n_missing > 0"""

ROBUST_Z_SCORES = f"""
    SELECT instrument_id, timestamp, mean, rolling_mean, residual, is_warmup, robust_z FROM {SCORED}"""

RESIDUAL_SCALE = f"""
    SELECT instrument_id, count(robust_z) AS n_scored, median_residual, mad, has_scale
    FROM {SCORED} GROUP BY ALL"""

UNSCORED_SERIES = f"""
    SELECT instrument_id, count(*) AS n_buckets, count(robust_z) AS n_buckets_scored,
        3::BIGINT AS warmup_buckets_excluded, if(count(*) < 4, 'warmup', 'zero_mad') AS reason
    FROM {SCORED} WHERE NOT has_scale GROUP BY instrument_id"""

PARAMETER_SWEEP = f"WITH feed AS MATERIALIZED {FEED} " + " UNION ALL ".join(
    f"""SELECT '{interval}' AS resample_interval, {window} AS rolling_window, {threshold}::DOUBLE AS anomaly_z,
        count(*) AS n_buckets, count(robust_z) AS n_scored,
        count(*) FILTER (abs(robust_z) >= {threshold}) AS n_flagged, least(n_flagged, 20) AS n_kept,
        count(DISTINCT instrument_id) FILTER (NOT has_scale) AS n_unscored_series
    FROM {score_buckets_sql(buckets("feed", hours), window)}"""
    for interval, hours in INTERVAL_HOURS.items()
    for window in (1, 2, 4, 100)
    for threshold in (2, 2.5, 3)
)

FLAG_ANOMALIES = f"""
    SELECT instrument_id, timestamp, mean AS reading, rolling_mean AS expected, residual, robust_z
    FROM {score_buckets_sql(buckets(FEED, 24))} WHERE abs(robust_z) >= 2.5"""

ANOMALY_COUNTS = f"""
    WITH scored AS {SCORED}
    SELECT instrument_id, count(scored.robust_z) AS n_scored,
        count(*) FILTER (abs(scored.robust_z) >= 3) AS n_flagged,
        count(position) AS n_anomalies, n_flagged - n_anomalies AS n_hidden
    FROM scored LEFT JOIN {top_anomalies_sql("scored")} USING (instrument_id, timestamp)
    GROUP BY instrument_id"""

TOP_ANOMALIES_PER_INSTRUMENT = f"""
    SELECT instrument_id, timestamp,
        (row_number() OVER (PARTITION BY instrument_id ORDER BY abs(robust_z) DESC, timestamp))::INT
            AS position,
        mean AS reading, rolling_mean AS expected, robust_z
    FROM {SCORED} WHERE abs(robust_z) >= 3 QUALIFY position <= 3"""

ANOMALY_DRILLDOWN = f"""
    SELECT position, instrument_id, timestamp, ts, feed.reading, feed.reading - expected AS deviation
    FROM {top_anomalies_sql(SCORED)} JOIN {FEED} AS feed USING (instrument_id)
    WHERE ts >= timestamp AND ts < timestamp + INTERVAL 6 HOUR"""

ANOMALY_EPISODES = f"""
    SELECT instrument_id, min(timestamp) AS episode_start,
        max(timestamp) + INTERVAL 6 HOUR AS episode_end, count(*) AS n_buckets,
        sum(n)::BIGINT AS n_readings, max(abs(robust_z)) AS peak_abs_z
    FROM (
        SELECT *, count(*) FILTER (abs(robust_z) < 3)
            OVER (PARTITION BY instrument_id ORDER BY timestamp) AS calm_before
        FROM {SCORED})
    WHERE abs(robust_z) >= 3 GROUP BY instrument_id, calm_before"""

_EVENTS = valid_rows_sql(
    "(SELECT user_id::VARCHAR AS instrument_id, ts, value AS reading FROM events)"
)
EVENT_SERIES_ANOMALIES = (
    f"SELECT * FROM {top_anomalies_sql(score_buckets_sql(buckets(_EVENTS)))}"
)
