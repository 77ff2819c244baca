"""DuckDB SQL for the expected results of the ``live`` queries, computed in a single batch."""

from gaugeline.queries.inputs_sql import (
    BUCKETS,
    FEED,
    IS_AMBIGUOUS_SHAPE,
    VALIDATED,
    ROW_COUNTS,
    SCORED,
    SD,
    SLOPE,
    buckets,
    score_buckets_sql,
    rolling_mean_sql,
    top_anomalies_sql,
    valid_rows_sql,
)

_FEED_WITH_LOAD_WEEK = (
    f"(SELECT *, date_trunc('week', received_at)::DATE AS week FROM {FEED})"
)

INCREMENTAL_BUCKET_UPSERT = f"""
    SELECT instrument_id, timestamp, mean, min, max, n, rolling_mean, n_loads, last_load
    FROM {rolling_mean_sql(BUCKETS)} JOIN (
        SELECT instrument_id, time_bucket(INTERVAL 6 HOUR, ts) AS timestamp,
            count(DISTINCT week) AS n_loads, max(week) AS last_load
        FROM {_FEED_WITH_LOAD_WEEK} GROUP BY ALL
    ) USING (instrument_id, timestamp)"""

INCREMENTAL_SUMMARY_MERGE = f"""
    WITH loaded AS {_FEED_WITH_LOAD_WEEK}
    SELECT instrument_id, load_week, count(*) FILTER (week = load_week) AS n_new, count(*) AS n,
        avg(reading) AS mean, {SD} AS sd, min(reading) AS min, max(reading) AS max,
        {SLOPE} AS slope_per_day
    FROM loaded JOIN (SELECT DISTINCT instrument_id, week AS load_week FROM loaded) USING (instrument_id)
    WHERE week <= load_week GROUP BY 1, 2"""

_QC_READINGS = valid_rows_sql("qc_flags")
_RETAINED_READINGS = f"(FROM {_QC_READINGS} WHERE qc_status IS DISTINCT FROM 'dropped')"
WITHDRAW_DROPPED_READINGS = f"""
    WITH compared AS (
        SELECT instrument_id, timestamp, former.n - coalesce(fresh.n, 0) AS n_withdrawn,
            coalesce(fresh.n, 0) AS n, fresh.mean, fresh.min, fresh.max, fresh.rolling_mean, fresh.robust_z,
            coalesce(abs(former.robust_z) >= 3, false) AS was_flagged,
            coalesce(abs(fresh.robust_z) >= 3, false) AS is_flagged
        FROM {score_buckets_sql(buckets(_QC_READINGS))} AS former
        LEFT JOIN {score_buckets_sql(buckets(_RETAINED_READINGS))} AS fresh USING (instrument_id, timestamp))
    SELECT instrument_id, timestamp,
        CASE WHEN n = 0 THEN 'deleted' WHEN n_withdrawn > 0 THEN 'reduced'
             WHEN sum(n_withdrawn) OVER (PARTITION BY instrument_id ORDER BY timestamp ROWS 3 PRECEDING) > 0
             THEN 'resmoothed'
             WHEN was_flagged != is_flagged THEN 'reflagged' END AS change,
        * EXCLUDE (instrument_id, timestamp)
    FROM compared QUALIFY change IS NOT NULL"""

STREAM_CLEAN_INGEST = f"""
    SELECT row_id, if(is_usable, 'clean', 'quarantine') AS destination,
        if(is_usable, ts, NULL) AS timestamp, if(is_usable, instrument_id, NULL) AS instrument_id,
        if(is_usable, reading, NULL) AS reading
    FROM {VALIDATED}"""

STREAM_QUALITY_MONITOR = f"""
    SELECT date_trunc('hour', received_at) AS hour_start, {ROW_COUNTS},
        count(*) FILTER ({IS_AMBIGUOUS_SHAPE}) AS rows_ambiguous_timestamp
    FROM {VALIDATED} GROUP BY 1"""

_ON_TIME_READINGS = (
    f"(FROM {FEED} WHERE received_at <= date_trunc('hour', ts) + INTERVAL 25 HOUR)"
)
STREAM_RESAMPLE = f"SELECT * FROM {buckets(_ON_TIME_READINGS, 1)}"

STREAM_INSTRUMENT_STATUS = f"""
    SELECT instrument_id, count(*) AS n, avg(reading) AS mean, max(ts) AS last_timestamp,
        last(reading ORDER BY ts, received_at, reading) AS last_reading,
        max(received_at) AS last_received_at,
        max(received_at) < max(max(received_at)) OVER () - INTERVAL 24 HOUR AS is_silent
    FROM {FEED} GROUP BY instrument_id"""

STREAM_COVERAGE_SESSIONS = f"""
    WITH stepped AS (
        SELECT *, ts > lag(ts) OVER (PARTITION BY instrument_id ORDER BY ts) + INTERVAL 12 HOUR AS jumps
        FROM {FEED}
    ), numbered AS (
        SELECT *, count(*) FILTER (jumps) OVER (PARTITION BY instrument_id ORDER BY ts) AS stretch
        FROM stepped)
    SELECT instrument_id, min(ts) AS first_timestamp, max(ts) AS last_timestamp, count(*) AS n,
        avg(reading) AS mean
    FROM numbered GROUP BY instrument_id, stretch"""

STREAM_ANOMALY_LEADERBOARD = f"SELECT * FROM {top_anomalies_sql(SCORED)}"

_HISTORY = f"(FROM {FEED} WHERE received_at < '2025-03-24')"
STREAM_FIXED_SCALE_ALERTS = f"""
    SELECT instrument_id, timestamp, mean AS reading, rolling_mean AS expected,
        0.6745 * (residual - median_residual) / mad AS robust_z
    FROM {rolling_mean_sql(BUCKETS)} JOIN (
        SELECT DISTINCT instrument_id, median_residual, mad
        FROM {score_buckets_sql(buckets(_HISTORY))} WHERE has_scale
    ) USING (instrument_id)
    WHERE timestamp >= '2025-03-24' AND NOT is_warmup AND abs(robust_z) >= 3"""
