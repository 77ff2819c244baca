"""DuckDB SQL for the expected results of the ``series`` queries."""

from gaugeline.queries.inputs_sql import (
    BUCKETS,
    ELAPSED_DAYS,
    FEED,
    R2,
    SD,
    SLOPE,
    trim_sql,
    valid_rows_sql,
)

SERIES_STATS = f"""
    SELECT instrument_id, count(*) AS n, avg(reading) AS mean, {SD} AS sd,
        min(reading) AS min, max(reading) AS max, min(ts) AS first_timestamp, max(ts) AS last_timestamp
    FROM {FEED} GROUP BY instrument_id"""

DEGENERATE_SERIES = f"""
    SELECT instrument_id, count(*) AS n, min(ts) AS timestamp,
        if(n = 1, 'single_reading', 'single_instant') AS reason,
        if(n = 1, 'sd,', '') || 'slope_per_day,r2' AS blank_columns
    FROM {FEED} GROUP BY instrument_id HAVING count(DISTINCT ts) = 1"""

TREND_FIT = f"""
    SELECT instrument_id, count(*) AS n, {SLOPE} AS slope_per_day, {R2} AS r2
    FROM {FEED} GROUP BY instrument_id"""

WEEKLY_DRIFT = f"""
    WITH weeks AS (
        SELECT instrument_id, date_trunc('week', ts)::DATE AS week_start, count(*) AS n,
            avg(reading) AS mean, {SLOPE} AS slope_per_day
        FROM {FEED} GROUP BY 1, 2)
    SELECT this.*, this.slope_per_day - earlier.slope_per_day AS slope_change
    FROM weeks AS this LEFT JOIN weeks AS earlier
        ON this.instrument_id = earlier.instrument_id AND this.week_start = earlier.week_start + 7"""

DETRENDED_READINGS = f"""
    WITH feed AS {FEED}, fits AS (
        SELECT instrument_id, min(ts) AS origin, avg(reading) AS level, avg({ELAPSED_DAYS}) AS centre,
            {SLOPE} AS slope
        FROM feed GROUP BY instrument_id)
    SELECT instrument_id, ts, reading, (epoch_us(ts) - epoch_us(origin)) / 86400e6 AS elapsed_days,
        level + slope * ({ELAPSED_DAYS} - centre) AS fitted, reading - fitted AS detrended
    FROM feed JOIN fits USING (instrument_id)"""

_STATISTICS = (
    f"instrument_id, count(*) AS n, avg(reading) AS mean, {SD} AS sd, {SLOPE} AS slope"
)
QC_READMISSION_IMPACT = f"""
    WITH checked AS {valid_rows_sql("qc_flags")},
        whole AS (SELECT {_STATISTICS} FROM checked GROUP BY 1),
        kept AS (SELECT {_STATISTICS} FROM checked WHERE qc_status IS DISTINCT FROM 'dropped' GROUP BY 1)
    SELECT instrument_id, whole.n AS n_all, whole.n - coalesce(kept.n, 0) AS n_dropped,
        whole.mean AS mean_all, kept.mean AS mean_kept, whole.sd AS sd_all, kept.sd AS sd_kept,
        whole.slope AS slope_all, kept.slope AS slope_kept
    FROM whole LEFT JOIN kept USING (instrument_id)"""

DISTINCT_SERIES = f"""
    SELECT instrument_id, row_number() OVER (ORDER BY instrument_id) AS position, count(*) AS n,
        count(DISTINCT [spelling]) AS n_spellings,
        count(*) FILTER (coalesce({trim_sql("spelling")}, '') IN ('', 'nan')) AS n_relabelled,
        count(*) OVER (PARTITION BY lower(instrument_id)) - 1 AS n_case_twins
    FROM {FEED} GROUP BY instrument_id"""

ORDERED_SERIES = f"""
    SELECT position, instrument_id,
        row_number() OVER (PARTITION BY instrument_id ORDER BY position) AS series_position, ts, reading
    FROM (SELECT *, row_number() OVER (ORDER BY instrument_id, ts, reading) AS position FROM {FEED})"""

REPEATED_READINGS = f"""
    SELECT instrument_id, ts, count(*) AS n, count(DISTINCT reading) AS n_values,
        min(reading) AS min_reading, max(reading) AS max_reading,
        min(received_at) AS first_received_at, max(received_at) AS last_received_at
    FROM {FEED} GROUP BY 1, 2 HAVING n > 1"""

_ROLES = {
    "first": "ts, reading",
    "last": "ts DESC, reading",
    "min": "reading, ts",
    "max": "reading DESC, ts",
}
CHART_DOWNSAMPLE = " UNION ALL ".join(
    f"""SELECT instrument_id, ts::DATE AS day, '{role}' AS role, ts, reading FROM {FEED}
    QUALIFY row_number() OVER (PARTITION BY instrument_id, ts::DATE ORDER BY {order}) = 1"""
    for role, order in _ROLES.items()
)

RESOLVE_BASELINE = f"""
    WITH ids AS (SELECT DISTINCT instrument_id AS id FROM {FEED}), asked AS (
        SELECT run_id, coalesce({trim_sql("baseline_instrument")}, '') AS request FROM run_requests
    ), matched AS (
        SELECT run_id, request, min(id) AS found
        FROM asked LEFT JOIN ids ON lower(id) = lower(request) GROUP BY ALL)
    SELECT run_id, coalesce(found, (SELECT min(id) FROM ids)) AS baseline_instrument,
        CASE WHEN NOT EXISTS (FROM ids) THEN 'no_data' WHEN request = '' THEN 'defaulted'
             WHEN found IS NULL THEN 'not_found' WHEN found = request THEN 'exact'
             ELSE 'case_folded' END AS outcome
    FROM matched"""

_BASELINE = f"""(
    SELECT instrument_id FROM {FEED} ORDER BY lower(instrument_id) != 'ref-main', instrument_id LIMIT 1)"""

BASELINE_DELTA = f"""
    WITH means AS (SELECT instrument_id, avg(reading) AS mean FROM {FEED} GROUP BY 1)
    SELECT own.*, base.instrument_id AS baseline_instrument, base.mean AS baseline_mean,
        own.mean - base.mean AS mean_vs_baseline
    FROM means AS own JOIN means AS base ON base.instrument_id = {_BASELINE}"""

BASELINE_TRACKING = f"""
    WITH buckets AS {BUCKETS}, paired AS (
        SELECT own.instrument_id, base.mean AS x, if(base.mean IS NULL, NULL, own.mean) AS y
        FROM buckets AS own
        LEFT JOIN (FROM buckets WHERE instrument_id = {_BASELINE}) AS base USING (timestamp)
    ), fitted AS (
        SELECT instrument_id, count(x) AS n_shared, avg(y - x) AS mean_difference,
            regr_slope(y, x) AS slope, corr(y, x) AS r,
            n_shared >= 3 AND max(x) - min(x) > 1e-9 AND max(y) - min(y) > 1e-9 AS is_defined
        FROM paired GROUP BY 1)
    SELECT instrument_id, n_shared, mean_difference,
        if(is_defined, slope, NULL) AS gain, if(is_defined, r, NULL) AS correlation
    FROM fitted"""
