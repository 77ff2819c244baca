"""DuckDB SQL for the expected results of the ``reports`` queries."""

from gaugeline.queries.inputs_sql import (
    CLEAN,
    DECIMAL_PATTERN,
    R2,
    SD,
    SLOPE,
    buckets,
    score_buckets_sql,
    rolling_mean_sql,
    trim_sql,
    top_anomalies_sql,
)

RESAMPLED_REPORT = f"""
    SELECT timestamp, instrument_id, mean, min, max, n, rolling_mean FROM {rolling_mean_sql(buckets(CLEAN))}"""

ANOMALY_REPORT = f"SELECT * FROM {top_anomalies_sql(score_buckets_sql(buckets(CLEAN)))}"

INSTRUMENT_SUMMARY = f"""
    WITH clean AS {CLEAN}, report AS {top_anomalies_sql(score_buckets_sql(buckets("clean")))}
    SELECT instrument_id, count(*) AS n, avg(reading) AS mean, {SD} AS sd,
        min(reading) AS min, max(reading) AS max, {SLOPE} AS slope_per_day, {R2} AS r2,
        min(ts) AS first_timestamp, max(ts) AS last_timestamp,
        (SELECT count(*) FROM report WHERE report.instrument_id = clean.instrument_id) AS n_anomalies,
        avg(reading) - first(avg(reading)) OVER (ORDER BY instrument_id) AS mean_vs_baseline
    FROM clean GROUP BY instrument_id"""


def _number(name: str) -> str:
    value = f"TRY_CAST({name}_text AS DOUBLE)"
    return f"if(regexp_full_match({name}_text, '{DECIMAL_PATTERN}') AND isfinite({value}), {value}, NULL)"


EFFECTIVE_PARAMETERS = f"""
    WITH sent AS (
        SELECT run_id, upper(coalesce({trim_sql("resample_interval")}, '')) AS width,
            coalesce({trim_sql("rolling_window")}, '') AS w_text, {_number("w")} AS w,
            coalesce({trim_sql("anomaly_z")}, '') AS z_text, {_number("z")} AS z,
            coalesce({trim_sql("top_n_anomalies")}, '') AS n_text, {_number("n")} AS n
        FROM run_requests)
    SELECT run_id, if(width IN ('1H', '6H', '12H', '1D'), width, '6H') AS resample_interval,
        if(w >= 1, least(floor(w), 100000), 4)::INT AS rolling_window,
        if(z > 0, least(z, 1000), 3) AS anomaly_z,
        if(n >= 1, least(floor(n), 1000000), 20)::INT AS top_n_anomalies,
        (width NOT IN ('', resample_interval))::INT
            + (w_text != '' AND w IS DISTINCT FROM rolling_window)::INT
            + (z_text != '' AND z IS DISTINCT FROM anomaly_z)::INT
            + (n_text != '' AND n IS DISTINCT FROM top_n_anomalies)::INT AS n_warnings
    FROM sent"""

EXPORT_READINGS_CSV = """
    SELECT replace(strftime(ts, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS timestamp,
        nullif(instrument_id, '') AS instrument_id,
        CASE WHEN abs(reading) < 1.7976931348623157e302 THEN round_even(reading * 1e6, 0) / 1e6
             WHEN isfinite(reading) THEN reading END AS reading
    FROM readings"""

NON_FINITE_AUDIT = " UNION ALL ".join(
    f"""SELECT '{table}.csv' AS file_name, '{column}' AS column_name, count(*) AS n_cells
    FROM {table} WHERE isinf({column}) HAVING count(*) > 0"""
    for table, column in (
        ("readings", "reading"),
        ("qc_flags", "reading"),
        ("instruments", "range_min"),
        ("instruments", "range_max"),
    )
)
