"""Shared DuckDB SQL fragments used to compute the expected query results."""

from gaugeline.functions.time_text import MONTH_NAMES

DECIMAL_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_WHITESPACE_PATTERN = r"[\t-\r\x85\pZ]"


def trim_sql(expr: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def normalise_id_sql(expr: str) -> str:
    """Return SQL that trims an ID and replaces a missing one with ``(unknown)``."""
    return f"coalesce(nullif(nullif({trim_sql(expr)}, ''), 'nan'), '(unknown)')"


def valid_rows_sql(table: str) -> str:
    """Return SQL that selects the valid rows of a typed table and normalises their instrument IDs."""
    return f"""(
        SELECT * EXCLUDE (instrument_id), source.instrument_id AS spelling,
            {normalise_id_sql("source.instrument_id")} AS instrument_id
        FROM {table} AS source
        WHERE isfinite(reading) AND year(ts) BETWEEN 1900 AND 2199)"""


def buckets(table: str, hours: int = 6) -> str:
    """Return SQL that resamples a table with ``instrument_id``, ``ts`` and ``reading`` into time buckets."""
    return f"""(
        SELECT instrument_id, time_bucket(INTERVAL {hours} HOUR, ts) AS timestamp,
            avg(reading) AS mean, min(reading) AS min, max(reading) AS max, count(*) AS n
        FROM {table} GROUP BY ALL)"""


def rolling_mean_sql(table: str, window: int = 4) -> str:
    """Return SQL that adds the rolling mean, residual and warm-up flag to each bucket."""
    return f"""(
        SELECT *, mean - rolling_mean AS residual, bucket_no < {window} AS is_warmup
        FROM (
            SELECT *, row_number() OVER series AS bucket_no,
                avg(mean) OVER (series ROWS {window - 1} PRECEDING) AS rolling_mean
            FROM {table} WINDOW series AS (PARTITION BY instrument_id ORDER BY timestamp)))"""


def score_buckets_sql(table: str, window: int = 4) -> str:
    """Return SQL that computes a MAD-based robust z-score for each bucket."""
    return f"""(
        SELECT *, CASE WHEN is_warmup THEN NULL
                       WHEN has_scale THEN 0.6745 * (residual - median_residual) / mad
                       ELSE 0 END AS robust_z
        FROM (
            SELECT *, coalesce(mad > 1e-12 AND isfinite(mad), false) AS has_scale
            FROM (
                SELECT *, median(abs(residual - median_residual)) FILTER (NOT is_warmup)
                    OVER (PARTITION BY instrument_id) AS mad
                FROM (
                    SELECT *, median(residual) FILTER (NOT is_warmup)
                        OVER (PARTITION BY instrument_id) AS median_residual
                    FROM {rolling_mean_sql(table, window)}))))"""


def top_anomalies_sql(table: str) -> str:
    """Return SQL that ranks the top 20 buckets with an absolute robust z-score of at least 3."""
    return f"""(
        SELECT row_number() OVER (ORDER BY abs(robust_z) DESC, instrument_id, timestamp) AS position,
            timestamp, instrument_id, mean AS reading, rolling_mean AS expected, residual, robust_z
        FROM {table} WHERE abs(robust_z) >= 3 QUALIFY position <= 20)"""


FEED = valid_rows_sql("readings")
BUCKETS = buckets(FEED)
SCORED = score_buckets_sql(BUCKETS)

# Aggregates over ``ts`` and ``reading``. Readings are bounded because DuckDB raises on variance overflow.
ELAPSED_DAYS = "((epoch_us(ts) - epoch_us(TIMESTAMP '2025-03-01')) / 86400e6)"
_BOUNDED_READING = "CASE WHEN abs(reading) < 1e150 THEN reading END"
_TREND_EDGE_CASES = (
    "CASE WHEN min(ts) = max(ts) THEN NULL WHEN min(reading) = max(reading) THEN 0"
)
SD = f"CASE WHEN max(abs(reading)) < 1e150 THEN stddev_samp({_BOUNDED_READING}) END"
SLOPE = f"{_TREND_EDGE_CASES} ELSE covar_pop(reading, {ELAPSED_DAYS}) / var_pop({ELAPSED_DAYS}) END"
R2 = f"{_TREND_EDGE_CASES} WHEN max(abs(reading)) < 1e150 THEN pow(corr({_BOUNDED_READING}, {ELAPSED_DAYS}), 2) END"

_TIME_OF_DAY_PATTERN = r"( \d{1,2}:[0-5]\d(:[0-5]\d)?)?"
_MONTH_PATTERN = "(?i:" + "|".join(f"{name}|{name[:3]}" for name in MONTH_NAMES) + ")"
_ZONE_PATTERN = r"([Zz]|[+-]\d\d:?\d\d)"


def _parse_timestamp_sql(expr: str, *date_formats: str) -> str:
    formats = [
        date_fmt + time_fmt
        for date_fmt in date_formats
        for time_fmt in ("", " %H:%M", " %H:%M:%S")
    ]
    return f"try_strptime({expr}, {formats})"


# Every row of ``raw_readings`` with its timestamp format, UTC offset, parsed values and validation statuses.
VALIDATED = rf"""(
    WITH trimmed AS (
        SELECT row_id, gateway, received_at,
            ts AS raw_timestamp, instrument_id AS raw_instrument_id, reading AS raw_reading,
            {trim_sql("ts")} AS text,
            regexp_replace(reading, '^[\t-\r ]+|[\t-\r ]+$', '', 'g') AS number
        FROM raw_readings
    ), split AS (
        SELECT *,
            regexp_extract(text,
                '^(\d{{4}}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):[0-5]\d)(?:(:[0-5]\d)(?:(\.\d{{1,6}})\d*)?)?'
                || ' *(?:[Zz]|([+-])(\d\d):?([0-5]\d))?)?$',
                ['day', 'clock', 'seconds', 'fraction', 'sign', 'hours', 'minutes']) AS iso,
            TRY_CAST(regexp_extract(text, '^(\d\d?)[/.-]', 1) AS INT) AS first_number,
            TRY_CAST(regexp_extract(text, '^\d\d?[/.-](\d\d?)', 1) AS INT) AS second_number,
            translate(text, '.-', '//') AS slashed
        FROM trimmed
    ), parsed AS (
        SELECT *,
            TRY_CAST(iso.day || ' ' || coalesce(nullif(iso.clock, ''), '00:00')
                || coalesce(nullif(iso.seconds, ''), ':00') || iso.fraction AS TIMESTAMP)
                - to_hours(coalesce(TRY_CAST(iso.sign || iso.hours AS INT), 0))
                - to_minutes(coalesce(TRY_CAST(iso.sign || iso.minutes AS INT), 0)) AS iso_time,
            CASE WHEN regexp_matches(text, '0000') THEN NULL
                 WHEN regexp_full_match(text, '\d\d?[/.-]\d\d?[/.-]\d{{4}}{_TIME_OF_DAY_PATTERN}')
                 THEN if(first_number <= 12,
                         {_parse_timestamp_sql("slashed", "%m/%d/%Y")}, {_parse_timestamp_sql("slashed", "%d/%m/%Y")})
                 WHEN regexp_full_match(text,
                     '(\d{{4}}/\d\d?/\d\d?|\d\d? {_MONTH_PATTERN} \d{{4}}|{_MONTH_PATTERN} \d\d?, \d{{4}}){_TIME_OF_DAY_PATTERN}')
                 THEN {_parse_timestamp_sql("text", "%Y/%m/%d", "%d %B %Y", "%d %b %Y", "%B %d, %Y", "%b %d, %Y")}
            END AS mixed_time,
            CASE WHEN regexp_full_match(number, '{DECIMAL_PATTERN}')
                 THEN coalesce(TRY_CAST(number AS DOUBLE), 'inf'::DOUBLE)
                 WHEN regexp_full_match(number, '(?i)[+-]?inf(inity)?') THEN 'inf'::DOUBLE END AS value
        FROM split
    ), dated AS (
        SELECT *, coalesce(if(iso.day >= '0001', iso_time, NULL), mixed_time) AS moment FROM parsed
    )
    SELECT * EXCLUDE (iso),
        CASE WHEN year(moment) BETWEEN 1900 AND 2199 THEN moment END AS ts,
        CASE WHEN isfinite(value) THEN value END AS reading,
        {normalise_id_sql("raw_instrument_id")} AS instrument_id,
        coalesce({trim_sql("raw_instrument_id")}, '') IN ('', 'nan') AS is_relabelled,
        CASE WHEN moment IS NULL THEN 'unparsed' WHEN ts IS NULL THEN 'implausible' ELSE 'ok'
            END AS time_status,
        CASE WHEN value IS NULL THEN 'missing' WHEN reading IS NULL THEN 'infinite' ELSE 'finite'
            END AS reading_status,
        ts IS NOT NULL AND reading IS NOT NULL AS is_usable,
        nullif(upper(regexp_extract(text, '{_ZONE_PATTERN}$')), '') AS utc_offset,
        CASE WHEN lower(coalesce(text, '')) IN ('', 'nan', 'nat', 'none', 'null', 'na') THEN 'blank'
             WHEN regexp_full_match(text,
                 '\d{{4}}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?)?{_WHITESPACE_PATTERN}*{_ZONE_PATTERN}?') THEN 'iso8601'
             WHEN regexp_full_match(text, '{DECIMAL_PATTERN}') THEN 'numeric'
             WHEN regexp_matches(text, '^\d\d?[/.-]\d\d?[/.-]\d\d') THEN 'day_month_ambiguous'
             ELSE 'other_text' END AS shape
    FROM dated)"""

CLEAN = f"(SELECT row_id, ts, instrument_id, reading FROM {VALIDATED} WHERE is_usable)"

ROW_COUNTS = """count(*) AS rows_in,
    count(*) FILTER (is_usable) AS rows_analyzed,
    count(*) FILTER (NOT is_usable) AS rows_unusable,
    count(*) FILTER (reading_status = 'infinite') AS rows_non_finite_reading,
    count(*) FILTER (time_status = 'implausible') AS rows_implausible_timestamp,
    count(*) FILTER (is_usable AND is_relabelled) AS rows_unknown_instrument"""
LITERAL_UNKNOWN_COUNT = (
    "count(*) FILTER (is_usable AND NOT is_relabelled AND instrument_id = '(unknown)')"
)
IS_AMBIGUOUS_SHAPE = "shape NOT IN ('iso8601', 'blank')"
