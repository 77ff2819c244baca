"""DuckDB SQL reference queries for the jobs in ``cleaning``."""

from gaugeline.functions.time_text import MONTH_NAMES, SHAPES
from gaugeline.queries.inputs_sql import (
    CLEAN,
    IS_AMBIGUOUS_SHAPE,
    VALIDATED,
    LITERAL_UNKNOWN_COUNT,
    ROW_COUNTS,
    trim_sql,
)

PARSE_TIMESTAMPS = (
    f"SELECT row_id, ts AS timestamp, time_status AS status FROM {VALIDATED}"
)

PARSE_MIXED_DATES = f"""
    SELECT row_id, mixed_time AS timestamp,
        CASE WHEN first_number <= 12 THEN 'month_first' WHEN first_number > 12 THEN 'day_first'
             ELSE 'explicit' END AS convention,
        coalesce(first_number != second_number AND greatest(first_number, second_number) <= 12, false)
            AS is_ambiguous
    FROM {VALIDATED} WHERE mixed_time IS NOT NULL"""

COERCE_READINGS = f"SELECT row_id, reading, reading_status AS status FROM {VALIDATED}"

CLEAN_READINGS = f"SELECT row_id, ts AS timestamp, instrument_id, reading FROM {CLEAN}"

QUARANTINE_UNUSABLE_ROWS = f"""
    SELECT row_id, raw_timestamp AS ts, raw_instrument_id AS instrument_id, raw_reading AS reading,
        gateway, time_status, reading_status
    FROM {VALIDATED} WHERE NOT is_usable"""

ROW_ACCOUNTING = f"""
    SELECT if(grouping(gateway) = 1, 'total', 'gateway') AS scope, gateway, {ROW_COUNTS},
        {LITERAL_UNKNOWN_COUNT} AS rows_literal_unknown,
        rows_unknown_instrument > 0 AND rows_literal_unknown > 0 AS label_collision
    FROM {VALIDATED} GROUP BY ROLLUP (gateway)"""

TIMESTAMP_PROFILE = f"""
    SELECT gateway, {", ".join(f"count(*) FILTER (shape = '{shape}') AS n_{shape}" for shape in SHAPES)},
        NOT bool_or({IS_AMBIGUOUS_SHAPE}) AS unambiguous_iso8601
    FROM {VALIDATED} GROUP BY gateway"""

TIMESTAMP_EXAMPLES = f"""
    SELECT shape, (row_number() OVER (PARTITION BY shape ORDER BY min(row_id)))::INT AS position,
        text AS example, min(mixed_time) AS read_as
    FROM {VALIDATED} WHERE {IS_AMBIGUOUS_SHAPE} GROUP BY shape, text QUALIFY position <= 3"""

OFFSET_CENSUS = f"""
    SELECT utc_offset, count(*) AS n, count(DISTINCT gateway) AS n_gateways
    FROM {VALIDATED} WHERE utc_offset IS NOT NULL GROUP BY utc_offset"""

_FULL_MONTH_NAMES = "|".join(MONTH_NAMES)
_SHORT_MONTH_NAMES = "|".join(name[:3] for name in MONTH_NAMES if name != "May")
# (layout, regex, ``strptime`` format) for each date layout, with month-first layouts before day-first ones.
_DATE_FORMATS = [
    ("YYYY-MM-DD", r"\d{4}-\d\d-\d\d", "%Y-%m-%d"),
    ("YYYY/M/D", r"\d{4}/\d\d?/\d\d?", "%Y/%m/%d"),
    *(
        (
            sep.join([*order, "YYYY"]),
            rf"\d\d?[{sep}]\d\d?[{sep}]\d{{4}}",
            sep.join([*directives, "%Y"]),
        )
        for sep in "/.-"
        for order, directives in (("MD", ("%m", "%d")), ("DM", ("%d", "%m")))
    ),
    ("D Month YYYY", rf"\d\d? (?i:{_FULL_MONTH_NAMES}) \d{{4}}", "%d %B %Y"),
    ("D Mon YYYY", rf"\d\d? (?i:{_SHORT_MONTH_NAMES}) \d{{4}}", "%d %b %Y"),
    ("Month D, YYYY", rf"(?i:{_FULL_MONTH_NAMES}) \d\d?, \d{{4}}", "%B %d, %Y"),
    ("Mon D, YYYY", rf"(?i:{_SHORT_MONTH_NAMES}) \d\d?, \d{{4}}", "%b %d, %Y"),
]
_DATE_PARSE_CANDIDATES = ", ".join(
    f"""{{place: {priority}, form: '{layout}',
        midnight: if(regexp_full_match(part.day, '{pattern}'), try_strptime(part.day, '{date_format}'), NULL)}}"""
    for priority, (layout, pattern, date_format) in enumerate(_DATE_FORMATS)
)
INFER_TIME_LAYOUTS = rf"""
    WITH split AS (
        SELECT row_id, gateway, regexp_extract({trim_sql("ts")},
            '^([^:]*\d)(?:([T ])(\d\d?):([0-5]\d)(:[0-5]\d)?(\.\d+)?( ?(?:[Zz]|([+-])(\d\d):?([0-5]\d)))?)?$',
            ['day', 'joint', 'h', 'm', 's', 'f', 'zone', 'sign', 'zone_h', 'zone_m']) AS part
        FROM raw_readings
    ), attempts AS (
        SELECT *, coalesce(TRY_CAST(part.zone_h AS INT) * 60 + TRY_CAST(part.zone_m AS INT), 0) AS ahead,
            unnest([{_DATE_PARSE_CANDIDATES}], recursive := true)
        FROM split WHERE NOT contains(part.day, '0000') AND (part.f = '' OR part.s != '')
    ), fits AS (
        SELECT row_id, gateway, place,
            concat(form, part.joint, if(part.h = '', '', 'h:mm'), if(part.s = '', '', ':ss'),
                if(part.f = '', '', '.f'), regexp_replace(part.zone, '[+-]..(:?)..', '+hh\1mm')) AS layout,
            midnight + to_hours(('0' || part.h)::INT) + to_minutes(('0' || part.m)::INT)
                + to_seconds(('0' || part.s[2:])::INT) + to_microseconds(rpad(part.f[2:7], 6, '0')::INT)
                - to_minutes(if(part.sign = '-', -ahead, ahead)) AS moment
        FROM attempts WHERE midnight IS NOT NULL AND ('0' || part.h)::INT < 24 AND ahead <= 18 * 60
    ), chosen AS (
        SELECT row_id, first(layout ORDER BY support DESC, place) AS layout,
            first(moment ORDER BY support DESC, place) AS moment, count(DISTINCT moment) > 1 AS is_ambiguous
        FROM (SELECT *, count(*) OVER (PARTITION BY gateway, layout) AS support FROM fits) GROUP BY row_id)
    SELECT gateway, coalesce(layout, 'none') AS layout, count(*) AS n,
        count(*) FILTER (is_ambiguous) AS n_ambiguous,
        min(moment) FILTER (year(moment) BETWEEN 1900 AND 2199) AS first_timestamp,
        max(moment) FILTER (year(moment) BETWEEN 1900 AND 2199) AS last_timestamp
    FROM raw_readings LEFT JOIN chosen USING (row_id) GROUP BY 1, 2"""
