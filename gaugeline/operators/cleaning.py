"""Parse and validate typed or raw text rows into readings.

A row is valid if it has a plausible timestamp and a finite reading. Rows with a missing id are kept, and
duplicates are not removed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions import time_text
from gaugeline.functions.layouts import parse_first_matching_layout
from gaugeline.functions.numbers import finite_or_null, is_finite, to_double
from gaugeline.functions.text import (
    ASCII_WHITE_SPACE,
    quote_identifier,
    is_missing_id,
    id_or_unknown,
    strip,
)
from gaugeline.functions.timeline import from_epoch_micros, is_plausible

READING_COLUMNS = ("timestamp", "instrument_id", "reading")
RAW_COLUMNS = ("raw_timestamp", "raw_instrument_id", "raw_reading")
QUARANTINE_COLUMNS = (*RAW_COLUMNS, "time_status", "reading_status")


def select_valid_readings(
    df: DataFrame,
    time_col: str = "ts",
    key_col: str = "instrument_id",
    value_col: str = "reading",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the valid rows of a typed DataFrame as readings, along with the columns in ``keep``."""
    if dict(df.dtypes)[time_col] == "timestamp":
        timestamp_sql = from_epoch_micros(f"unix_micros({quote_identifier(time_col)})")
    else:
        timestamp_sql = f"cast({quote_identifier(time_col)} AS timestamp_ntz)"
    reading_sql = f"double({quote_identifier(value_col)})"
    return (
        df.filter(f"{is_plausible(timestamp_sql)} AND {is_finite(reading_sql)}")
        .selectExpr(
            *map(quote_identifier, keep),
            f"{timestamp_sql} AS timestamp",
            f"{strip(f'string({quote_identifier(key_col)})')} AS instrument_id",
            f"{reading_sql} AS reading",
        )
        .withColumn("instrument_id", F.expr(id_or_unknown("instrument_id")))
    )


def select_raw_columns(
    df: DataFrame,
    time_col: str = "ts",
    key_col: str = "instrument_id",
    value_col: str = "reading",
) -> DataFrame:
    """Rename the three string columns to ``RAW_COLUMNS``, as the operators below expect."""
    return df.withColumnsRenamed(
        dict(zip((time_col, key_col, value_col), RAW_COLUMNS, strict=True))
    )


def block_filter_pushdown(df: DataFrame, *columns: str) -> DataFrame:
    """Prevent downstream filters from re-evaluating the expressions behind ``columns``.

    Catalyst pushes a filter below a projection by inlining the projection's expressions, which would
    repeat the parsing for every column reference. A generator acts as a barrier to this pushdown.
    """
    column_list = ", ".join(columns)
    return df.selectExpr(
        f"* EXCEPT ({column_list})", f"inline(array(struct({column_list})))"
    )


def with_time_text(raw_df: DataFrame) -> DataFrame:
    """Add ``time_text``, the trimmed timestamp string."""
    return raw_df.selectExpr("*", f"{strip('raw_timestamp')} AS time_text")


def with_parsed_time(raw_df: DataFrame, is_epoch_col: str | None = None) -> DataFrame:
    """Add ``time_text`` and its UTC timestamp ``parsed_time``, without checking plausibility.

    Numeric strings are parsed as Unix epoch nanoseconds only in rows where ``is_epoch_col`` is true.
    """
    iso_sql = time_text.iso_to_utc("wall_clock", "zone")
    mixed_sql = time_text.parse_mixed_date("time_text")
    parse_sql = f"IF(wall_clock != '', {iso_sql}, {mixed_sql})"
    if is_epoch_col:
        parse_sql = f"IF({is_epoch_col}, {time_text.from_epoch_nanos('time_text')}, {parse_sql})"
    return (
        with_time_text(raw_df)
        .selectExpr(
            "*", f"{time_text.extract_iso_local_time('time_text')} AS wall_clock"
        )
        .selectExpr(
            "*", f"{time_text.extract_iso_offset('time_text', 'wall_clock')} AS zone"
        )
        .selectExpr("* EXCEPT (wall_clock, zone)", f"{parse_sql} AS parsed_time")
    )


def with_declared_layouts(parsed_df: DataFrame, layouts: Sequence[str]) -> DataFrame:
    """Override ``parsed_time`` using the first of ``layouts`` that parses ``time_text``.

    Adds the 1-based ``layout_no`` and ``time_change``: ``recovered`` if the override made the timestamp
    plausible, ``moved`` if it replaced one plausible timestamp with another, and ``same`` otherwise.
    """
    declared_df = parsed_df.selectExpr(
        "*", f"{parse_first_matching_layout('time_text', layouts)} AS declared"
    )
    return block_filter_pushdown(declared_df, "declared").selectExpr(
        "* EXCEPT (declared, parsed_time)",
        "declared.layout_no",
        "coalesce(declared.time, parsed_time) AS parsed_time",
        f"""CASE WHEN {is_plausible("declared.time")} IS NOT TRUE OR declared.time = parsed_time THEN 'same'
                 WHEN {is_plausible("parsed_time")} THEN 'moved'
                 ELSE 'recovered' END AS time_change""",
    )


def with_time_status(parsed_df: DataFrame) -> DataFrame:
    """Add ``timestamp`` (null unless plausible) and its validation result, ``time_status``."""
    return parsed_df.selectExpr(
        "*",
        f"IF({is_plausible('parsed_time')}, parsed_time, NULL) AS timestamp",
        f"""CASE WHEN {is_plausible("parsed_time")} THEN 'ok'
                 WHEN parsed_time IS NOT NULL THEN 'implausible'
                 ELSE 'unparsed' END AS time_status""",
    )


def with_parsed_number(raw_df: DataFrame) -> DataFrame:
    """Add ``parsed_number``, the raw reading parsed as a double, which may be non-finite."""
    trimmed_df = raw_df.selectExpr(
        "*", f"{strip('raw_reading', ASCII_WHITE_SPACE)} AS number_text"
    )
    return trimmed_df.selectExpr(
        "* EXCEPT (number_text)", f"{to_double('number_text')} AS parsed_number"
    )


def with_reading_status(parsed_df: DataFrame) -> DataFrame:
    """Add ``reading`` (null unless finite) and its validation result, ``reading_status``."""
    return parsed_df.selectExpr(
        "*",
        f"{finite_or_null('parsed_number')} AS reading",
        f"""CASE WHEN {is_finite("parsed_number")} THEN 'finite'
                 WHEN parsed_number IS NOT NULL THEN 'infinite'
                 ELSE 'missing' END AS reading_status""",
    )


def validate_rows(
    raw_df: DataFrame, is_epoch_col: str | None = None, layouts: Sequence[str] = ()
) -> DataFrame:
    """Parse and validate every raw row without dropping any.

    Adds the typed reading columns, both status columns, ``is_relabelled`` and ``is_usable``.
    """
    parsed_df = with_parsed_number(with_parsed_time(raw_df, is_epoch_col))
    parsed_df = block_filter_pushdown(parsed_df, "parsed_time", "parsed_number")
    if layouts:
        parsed_df = with_declared_layouts(parsed_df, layouts)
    return (
        with_reading_status(with_time_status(parsed_df))
        .selectExpr("*", f"{strip('raw_instrument_id')} AS id_text")
        .selectExpr(
            "* EXCEPT (id_text, parsed_number)",
            f"{id_or_unknown('id_text')} AS instrument_id",
            f"{is_missing_id('id_text')} AS is_relabelled",
            "timestamp IS NOT NULL AND reading IS NOT NULL AS is_usable",
        )
    )


def select_valid_rows(validated_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the valid rows as readings, along with the columns in ``keep``."""
    return validated_df.filter("is_usable").select(*keep, *READING_COLUMNS)


def select_rejected_rows(
    validated_df: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the invalid rows with their raw values and both status columns, so they can be repaired."""
    return validated_df.filter("NOT is_usable").select(*keep, *QUARANTINE_COLUMNS)
