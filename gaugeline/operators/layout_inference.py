"""Infer the timestamp layouts each sender uses, so that they can be declared instead of guessed.

A single ``01/04/2025`` could be day-first or month-first, but the sender's other dates can disambiguate it.
Rows are aggregated in one pass to distinct combinations of sender, date and time-of-day layout. Only these,
whose number is bounded by the calendar, are parsed with every date layout and used in the majority vote.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.layouts import (
    PLACEHOLDERS,
    fraction_to_micros,
    parse_with_layout,
    zone_offset_minutes,
)
from gaugeline.functions.text import quote_literal
from gaugeline.functions.timeline import (
    MICROS_PER_HOUR,
    epoch_micros,
    from_epoch_micros,
    is_plausible,
)
from gaugeline.operators.cleaning import block_filter_pushdown, with_time_text

NO_LAYOUT = "none"

# Supported date layouts. If two match the same number of rows, the one listed first takes precedence.
DATE_LAYOUTS = (
    "YYYY-MM-DD",
    "YYYY/M/D",
    "M/D/YYYY",
    "D/M/YYYY",
    "M.D.YYYY",
    "D.M.YYYY",
    "M-D-YYYY",
    "D-M-YYYY",
    "D Month YYYY",
    "D Mon YYYY",
    "Month D, YYYY",
    "Mon D, YYYY",
)

_DATE_PATTERN = r"\d{1,4}+[-/.]\d\d?[-/.]\d{1,4}+|\d\d? [A-Za-z]{3,9} \d{4}|[A-Za-z]{3,9} \d\d?, \d{4}"
_TIME_OF_DAY_PATTERN = (
    r"([T ])({}):({})(?::({})(?:\.({}))?)?(?:( ?)(?:([Zz])|({}|{})))?".format(
        *(PLACEHOLDERS[name][1] for name in ("h", "mm", "ss", "f", "+hh:mm", "+hhmm"))
    )
)
_TIMESTAMP_PATTERN = rf"^({_DATE_PATTERN})(?:{_TIME_OF_DAY_PATTERN})?\z"
_CAPTURE_GROUPS = (
    "date",
    "joint",
    "hour",
    "minute",
    "second",
    "fraction",
    "gap",
    "utc",
    "zone",
)


def _count_by_date_and_time_layout(raw_df: DataFrame, sender_col: str) -> DataFrame:
    """Count rows by sender, ``date`` string and time-of-day layout (``clock``).

    Also returns each group's min and max offset from midnight, in microseconds. Rows whose zone offset
    shifts them to another day are grouped separately, so a group is either all plausible or all implausible.
    """
    replacement = "|".join(f"${group}" for group in range(1, len(_CAPTURE_GROUPS) + 1))
    parts_sql = f"IF(time_text RLIKE r'{_TIMESTAMP_PATTERN}', regexp_replace(time_text, r'{_TIMESTAMP_PATTERN}', '{replacement}'), NULL)"
    time_layout_sql = """concat(joint, IF(hour = '', '', 'h:mm'), IF(second = '', '', ':ss'),
        IF(fraction = '', '', '.f'), gap, utc, decode(length(zone), 6, '+hh:mm', 5, '+hhmm', ''))"""
    minutes_sql = (
        f"int('0' || hour) * 60 + int('0' || minute) - {zone_offset_minutes('zone')}"
    )
    micros_sql = f"(({minutes_sql}) * 60 + int('0' || second)) * 1000000 + {fraction_to_micros('fraction')}"
    return (
        block_filter_pushdown(
            with_time_text(raw_df).selectExpr(
                sender_col, rf"split({parts_sql}, r'\|') AS parts"
            ),
            "parts",
        )
        .selectExpr(
            sender_col,
            *(
                f"parts[{index}] AS {name}"
                for index, name in enumerate(_CAPTURE_GROUPS)
            ),
        )
        .selectExpr(
            sender_col, "date", f"{time_layout_sql} AS clock", f"{micros_sql} AS micros"
        )
        .groupBy(
            sender_col,
            "date",
            "clock",
            F.expr(f"floor(micros / {24 * MICROS_PER_HOUR}) AS days_moved"),
        )
        .agg(
            F.expr("count(*) AS n"),
            F.expr("min(micros) AS earliest"),
            F.expr("max(micros) AS latest"),
        )
    )


def _matching_layouts_sql() -> str:
    """Return SQL for an array of each ``layout`` that parses ``date``, with ``midnight`` in epoch microseconds."""
    candidates = []
    for layout in DATE_LAYOUTS:
        midnight_sql = epoch_micros(parse_with_layout("date", layout))
        if "Mon " in layout:
            midnight_sql = f"IF(date RLIKE '(?i)may', NULL, {midnight_sql})"
        candidates.append(
            f"struct({quote_literal(layout)} || clock AS layout, {midnight_sql} AS midnight)"
        )
    return f"filter(array({', '.join(candidates)}), fit -> fit.midnight IS NOT NULL)"


def infer_layouts(raw_df: DataFrame, sender_col: str) -> DataFrame:
    """Return each raw timestamp ``layout`` used per value of ``sender_col``, including null.

    If day and month are ambiguous, a row is assigned to the layout that matches more of its sender's rows;
    ties go to month-first. ``n`` counts a layout's rows, and ``n_ambiguous`` counts those that the alternative
    layout would parse to a different timestamp. ``first_timestamp`` and ``last_timestamp`` are its earliest
    and latest plausible UTC timestamps. Unmatched rows are counted under ``NO_LAYOUT``. "May" is treated as
    a full month name, not an abbreviation.
    """
    matches_df = _count_by_date_and_time_layout(raw_df, sender_col).selectExpr(
        "*", f"{_matching_layouts_sql()} AS fits"
    )
    support_sql = f"sum(n) OVER (PARTITION BY {sender_col}, layout) AS support"
    rank_sql = f"row_number() OVER (PARTITION BY {sender_col}, date, clock, days_moved ORDER BY support DESC, place)"
    earliest_sql, latest_sql = (
        from_epoch_micros(f"midnight + {offset_col}")
        for offset_col in ("earliest", "latest")
    )
    return (
        block_filter_pushdown(matches_df, "fits")
        .selectExpr("*", "size(array_distinct(fits.midnight)) > 1 AS is_ambiguous")
        .selectExpr("*", "posexplode_outer(fits) AS (place, fit)")
        .selectExpr("* EXCEPT (fits, fit)", "fit.*")
        .repartition(sender_col)
        .selectExpr("*", support_sql)
        .selectExpr("*", f"{rank_sql} = 1 AS is_chosen")
        .filter("is_chosen")
        .groupBy(sender_col, F.expr(f"coalesce(layout, '{NO_LAYOUT}') AS layout"))
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("sum(IF(is_ambiguous, n, 0)) AS n_ambiguous"),
            F.expr(
                f"min({earliest_sql}) FILTER (WHERE {is_plausible(earliest_sql)}) AS first_timestamp"
            ),
            F.expr(
                f"max({latest_sql}) FILTER (WHERE {is_plausible(latest_sql)}) AS last_timestamp"
            ),
        )
    )


def build_layout_declarations(inferred_df: DataFrame, sender_col: str) -> DataFrame:
    """Return each sender's ``layouts``, most frequent first, in the format a run accepts."""
    layouts_sql = (
        f"collect_list(struct(-n, layout)) FILTER (WHERE layout != '{NO_LAYOUT}')"
    )
    return inferred_df.groupBy(sender_col).agg(
        F.expr(f"sort_array({layouts_sql}).layout AS layouts")
    )
