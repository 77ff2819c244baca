"""Timestamp parsing with user-defined layouts (format strings).

A layout may specify each component at most once, using these placeholders. Everything else is literal:

- ``YYYY`` or ``YY`` (20YY), ``MM``, ``DD``, ``hh``, ``mm`` and ``ss``. A single ``M``, ``D`` or ``h`` matches
  one or two digits.
- ``Month`` (January) and ``Mon`` (Jan). Month names are case-insensitive when they form a separate word.
- ``f`` after ``ss.`` or ``ss,`` for fractional seconds of any length, truncated to microseconds.
- ``AM`` for AM or PM.
- ``+hh:mm``, ``+hhmm`` and ``+hh`` for a positive or negative UTC offset of at most 18 hours.

The layouts ``seconds``, ``milliseconds`` and ``nanoseconds`` parse Unix timestamps of 10, 13 and 19 digits.
"""

import re
from collections.abc import Sequence

from gaugeline.functions.text import quote_literal
from gaugeline.functions.time_text import MONTH_NAMES, month_number
from gaugeline.functions.timeline import from_epoch_micros

_EPOCH_DIGITS = {"seconds": 10, "milliseconds": 13, "nanoseconds": 19}

# Maps each placeholder to its (timestamp component, regex).
PLACEHOLDERS = {
    "YYYY": ("year", r"(?!0000)\d{4}"),
    "YY": ("year", r"\d\d"),
    "Month": ("month", "|".join(MONTH_NAMES)),
    "Mon": ("month", "|".join(name[:3] for name in MONTH_NAMES)),
    "MM": ("month", r"\d\d"),
    "M": ("month", r"\d\d?"),
    "DD": ("day", r"\d\d"),
    "D": ("day", r"\d\d?"),
    "hh": ("hour", r"[01]\d|2[0-3]"),
    "h": ("hour", r"2[0-3]|[01]?\d"),
    "mm": ("minute", r"[0-5]\d"),
    "ss": ("second", r"[0-5]\d"),
    "f": ("fraction", r"\d++"),
    "AM": ("half", "AM|PM"),
    "+hh:mm": ("zone", r"[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00)"),
    "+hhmm": ("zone", r"[+-](?:(?:0\d|1[0-7])[0-5]\d|1800)"),
    "+hh": ("zone", r"[+-](?:0\d|1[0-8])"),
}
_PLACEHOLDER_PATTERN = re.compile(
    f"({'|'.join('(?<=ss[.,])f' if name == 'f' else re.escape(name) for name in PLACEHOLDERS)})"
)


def fraction_to_micros(digits: str) -> str:
    """Convert fractional-second digits to microseconds, truncating extra precision."""
    return f"int(rpad({digits}, 6, '0'))"


def zone_offset_minutes(offset: str) -> str:
    """Convert a UTC offset (sign, hours and optional minutes) to signed minutes."""
    hhmm = f"int(rpad(replace({offset}, ':'), 5, '0'))"
    return f"({hhmm} div 100 * 60 + {hhmm} % 100)"


def _pattern(tokens: Sequence[str]) -> str:
    """Build a regex, quoted as a SQL literal, from a layout's alternating literals and placeholders."""
    regexes = list(map(re.escape, tokens))
    for i in range(1, len(tokens), 2):
        component, regex = PLACEHOLDERS[tokens[i]]
        adjacent_chars = "".join(tokens[:i])[-1:] + "".join(tokens[i + 1 :])[:1]
        regexes[i] = (
            f"((?i:{regex}))"
            if component == "month" and not adjacent_chars.strip(" ,")
            else f"({regex})"
        )
    return quote_literal(rf"^{''.join(regexes)}\z")


def parse_with_layout(text: str, layout: str) -> str:
    """Parse trimmed text as a UTC timestamp. Null unless it fully matches ``layout`` and is a valid time."""
    if layout in _EPOCH_DIGITS:
        micros = f"bigint(rpad({text}, 16, '0'))"
        return rf"IF({text} RLIKE r'^\d{{{_EPOCH_DIGITS[layout]}}}\z', {from_epoch_micros(micros)}, NULL)"

    tokens = _PLACEHOLDER_PATTERN.split(re.sub("(?<=ss[.,]f)f+", "", layout))
    pattern, parts = _pattern(tokens), {}
    converters = {
        "YY": "'20' || {}".format,
        "Month": month_number,
        "Mon": month_number,
        "f": fraction_to_micros,
    }
    for group, name in enumerate(tokens[1::2], start=1):
        if (component := PLACEHOLDERS[name][0]) in parts:
            raise ValueError(f"the layout {layout!r} gives the {component} twice")
        parts[component] = converters.get(name, str)(
            f"regexp_extract({text}, {pattern}, {group})"
        )
    if not {"year", "month", "day"} <= parts.keys():
        raise ValueError(f"the layout {layout!r} needs a year, a month and a day")
    if "half" in parts:
        hour = f"int({parts.get('hour', 0)})"
        parts["hour"] = (
            f"IF({hour} BETWEEN 1 AND 12, {hour} % 12 + IF({parts['half']} = 'PM', 12, 0), NULL)"
        )
    timestamp_args = (
        f"int({parts.get(name, 0)})"
        for name in ("year", "month", "day", "hour", "minute", "second")
    )
    timestamp = f"try_make_timestamp_ntz({', '.join(timestamp_args)})"
    if "fraction" in parts:
        timestamp += f" + INTERVAL '0.000001' SECOND * {parts['fraction']}"
    if "zone" in parts:
        timestamp += f" - INTERVAL 1 MINUTE * {zone_offset_minutes(parts['zone'])}"
    return f"IF({text} RLIKE {pattern}, {timestamp}, NULL)"


def parse_first_matching_layout(text: str, layouts: Sequence[str]) -> str:
    """Return a struct of ``layout_no`` (1-based) and ``time`` for the first layout that parses the text, or null."""
    attempts = (
        f"struct({layout_no} AS layout_no, {parse_with_layout(text, layout)} AS time)"
        for layout_no, layout in enumerate(layouts, start=1)
    )
    attempts_array = f"CAST(array({', '.join(attempts)}) AS ARRAY<STRUCT<layout_no: INT, time: TIMESTAMP_NTZ>>)"
    return f"get(filter({attempts_array}, attempt -> attempt.time IS NOT NULL), 0)"
