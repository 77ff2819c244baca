"""Format detection and parsing for timestamp strings. All functions expect trimmed input."""

from string import ascii_lowercase, ascii_uppercase

from gaugeline.functions.numbers import DECIMAL_NUMBER
from gaugeline.functions.text import last_bytes
from gaugeline.functions.timeline import from_epoch_micros

SHAPES = ("iso8601", "numeric", "day_month_ambiguous", "other_text", "blank")
AMBIGUOUS_SHAPES = ("numeric", "day_month_ambiguous", "other_text")

# Format detection patterns. These check syntax only, so a match may still be an invalid timestamp.
_ZONE_SHAPE = r"(?:[Zz]|[+-]\d{2}:?\d{2})"
_ISO_SHAPE = (
    r"^\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d++)?)?)?"
    rf"\p{{IsWhite_Space}}*+{_ZONE_SHAPE}?\z"
)
_DAY_MONTH_SHAPE = r"^\d{1,2}[/.-]\d{1,2}[/.-]\d{2}"
_BLANK_SHAPE = r"^(?i:nan|nat|none|null|na)?\z"

# Parseable ISO-8601 text. The group captures everything but the UTC offset, which is only valid after a time.
_YEAR = r"(?!0000)\d{4}"
_ISO_LAYOUT = (
    rf"^({_YEAR}-\d\d-\d\d(?:\z|[T ]\d\d:\d\d(?::\d\d(?:\.\d++)?)?))"
    r" *+(?:[Zz]|[+-](?:[01]\d|2[0-3]):?[0-5]\d)?\z"
)

# Supported non-ISO layouts. Each has four capture groups, the last being the time of day.
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
_MONTH = "((?i:" + "|".join(f"{name}|{name[:3]}" for name in MONTH_NAMES) + "))"
_TIME_OF_DAY = r"((?: \d{1,2}:\d\d(?::\d\d)?)?)\z"
_MONTH_NUMBER = r"(0?\d|1[0-2])"
_MONTH_FIRST = rf"^{_MONTH_NUMBER}[/.-](\d\d?)[/.-]({_YEAR}){_TIME_OF_DAY}"
_DAY_FIRST = rf"^(\d\d)[/.-](\d\d?)[/.-]({_YEAR}){_TIME_OF_DAY}"
_YEAR_FIRST = rf"^({_YEAR})/(\d\d?)/(\d\d?){_TIME_OF_DAY}"
_DAY_THEN_MONTH_NAME = rf"^(\d\d?) {_MONTH} ({_YEAR}){_TIME_OF_DAY}"
_MONTH_NAME_THEN_DAY = rf"^{_MONTH} (\d\d?), ({_YEAR}){_TIME_OF_DAY}"


def has_iso_shape(text: str) -> str:
    """Check whether the text looks like an ISO-8601 date or timestamp."""
    return f"{text} RLIKE r'{_ISO_SHAPE}'"


def classify_shape(text: str) -> str:
    """Classify the text's format as one of ``SHAPES``."""
    return f"""CASE
        WHEN {has_iso_shape(text)} THEN 'iso8601'
        WHEN {text} IS NULL OR {text} RLIKE r'{_BLANK_SHAPE}' THEN 'blank'
        WHEN {text} RLIKE r'{DECIMAL_NUMBER}' THEN 'numeric'
        WHEN {text} RLIKE r'{_DAY_MONTH_SHAPE}' THEN 'day_month_ambiguous'
        ELSE 'other_text' END"""


def extract_zone_marker(text: str) -> str:
    """Return the trailing time zone designator in upper case, or null if there is none."""
    return rf"nullif(replace(regexp_extract({last_bytes(text, 6)}, r'{_ZONE_SHAPE}\z', 0), 'z', 'Z'), '')"


def extract_iso_local_time(text: str) -> str:
    """Return an ISO timestamp string without its UTC offset, or an empty string for non-ISO text."""
    return f"regexp_extract({text}, r'{_ISO_LAYOUT}', 1)"


def extract_iso_offset(text: str, local_time: str) -> str:
    """Return the UTC offset following ``local_time`` as a signed HHMM integer, or 0 if there is none."""
    suffix_length = f"octet_length({text}) - octet_length({local_time})"
    is_utc = f"{local_time} = '' OR {suffix_length} = 0 OR endswith({text}, 'Z') OR endswith({text}, 'z')"
    return f"IF({is_utc}, 0, int(replace({last_bytes(text, suffix_length)}, ':')))"


def iso_to_utc(local_time: str, offset_hhmm: str) -> str:
    """Convert an ISO local time and offset to UTC. A plain cast would discard the offset instead of applying it."""
    local_ts = f"try_cast({local_time} AS timestamp_ntz)"
    offset_minutes = f"({offset_hhmm} div 100 * 60 + {offset_hhmm} % 100)"
    return f"IF({offset_hhmm} = 0, {local_ts}, {local_ts} - INTERVAL 1 MINUTE * {offset_minutes})"


def month_number(text: str) -> str:
    """Return the month number, matching the text's first three letters to English month names (case-insensitive)."""
    abbreviation = f"regexp_extract({text}, '[A-Za-z]{{3}}', 0)"
    months = ",".join(month[:3].lower() for month in MONTH_NAMES)
    return f"find_in_set(translate({abbreviation}, '{ascii_uppercase}', '{ascii_lowercase}'), '{months}')"


def parse_mixed_date(text: str) -> str:
    """Parse a numeric or month-name date. Ambiguous day/month order is month-first unless the first number is > 12."""
    month = month_number(text)
    iso_replacements = {
        _MONTH_FIRST: "'$3-$1-$2$4'",
        _DAY_FIRST: "'$3-$2-$1$4'",
        _YEAR_FIRST: "'$1-$2-$3$4'",
        _DAY_THEN_MONTH_NAME: f"concat('$3-', {month}, '-$1$4')",
        _MONTH_NAME_THEN_DAY: f"concat('$3-', {month}, '-$2$4')",
    }
    when_clauses = " ".join(
        f"WHEN {text} RLIKE r'{pattern}' THEN regexp_replace({text}, r'{pattern}', {replacement})"
        for pattern, replacement in iso_replacements.items()
    )
    return f"try_cast(CASE {when_clauses} END AS timestamp_ntz)"


def detect_date_convention(text: str) -> str:
    """Return the day/month order used by ``parse_mixed_date``, for text that it parsed successfully."""
    return f"""CASE
        WHEN {text} RLIKE r'{_MONTH_FIRST}' THEN 'month_first'
        WHEN {text} RLIKE r'{_DAY_FIRST}' THEN 'day_first'
        ELSE 'explicit' END"""


def is_ambiguous_date(text: str) -> str:
    """Check whether swapping day and month would give a different valid date."""
    pattern = rf"^{_MONTH_NUMBER}[/.-]{_MONTH_NUMBER}[/.-]"
    first, second = (
        f"lpad(regexp_extract({text}, r'{pattern}', {group}), 2, '0')"
        for group in (1, 2)
    )
    return f"({first} != {second})"


def from_epoch_nanos(text: str) -> str:
    """Parse a decimal number as Unix epoch nanoseconds, rounded down to microseconds.

    Decimal arithmetic preserves all 19 digits. Values outside the signed 64-bit range become null.
    """
    approx_nanos = f"try_cast({text} AS double)"
    nanos = f"""CASE
        WHEN abs({approx_nanos}) < 1 THEN floor({approx_nanos})
        WHEN abs({approx_nanos}) < 1e19 THEN try_cast(floor(try_cast({text} AS decimal(38, 19))) AS bigint)
        END"""
    return from_epoch_micros(f"bigint(floor({nanos} * 0.001BD))")
