"""Arithmetic on ``TIMESTAMP_NTZ`` values interpreted as UTC.

``timestampdiff``, ``date_trunc`` and ``date_format`` convert through the session time zone and give
wrong results around DST transitions. These helpers are independent of the session time zone.
"""

from datetime import datetime

# Half-open range [start, end) of timestamps accepted as real measurements.
PLAUSIBLE_RANGE = ("1900-01-01T00:00:00", "2200-01-01T00:00:00")

MICROS_PER_HOUR = 3_600_000_000

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def timestamp_literal(iso: str) -> str:
    """Convert an ISO date or timestamp string to a ``TIMESTAMP_NTZ`` literal."""
    return f"TIMESTAMP_NTZ '{datetime.fromisoformat(iso)}'"


def hours_interval(hours: int) -> str:
    """Return an interval literal for the given number of hours."""
    return f"INTERVAL {hours:d} HOURS"


def is_plausible(time: str) -> str:
    """Check whether a timestamp is within ``PLAUSIBLE_RANGE``."""
    start, end = map(timestamp_literal, PLAUSIBLE_RANGE)
    return f"({time} >= {start} AND {time} < {end})"


def micros_between(start: str, end: str) -> str:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return f"(({end} - {start}) div {_MICROSECOND})"


def days_between(start: str, end: str) -> str:
    """Return the fractional days from ``start`` to ``end``."""
    return f"({micros_between(start, end)} / {24 * MICROS_PER_HOUR})"


def epoch_micros(time: str) -> str:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(_EPOCH, time)


def from_epoch_micros(micros: str) -> str:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return f"({_EPOCH} + {_MICROSECOND} * ({micros}))"


def period_start(time: str, width_hours: int | str) -> str:
    """Return the start of the midnight-aligned tumbling window that contains a timestamp."""
    if isinstance(width_hours, int):
        # window() drops null timestamps, but Spark still treats its start as nullable. Without the coalesce,
        # null filters would be pushed down into only some branches of a plan, preventing scan reuse.
        return f"coalesce(window({time}, '{width_hours} hours').start, {_EPOCH})"
    micros = epoch_micros(time)
    return from_epoch_micros(
        f"{micros} - pmod({micros}, {width_hours} * {MICROS_PER_HOUR})"
    )


def week_start(time: str) -> str:
    """Truncate a timestamp to Monday 00:00 of its week. The 4-day offset is because the epoch was a Thursday."""
    return f"window({time}, '7 days', '7 days', '4 days').start"


def format_iso(time: str) -> str:
    """Format as ``YYYY-MM-DDTHH:MM:SS``, with six fractional digits unless they are all zero."""
    text = f"replace(string({time}), ' ', 'T')"
    return (
        f"IF(contains({text}, '.'), rpad({text}, instr({text}, '.') + 6, '0'), {text})"
    )
