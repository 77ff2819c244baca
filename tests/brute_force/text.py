"""Pure-Python reference parsers for timestamps, numbers, IDs and CSV."""

import calendar
import math
import re
from datetime import datetime, timedelta
from fractions import Fraction

from gaugeline.functions.text import WHITE_SPACE

DECIMAL = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", re.ASCII)

_MONTHS = {
    name.lower(): number
    for names in (calendar.month_name, calendar.month_abbr)
    for number, name in enumerate(names)
}
_TIME_PATTERN = r"( (?P<H>\d\d?):(?P<M>\d\d)(:(?P<S>\d\d))?)?"
_TIMESTAMP_PATTERNS = (
    r"(?P<y>\d{4})-(?P<m>\d\d)-(?P<d>\d\d)([T ](?P<H>\d\d):(?P<M>\d\d)(:(?P<S>\d\d)(\.(?P<f>\d+))?)?"
    r" *([Zz]|(?P<sign>[+-])(?P<zh>[01]\d|2[0-3]):?(?P<zm>[0-5]\d))?)?",
    r"(?P<a>\d\d?)[/.-](?P<b>\d\d?)[/.-](?P<y>\d{4})" + _TIME_PATTERN,
    r"(?P<y>\d{4})/(?P<m>\d\d?)/(?P<d>\d\d?)" + _TIME_PATTERN,
    r"(?P<d>\d\d?) (?P<name>[A-Za-z]+) (?P<y>\d{4})" + _TIME_PATTERN,
    r"(?P<name>[A-Za-z]+) (?P<d>\d\d?), (?P<y>\d{4})" + _TIME_PATTERN,
)


def trim_whitespace(text: str | None) -> str:
    return (text or "").strip(WHITE_SPACE)


def parse_time(text: str | None) -> datetime | None:
    matches = (
        re.fullmatch(pattern, trim_whitespace(text), re.ASCII)
        for pattern in _TIMESTAMP_PATTERNS
    )
    if not (match := next(filter(None, matches), None)):
        return None
    fields = match.groupdict(default="0")
    if "a" in fields:
        fields["m"], fields["d"] = (
            (fields["b"], fields["a"])
            if int(fields["a"]) > 12
            else (fields["a"], fields["b"])
        )
    if "name" in fields:
        fields["m"] = _MONTHS.get(fields["name"].lower(), 0)
    offset = timedelta(hours=int(fields.get("zh", 0)), minutes=int(fields.get("zm", 0)))
    try:
        local_time = datetime(
            *(int(fields[key]) for key in "ymdHMS"),
            int(fields.get("f", "").ljust(6, "0")[:6]),
        )
    except ValueError:
        return None
    return local_time + offset if fields.get("sign") == "-" else local_time - offset


def parse_epoch(text: str | None) -> datetime | None:
    if (
        text is None
        or not -(2**63) <= (nanos := Fraction(trim_whitespace(text))) < 2**63
    ):
        return None
    return datetime(1970, 1, 1) + timedelta(microseconds=math.floor(nanos / 1000))


def parse_number(text: str | None) -> float | None:
    text = (text or "").strip(" \t\n\v\f\r")
    is_number = DECIMAL.fullmatch(text) or re.fullmatch(r"(?ai)[+-]?inf(inity)?", text)
    return float(text) if is_number else None


def clean(record: tuple, is_epoch: bool = False) -> tuple | None:
    """Parse a record of three strings into ``(time, id, value)``, or return None if it is invalid."""
    time = (parse_epoch if is_epoch else parse_time)(record[0])
    key = trim_whitespace(record[1])
    value = parse_number(record[2])
    if (
        time is None
        or not 1900 <= time.year < 2200
        or value is None
        or math.isinf(value)
    ):
        return None
    return time, "(unknown)" if key in ("", "nan") else key, value


def split_csv(text: str) -> list[list[str]] | None:
    """Split CSV text into records, or return None if a quoted field is unterminated."""
    records = []
    record = []
    field = ""
    line = ""
    state = "start"
    for character in text + "\n":
        if state == "quoted":
            state, field = (
                ("closed", field) if character == '"' else (state, field + character)
            )
        elif character == '"' and state != "plain":
            state, field = "quoted", field + '"' * (state == "closed")
        elif character in ",\r\n":
            record = [*record, field]
            field = ""
            state = "start"
            if character != ",":
                records += [record] if line.strip(" \t") else []
                record, line = [], ""
                continue
        else:
            state, field = "plain", field + character
        line += character
    return None if state == "quoted" else records
