"""Helpers for SQL quoting, variable binding, whitespace trimming and instrument id normalization."""

# The characters with the Unicode White_Space property, and their ASCII subset.
ASCII_WHITE_SPACE = "\t\n\v\f\r "
WHITE_SPACE = (
    ASCII_WHITE_SPACE
    + "\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Trimmed ids treated as missing, and the placeholder id assigned to those rows.
MISSING_IDS = ("", "nan")
UNKNOWN_ID = "(unknown)"


def quote_identifier(name: str) -> str:
    """Escape and quote a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def quote_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def let(name: str, value: str, body: str) -> str:
    """Return SQL for ``body`` with ``name`` bound to ``value``, which is evaluated once per row.

    An intermediate column is not enough: the optimiser may inline it into a lambda and evaluate it per element.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def last_bytes(text: str, n_bytes: int | str) -> str:
    """Return the last ``n_bytes`` bytes, for matching against ASCII. ``right`` would scan the string twice."""
    return f"string(substr(binary({text}), -({n_bytes})))"


def strip(text: str, characters: str = WHITE_SPACE) -> str:
    """Remove leading and trailing whitespace. Spark's built-in ``trim`` only removes spaces."""
    # Fast path: nearly all values start and end with visible ASCII, and checking that is cheaper than trimming.
    is_trimmed = f"{text} >= '!' AND {text} <= '~' AND substr(binary({text}), -1) BETWEEN X'21' AND X'7E'"
    return f"IF({is_trimmed}, {text}, btrim({text}, '{characters}'))"


def is_missing_id(trimmed_id: str) -> str:
    """Check whether a trimmed id is null or in ``MISSING_IDS``."""
    return f"({trimmed_id} IS NULL OR {trimmed_id} IN {MISSING_IDS})"


def id_or_unknown(trimmed_id: str) -> str:
    """Return the trimmed id, or ``UNKNOWN_ID`` if it is missing."""
    return f"coalesce(IF({trimmed_id} IN {MISSING_IDS}, NULL, {trimmed_id}), '{UNKNOWN_ID}')"
