"""SQL expressions for parsing CSV text stored in a column.

Dialect: comma-separated UTF-8 with LF, CRLF or CR line endings. A field that starts with a double
quote may contain commas, line breaks and escaped (doubled) quotes; elsewhere a quote is a literal. Lines
containing only spaces and tabs are skipped. Spark's CSV reader is unsuitable here: it cannot read bytes
from a column, skips file names that start with ``_``, and cannot split files with quoted line breaks.

The regex quantifiers never backtrack, so matching runs in linear time and cannot overflow the stack.
"""

# Cell values treated as null, in addition to the empty string.
MISSING_TOKENS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_QUOTED_CONTENT = r'(?>[^"]+|"")*+'
_UNQUOTED_CONTENT = r"(?>[^,\r\n]*)"
_BLANK_LINES = r"(?:[ \t]*+[\r\n])*+"

# On an unterminated quote, _FIELD consumes the rest of the text, while _CLOSED_FIELD does not match.
_FIELD = rf'(?:"{_QUOTED_CONTENT}"?)?+{_UNQUOTED_CONTENT}'
_CLOSED_FIELD = rf'(?>"{_QUOTED_CONTENT}"|(?!")){_UNQUOTED_CONTENT}'

_LINE_WITHOUT_QUOTES = r'(?>[^"\r\n]*)(?!")'
_NEXT_RECORD = (
    rf"{_BLANK_LINES}(?![ \t]*+\z)({_LINE_WITHOUT_QUOTES}|{_FIELD}(?:,{_FIELD})*+)"
)

# Matches from an arbitrary file offset up to a guaranteed record boundary. An undoubled quote after an ordinary
# character either closes a field or is a literal, so the text after it is always outside quotes.
RECORD_BOUNDARY_PATTERN = (
    rf'(?s)^(?>.*?[^",\r\n]"(?!")){_UNQUOTED_CONTENT}(?:,{_CLOSED_FIELD})*+[\r\n]'
)


def strip_bom(text: str) -> str:
    """Remove a leading byte-order mark."""
    return rf"IF(startswith({text}, '\ufeff'), substr({text}, 2), {text})"


def has_quote(text: str) -> str:
    """Check whether the text contains a double quote."""
    return f"""contains({text}, '"')"""


def extract_first_record(text: str) -> str:
    """Return the first raw record, or an empty string if there is none."""
    return f"regexp_extract({text}, r'^{_NEXT_RECORD}', 1)"


def records(text: str) -> str:
    """Split the text into an array of raw records."""
    return rf"regexp_extract_all({text}, r'\G{_NEXT_RECORD}', 1)"


def first_record_end_offset(text: str) -> str:
    """Return the byte offset of the end of a file's first record, or 0 if there is none."""
    return rf"octet_length(regexp_extract({text}, r'^\x{{FEFF}}?+{_NEXT_RECORD}', 0))"


def ends_inside_quotes(text: str) -> str:
    """Check whether text starting at a record boundary ends inside a quoted field."""
    closed_fields_pattern = rf"^{_CLOSED_FIELD}(?:[,\r\n]{_CLOSED_FIELD})*+\z"
    return f"({has_quote(text)} AND {text} NOT RLIKE r'{closed_fields_pattern}')"


def fields(record: str) -> str:
    """Split a record into an array of raw fields, preserving quotes."""
    quote_aware_split = rf"regexp_extract_all(',' || {record}, r'\G,({_FIELD})', 1)"
    return f"IF({has_quote(record)}, {quote_aware_split}, split({record}, ','))"


def count_fields(record: str) -> str:
    """Count the fields in a record, splitting it only if it contains quotes."""
    comma_count = f"octet_length({record}) - octet_length(replace({record}, ','))"
    return f"IF({has_quote(record)}, size({fields(record)}), {comma_count} + 1)"


def unquote(field: str) -> str:
    """Remove a field's enclosing quotes and unescape doubled quotes."""
    quoted_pattern = rf'^"({_QUOTED_CONTENT})"?'
    unescaped = (
        f"""replace(regexp_extract({field}, r'{quoted_pattern}', 1), '""', '"')"""
    )
    suffix = f"regexp_replace({field}, r'{quoted_pattern}', '')"
    return f"""IF(startswith({field}, '"'), {unescaped} || {suffix}, {field})"""


def has_value(cell: str) -> str:
    """Check that an unquoted cell is neither empty nor in ``MISSING_TOKENS``. Null if the cell is absent."""
    return f"({cell} NOT IN {('', *MISSING_TOKENS)})"
