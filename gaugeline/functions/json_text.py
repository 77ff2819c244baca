"""JSON sanitization, plus a fallback decoder for the rare input that Spark's parser rejects.

Spark rejects duplicate keys, very long numbers and nesting deeper than 1,000 levels, all of which are valid JSON.
The fallback decoder is iterative and has none of these limits.
"""

import json
import math
import re

_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_INTEGER = r"-?(?:0|[1-9][0-9]*+)"
_REAL = rf"{_INTEGER}(?=[.eE])(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|NaN|-?Infinity"
_TOKEN = re.compile(
    rf"(?P<s>{_STRING})|(?P<r>{_REAL})|(?P<v>{_INTEGER}|true|false|null)|[][{{}}:,]|(?P<x>[^ \t\r\n])"
)
_VALUE_START_TOKENS = "srv[{"

# A number can only overflow a double if it has a three-digit exponent or more than 200 digits.
_NON_FINITE_HINT_PATTERN = r"NaN|Infinity|[0-9](?:[eE]\+?[0-9]{3}|[0-9]{200})"
_SPLIT_PATTERN = r'(?s)"(?:[^"\\]++|\\.)*+"?|[-+.\w]++|[^"\-+.\w]++'


def split_and_nullify_non_finite(text: str) -> str:
    """Split JSON text into an array of consecutive fragments, replacing non-finite numbers with null."""
    is_non_finite = rf"part RLIKE r'^(?:{_REAL})\z' AND NOT abs(try_cast(part AS double)) < double('inf')"
    parts = f"regexp_extract_all({text}, r'{_SPLIT_PATTERN}', 0)"
    sanitized = f"transform({parts}, part -> IF({is_non_finite}, NULL, part))"
    return f"IF({text} RLIKE r'{_NON_FINITE_HINT_PATTERN}', {sanitized}, array(coalesce({text}, '')))"


def parse_whole(text: str) -> str:
    """Parse JSON into an array whose first element is the variant value, or null unless the entire text parses.

    Spark ignores trailing content. To detect it, append a sentinel that the text cannot contain: its own MD5.
    """
    with_sentinel = f"""try_cast(try_parse_json(concat('[', {text}, ',"', md5({text}), '"]')) AS array<variant>)"""
    is_fully_parsed = (
        f"size(pair) = 2 AND try_cast(get(pair, 1) AS string) = md5({text})"
    )
    return f"get(filter(array({with_sentinel}), pair -> {is_fully_parsed}), 0)"


def decode(text: str) -> dict | list | str | None:
    """Decode JSON, keeping scalars as raw source text and converting non-finite numbers to None.

    For duplicate keys, the last value is kept. Raises ``ValueError`` unless the text is exactly one JSON value.
    """
    stack = [[]]
    expected = _VALUE_START_TOKENS
    key = None
    expects_key = False
    for token in _TOKEN.finditer(text):
        token_type = token.lastgroup or token[0]
        parent = stack[-1]
        if token_type not in expected:
            raise ValueError(f"unexpected text at offset {token.start()}")
        if token_type in ":,":
            expects_key = token_type == "," and isinstance(parent, dict)
            expected = "s" if expects_key else _VALUE_START_TOKENS
            continue
        if token_type == "s" and expects_key:
            key, expected = json.loads(token[0]), ":"
            continue
        if token_type in "]}":
            stack.pop()
        else:
            is_finite = token_type != "r" or math.isfinite(float(token[0]))
            value = {"[": [], "{": {}}.get(token_type, token[0] if is_finite else None)
            if isinstance(parent, dict):
                parent[key] = value
            else:
                parent.append(value)
            if token_type in "[{":
                stack.append(value)
                expects_key = token_type == "{"
                expected = "s}" if expects_key else f"{_VALUE_START_TOKENS}]"
                continue
        expected = (
            "" if len(stack) == 1 else ",}" if isinstance(stack[-1], dict) else ",]"
        )
    if expected:
        raise ValueError("the text ends too early")
    return stack[0][0]


def encode(value: dict | list | str | None) -> tuple[str, int]:
    """Serialize ``decode`` output, returning strict JSON and the count of non-finite numbers replaced with null."""
    parts, stack = [], [value]
    while stack:
        item = stack.pop()
        if isinstance(item, dict):
            members = [
                part
                for key, member in item.items()
                for part in (",", f"{json.dumps(key)}:", member)
            ]
            stack += ["}", *members[:0:-1], "{"]
        elif isinstance(item, list):
            members = [part for member in item for part in (",", member)]
            stack += ["]", *members[:0:-1], "["]
        else:
            parts.append(item)
    return "".join(part or "null" for part in parts), parts.count(None)
