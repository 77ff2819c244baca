"""Regex-based generators of candidate PII spans, and the features used to classify the candidates.

Patterns use possessive quantifiers and match only at the start of a run of their characters. They find the
same matches as the naive patterns, without quadratic time or deep recursion on very long runs.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.functions.text import let

KINDS = ("email", "ip", "card", "phone", "national_id", "iban", "secret")

_CONTEXT_CHARS = 32
_DIGITS = "regexp_replace(value, '[^0-9]', '')"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def luhn_remainder(digits: str) -> str:
    """Return SQL for the Luhn sum of a digit string modulo 10, which is 0 for a valid card number."""
    doubled = "array(0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[ascii(digit) - 48]"
    terms = f"transform(split(reverse({digits}), ''), (digit, i) -> IF(i % 2 = 0, ascii(digit) - 48, {doubled}))"
    return f"aggregate({terms}, 0, (total, term) -> (total + term) % 10)"


def iban_remainder(iban: str) -> str:
    """Return SQL for the mod-97 checksum of an IBAN without spaces, which is 1 for a valid IBAN."""
    step = (
        "(rest * IF(symbol <= '9', 10, 100) + CAST(conv(symbol, 36, 10) AS INT)) % 97"
    )
    return f"aggregate(split(substr({iban}, 5) || left({iban}, 4), ''), 0, (rest, symbol) -> {step})"


_IS_CARD = (
    f"IF(length({_DIGITS}) BETWEEN 12 AND 19, {luhn_remainder(_DIGITS)} = 0, false)"
)
_IS_PHONE = f"length({_DIGITS}) BETWEEN 9 AND 15"
_IS_IPV4 = rf"value RLIKE r'^(?:{_OCTET}\.){{3}}{_OCTET}$'"


class CandidateGenerator(NamedTuple):
    """Generates a candidate for each match of ``pattern`` in texts that pass the cheap SQL prefilter ``needs``.

    ``well_formed`` is a SQL predicate on the matched ``value``. For a base generator it is the only
    acceptance criterion; for the others it is one of the classifier's features.
    """

    kind: str
    pattern: str
    needs: str
    well_formed: str = "true"
    is_base: bool = False


GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "contains(text, '@')",
        is_base=True,
    ),
    CandidateGenerator(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        "has_digit",
        _IS_IPV4,
        is_base=True,
    ),
    CandidateGenerator(
        "card", r"[0-9](?:[ -]?[0-9])++", "has_digit", _IS_CARD, is_base=True
    ),
    CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        "contains(text, '+')",
        _IS_PHONE,
        is_base=True,
    ),
    CandidateGenerator(
        "email",
        r"(?i)(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)*+",
        r"text RLIKE r'[\[(][aA][tT][\])]'",
        r"value RLIKE r'(?i)(?:\.|dot[\])] ?)[a-z]{2,}$'",
    ),
    CandidateGenerator(
        "ip",
        r"(?i)(?<![\w:])(?:[0-9a-f]{0,4}:){2,7}[0-9a-f]{1,4}(?![\w:])",
        "has_digit AND contains(text, ':')",
        "contains(value, '::') OR size(split(value, ':')) = 8",
    ),
    CandidateGenerator(
        "card",
        r"\d(?<!\d\d)(?:\d{12,18}|\d{3}([ .-])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{5}))(?!\d)",
        "has_digit",
        _IS_CARD,
    ),
    CandidateGenerator(
        "phone",
        r"(?=[\d(+])(?<![\d.-])(?:\+\d{1,3}[ .-])?(?:\(\d{2,4}\) ?|\d{3,4}[ .-]?)\d{3,4}[ .-]?\d{4}(?!\d)",
        "has_digit",
        _IS_PHONE,
    ),
    CandidateGenerator(
        "national_id",
        r"\d(?<![\d-]\d)\d\d([ -]?)\d\d\1\d{4}(?![\d-])",
        "has_digit",
        r"NOT value RLIKE r'^(?:000|666|9)|0000$'",
    ),
    CandidateGenerator(
        "iban",
        r"[A-Z](?<!\w\w)[A-Z]\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: \d{1,3})?)\b",
        "has_digit",
        f"""{iban_remainder("replace(value, ' ')")} = 1""",
    ),
    CandidateGenerator(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+\d|AKIA)(?=[\d_-]*+[A-Za-z])[\w-]{8,}+",
        "has_digit OR contains(text, 'AKIA')",
        "value RLIKE '^(?:AKIA|AIza|gh[opsu]_|sk[-_]|xox[abp]-)'",
    ),
)

# Context keywords that precede each kind of PII, and keywords that precede non-PII numbers and codes.
_CONTEXT_KEYWORDS = {
    "email": "e-?mail|contact|write",
    "ip": "ip|host|address|client|from",
    "card": "card|visa|mastercard|amex|credit",
    "phone": "phone|tel|call|mobile|fax",
    "national_id": "ssn|social security|taxpayer",
    "iban": "iban|account|transfer",
    "secret": "token|key|secret|passw(?:or)?d|pwd|bearer|auth",
}
_NON_PII_KEYWORDS = "order|invoice|serial|isbn|version|commit|sha[0-9]*|checksum|tracking|ref|part|time|total|id"


def _preceded_by(keywords: str) -> str:
    """Return SQL that checks whether one of ``keywords`` is among the three words preceding the span."""
    return rf"before RLIKE r'(?i)(?<!\p{{L}})(?:{keywords})(?:[^\p{{L}}\d]+\p{{L}}+){{0,2}}[^\p{{L}}\d]*$'"


FEATURES = {
    **{f"is_{kind}": f"kind = '{kind}'" for kind in KINDS},
    "is_well_formed": "well_formed",
    "n_chars": "length(value)",
    "n_digits": f"length({_DIGITS})",
    "n_capitals": "regexp_count(value, '[A-Z]')",
    "n_small_letters": "regexp_count(value, '[a-z]')",
    "n_separators": "regexp_count(value, '[^A-Za-z0-9]')",
    "n_distinct_chars": "size(array_distinct(split(value, '')))",
    "n_class_changes": "regexp_count(value, '[a-z](?=[A-Z0-9])|[A-Z](?=[0-9])|[0-9](?=[A-Za-z])')",
    "is_hexadecimal": "value RLIKE '^[0-9A-Fa-f-]+$'",
    "has_brackets": "value RLIKE '[(+]'",
    "has_own_cue": " OR ".join(
        f"kind = '{kind}' AND {_preceded_by(cue)}"
        for kind, cue in _CONTEXT_KEYWORDS.items()
    ),
    "has_other_cue": _preceded_by(_NON_PII_KEYWORDS),
    "is_assigned": r"before RLIKE r'[=:] ?[\x22\x27]?$'",
    "is_inside_word": r"before RLIKE r'[\p{L}\d/]\z' OR after RLIKE r'^[\p{L}\d/]'",
}


def _matches_sql(index: int, generator: CandidateGenerator) -> str:
    """Return SQL for a generator's matches in ``text``, with context and end offset from the previous match."""
    pattern = f"r'{generator.pattern}'"
    matches = f"IF({generator.needs}, regexp_extract_all(text, {pattern}, 0), array())"
    gaps = f"IF(size(matches) > 0, split(text, {pattern}), NULL)"
    match_structs = f"""transform(matches, (value, i) -> struct({index} AS generator, i AS match_no, value,
        length(gaps[i]) + length(value) AS advance, right(gaps[i], {_CONTEXT_CHARS}) AS before,
        left(gaps[i + 1], {_CONTEXT_CHARS}) AS after))"""
    return let("matches", matches, let("gaps", gaps, match_structs))


def _case_by_generator(field: str, to_sql: Callable = str) -> str:
    cases = (
        f"WHEN {index} THEN {to_sql(getattr(generator, field))}"
        for index, generator in enumerate(GENERATORS)
    )
    return f"CASE generator {' '.join(cases)} END AS {field}"


def find_candidate_spans(texts: DataFrame) -> DataFrame:
    """Return the candidate spans in ``text``, deduplicated per ``doc_key``. Spans may overlap.

    Each row has ``kind``, ``start`` and ``end`` in code points, ``is_base``, and the ``FEATURES`` columns.
    Malformed matches from base generators are dropped.
    """
    match_arrays = ", ".join(
        _matches_sql(index, generator) for index, generator in enumerate(GENERATORS)
    )
    matches = let("has_digit", "text RLIKE '[0-9]'", f"concat({match_arrays})")
    match_window = Window.partitionBy("doc_key", "generator").orderBy("match_no")
    case_exprs = (
        _case_by_generator("kind", repr),
        _case_by_generator("is_base"),
        _case_by_generator("well_formed"),
    )
    features = (
        f"IF(is_base, 0, least(CAST({sql} AS INT), 255)) AS {name}"
        for name, sql in FEATURES.items()
    )
    return (
        texts.selectExpr("doc_key", "coalesce(text, '') AS text")
        .selectExpr("doc_key", f"inline({matches})")
        .distinct()
        .withColumn("end", F.sum("advance").over(match_window))
        .selectExpr("*", *case_exprs)
        .filter("NOT is_base OR well_formed")
        .selectExpr(
            "doc_key",
            "kind",
            "end - length(value) AS start",
            "end",
            "is_base",
            *features,
        )
    )
