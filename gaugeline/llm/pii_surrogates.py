"""Generate labelled sentences with synthetic PII and hard negatives, for training when a corpus has no labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.llm.pii_candidates import iban_remainder, luhn_remainder
from gaugeline.operators.ordering import top_n_per_group

# Template placeholders: # any digit, % a digit from 2 to 8, ~ a hex digit, ^ a lowercase letter, * a letter or
# digit, & an uppercase letter or digit, $ a base-32 digit, ! a Luhn check digit, and ?? the IBAN check digits.
_LETTERS = "abcdefghijklmnopqrstuvwxyz"
_DIGITS = "0123456789"
_ALPHABETS = {
    "#": _DIGITS,
    "%": _DIGITS[2:9],
    "~": _DIGITS + _LETTERS[:6],
    "^": _LETTERS,
    "*": _DIGITS * 2 + _LETTERS + _LETTERS.upper(),
    "&": _DIGITS * 2 + _LETTERS.upper(),
    "$": _DIGITS[2:8] + _LETTERS.upper(),
}
_CARD_TEMPLATES = (
    "%##############!|%### #### #### ###!|%###-####-####-###!|%###.####.####.###!"
    "|37## ###### ####!|4###########!"
)
_HEX_TEMPLATES = "|".join("~" * length for length in (24, 32, 40, 64))
_SHORT_CODE_TEMPLATES = "|".join(
    placeholder * length for placeholder in "~*" for length in (8, 12, 18)
)
_NON_PII_PREFIXES = "order |invoice no. |serial: |tracking number |ref |part |id="

# Each entry holds the kind (None for a hard negative), its value templates and its context prefixes.
# Alternatives are pipe-separated, and an empty prefix gives a value with no context keyword.
_SURROGATE_TEMPLATES = (
    (
        "email",
        "^^^^^ [at] ^^^^^^ [dot] ^^^|^^^.^^^^^(at)^^^^^.^^|^^^^## (at) ^^^^^^^^ (dot) ^^^",
        "|contact |e-mail: ",
    ),
    (
        "ip",
        "2001:db8:~~~:~~~~:~~:~~~~:~~~:~~~#|2001:db8::~~~#|fe80::~~~~:~~~:~~~~:~~#",
        "|client |IP address: ",
    ),
    ("card", _CARD_TEMPLATES, "||card |Visa: |credit card number "),
    ("card", "%##############!", "|17 |555-0134 "),
    (
        "card",
        "%### #### #### ####|%###############",
        "card |Visa: |credit card number ",
    ),
    (
        "phone",
        "(%##) %##-####|%##-%##-####|%##.%##.####|0%# #### ####|+% (%##) %##-####|+%# %## ### ####",
        "||call |Tel: ",
    ),
    ("phone", "%#########|0%#########", "call |Tel: |phone number |mobile "),
    ("national_id", "%##-%#-%###", "|SSN |social security number: "),
    ("national_id", "%##%#%###|%## %# %###", "SSN |social security number: |taxpayer "),
    (
        "iban",
        "DE??##################|FR?? #### #### #### #### #### ###|GB?? WXYZ #### #### #### ##",
        "|IBAN |account: ",
    ),
    (
        "secret",
        f"{_HEX_TEMPLATES}|{'*' * 24}|{'*' * 44}",
        'token = "|api_key: |Bearer |SECRET=|password is |"key": "',
    ),
    ("secret", _SHORT_CODE_TEMPLATES, 'password=|Password: |pwd = "|token=|secret: '),
    (
        "secret",
        f"AKIA{'$' * 16}|ghp_{'*' * 36}|sk-{'*' * 32}|xoxb-##########-{'*' * 24}",
        '|token = "|key: ',
    ),
    (
        None,
        "%###############|%### #### #### ####|%###-####-####-####|978##########",
        f"||||||||{_NON_PII_PREFIXES}",
    ),
    (
        None,
        f"{_SHORT_CODE_TEMPLATES}|^^^^^^^##|&&&&-&&&&&",
        f"||||commit |name=|the key to |{_NON_PII_PREFIXES}",
    ),
    (None, "%###############|%############|%#################", ""),
    (None, "%##############!|%##-%##-####|%##-%#-%###", _NON_PII_PREFIXES),
    (
        None,
        f"1#########|%#########|%########|%##########|%###########|{'#' * 22}",
        f"||||time |total |{_NON_PII_PREFIXES}",
    ),
    (None, "1#:%#:%#|~~:~#:~~:~~:~#:~~|#:##:#", "|time |from "),
    (None, "^^^^ (at) ^^^^^|^^^^^^^ [at] ^^^^", "|write "),
    (None, f"XK##{'&' * 14}|RR## #### #### ####", f"|{_NON_PII_PREFIXES}"),
    (
        None,
        f"{_HEX_TEMPLATES}|~~~~~~~~-~~~~-4~~~-~~~~-~~~~~~~~~~~~",
        '||commit |sha256: |checksum = "|id=',
    ),
    (
        None,
        "^^^^^^-^^^^^-^^^^^^^-20##|^^^^^^^_^^^^^^^^_^^^^#|^^^^^^^^^^^^^^^^^^^^##",
        "|see /|name = |version ",
    ),
)


def _string_array_literal(values) -> str:
    return f"array({', '.join(f'{value!r}' for value in values)})"


def _choose_by_hash(choices: str, salt: str) -> str:
    return f"{choices}[CAST(pmod(xxhash64(id, {salt}), size({choices})) AS INT)]"


def generate_surrogate_examples(spark: SparkSession, count: int = 6000) -> DataFrame:
    """Generate ``count`` deterministic rows of ``doc_id``, ``text`` and ground-truth ``spans``."""
    template_structs = ", ".join(
        f"struct({repr(kind) if kind else 'NULL'} AS kind, {_string_array_literal(templates.split('|'))} AS layouts, "
        f"{_string_array_literal(prefixes.split('|'))} AS leads)"
        for kind, templates, prefixes in _SURROGATE_TEMPLATES
    )
    placeholder_cases = " ".join(
        f"WHEN {placeholder!r} THEN substr({alphabet!r}, 1 + CAST(pmod(xxhash64(id, i), {len(alphabet)}) AS INT), 1)"
        for placeholder, alphabet in _ALPHABETS.items()
    )
    luhn = luhn_remainder("regexp_replace(drawn, '[^0-9]', '') || '0'")
    iban = iban_remainder("translate(drawn, '? ', '0')")
    openings = _string_array_literal(
        ["", "As we said, the ", "It was noted on the page.\n", "and so ", "| "]
    )
    closings = _string_array_literal(["", ".", " and so on", ", as before", '" ', "\n"])
    should_uppercase = "pmod(xxhash64(id, 'case'), 8) = 0 AND NOT contains(drawn, '-')"
    return (
        spark.range(count, numPartitions=2)
        .selectExpr(
            "id",
            f"inline(array(array({template_structs})[CAST(id % {len(_SURROGATE_TEMPLATES)} AS INT)]))",
        )
        .selectExpr(
            "id",
            "kind",
            f"""{_choose_by_hash(openings, "'opening'")} || {_choose_by_hash("leads", "'lead'")} AS lead""",
            f"""array_join(transform(split({_choose_by_hash("layouts", "'layout'")}, ''),
                (mark, i) -> CASE mark {placeholder_cases} ELSE mark END), '') AS drawn""",
        )
        .selectExpr(
            "*",
            f"""lead || CASE WHEN contains(drawn, '!') THEN replace(drawn, '!', string((10 - {luhn}) % 10))
                WHEN contains(drawn, '??') THEN replace(drawn, '??', lpad(string(98 - {iban}), 2, '0'))
                ELSE drawn END || {_choose_by_hash(closings, "'closing'")} AS sentence""",
        )
        .selectExpr(
            "id AS doc_id",
            f"IF({should_uppercase}, upper(sentence), sentence) AS text",
            """IF(kind IS NULL, array(),
                array(struct(kind, length(lead) AS start, length(lead) + length(drawn) AS end))) AS spans""",
        )
    )


def inject_into_passages(
    examples: DataFrame, docs: DataFrame, max_passages: int = 3000
) -> DataFrame:
    """Insert the first rows of ``generate_surrogate_examples`` into up to ``max_passages`` corpus passages.

    Each example goes in the middle of its passage. Passages are sampled by hash from those that contain only
    plain words, so they introduce no unlabelled PII.
    """
    words_pattern = r"((?:\p{L}{1,30}+[,.]?\s){6})"
    context_exprs = (
        rf"regexp_extract(text, r'(?<!\S){words_pattern}{words_pattern}', {group})"
        for group in (1, 2)
    )
    passages = (
        docs.selectExpr(*context_exprs).toDF("before", "after").filter("before != ''")
    )
    sampled = top_n_per_group(
        passages, (), [F.xxhash64("before", "after")], max_passages
    )
    offset = "coalesce(length(before), 0)"
    shifted_span = (
        f"struct(span.kind, span.start + {offset} AS start, span.end + {offset} AS end)"
    )
    return examples.join(sampled, F.expr("doc_id = position - 1"), "left").selectExpr(
        "doc_id",
        "coalesce(concat(before, text, ' ', after), text) AS text",
        f"transform(spans, span -> {shifted_span}) AS spans",
    )
