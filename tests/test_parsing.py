"""Reading times, numbers, ids and parameters from text. The faulty texts are made up for the tests."""

import random
from datetime import datetime

from gaugeline.functions.time_text import from_epoch_nanos
from gaugeline.operators import cleaning
from gaugeline.storage import create_local_df
from tests.brute_force.text import parse_epoch, parse_number, parse_time
from tests.support import collect_rows

JUNE_FIRST = datetime(2026, 6, 1)
TIMESTAMP_CASES = {
    "2026-06-01": ("iso8601", JUNE_FIRST),
    "\N{IDEOGRAPHIC SPACE}2026-06-01T00:00:00z\n": ("iso8601", JUNE_FIRST),
    "2026-06-01T05:30+05:30": ("iso8601", JUNE_FIRST),
    "2026-05-31 20:30:00  -0330": ("iso8601", JUNE_FIRST),
    "2026-05-31T23:30-00:30": ("iso8601", JUNE_FIRST),
    "2026-06-01T00:00:00.0000019   Z": ("iso8601", JUNE_FIRST.replace(microsecond=1)),
    "2025-03-09T02:30:00": ("iso8601", datetime(2025, 3, 9, 2, 30)),
    "2026-02-30": ("iso8601", None),
    "2026-06-01T24:00": ("iso8601", None),
    "2026-06-01T23:59:60": ("iso8601", None),
    "2026-06-01Z": ("iso8601", None),
    "0000-01-01": ("iso8601", None),
    "01/02/2026": ("day_month_ambiguous", datetime(2026, 1, 2)),
    "13.2-2026 7:05": ("day_month_ambiguous", datetime(2026, 2, 13, 7, 5)),
    "14/13/2026": ("day_month_ambiguous", None),
    "1/2/26": ("day_month_ambiguous", None),
    "2026/6/1": ("other_text", JUNE_FIRST),
    "1 JUN 2026": ("other_text", JUNE_FIRST),
    "june 1, 2026 0:00:00": ("other_text", JUNE_FIRST),
    "1 Sept 2026": ("other_text", None),
    "12:30": ("other_text", None),
    "２０２６-06-01": ("other_text", None),
    "1780000000": ("numeric", None),
    "NaT": ("blank", None),
    " ": ("blank", None),
    None: ("blank", None),
}


def make_string_df(spark, texts, column_name):
    return create_local_df(spark, [(text,) for text in texts], f"{column_name} string")


def generate_mutations(texts, alphabet, count):
    """Return variants of ``texts`` with up to three characters randomly inserted, replaced or removed."""
    rng = random.Random(1)
    mutations = set()
    for text in rng.choices(texts, k=count):
        for _ in range(rng.randint(1, 3)):
            index = rng.randint(0, len(text))
            text = (
                text[:index]
                + rng.choice(["", *alphabet])
                + text[index + rng.randint(0, 1) :]
            )
        mutations.add(text)
    return mutations


def test_fuzzed_timestamps_match_brute_force(spark):
    texts = generate_mutations(
        [text for text in TIMESTAMP_CASES if text], "0112 -+:/.,TZ\t", 20_000
    )
    parsed_df = cleaning.with_parsed_time(make_string_df(spark, texts, "raw_timestamp"))
    actual = dict(collect_rows(parsed_df.select("raw_timestamp", "parsed_time")))
    assert actual == {text: parse_time(text) for text in texts}


def test_numbers_match_brute_force(spark):
    edge_cases = [
        "5.",
        ".5",
        "007",
        " -1e3\t",
        "1e999",
        "+INF",
        "-Infinity",
        "nan",
        "4d",
        "0x1p3",
        "1_0",
        "1\xa0",
    ]
    texts = {None, *edge_cases, *generate_mutations(edge_cases, "019.eE+- f\x85", 5000)}
    parsed_df = cleaning.with_parsed_number(make_string_df(spark, texts, "raw_reading"))
    assert dict(collect_rows(parsed_df)) == {text: parse_number(text) for text in texts}


def test_epoch_parsing_preserves_precision_and_rounds_down(spark):
    texts = [
        *(
            "1750000000",
            "1744260604000000999",
            "1.744260604000001e18",
            "999.9",
            "5.",
            "+.5",
        ),
        *("-1", "-1000", "-1000.5", "-1e-30", "1e400"),
        *(str(limit) for limit in (2**63 - 1, 2**63, -(2**63), -(2**63) - 1)),
    ]
    parsed_df = make_string_df(spark, texts, "text").selectExpr(
        "text", from_epoch_nanos("text")
    )
    assert dict(collect_rows(parsed_df)) == {text: parse_epoch(text) for text in texts}
