"""Small synthetic corpora for the tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.storage import create_local_df

# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMNS = (
    "doc_key",
    "row",
    "count",
    "salt",
    "words",
    "lines",
    "spans",
    "score",
    "position",
    "size",
    "origin",
    "seed",
    "group",
    "levels",
    "vector",
    "token_ids",
)

_SYLLABLES = "ba ke li mo nu pa re si to vu wä xé yo za".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate a line of random words whose phrases are unlikely to repeat, within it or across seeds."""
    rng = random.Random(seed)
    return (
        " ".join(
            "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
            for _ in range(n_words)
        )
        + "."
    )


EDGE_CASE_DOCUMENTS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\v\f\n"),
    (9004, "Word"),
    (9005, "two\N{NO-BREAK SPACE}Words 😀İß ▁ \0 ﬁ"),
    (None, None),
    (None, generate_text(901, 60)),
    (None, generate_text(902, 60)),
    (9006, generate_text(903, 70)),
    (9006, generate_text(903, 70)),
    (9007, generate_text(904, 55)),
    (9007, generate_text(905, 55)),
    (-9008, "ha " * 400),
    (2**62, generate_text(906, 30_000)),
]


def make_documents_df(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns that expose column name collisions."""
    return (
        create_local_df(spark, list(rows), schema)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))
        .repartition(3)
    )
