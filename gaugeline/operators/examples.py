"""Collect the first few distinct examples of each ambiguous timestamp shape as a bounded, mergeable summary.

A value in the global first three is also in the first three of the partition that holds its first
occurrence. Each block or task therefore emits at most three candidates per shape, regardless of cardinality,
and merging them gives exactly the same result as ranking every value.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.text import let
from gaugeline.functions.time_text import AMBIGUOUS_SHAPES, classify_shape
from gaugeline.operators.cleaning import (
    with_declared_layouts,
    with_parsed_time,
    with_time_text,
)
from gaugeline.operators.ordering import top_n_per_group
from gaugeline.operators.quality import with_shape

EXAMPLES_PER_SHAPE = 3


def first_examples_sql(texts_sql: str) -> str:
    """Return SQL for the candidates in an array of trimmed strings, with their position as ``first_seen``."""
    classified_sql = f"transform(array_distinct(texts), one -> struct({classify_shape('one')} AS shape, one AS example))"
    shape_slices = (
        f"slice(filter(shaped, it -> it.shape = '{shape}'), 1, {EXAMPLES_PER_SHAPE})"
        for shape in AMBIGUOUS_SHAPES
    )
    candidate_sql = (
        "struct(it.shape, it.example, array_position(texts, it.example) AS first_seen)"
    )
    return let(
        "texts",
        texts_sql,
        let(
            "shaped",
            classified_sql,
            f"transform({' || '.join(shape_slices)}, it -> {candidate_sql})",
        ),
    )


def _filter_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    candidates = []
    for batch in batches:
        combined = pa.concat_batches([*candidates, batch])
        combined = combined.sort_by(
            [("first_seen", "ascending"), ("example", "ascending")]
        )
        distinct_pdf = (
            combined.select(["shape", "example"]).to_pandas().drop_duplicates()
        )
        candidates = [
            combined.take(
                distinct_pdf.groupby("shape").head(EXAMPLES_PER_SHAPE).index.to_numpy()
            )
        ]
    yield from candidates


def select_candidates_per_partition(raw_df: DataFrame, order_col: str) -> DataFrame:
    """Return each partition's candidate examples, with their minimum ``order_col`` as ``first_seen``."""
    ambiguous_df = with_shape(with_time_text(raw_df)).where(
        f"shape IN {AMBIGUOUS_SHAPES}"
    )
    examples_df = ambiguous_df.select(
        "shape",
        F.col("time_text").alias("example"),
        F.col(order_col).alias("first_seen"),
    )
    return examples_df.mapInArrow(_filter_candidates, examples_df.schema)


def merge_candidates(
    candidates: DataFrame,
    by: Sequence[str] = (),
    is_epoch_col: str | None = None,
    layouts: Sequence[str] = (),
) -> DataFrame:
    """Return each shape's examples with their 1-based ``position`` and parsed timestamp ``read_as``."""
    parsed_df = with_parsed_time(
        candidates.withColumn("raw_timestamp", F.col("example")), is_epoch_col
    )
    distinct_examples = (
        (with_declared_layouts(parsed_df, layouts) if layouts else parsed_df)
        .groupBy(*by, "shape", "example")
        .agg(
            F.expr("min(first_seen) AS first_seen"),
            F.expr("min(parsed_time) AS read_as"),
        )
    )
    top_examples = top_n_per_group(
        distinct_examples, [*by, "shape"], ["first_seen", "example"], EXAMPLES_PER_SHAPE
    )
    return top_examples.select(*by, "shape", "position", "example", "read_as")
