"""Corpus pipeline: filter toxic documents, deduplicate, decontaminate against benchmarks, then tokenize.

Every stage takes the Spark session, the previous stage's output and the directory of the source tables.
All but the last preserve the input columns, regardless of their names. Empty input yields empty output,
and very long texts are never truncated for filtering or tokenization.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.llm import (
    decontamination,
    line_dedup,
    queries,
    segmentation,
    simhash,
    toxicity,
)
from gaugeline.sources.tables import load_table
from gaugeline.storage import materialize, new_scratch_path, scratch_scope


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or higher, using a model trained on the stored labels.

    Null and empty texts are kept. Duplicate rows are kept or dropped together. Long texts are tagged in chunks.
    """
    return toxicity.drop_toxic(docs, queries.train_toxicity_model(spark, sf_dir))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, and drop documents this leaves with no words.

    ``n_chars`` is recomputed. Null texts, empty texts and duplicate rows are kept. Lines of any length are
    compared, and texts that share an id are ordered by hash.
    """
    deduped_df = line_dedup.drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each SimHash cluster, breaking ties by text hash.

    The previous stage strips the lines that near-duplicates share, so documents are first clustered by their
    original text, and the remaining ones again by their current text. Null and empty texts form one cluster,
    duplicate rows collapse to one, and long texts are fingerprinted in chunks.
    """
    match_params = {"shingle_words": 3, "max_distance": 3}
    first_pass_df = simhash.drop_near_duplicate_remnants(
        docs, load_table(spark, sf_dir, "documents"), **match_params
    )
    return simhash.drop_near_duplicates(materialize(first_pass_df), **match_params)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing at least 80% of a benchmark item's five-word shingles, or all of a shorter item.

    Null and empty texts are kept. Duplicate rows are kept or dropped together. Long texts are searched in full.
    """
    return decontamination.decontaminate(docs, load_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample two distinct segmentations per document. A null or empty text gets one, with no token ids.

    Duplicate rows get identical samples, sampling noise breaks all ties, and long texts are encoded in chunks.
    """
    return segmentation.sample_segmentations(docs, queries.load_default_vocabulary())


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each output as Parquet for the next stage."""
    docs = load_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        result_path = new_scratch_path(spark)
        with scratch_scope(spark):
            docs = materialize(stage(spark, docs, sf_dir), result_path)
    return docs
