"""Shared helpers for corpus operators: document keys, the word pattern, and joins that apply per-document results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.operators.joins import join_lookup
from gaugeline.operators.stationary import PrepartitionedTable

WORD = r"r'[^\x20\x09-\x0D]+'"

# Struct comparison is null-safe for fields, so this join key also matches documents with a null id.
DOC_KEY = "named_struct('doc_id', CAST(doc_id AS BIGINT), 'text_hash', xxhash64(CAST(text AS STRING)))"
DOC_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


def to_keyed_texts(docs: DataFrame) -> DataFrame:
    """Project ``docs`` to ``doc_key`` and ``text``."""
    return docs.selectExpr(f"{DOC_KEY} AS doc_key", "CAST(text AS STRING) AS text")


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return ``doc_key`` and a ``row`` struct of the input columns, avoiding name clashes with internal columns."""
    return docs.select(F.expr(DOC_KEY).alias("doc_key"), F.struct("*").alias("row"))


def prepare_doc_key_join(texts: DataFrame) -> PrepartitionedTable:
    """Prepare ``texts`` for joining per-document results on ``doc_key`` without shuffling the text."""
    return PrepartitionedTable(texts, ["doc_key"])


def drop_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_key`` is not in ``rejected``, preserving all columns."""
    return (
        prepare_doc_key_join(to_keyed_rows(docs))
        .join(rejected.select("doc_key"), "left_anti")
        .select("row.*")
    )


def filter_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` occurs more than once."""
    duplicate_keys = df.groupBy(key).count().filter("count > 1").select(key)
    return join_lookup(df, duplicate_keys, [key], "left_semi")
