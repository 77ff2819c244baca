"""Detect benchmark items in documents using a size-partitioned MinHash containment search.

An item's containment in a document is the fraction of its distinct word shingles that occur in the document.
A short item in a long document has a Jaccard similarity near zero, so no single signature length suits
all sizes. Items and documents are therefore partitioned by shingle count, in powers of two:

- An item's signature is its bottom-k MinHash. k is derived from its partition's upper size bound and exceeds
  the number of shingles that a matching document may be missing, so there are no false negatives.
- A document's sketch holds its smallest hashes, up to the largest signature value among the item
  partitions that a document in its size partition could contain.

An item with fewer words than the shingle width becomes a single, narrower shingle. Such items are partitioned
separately, and each document has one sketch per shingle width in use.

Candidate pairs that share enough MinHash values are verified against their full shingle sets.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from gaugeline.functions.text import let
from gaugeline.llm.corpus import prepare_doc_key_join, drop_documents, to_keyed_texts
from gaugeline.operators.cleaning import block_filter_pushdown
from gaugeline.operators.joins import join_lookup
from gaugeline.storage import materialize

# Scripts that are written without spaces: Thai, Lao, Tibetan, Myanmar, Khmer, kana and Han.
_UNSPACED_SCRIPTS = (
    r"\x{0E00}-\x{109F}\x{1780}-\x{17FF}\x{3005}-\x{30FF}\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}"
    r"\x{FF66}-\x{FF9F}\x{20000}-\x{3FFFF}"
)
_WORD_CHARS = r"\p{L}\p{M}\p{N}"
_WORDS = f"regexp_extract_all(lower(text), r'[{_WORD_CHARS}&&[^{_UNSPACED_SCRIPTS}]]+|[{_WORD_CHARS}]', 0)"
_SIZE_PARTITION = "CAST(ceil(log2(greatest(size(shingles), 1))) AS INT)"
_NUM_SIZE_PARTITIONS = 32
# Signature values beyond the number a document may be missing. Requiring more than one stops a single
# common phrase from producing a candidate pair.
_EXTRA_MINHASH_VALUES = 2


def _shingle_hash_at(start: str, width: int) -> str:
    """Build SQL that hashes up to ``width`` ``words`` from ``start``. Out-of-range positions are ignored."""
    return f"xxhash64({', '.join(f'get(words, {start} + {offset})' for offset in range(width))})"


def _word_shingle_hashes(width: int) -> str:
    hashes = f"transform(sequence(0, size(words) - {width:d}), i -> {_shingle_hash_at('i', width)})"
    return f"IF(size(words) >= {width:d}, array_distinct({hashes}), array())"


def _shingle_hashes_by_width(widths: Sequence[int]) -> str:
    """Build SQL for the distinct shingle hashes of ``text``, with one array per width."""
    return let(
        "words", _WORDS, f"array({', '.join(map(_word_shingle_hashes, widths))})"
    )


def _build_item_signatures(
    benchmark: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Return one row per distinct shingle set, with its ``width``, size ``partition`` and ``signature``."""
    threshold_sql = f"CAST({threshold!r} AS DECIMAL(10, 9))"
    signature_size = f"CAST(floor((1 - {threshold_sql}) * shiftleft(1L, partition)) AS INT) + {_EXTRA_MINHASH_VALUES}"
    shingles = f"IF(size(words) < {width:d}, array({_shingle_hash_at('0', width)}), {_word_shingle_hashes(width)})"
    return (
        block_filter_pushdown(
            benchmark.selectExpr("CAST(item_id AS BIGINT)", f"{_WORDS} AS words"),
            "words",
        )
        .filter("size(words) > 0")
        .selectExpr(
            "*",
            f"least(size(words), {width:d}) AS width",
            f"sort_array({shingles}) AS shingles",
        )
        .groupBy("width", "shingles")
        .agg(F.min("item_id").alias("item_id"))
        .selectExpr(
            "width",
            "struct(item_id, xxhash64(shingles) AS shingles_hash) AS item_key",
            "shingles AS item_shingles",
            f"{_SIZE_PARTITION} AS partition",
            f"CAST(ceil({threshold_sql} * size(shingles)) AS INT) AS shingles_needed",
        )
        .withColumn("signature", F.expr(f"slice(item_shingles, 1, {signature_size})"))
    )


def _sketch_hash_limits(partition_stats: Sequence[Row], width: int) -> str:
    """Build a SQL array of the largest hash a sketch of ``width`` must keep, indexed by document size partition."""
    width_stats = [row for row in partition_stats if row.width == width]
    limits = (
        max(
            (row.reach for row in width_stats if row.needed <= 2**partition),
            default="NULL",
        )
        for partition in range(_NUM_SIZE_PARTITIONS)
    )
    return f"CAST(array({', '.join(map(str, limits))}) AS ARRAY<BIGINT>)"


def _find_candidate_pairs(
    docs: DataFrame,
    items: DataFrame,
    partition_stats: Sequence[Row],
    widths: Sequence[int],
) -> DataFrame:
    """Return the ``doc_key`` and ``item_key`` pairs that share enough MinHash values to possibly match."""
    signatures = items.selectExpr(
        "item_key",
        "size(signature) - (size(item_shingles) - shingles_needed) AS values_needed",
        "explode(signature) AS minhash",
    )
    limits = ", ".join(_sketch_hash_limits(partition_stats, width) for width in widths)
    sketches = (
        docs.selectExpr("doc_key", f"{_shingle_hashes_by_width(widths)} AS by_width")
        .selectExpr("doc_key", "posexplode_outer(by_width) AS (width_no, shingles)")
        .selectExpr(
            "doc_key",
            "shingles",
            f"array({limits})[width_no][{_SIZE_PARTITION}] AS sketch_limit",
        )
        .selectExpr("doc_key", "sketch_limit", "explode_outer(shingles) AS minhash")
        .filter("minhash <= sketch_limit")
    )
    return (
        join_lookup(sketches, signatures, ["minhash"], "inner", costly=True)
        .groupBy("doc_key", "item_key", "values_needed")
        .count()
        .filter("count >= values_needed")
        .select("doc_key", "item_key")
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Return ``doc_key``, ``item_id`` and ``containment`` for every benchmark item found in a document.

    ``benchmark`` has ``item_id`` and ``text``. Words are lowercased runs of letters and digits, so formatting
    and punctuation do not affect matching; in scripts without spaces, every character is a word. An item
    shorter than a shingle matches wherever its words appear consecutively, however common they are. Items with
    identical shingle sets are deduplicated to the smallest id. Null texts and texts without words never match,
    and duplicate rows on either side do not produce duplicate pairs. Very long texts are shingled without chunking.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold above 0 and at most 1"
        )
    texts = to_keyed_texts(docs)
    items = materialize(_build_item_signatures(benchmark, shingle_words, threshold))
    agg_exprs = ("min(shingles_needed) AS needed", "max(array_max(signature)) AS reach")
    partition_stats = (
        items.groupBy("width", "partition").agg(*map(F.expr, agg_exprs)).collect()
    )
    widths = sorted({row.width for row in partition_stats} or {shingle_words})
    candidates = (
        _find_candidate_pairs(texts, items, partition_stats, widths)
        .groupBy("doc_key")
        .agg(F.collect_list("item_key").alias("item_keys"))
    )
    pairs = (
        prepare_doc_key_join(texts)
        .join(candidates, "inner")
        .selectExpr(
            "doc_key",
            "item_keys",
            f"flatten({_shingle_hashes_by_width(widths)}) AS shingles",
        )
        .selectExpr("doc_key", "shingles", "explode(item_keys) AS item_key")
    )
    return (
        join_lookup(
            pairs,
            items.select("item_key", "item_shingles", "shingles_needed"),
            ["item_key"],
            "inner",
        )
        .withColumn("shared", F.size(F.array_intersect("shingles", "item_shingles")))
        .filter("shared >= shingles_needed")
        .selectExpr(
            "doc_key", "item_key", "shared / size(item_shingles) AS containment"
        )
        .distinct()
        .select("doc_key", "item_key.item_id", "containment")
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, **search_options
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the item with the highest containment for each row.

    That item's ``item_id`` and ``containment`` are null for a clean document, and ties go to the smallest id.
    Duplicate rows get identical results. ``search_options`` are passed to ``find_contamination``.
    """
    contamination = (
        find_contamination(docs, benchmark, **search_options)
        .groupBy("doc_key")
        .agg(
            F.count("*").alias("n_items"),
            F.expr("min_by(item_id, struct(-containment, item_id)) AS item_id"),
            F.max("containment").alias("containment"),
        )
    )
    return join_lookup(
        to_keyed_texts(docs).select("doc_key"), contamination, ["doc_key"]
    ).selectExpr(
        "doc_key.doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "item_id",
        "containment",
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, **search_options) -> DataFrame:
    """Return the rows of ``docs`` in which ``find_contamination`` finds no item, preserving all columns."""
    return drop_documents(docs, find_contamination(docs, benchmark, **search_options))
