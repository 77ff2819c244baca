"""Predefined corpus jobs. Each takes a SparkSession and the directory containing its Parquet tables."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.llm import (
    byte_pairs,
    collocations,
    decontamination,
    line_dedup,
    pii,
    quality,
    segmentation,
    sharding,
    simhash,
    suffix_dedup,
    toxicity,
    warc,
    whitening,
)
from gaugeline.llm.lattice import Vocabulary
from gaugeline.llm.pii_surrogates import (
    inject_into_passages,
    generate_surrogate_examples,
)
from gaugeline.sources.tables import load_table
from gaugeline.storage import materialize, new_shared_path

NUM_SHARDS = 24
IS_HELD_OUT = "coalesce(crc32(CAST(doc_id AS STRING)) % 5 = 0, false)"


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least 80% of a benchmark item's five-word shingles."""
    docs, benchmark = (
        load_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contamination(docs, benchmark)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines within edit distance 1 of an earlier line."""
    return line_dedup.dedup_lines(load_table(spark, data_dir, "documents"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards balanced by bytes, co-locating identical texts."""
    return sharding.assign_shards(
        load_table(spark, data_dir, "documents"), NUM_SHARDS
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
        "n_tokens",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark documents as ``kept`` if they score as good and have 50 or more words, at most half repeated."""
    return (
        quality.score_quality(load_table(spark, data_dir, "documents"))
        .withColumn(
            "base_failed", F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
        )
        .selectExpr(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "is_good AND NOT base_failed AS kept",
            "quality_probability",
            "objections",
        )
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive with deduplicated payloads, then audit it by reading it back."""
    archive = warc.WarcArchive(spark, new_shared_path(spark, "warc"))
    archive.write(warc.warc_records(load_table(spark, data_dir, "pages")))
    return archive.audit()


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its connected component (Hamming distance <= 3)."""
    return simhash.find_near_duplicate_groups(
        load_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_key.doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
        "group_size",
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the 20% held out for testing."""
    labels = load_table(spark, data_dir, "labels").filter(f"NOT {IS_HELD_OUT}")
    return toxicity.fit_toxicity(load_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, its toxic spans and whether its label was held out."""
    scores = toxicity.score_toxicity(
        load_table(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    return scores.select("doc_key.doc_id", "score", "spans").selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "score",
        "CAST(score >= 0.5 AS INT) AS predicted",
        "spans",
    )


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def load_default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the SentencePiece model with a 32,000-token vocabulary."""
    return Vocabulary(resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir))


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample two distinct segmentations of each document and check that both decode to its text."""
    return segmentation.sample_segmentations(
        load_table(spark, data_dir, "documents"), load_default_vocabulary()
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all bytes covered by a repeated 200-byte substring and summarise the removals per document."""
    return suffix_dedup.remove_repeats(
        load_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "CAST(size(spans) AS BIGINT) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans, with per-kind counts and a SHA-256 digest of the base spans."""
    docs = load_table(spark, data_dir, "documents")
    model = pii.fit_span_model(
        materialize(inject_into_passages(generate_surrogate_examples(spark), docs))
    )
    base_spans = "filter(spans, span -> span.is_base)"
    format_spans = "array_join(transform({}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')".format
    count_exprs = (
        f"CAST(size(filter({base_spans}, span -> span.kind = '{kind}')) AS BIGINT) AS n_{kind}"
        for kind in ("email", "ip", "card", "phone")
    )
    return pii.find_personal_data(docs, model).selectExpr(
        "doc_id",
        *count_exprs,
        f"sha2({format_spans(base_spans)}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's first 16 whitened coordinates, fitted on the distinct quantised vectors.

    Entries are quantised in steps of 1/64 with an offset of one million. Vectors with an entry that is null or
    overflows 64 bits are dropped. ``deviation`` is the exact squared distance from the mean multiplied by the
    squared count, or null on overflow.
    """
    quantized_entry = "IF(abs(entry) < 1e17, floor(64 * double(entry)) + 1000000, NULL)"
    vectors = materialize(
        load_table(spark, data_dir, "embeddings").selectExpr(
            "vec_id", f"transform(embedding, entry -> {quantized_entry}) AS levels"
        )
    )
    distinct_vectors = materialize(vectors.select("levels").distinct())
    model = whitening.fit_whitening(distinct_vectors, "levels", n_components=16)
    sums = ", ".join("NULL" if total is None else f"{total}L" for total in model.sums)
    diffs = f"zip_with(levels, array({sums}), (x, total) -> try_subtract(try_multiply({model.n}L, x), total))"
    deviation = f"aggregate({diffs}, 0L, (total, gap) -> try_add(total, try_multiply(gap, gap))) AS deviation"
    explained_ratios = F.lit(model.explained.tolist()).cast("array<double>")
    return (
        vectors.select(
            "vec_id",
            F.expr(deviation),
            whitening.whitened("levels", model).alias("coordinates"),
        )
        .selectExpr(
            "vec_id", "deviation", "posexplode_outer(coordinates) AS (place, whitened)"
        )
        .filter("place IS NOT NULL")
        .select(
            "vec_id",
            F.expr("place + 1 AS component"),
            F.expr(f"{model.n}L AS n"),
            "deviation",
            "whitened",
            F.get(explained_ratios, "place").alias("explained"),
            F.lit(whitening.identity_error(distinct_vectors, "levels", model)).alias(
                "identity_error"
            ),
        )
    )


def byte_pair_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each document through byte-level BPE; return its token count and id and text digests."""
    vocabulary = byte_pairs.BytePairVocabulary.from_file(
        resolve_tokenizer_path("byte_bpe_50k.tiktoken")
    )
    return byte_pairs.round_trip_texts(
        load_table(spark, data_dir, "documents"), vocabulary
    ).select(
        "doc_id",
        F.expr("length(packed_ids) div 4 AS n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each language's top 2,000 collocations of two to four words that occur at least 30 times."""
    scored_phrases = collocations.find_collocations(
        load_table(spark, data_dir, "documents"), "coalesce(lang, 'und')"
    )
    return collocations.top_collocations(scored_phrases, 2000).selectExpr(
        "group AS lang",
        "rank",
        "phrase",
        "n_phrase AS a",
        "n_left AS l",
        "n_right AS r",
        "n_words AS n",
        "score",
    )
