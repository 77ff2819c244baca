"""Derive token-level labels from document-level labels.

A cue is a word or stem that is significantly overrepresented in toxic documents. A token is
labelled toxic if it matches a cue and occurs in a toxic document.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.llm.arrays import positions_in_runs, run_starts, splitmix64
from gaugeline.llm.corpus import DOC_KEY_TYPE
from gaugeline.llm.tokens import (
    NO_FEATURE,
    SPANS_TYPE,
    build_span_lists,
    tokenize_batches,
)
from gaugeline.llm.workers import map_texts
from gaugeline.operators.joins import join_lookup
from gaugeline.storage import materialize

# Minimum ratio of a cue's relative frequency in toxic documents to that in clean ones.
_MIN_LIFT = 15
# Documents are near-duplicates if they share any of this many MinHash values over five-word shingles.
_NUM_MINHASHES = 4
_SHINGLE_WORDS = 5
_PASSAGE_TOKENS = 12


def _minhash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, tokens in tokenize_batches(batches):
        shingles = word_hashes = tokens.word_hashes
        for _ in range(_SHINGLE_WORDS - 1):
            shingles = splitmix64(
                word_hashes + np.where(tokens.continues, np.roll(shingles, -1), 0)
            )
        row_starts = run_starts(tokens.rows)
        for _ in range(_NUM_MINHASHES):
            shingles = splitmix64(shingles)
            minhashes = np.minimum.reduceat(shingles, row_starts).view(np.int64)
            yield pa.record_batch(
                {
                    "doc_key": batch["doc_key"].take(tokens.rows[row_starts]),
                    "minhash": minhashes,
                }
            )


def _with_duplicate_weights(examples: DataFrame) -> DataFrame:
    """Add a ``weight`` that downweights near-duplicates, so rare words in a much-copied text don't become cues."""
    minhashes = materialize(
        map_texts(examples, _minhash_batches, f"doc_key {DOC_KEY_TYPE}, minhash bigint")
    )
    bucket_sizes = minhashes.join(minhashes.groupBy("minhash").count(), "minhash")
    weights = bucket_sizes.groupBy("doc_key").agg(F.expr("1D / max(count) AS weight"))
    return join_lookup(examples, weights, ["doc_key"], "inner")


def _count_feature_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield weighted toxic and clean counts per feature, counting each distinct word once per row."""
    for batch, tokens in tokenize_batches(batches):
        n_words, width = tokens.features.shape
        rows, word_ids = np.divmod(
            pd.unique(tokens.rows * n_words + tokens.words), max(n_words, 1)
        )
        weights, is_toxic = (
            batch["weight"].to_numpy()[rows],
            np.asarray(batch["toxic"])[rows],
        )
        feature_ids, features = pd.factorize(tokens.features.ravel())
        word_counts = (
            np.bincount(word_ids, weights * mask, n_words)
            for mask in (is_toxic, ~is_toxic)
        )
        feature_counts = (
            np.bincount(feature_ids, np.repeat(counts, width)).astype(float)
            for counts in word_counts
        )
        yield pa.record_batch(
            [features, *feature_counts], ["feature", "n_toxic", "n_clean"]
        )


def _select_cue_features(examples: DataFrame) -> np.ndarray:
    """Return features whose lift in toxic documents is high and significant after multiple-testing correction."""
    weighted = _with_duplicate_weights(examples)
    counts = materialize(
        map_texts(
            weighted,
            _count_feature_batches,
            "feature bigint, n_toxic double, n_clean double",
        )
        .where(f"feature != {NO_FEATURE}")
        .groupBy("feature")
        .agg(F.sum("n_toxic").alias("n_toxic"), F.sum("n_clean").alias("n_clean"))
        .where("n_toxic + n_clean > 2.5")
    )
    total_toxic, total_clean, n_tests = counts.selectExpr(
        "sum(n_toxic)", "sum(n_clean)", "count(*)"
    ).first()
    if not total_toxic or not total_clean:
        return np.zeros(0, np.int64)
    log_likelihood_ratio = " + ".join(
        f"IF({column} > 0, {column} * ln({column} / (n_toxic + n_clean) / {total / (total_toxic + total_clean)}D), 0)"
        for column, total in (("n_toxic", total_toxic), ("n_clean", total_clean))
    )
    high_lift = counts.where(
        f"n_toxic / {total_toxic}D >= {_MIN_LIFT} * n_clean / {total_clean}D"
    )
    return (
        high_lift.where(f"{log_likelihood_ratio} > ln({n_tests})")
        .toArrow()["feature"]
        .to_numpy()
    )


def _passage_batches(
    cues: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, tokens in tokenize_batches(batches):
        has_cue = np.isin(tokens.features, cues).any(axis=1)[tokens.words]
        is_passage_start = (
            positions_in_runs(np.bincount(tokens.rows)) % _PASSAGE_TOKENS == 0
        )
        first_idx = np.flatnonzero(is_passage_start)
        last_idx = np.flatnonzero(np.roll(is_passage_start, -1))

        texts = [
            (text or b"").decode(errors="replace") for text in batch["text"].to_pylist()
        ]
        bounds = zip(
            tokens.rows[first_idx].tolist(),
            tokens.starts[first_idx].tolist(),
            tokens.ends[last_idx].tolist(),
        )
        passages = pa.array(
            [texts[row][start:end] for row, start, end in bounds], pa.string()
        )
        toxic_idx = np.flatnonzero(has_cue & np.asarray(batch["toxic"])[tokens.rows])
        passage_ids = np.searchsorted(first_idx, toxic_idx, "right") - 1
        offsets = tokens.starts[first_idx[passage_ids]]
        spans = build_span_lists(
            passage_ids,
            tokens.starts[toxic_idx] - offsets,
            tokens.ends[toxic_idx] - offsets,
            len(first_idx),
        )
        yield pa.record_batch({"text": passages, "spans": spans})


def build_labelled_passages(examples: DataFrame) -> DataFrame:
    """Split rows of ``doc_key``, binary ``text`` and ``toxic`` into passages with their toxic ``spans``."""
    label_passages = partial(_passage_batches, _select_cue_features(examples))
    return materialize(
        map_texts(examples, label_passages, f"text string, spans {SPANS_TYPE}")
    )
