"""Tag toxic spans with a linear-chain conditional random field (CRF), and score documents by its marginals.

The CRF is trained on passages with token-level labels. When only document-level labels are available,
``toxic_cues`` derives such passages from them.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.llm import crf
from gaugeline.llm.arrays import SubstringHasher, splitmix64
from gaugeline.llm.corpus import DOC_KEY_TYPE, to_keyed_texts
from gaugeline.llm.fitting import fit_logistic, sigmoid
from gaugeline.llm.tokens import (
    NO_FEATURE,
    SPANS_TYPE,
    Tokens,
    iter_sections,
    build_span_lists,
    tokenize,
)
from gaugeline.llm.toxic_cues import build_labelled_passages
from gaugeline.llm.workers import filter_texts, map_texts
from gaugeline.operators.joins import join_lookup
from gaugeline.storage import materialize, task_count

# The training sample is bounded, so more tasks than this would each get too little data.
_MAX_TRAINING_TASKS = 64
# Prior intercept and weights of the three evidence features. One high-confidence token makes a document toxic.
_PRIOR_CALIBRATION = np.array([-4.0, 4.0, 2.0, 0.0])
_SCORE_SCHEMA = (
    f"doc_key {DOC_KEY_TYPE}, score double, spans {SPANS_TYPE}, evidence array<double>"
)


class ToxicityModel(NamedTuple):
    """The vocabulary of feature hashes, the CRF weights, and the calibration weights for document scores."""

    features: np.ndarray
    weights: crf.CrfWeights
    calibration: np.ndarray = _PRIOR_CALIBRATION


def _build_context_features(tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Return a table of feature hashes, and each token's row indices for its own, previous and next word."""
    n_words, width = tokens.features.shape
    hashes = np.full((3 * n_words + 1, width), NO_FEATURE, np.int64)
    hashes[:n_words] = tokens.features
    word_hashes = tokens.features[:, 0].view(np.uint64)
    hashes[n_words:-1, 0] = splitmix64(
        np.concatenate([word_hashes, ~word_hashes])
    ).view(np.int64)
    has_next = tokens.continues
    prev_rows = np.roll(np.where(has_next, n_words + tokens.words, 3 * n_words), 1)
    next_rows = np.where(has_next, 2 * n_words + np.roll(tokens.words, -1), 3 * n_words)
    return hashes, np.vstack([tokens.words, prev_rows, next_rows])


def _index_features(
    vocab: np.ndarray, hashes: np.ndarray, context_rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Map feature hashes to ``vocab`` indices, and collapse all rows with no known feature into one."""
    feature_ids = np.full(hashes.shape, -1)
    is_present = hashes != NO_FEATURE
    feature_ids[is_present] = pd.Index(vocab).get_indexer(hashes[is_present])
    has_known = feature_ids.max(axis=1) >= 0
    return (
        np.vstack([feature_ids[-1], feature_ids[has_known]]),
        (np.cumsum(has_known) * has_known)[context_rows],
    )


def _compute_emissions(
    model: ToxicityModel, texts: pa.Array, hasher: SubstringHasher
) -> tuple[Tokens, np.ndarray]:
    tokens = tokenize(texts, hasher)
    return tokens, model.weights.emissions(
        *_index_features(model.features, *_build_context_features(tokens))
    )


def _compute_marginals(
    model: ToxicityModel, parts: list[pa.RecordBatch], hasher: SubstringHasher
) -> Iterator[tuple[Tokens, np.ndarray]]:
    """Yield tokens and marginals for one batch, or for a text's sections using exact forward-backward messages."""
    transition = model.weights.transition

    def propagate(emissions: np.ndarray, message: float) -> float:
        if not len(emissions):
            return message
        potentials = np.append(emissions[0] + message, emissions[1:])
        return crf.LinearChain(
            potentials, transition, np.arange(len(potentials))[::-1] > 0
        ).message(transition)

    backward_msgs = [0.0]
    forward_msg = 0.0
    char_offset = 0
    for part in parts[:0:-1]:
        backward_msgs.append(
            propagate(
                _compute_emissions(model, part["text"], hasher)[1][::-1],
                backward_msgs[-1],
            )
        )
    for part in parts:
        tokens, emissions = _compute_emissions(model, part["text"], hasher)
        potentials = emissions.copy()
        potentials[:1] += forward_msg
        potentials[-1:] += backward_msgs.pop()
        shifted_tokens = tokens._replace(
            starts=tokens.starts + char_offset, ends=tokens.ends + char_offset
        )
        yield shifted_tokens, crf.LinearChain(
            potentials, transition, tokens.continues
        ).marginals()
        if backward_msgs:
            forward_msg = propagate(emissions, forward_msg)
            char_offset += len(part["text"][0].as_py().decode(errors="replace"))


def _score_batches(
    model: ToxicityModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    hasher = SubstringHasher()
    for parts in iter_sections(batches):
        n_rows, toxic_tokens = len(parts[0]), []
        (sum_squares, max_marginal), n_tokens = np.zeros((2, n_rows)), np.zeros(
            n_rows, np.int64
        )
        for tokens, marginals in _compute_marginals(model, parts, hasher):
            toxic_idx = np.flatnonzero(marginals >= 0.5)
            locations = (
                tokens.rows[toxic_idx],
                tokens.starts[toxic_idx],
                tokens.ends[toxic_idx],
            )
            toxic_tokens.append([n_tokens.sum() + toxic_idx, *locations])
            # Squaring keeps the small marginals of a very long clean text from adding up.
            sum_squares += np.bincount(tokens.rows, marginals**2, n_rows)
            np.maximum.at(max_marginal, tokens.rows, marginals)
            n_tokens += np.bincount(tokens.rows, minlength=n_rows)
        evidence = np.column_stack(
            [
                max_marginal,
                np.log1p(sum_squares),
                np.log1p(100 * sum_squares / np.maximum(n_tokens, 1)),
            ]
        )

        token_idx, rows, starts, ends = np.hstack(toxic_tokens)
        is_start = np.diff(token_idx + rows, prepend=-2) > 1
        yield pa.record_batch(
            {
                **{
                    name: parts[0][name]
                    for name in parts[0].column_names
                    if name != "text"
                },
                "score": sigmoid(
                    model.calibration[0] + evidence @ model.calibration[1:]
                ).round(12),
                "spans": build_span_lists(
                    rows[is_start],
                    starts[is_start],
                    ends[np.roll(is_start, -1)],
                    n_rows,
                ),
                "evidence": evidence.tolist(),
            }
        )


def _compute_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    texts = docs.select("doc_key", F.col("text").cast("binary"))
    return map_texts(texts, partial(_score_batches, model), _SCORE_SCHEMA)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_key``, a ``score`` from 0 to 1 and the toxic ``spans`` for each row.

    A span is a run of tokens with marginals of at least 0.5, given as end-exclusive code point offsets.
    The score combines the maximum marginal, the sum of squared marginals and that sum per token, and
    depends only on the text. Null, empty and wordless texts get no spans and the baseline score. Duplicate
    rows get identical results. A very long text is tagged in sections, with the marginals of the whole text.
    """
    return _compute_scores(to_keyed_texts(docs), model).drop("evidence")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, with all their columns."""

    def is_clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
        return (
            pa.array(scored["score"].to_numpy() < threshold)
            for scored in _score_batches(model, batches)
        )

    return filter_texts(docs, is_clean)


def fit_span_tagger(passages: DataFrame, max_passages: int = 8000) -> ToxicityModel:
    """Fit the CRF on short passages, each with a ``text`` and toxic ``spans`` of ``start`` and ``end``.

    Up to ``max_passages`` passages with spans and as many without are sampled by a hash of their text.
    A token's features are its word, that word's prefixes, and the previous and next words.
    """
    labelled = passages.selectExpr(
        "CAST(text AS BINARY)", "spans", "coalesce(size(spans) > 0, false) AS toxic"
    )
    sample = _sample_per_class(labelled, max_passages, "text").toArrow().sort_by("text")
    tokens = tokenize(sample["text"], SubstringHasher())
    spans = sample["spans"].to_pylist()
    locations = zip(tokens.rows.tolist(), tokens.starts.tolist(), tokens.ends.tolist())
    tags = np.array(
        [
            any(s["start"] < end and start < s["end"] for s in spans[row] or ())
            for row, start, end in locations
        ],
        bool,
    )
    hashes, context_rows = _build_context_features(tokens)
    vocab = np.setdiff1d(hashes[context_rows[:, tags]], [NO_FEATURE])
    weights = crf.fit(
        *_index_features(vocab, hashes, context_rows),
        tokens.continues,
        tags,
        len(vocab),
    )
    return ToxicityModel(vocab, weights)


def _sample_per_class(df: DataFrame, limit: int, key_col: str) -> DataFrame:
    """Sample up to ``limit`` toxic rows and ``limit`` clean rows, ordered by a hash of ``key_col``."""
    toxic, clean = (
        df.where(condition).orderBy(F.xxhash64(key_col), key_col).limit(limit)
        for condition in ("toxic", "NOT toxic")
    )
    return toxic.union(clean)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 8000,
    max_passages: int = 8000,
) -> ToxicityModel:
    """Train a model from ``labels``, which marks each ``doc_id`` as ``toxic`` (1) or not (0).

    Up to ``max_documents`` toxic ids and as many clean ones are sampled by hash. Their full texts are used
    to select cues, build the passages for ``fit_span_tagger``, and fit the calibration.
    Label rows with a null are ignored, and conflicting labels count as toxic. If an id has several texts,
    the one that sorts first is used. Without examples of both classes the model flags nothing as toxic.
    """
    doc_labels = (
        labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.expr("max(CAST(toxic AS INT)) > 0 AS toxic"))
    )
    sampled_labels = _sample_per_class(doc_labels, max_documents, "doc_id")
    examples = materialize(
        join_lookup(
            to_keyed_texts(docs).select("*", "doc_key.doc_id"),
            sampled_labels,
            ["doc_id"],
            "inner",
        )
        .groupBy("doc_id", "toxic")
        .agg(F.expr("min(struct(CAST(text AS BINARY) AS text, doc_key)) AS document"))
        .select("document.*", "toxic")
        .repartition(min(task_count(docs.sparkSession), _MAX_TRAINING_TASKS))
    )
    model = fit_span_tagger(build_labelled_passages(examples), max_passages)
    if not len(model.features):
        return model

    scored_rows = sorted(
        _compute_scores(examples, model)
        .join(examples.drop("text"), "doc_key")
        .select("evidence", "toxic")
        .collect()
    )
    evidence = np.array([row.evidence for row in scored_rows]).reshape(
        -1, len(_PRIOR_CALIBRATION) - 1
    )
    is_toxic = np.array([row.toxic for row in scored_rows], float)
    return model._replace(
        calibration=fit_logistic(evidence, is_toxic, _PRIOR_CALIBRATION)
    )
