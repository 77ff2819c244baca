"""Detect and redact personal data (PII) by classifying candidate spans with boosted trees.

Well-formed e-mail addresses, IPv4 addresses, card numbers and international phone numbers are base spans
and are always accepted. Looser generators propose many more candidates, which the trees score by format
and context. A candidate is added if its calibrated probability reaches the threshold for its kind and it
overlaps no higher-priority span. Detection and redaction run entirely as SQL expressions.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.functions.text import let
from gaugeline.llm.boosting import BoostedTrees
from gaugeline.llm.corpus import DOC_KEY, prepare_doc_key_join, to_keyed_texts
from gaugeline.llm.fitting import fit_logistic, sigmoid
from gaugeline.llm.pii_candidates import FEATURES, KINDS, find_candidate_spans
from gaugeline.storage import materialize

_CALIBRATION_FOLDS = 4


class SpanModel(NamedTuple):
    """SQL for a candidate's calibrated probability, and the decision threshold for each kind."""

    probability_sql: str
    thresholds: dict[str, float]


def _find_threshold(
    probabilities: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    """Return the lowest threshold >= 0.5 that reaches ``min_precision``, or 2.0 to select nothing."""
    for threshold in np.append(0.5, np.unique(probabilities[probabilities > 0.5])):
        selected = labels[probabilities >= threshold]
        if len(selected) and selected.mean() >= min_precision:
            return float(threshold)
    return 2.0


def fit_span_model(
    examples: DataFrame, max_candidates: int = 100_000, min_precision: float = 0.9
) -> SpanModel:
    """Train on rows of ``doc_id``, ``text`` and labelled ``spans``, each with ``kind``, ``start`` and ``end``.

    At most ``max_candidates`` candidates are sampled by hash. Three quarters of them train the trees. The
    rest are held out to calibrate the probabilities and tune each kind's threshold to ``min_precision``.
    Candidates of a kind without examples are never added.
    """
    ground_truth = examples.selectExpr(
        f"{DOC_KEY} AS doc_key", "inline(spans)"
    ).selectExpr(
        "doc_key", "kind", "CAST(start AS BIGINT)", "CAST(end AS BIGINT)", "1 AS label"
    )
    join_keys = ["doc_key", "kind", "start", "end"]
    sample = (
        find_candidate_spans(to_keyed_texts(examples))
        .filter("NOT is_base")
        .join(ground_truth.distinct(), join_keys, "left")
        .orderBy(F.xxhash64(*join_keys))
        .limit(max_candidates)
        .selectExpr(
            f"pmod(xxhash64(doc_key), {_CALIBRATION_FOLDS})",
            "coalesce(label, 0)",
            *FEATURES,
        )
    )
    rows = np.array(sorted(map(tuple, sample.collect())), np.int64).reshape(
        -1, 2 + len(FEATURES)
    )
    train = rows[rows[:, 0] > 0]
    held_out = rows[rows[:, 0] == 0]
    trees = BoostedTrees(train[:, 2:], train[:, 1])
    labels = held_out[:, 1]
    features = dict(zip(FEATURES, held_out[:, 2:].T))
    margins = trees.margins(held_out[:, 2:])
    intercept, slope = fit_logistic(margins, labels, np.array([0.0, 1.0])).tolist()
    probabilities = sigmoid(intercept + slope * margins)
    masks = {kind: features[f"is_{kind}"] == 1 for kind in KINDS}
    return SpanModel(
        f"1 / (1 + exp(-({intercept}D + {slope}D * {trees.margin_sql(list(FEATURES))})))",
        {
            kind: _find_threshold(probabilities[mask], labels[mask], min_precision)
            for kind, mask in masks.items()
        },
    )


def _select_spans(candidates: DataFrame, model: SpanModel) -> DataFrame:
    """Return the sorted ``spans`` per ``doc_key`` after thresholding and resolving overlaps."""
    threshold_cases = " ".join(
        f"WHEN '{kind}' THEN {threshold}D"
        for kind, threshold in model.thresholds.items()
    )
    doc_window = Window.partitionBy("doc_key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    ranked_span = """struct(NOT is_base AS is_added, -probability AS doubt, start - end AS shortness,
        struct(start, kind_no, end, kind, is_base, probability) AS span)"""
    selected_spans = """aggregate(rivals, slice(rivals, 1, 0), (won, span) ->
        IF(span.is_base OR NOT exists(won, w -> w.start < span.end AND span.start < w.end),
            won || array(span), won))"""
    output_struct = "struct(s.kind, s.start, s.end, s.is_base, s.probability)"
    return (
        candidates.selectExpr(
            "doc_key",
            "kind",
            f"array_position(array{KINDS}, kind) AS kind_no",
            "start",
            "end",
            "is_base",
            f"explode(array(IF(is_base, 1D, {model.probability_sql}))) AS probability",
        )
        .filter(f"is_base OR probability >= CASE kind {threshold_cases} END")
        .withColumn(
            "opens", F.coalesce(F.col("start") >= prev_max_end, F.lit(True)).cast("int")
        )
        .withColumn("cluster", F.sum("opens").over(doc_window))
        .groupBy("doc_key", "cluster")
        .agg(F.expr(f"sort_array(collect_list({ranked_span})).span AS rivals"))
        .groupBy("doc_key")
        .agg(F.expr(f"sort_array(flatten(collect_list({selected_spans}))) AS spans"))
        .withColumn("spans", F.expr(f"transform(spans, s -> {output_struct})"))
    )


def _redacted_text_sql() -> str:
    """Return SQL for ``text`` with each group of overlapping ``spans`` replaced by its first span's kind."""
    prev_end = "IF(i = 0, 0, ends[i - 1])"
    gap_text = f"array_join(slice(chars, int({prev_end}) + 1, int(span.start - {prev_end})), '')"
    placeholder = "'[' || upper(span.kind) || ']'"
    parts = f"transform(spans, (span, i) -> IF(span.start < {prev_end}, '', {gap_text} || {placeholder}))"
    redacted = f"array_join({parts}, '') || substr(text, int(array_max(ends)) + 1)"
    return let(
        "chars", "split(text, '')", let("ends", "sort_array(spans.end)", redacted)
    )


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return ``doc_id``, the detected ``spans`` and the ``redacted`` text for each row.

    A span has ``kind``, ``start`` and ``end`` (in code points, end exclusive), ``is_base`` and
    ``probability``. Spans are sorted by start, then by the order of ``KINDS``. Base spans may overlap each
    other. Overlaps between added spans are resolved by highest probability, then greatest length, then
    earliest start. Null and empty texts have no spans and are unchanged. Duplicate rows get the same result.
    """
    texts = to_keyed_texts(docs)
    spans = _select_spans(materialize(find_candidate_spans(texts)), model)
    return (
        prepare_doc_key_join(texts)
        .join(spans)
        .selectExpr(
            "doc_key.doc_id",
            "coalesce(spans, array()) AS spans",
            f"IF(spans IS NULL, text, {_redacted_text_sql()}) AS redacted",
        )
    )
