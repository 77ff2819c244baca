"""Test the CRF against exhaustive enumeration and the scorer on held-out documents. The insults are made up."""

import random
import re
import zlib
from itertools import groupby, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from gaugeline.llm import crf, queries, tokens
from gaugeline.llm.arrays import SubstringHasher
from gaugeline.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_span_tagger,
    score_toxicity,
)
from gaugeline.sources.tables import load_table
from gaugeline.storage import create_local_df
from tests.llm.samples import EDGE_CASE_DOCUMENTS, make_documents_df, generate_text

INSULTS = (
    "grumbleworm",
    "Snarkfish",
    *(f"blarg{suffix}" for suffix in ("er", "ish", "on", "est", "y", "ful")),
)


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_forward_backward_matches_sum_over_all_tag_sequences():
    rng, transition = np.random.default_rng(3), 1.7
    sequences = [rng.normal(0, 3, size) for size in rng.integers(1, 9, 60)]
    marginals = []
    log_partition = 0
    expected_transitions = 0
    for emissions in sequences:
        tag_sequences = np.array(list(product((0, 1), repeat=len(emissions))))
        transition_counts = (tag_sequences[:, 1:] * tag_sequences[:, :-1]).sum(axis=1)
        weights = np.exp(tag_sequences @ emissions + transition * transition_counts)
        marginals.extend(weights @ tag_sequences / weights.sum())
        log_partition += np.log(weights.sum())
        expected_transitions += weights @ transition_counts / weights.sum()
    has_next = np.concatenate(
        [np.arange(len(emissions))[::-1] > 0 for emissions in sequences]
    )
    chain = crf.LinearChain(np.concatenate(sequences), transition, has_next)
    assert chain.marginals() == pytest.approx(marginals)
    assert (chain.log_partition(), chain.expected_transitions()) == pytest.approx(
        (log_partition, expected_transitions)
    )


def test_span_tagger_learns_words_that_are_toxic_only_when_adjacent(spark):
    passages = [
        (f"you grumble worm {generate_text(n, 5)}", [{"start": 4, "end": 16}])
        for n in range(60)
    ]
    passages += [
        (
            f"{generate_text(n, 2)} {('worm', 'grumble')[n % 2]} {generate_text(-n - 99, 3)}",
            None,
        )
        for n in range(200)
    ]
    model = fit_span_tagger(
        create_local_df(
            spark, passages, "text string, spans array<struct<start: int, end: int>>"
        )
    )
    texts = ["😀 Such a GRUMBLE, worm!", "a worm does not grumble", "worm"]
    scored = score_toxicity(
        make_documents_df(spark, enumerate(texts)).coalesce(1).sort("doc_id"), model
    ).collect()
    assert [(row.score > 0.5, row.spans) for row in scored] == [
        (True, [(9, 22)]),
        (False, []),
        (False, []),
    ]


def test_learns_words_and_stems_from_noisy_labels_without_held_out_leakage(
    spark, tables
):
    rng, rows, labels = random.Random(6), [], []
    for doc_id in range(600):
        words = generate_text(doc_id, 80).split()
        is_toxic = doc_id % 6 == 0
        for insult in rng.choices(INSULTS, k=2 * is_toxic):
            words.insert(rng.randrange(80), insult)
        rows.append((doc_id, " ".join(words)))
        labels.append((doc_id, int(is_toxic != (doc_id % 97 == 1))))
    shared_text = generate_text(700, 200)
    rows += [
        (doc_id, f"{shared_text} grumbleworm blarger {doc_id}")
        for doc_id in range(700, 760)
    ]
    labels += [
        *((doc_id, 1) for doc_id in range(700, 760)),
        (None, 1),
        (9001, None),
        (9002, 0),
        (9006, 0),
        (0, 0),
    ]
    unlabelled_docs = [(800, "é, Blargissimo blargette, snarkfish"), (801, shared_text)]
    rows += [*unlabelled_docs, *EDGE_CASE_DOCUMENTS]

    flipped_labels = [
        (doc_id, 1 - label if is_held_out(doc_id) and label is not None else label)
        for doc_id, label in labels
    ]
    result, flipped_result = (
        queries.toxicity_scores(spark, tables(documents=rows, labels=label_rows))
        .sort("doc_id", "score")
        .collect()
        for label_rows in (labels, flipped_labels)
    )
    assert result == flipped_result and len(result) == len(rows)
    assert all(
        row.held_out == is_held_out(row.doc_id) and 0 <= row.score <= 1
        for row in result
    )
    assert {row.doc_id for row in result if row.predicted} == {
        *range(0, 600, 6),
        *range(700, 760),
        800,
    }
    assert next(row.spans for row in result if row.doc_id == 800) == [(3, 35)]


def test_untagged_context_word_can_determine_toxicity(spark):
    passages = [
        (f"you pig {generate_text(n, 5)}", [{"start": 4, "end": 7}]) for n in range(60)
    ]
    passages += [(f"the pig {generate_text(-n, 5)}", None) for n in range(60)]
    model = fit_span_tagger(
        create_local_df(
            spark, passages, "text string, spans array<struct<start: int, end: int>>"
        )
    )
    docs_df = (
        make_documents_df(spark, enumerate(["Oh, you pig", "you", "pig, feed the pig"]))
        .coalesce(1)
        .sort("doc_id")
    )
    spans = [row.spans for row in score_toxicity(docs_df, model).collect()]
    assert spans[:2] == [[(8, 11)], []] and (14, 17) not in spans[2]

    texts_df = spark.range(3000).selectExpr(
        "id", "IF(id % 3 = 0, 'you pig', repeat('ok ', id)) AS text"
    )
    non_toxic_df = drop_toxic(texts_df.coalesce(1), model).select("id")
    assert [row.id for row in non_toxic_df.collect()] == [
        n for n in range(3000) if n % 3
    ]
    assert not re.search(
        "Exchange|Join", non_toxic_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize("section_bytes", [8, 2**20])
def test_scores_and_spans_match_reference_forward_backward(
    spark, monkeypatch, section_bytes
):
    monkeypatch.setattr(tokens, "_BATCH_BYTES", section_bytes)
    weights = {"grr": 3.1, "bäh": 1.6, "ugh": 0.7}
    bias = -3.0
    transition = 1.9
    feature_hashes = tokens.tokenize(
        pa.array([" ".join(weights).encode()]), SubstringHasher()
    ).features[:, 0]
    model = ToxicityModel(
        feature_hashes,
        crf.CrfWeights(np.array(list(weights.values())), bias, transition),
    )
    rng = random.Random(2)
    fragments = ["Grr", "grr", "BÄH", "ugh", "ok", "😀", "." * 30]
    texts = [" ".join(rng.choices(fragments, k=size)) for size in (0, 1, 2, 200, 3, 90)]
    docs_df = make_documents_df(spark, enumerate(texts)).coalesce(1).sort("doc_id")
    for text, row in zip(texts, score_toxicity(docs_df, model).collect(), strict=True):
        words = list(re.finditer(r"\w+", text))
        emissions = [
            np.array([1, np.exp(bias + weights.get(word[0].lower(), 0))])
            for word in words
        ]
        transition_matrix, forward, backward = (
            np.array([[1, 1], [1, np.exp(transition)]]),
            [np.ones(2)],
            [np.ones(2)],
        )
        for forward_emission, backward_emission in zip(
            emissions[:-1], emissions[:0:-1]
        ):
            forward.append(transition_matrix @ (forward[-1] * forward_emission))
            backward.insert(0, transition_matrix @ (backward[0] * backward_emission))
        marginals = [
            (e * a * b)[1] / (e * a * b).sum()
            for e, a, b in zip(emissions, forward, backward)
        ]
        tagged_runs = groupby(zip(marginals, words), lambda token: token[0] >= 0.5)
        toxic_runs = (list(run) for is_toxic, run in tagged_runs if is_toxic)
        assert row.spans == [
            (run[0][1].start(), run[-1][1].end()) for run in toxic_runs
        ]
        logit = (
            -4
            + 4 * max(marginals, default=0)
            + 2 * np.log1p(sum(m * m for m in marginals))
        )
        assert row.score == pytest.approx(1 / (1 + np.exp(-logit)), abs=1e-11)


def test_held_out_recall_and_precision_on_the_largest_stored_corpus(spark, data_dir):
    corpus_dir = str(Path(data_dir).with_name("sf0.1"))
    labels_df = load_table(spark, corpus_dir, "labels")
    held_out_df = (
        queries.toxicity_scores(spark, corpus_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    true_positives, n_predicted, n_toxic = held_out_df.selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    ).first()
    assert (
        n_toxic > 50
        and true_positives >= 0.9 * n_toxic
        and true_positives >= 0.95 * n_predicted
    )
