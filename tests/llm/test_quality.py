"""Test quality metrics against brute-force counts, and the label model against known accuracies and labels."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from gaugeline.llm import queries
from gaugeline.llm.quality import (
    ABSTAIN,
    BAD,
    GOOD,
    Rule,
    fit_label_model,
    score_quality,
)
from gaugeline.storage import create_local_df
from tests.llm.samples import EDGE_CASE_DOCUMENTS, make_documents_df, generate_text
from tests.support import assert_same_rows

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def compute_base_metrics(text: str) -> tuple:
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    base_failed = len(words) < 50 or 2 * n_repeated_words > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        base_failed,
    )


def test_metrics_are_exact_and_predictions_match_held_out_labels(spark, tables, stored):
    unpunctuated_text = "\n".join(generate_text(n, 30).rstrip(".") for n in range(4))
    boundary_rows = [
        (8001, "a a a a"),
        (8002, "x\n \nx\n \nx\r\n"),
        (8003, generate_text(7, 49)),
        (8004, generate_text(7, 50)),
        (8005, unpunctuated_text),
    ]
    half_repeated = (
        8006,
        f"{generate_text(8, 15)} {generate_text(9, 30)} {generate_text(8, 15)}",
    )
    rows = [
        *stored("documents", "doc_id", "text"),
        *boundary_rows,
        half_repeated,
        *EDGE_CASE_DOCUMENTS,
    ]
    result = queries.quality_verdicts(spark, tables(documents=rows)).collect()
    assert_same_rows(
        (row[:7] for row in result),
        [(doc_id, *compute_base_metrics(text or "")) for doc_id, text in rows],
    )

    predictions = {row.doc_id: row for row in result}
    assert not any(row.kept and row.base_failed for row in result)
    assert predictions[9001].quality_probability == 0 and predictions[8004].kept
    assert (
        predictions[8005].objections == ["unfinished_lines"] and predictions[8005].kept
    )
    labelled_rows = [
        (predictions[doc_id], label)
        for doc_id, label in stored("labels", "doc_id", "quality")
        if label is not None
    ]
    is_correct = [
        row.kept == bool(label) for row, label in labelled_rows if not row.base_failed
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_label_model_recovers_accuracies_from_unlabelled_votes(spark):
    rng = random.Random(2)
    accuracies = (0.95, 0.9, 0.8, 0.7, 0.5)
    vote_rows = [
        (
            [
                (
                    ABSTAIN
                    if rng.random() < 0.3
                    else true_label if rng.random() < accuracy else -true_label
                )
                for accuracy in accuracies
            ],
        )
        for true_label in rng.choices([GOOD, BAD], [0.7, 0.3], k=20_000)
    ]
    model = fit_label_model(
        create_local_df(spark, vote_rows, "votes array<int>"), len(accuracies)
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracies, abs=0.03)
    assert model.accuracy_on_bad == pytest.approx(accuracies, abs=0.03)


def test_posteriors_match_row_wise_expectation_maximisation(spark):
    rng = random.Random(3)
    rules = [
        Rule("length", bad="n_words < 9", good="n_words > 14"),
        Rule("symbols", bad="n_symbols > 2", good="n_symbols = 0"),
        Rule("lines", bad="n_dup_lines > 1", good="n_dup_lines = 0"),
    ]
    metrics = [
        (
            (
                rng.randint(7, 30),
                rng.choice([0, 0, 0, 0, 1, 3]),
                rng.choice([0, 0, 0, 0, 0, 1, 2]),
            )
            if n % 4
            else (rng.randint(4, 15), rng.randint(0, 7), rng.randint(0, 2))
        )
        for n in range(600)
    ]
    texts = [
        "w " * (n_words - n_dup_lines - 2)
        + "w"
        + "#" * n_symbols
        + "\nx" * (n_dup_lines + 1)
        for n_words, n_symbols, n_dup_lines in metrics
    ]
    good_votes = np.array(metrics) * [-1, 1, 1] < [-14, 1, 1]
    bad_votes = np.array(metrics) * [-1, 1, 1] > [-9, 2, 1]
    prior = 0.8
    accuracy_on_good = np.full(3, 0.95)
    accuracy_on_bad = np.full(3, 0.4)
    for _ in range(200):
        joint_good = prior * (
            accuracy_on_good**good_votes * (1 - accuracy_on_good) ** bad_votes
        ).prod(axis=1)
        posterior = joint_good / (
            joint_good
            + (1 - prior)
            * (accuracy_on_bad**bad_votes * (1 - accuracy_on_bad) ** good_votes).prod(
                axis=1
            )
        )
        prior = (posterior.sum() + 8) / (len(posterior) + 10)
        accuracy_on_good = (posterior @ good_votes + 9.5) / (
            posterior @ (good_votes | bad_votes) + 10
        )
        accuracy_on_bad = ((1 - posterior) @ bad_votes + 4) / (
            (1 - posterior) @ (good_votes | bad_votes) + 10
        )
    scored_rows = (
        score_quality(make_documents_df(spark, enumerate(texts)), rules)
        .sort("doc_id")
        .collect()
    )
    assert [row.quality_probability for row in scored_rows] == pytest.approx(
        posterior, abs=1e-4
    )
