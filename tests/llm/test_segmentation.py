"""Test segmentation sampling against exhaustive enumeration and round trips through SentencePiece."""

import math
import os
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from gaugeline.llm import lattice, queries, segmentation
from gaugeline.llm.lattice import Vocabulary
from gaugeline.llm.segmentation import decode_pieces, sample_segmentations
from gaugeline.storage import create_local_df
from tests.llm.samples import EDGE_CASE_DOCUMENTS, make_documents_df, generate_text
from tests.support import collect_rows


@pytest.fixture(scope="module")
def model_path() -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model_path):
    return sentencepiece.SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def vocabulary(model_path) -> Vocabulary:
    return Vocabulary(model_path, alpha=0.15)


@pytest.fixture(params=["whole", "in_sections"])
def any_length(request, monkeypatch):
    """Also run short texts through the long-text code paths: section splitting and unbatched words."""
    if request.param == "in_sections":
        original_split = segmentation.split_sections
        monkeypatch.setattr(
            segmentation,
            "split_sections",
            lambda text, pieces, _: original_split(text, pieces, 2),
        )
        monkeypatch.setattr(segmentation, "_SECTION_BYTES", 2000)
        monkeypatch.setattr(lattice, "_LONGEST_SIDE_BY_SIDE", 2)


def enumerate_segmentations(
    text: str, library, vocabulary: Vocabulary
) -> dict[tuple, float]:
    def segment(suffix: str) -> list[tuple]:
        splits = (
            (library.piece_to_id(suffix[:size]), suffix[size:])
            for size in range(1, len(suffix) + 1)
        )
        return (
            [
                (piece, *tail)
                for piece, rest in splits
                if piece
                for tail in segment(rest)
            ]
            if suffix
            else [()]
        )

    weights = {
        ids: math.exp(vocabulary.scores[list(ids)].sum())
        for ids in segment(f" {text}".replace(" ", "▁"))
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


@pytest.mark.usefixtures("any_length")
def test_oversampling_returns_each_segmentation_once(spark, library, vocabulary):
    expected = enumerate_segmentations("the  cat, ok", library, vocabulary)
    samples = sample_segmentations(
        make_documents_df(spark, [(1, "the  cat, ok")]), vocabulary, len(expected) + 5
    ).collect()
    assert len(samples) == len(expected) > 100
    assert {
        tuple(row.piece_ids): math.exp(row.log_probability) for row in samples
    } == pytest.approx(expected)
    assert {row.inclusion_score for row in samples} == {0}


@pytest.mark.usefixtures("any_length")
def test_frequencies_match_sampling_without_replacement(spark, library, vocabulary):
    probabilities = enumerate_segmentations("to be", library, vocabulary)
    n = 12_000
    samples_df = sample_segmentations(
        spark.range(n).selectExpr("id AS doc_id", "'to be' AS text"), vocabulary, 3
    )
    frequencies, estimates = Counter(), Counter()
    for _, sample_index, ids, log_probability, inclusion_score, _ in collect_rows(
        samples_df
    ):
        frequencies[sample_index, tuple(ids)] += 1 / n
        estimates[tuple(ids)] += math.exp(log_probability - inclusion_score) / n
    for ids, p in probabilities.items():
        other_probs = [q for other_ids, q in probabilities.items() if other_ids != ids]
        p_second = sum(q * p / (1 - q) for q in other_probs)
        p_third = sum(
            q * r / (1 - q) * p / (1 - q - r)
            for i, q in enumerate(other_probs)
            for j, r in enumerate(other_probs)
            if i != j
        )
        assert [
            frequencies[0, ids],
            frequencies[1, ids],
            frequencies[2, ids],
            estimates[ids],
        ] == pytest.approx([p, p_second, p_third, p], abs=0.015)


@pytest.mark.parametrize(
    "text",
    ["a" * 10_000, generate_text(1, 1500)],
    ids=["one_unbroken_run", "many_lattices"],
)
def test_probabilities_are_exact_over_long_texts(
    spark, monkeypatch, library, vocabulary, text
):
    monkeypatch.setattr(segmentation, "_SECTION_BYTES", 1000)
    normalized = f" {text}".replace(" ", "▁")
    log_forward = [0.0]
    for end in range(1, len(normalized) + 1):
        pieces = {
            start: library.piece_to_id(normalized[start:end])
            for start in range(max(end - 16, 0), end)
        }
        path_scores = [
            log_forward[start] + vocabulary.scores[piece]
            for start, piece in pieces.items()
            if piece
        ]
        log_forward.append(np.logaddexp.reduce(path_scores))
    samples = sample_segmentations(
        make_documents_df(spark, [(1, text), (2, text)]), vocabulary, 3
    ).collect()
    assert len({tuple(row.piece_ids) for row in samples}) == 6
    for row in samples:
        expected = vocabulary.scores[row.piece_ids].sum() - log_forward[-1]
        assert row.log_probability == pytest.approx(expected, rel=1e-10)
        assert row.decodes_to_text and library.decode(row.piece_ids) == text


def test_samples_depend_on_row_key_and_seed_but_not_partitioning(spark, vocabulary):
    docs_df = make_documents_df(
        spark, [(n, generate_text(n % 10, 30)) for n in range(20)]
    )
    baseline = sorted(
        collect_rows(sample_segmentations(docs_df.coalesce(1), vocabulary))
    )
    assert baseline == sorted(collect_rows(sample_segmentations(docs_df, vocabulary)))
    assert baseline != sorted(
        collect_rows(sample_segmentations(docs_df, vocabulary, seed=1))
    )
    assert len({tuple(row[2]) for row in baseline}) == 40


def test_stored_and_edge_case_documents_round_trip_through_both_decoders(
    spark, tables, stored, library, vocabulary
):
    single_run_docs = [
        (8001, "a" * 1_000_000),
        (8002, " " * 500),
        (8003, "漢字𠀀" * 2000 + "ok"),
        (8004, "<s></s><unk><0x41>"),
    ]
    rows = [
        *stored("documents", "doc_id", "text")[:150],
        *single_run_docs,
        *EDGE_CASE_DOCUMENTS,
    ]
    samples_df = queries.sampled_segmentations(spark, tables(documents=rows))
    decoded_counts = Counter()
    distinct_ids = defaultdict(set)
    for row in samples_df.withColumn(
        "decoded", decode_pieces(F.col("piece_ids"), vocabulary)
    ).collect():
        assert row.decodes_to_text and row.decoded == library.decode(row.piece_ids)
        assert (
            -math.inf < row.log_probability <= 0
            and -math.inf < row.inclusion_score <= 0
        )
        decoded_counts[row.doc_id, row.decoded] += 1
        distinct_ids[row.doc_id, row.decoded].add(tuple(row.piece_ids))
    assert decoded_counts == Counter(
        (doc_id, text or "") for doc_id, text in rows for _ in range(2 if text else 1)
    )
    assert all(
        len(sequences) == (2 if text else 1)
        for (_, text), sequences in distinct_ids.items()
    )


def test_decode_handles_nulls_control_ids_invalid_ids_and_partial_utf8(
    spark, library, vocabulary
):
    id_lists = [
        None,
        [],
        [1, *library.encode("Hi"), 2, None, -5, 10**6],
        [int(vocabulary.byte_ids[0xC3])],
    ]
    decoded_df = create_local_df(spark, list(zip(id_lists)), "ids array<int>").select(
        decode_pieces(F.col("ids"), vocabulary)
    )
    assert collect_rows(decoded_df) == [
        (None,),
        ("",),
        ("Hi",),
        ("\N{REPLACEMENT CHARACTER}",),
    ]
