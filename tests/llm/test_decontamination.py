"""Test the containment search against a brute-force comparison of all documents and benchmark items."""

import random
import re

import pytest

from gaugeline.llm import queries
from gaugeline.llm.decontamination import find_contamination
from tests.llm.samples import EDGE_CASE_DOCUMENTS, make_documents_df, generate_text
from tests.support import assert_same_rows


def shingles(text: str | None, width: int) -> frozenset:
    words = re.findall(r"[一-鿿]|[^\W_一-鿿]+", (text or "").lower())
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    )


def find_contained_items(
    text: str | None, items: dict[frozenset, int], width: int, min_percent: int
) -> list[tuple]:
    doc_shingles = frozenset().union(
        *(shingles(text, size) for size in range(1, width + 1))
    )
    return [
        (item_id, len(doc_shingles & item_shingles) / len(item_shingles))
        for item_shingles, item_id in items.items()
        if 100 * len(doc_shingles & item_shingles)
        >= min_percent * len(item_shingles)
        > 0
    ]


def test_contamination_matches_brute_force_on_stored_synthetic_and_edge_case_documents(
    spark, tables, stored
):
    words = generate_text(1, 14).split()
    benchmark = [
        *stored("benchmark", "item_id", "text"),
        (700, None),
        (701, "?!"),
        (702, "word"),
    ]
    benchmark += [(item_id, " ".join(words)) for item_id in (703, 703, 704)]
    synthetic_rows = [
        (8001, f"{generate_text(2, 20_000)} {' '.join(words)} {generate_text(3, 50)}"),
        (8002, ",\n".join(words).upper()),
        (8003, " ".join(words[:12])),
        (8004, " ".join(words[:11])),
        (8005, f"{benchmark[0][1]} {benchmark[1][1]}"),
        *[(None, " ".join(words))] * 2,
    ]
    rows = [
        *stored("documents", "doc_id", "text"),
        *synthetic_rows,
        *EDGE_CASE_DOCUMENTS,
    ]
    items = {shingles(text, 5): item_id for item_id, text in reversed(benchmark)}
    expected = []
    for doc_id, text in rows:
        matches = sorted(
            find_contained_items(text, items, 5, 80),
            key=lambda match: (-match[1], match[0]),
        )
        expected.append(
            (
                doc_id,
                bool(matches),
                len(matches),
                *(matches[0] if matches else (None, None)),
            )
        )
    assert {
        (8003, True, 1, 703, 0.8),
        (8004, False, 0, None, None),
        (9004, True, 1, 702, 1.0),
    } <= set(expected)
    assert_same_rows(
        queries.benchmark_contamination(
            spark, tables(documents=rows, benchmark=benchmark)
        ),
        expected,
    )


def test_finds_all_matches_across_item_lengths_and_noise_levels(spark):
    rng = random.Random(5)
    benchmark = [
        (size, generate_text(size, size))
        for size in (3, 4, 5, 6, 9, 10, 11, 18, 19, 34, 35, 130, 600)
    ]
    rows = []
    for doc_id in range(400):
        noisy_words = (
            word if rng.random() > doc_id / 1500 else "x"
            for word in rng.choice(benchmark)[1].split()
        )
        rows.append(
            (
                doc_id,
                " ".join(
                    [
                        *noisy_words,
                        generate_text(1000 + doc_id, rng.choice([0, 5, 300])),
                    ]
                ),
            )
        )
    items = {shingles(text, 3): item_id for item_id, text in benchmark}
    matches_df = find_contamination(
        make_documents_df(spark, rows),
        make_documents_df(spark, benchmark, "item_id bigint, text string"),
        3,
        0.6,
    )
    expected = [
        (doc_id, *match)
        for doc_id, text in rows
        for match in find_contained_items(text, items, 3, 60)
    ]
    assert 150 < len(expected) < 350
    assert_same_rows(
        matches_df.select("doc_key.doc_id", "item_id", "containment"), expected
    )


def test_finds_short_and_cjk_items_in_long_documents(spark, tables):
    items = [
        "Zorblax?",
        "name Quux",
        "the third moon",
        "Who wrote Frobnitz Wibble?",
        "谁写了这本关于月亮的书？",
        "月球",
    ]
    rows = [
        (n, f"{generate_text(n, 2000)} 他问{item}然后 {generate_text(-n, 50)}")
        for n, item in enumerate(items)
    ]
    clean_rows = [
        (10, "Zorblaxes name the Quux third moon"),
        (11, "Who wrote Frobnitz? 谁写了这本小说，球月"),
    ]
    table_dir = tables(documents=rows + clean_rows, benchmark=list(enumerate(items)))
    assert_same_rows(
        queries.benchmark_contamination(spark, table_dir),
        [
            *((n, True, 1, n, 1.0) for n, _ in rows),
            *((n, False, 0, None, None) for n, _ in clean_rows),
        ],
    )


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        find_contamination(
            make_documents_df(spark, []), make_documents_df(spark, []), threshold=0
        )
