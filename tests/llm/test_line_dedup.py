"""Test the deletion-neighbourhood join against brute-force pairwise edit distance."""

import random
from functools import cache

import pytest

from gaugeline.llm import queries
from gaugeline.llm.line_dedup import dedup_lines
from tests.llm.samples import EDGE_CASE_DOCUMENTS, make_documents_df, generate_text
from tests.support import assert_same_rows


@cache
def within(first: str, second: str, edits: int) -> bool:
    while first and second and first[0] == second[0]:
        first, second = first[1:], second[1:]
    if not edits or not first or not second:
        return max(len(first), len(second)) <= edits
    return any(
        within(first[a:], second[b:], edits - 1) for a, b in ((0, 1), (1, 0), (1, 1))
    )


def apply_random_edit(line: str, rng: random.Random) -> str:
    pos = rng.randint(0, len(line))
    return (
        line[:pos] + rng.choice(["", "a", "b", "😀"]) + line[pos + rng.randint(0, 1) :]
    )


@pytest.mark.parametrize(
    ("max_edits", "min_chars", "longest"),
    [(0, 1, 12), (1, 1, 90), (1, 1, 16), (1, 6, 12), (2, 3, 9)],
)
def test_removes_exact_and_near_duplicates_of_earlier_lines(
    spark, tables, max_edits, min_chars, longest
):
    rng = random.Random(longest)
    lines = ["".join(rng.choices("ab é", k=size)) for size in range(longest)]
    for _ in range(400):
        lines.append(apply_random_edit(apply_random_edit(rng.choice(lines), rng), rng))
    rng.shuffle(lines)
    documents = [lines[start : start + 7] for start in range(0, len(lines), 7)]

    seen, expected = set(), []
    for doc_id, doc_lines in enumerate(documents):
        removed, n_near_duplicates = [], 0
        for line_no, line in enumerate(doc_lines):
            if line.strip():
                candidates = (
                    other for other in seen if min(len(line), len(other)) >= min_chars
                )
                is_near_duplicate = line not in seen and any(
                    within(line, other, max_edits) for other in candidates
                )
                removed += [line_no] * (is_near_duplicate or line in seen)
                n_near_duplicates += is_near_duplicate
                seen.add(line)
        deduplicated_text = "\n".join(
            line for line_no, line in enumerate(doc_lines) if line_no not in removed
        )
        expected.append(
            (doc_id, deduplicated_text, removed, len(removed), n_near_duplicates)
        )
    assert sum(row[-1] for row in expected) >= 20 * max_edits
    rows = list(enumerate(map("\n".join, documents)))
    if (max_edits, min_chars) == (1, 1):
        assert_same_rows(
            queries.deduplicated_lines(spark, tables(documents=rows)), expected
        )
    else:
        docs_df = make_documents_df(spark, rows)
        assert_same_rows(
            dedup_lines(docs_df, max_edits=max_edits, min_fuzzy_chars=min_chars),
            expected,
        )


def test_handles_edge_cases_very_long_lines_and_many_near_duplicates(spark, tables):
    long_line = generate_text(1, 40_000)
    near_duplicates = [
        (100 + n, f"Visitor counter: {chr(0x4E00 + n)}\n") for n in range(3000)
    ]
    rows = [
        (1, long_line),
        (2, f"own line\n{long_line[:70_000]}{long_line[70_001:]}"),
        (3, generate_text(901, 60)),
    ]
    result_df = queries.deduplicated_lines(
        spark, tables(documents=[*rows, *near_duplicates, *EDGE_CASE_DOCUMENTS])
    )
    expected = [
        (*row, [], 0, 0) for row in (rows[0], near_duplicates[0], *EDGE_CASE_DOCUMENTS)
    ]
    expected += [
        (2, "own line", [1], 1, 1),
        (3, "", [0], 1, 0),
        *((doc_id, "", [0], 1, 1) for doc_id, _ in near_duplicates[1:]),
    ]
    assert_same_rows(result_df, expected)
