"""Test that lookups too large to broadcast give the same results without shuffling document text."""

import pytest

from gaugeline.llm import line_dedup, queries
from gaugeline.operators import stationary
from gaugeline.sources.tables import load_table
from tests.llm.samples import EDGE_CASE_DOCUMENTS, generate_text
from tests.support import assert_same_rows, get_node_metrics, collect_rows

FOOTER = generate_text(77, 60)
# The email addresses are synthetic.
DOCUMENTS = [
    (n, f"{generate_text(n % 50, 900)} pat{n}@example.org\n{FOOTER}{n % 7}")
    for n in range(60)
]


@pytest.mark.parametrize(
    "job",
    [
        queries.benchmark_contamination,
        queries.deduplicated_lines,
        queries.archived_pages,
        queries.repeated_passages,
    ],
)
def test_results_match_with_and_without_broadcast(spark, tables, monkeypatch, job):
    rows = [*DOCUMENTS, *EDGE_CASE_DOCUMENTS]
    pages = [(doc_id, None, text and text[:2000]) for doc_id, text in rows]
    table_dir = tables(
        documents=rows, pages=pages, benchmark=[(1, generate_text(3, 900)[:300])]
    )
    expected = collect_rows(job(spark, table_dir))
    monkeypatch.setattr(stationary, "fits_broadcast", lambda n_bytes: False)
    assert_same_rows(job(spark, table_dir), expected)


def test_line_dedup_does_not_shuffle_document_text(spark, tables, monkeypatch):
    monkeypatch.setattr(stationary, "fits_broadcast", lambda n_bytes: False)
    deduplicated_df = line_dedup.drop_repeated_lines(
        load_table(spark, tables(documents=DOCUMENTS), "documents")
    )
    assert sum(FOOTER in row[1] for row in collect_rows(deduplicated_df)) == 1
    shuffle_bytes = sum(
        get_node_metrics(deduplicated_df, "ShuffleExchangeExec", "dataSize")
    )
    assert 0 < shuffle_bytes < 0.1 * sum(len(text) for _, text in DOCUMENTS)
