"""Test each corpus pipeline stage, and every job on empty tables. The toxic terms are made up."""

import pytest

import corpus_pipeline
from gaugeline.llm import queries
from gaugeline.operators import joins
from gaugeline.sources.tables import load_table
from gaugeline.storage import materialize
from tests.llm.samples import EDGE_CASE_DOCUMENTS, make_documents_df, generate_text
from tests.support import assert_same_rows


def test_each_stage_drops_expected_documents_with_broadcast_disabled(
    spark, tables, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    benchmark_item = generate_text(500, 30)
    long_line = generate_text(501, 3000)
    clean_rows = [*((n, generate_text(n, 60)) for n in range(100)), (100, long_line)]
    toxic_rows = [
        (
            n,
            f"{generate_text(n, 30)} grumbleworm {generate_text(n + 1000, 30)} snarkfish",
        )
        for n in range(200, 230)
    ]
    duplicate = (300, generate_text(1, 60))
    near_duplicate = (301, f"{long_line} and more")
    contaminated = (302, f"{generate_text(302, 90)} {benchmark_item}")
    rows = [
        *clean_rows,
        *toxic_rows,
        duplicate,
        near_duplicate,
        contaminated,
        (303, f"{generate_text(2, 60)}!\n{generate_text(303, 9)}"),
        *EDGE_CASE_DOCUMENTS,
    ]
    labels = [(doc_id, int(doc_id >= 200)) for doc_id, _ in clean_rows + toxic_rows]
    table_dir = tables(documents=rows, labels=labels, benchmark=[(1, benchmark_item)])

    docs_df = source_df = load_table(spark, table_dir, "documents")
    blank_or_duplicate_rows = [
        *EDGE_CASE_DOCUMENTS[1:3],
        (None, None),
        EDGE_CASE_DOCUMENTS[8],
    ]
    for (_, stage), dropped_rows in zip(
        corpus_pipeline.STAGES,
        [
            toxic_rows,
            [duplicate],
            [near_duplicate, *blank_or_duplicate_rows],
            [contaminated],
        ],
    ):
        docs_df = materialize(stage(spark, docs_df, table_dir))
        for row in dropped_rows:
            rows.remove(row)
        assert docs_df.dtypes == source_df.dtypes
        assert_same_rows(docs_df.select("doc_id"), [row[:1] for row in rows])
    assert docs_df.filter("doc_id = 303").select("text", "n_chars").first() == (
        generate_text(303, 9),
        len(generate_text(303, 9)),
    )
    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, table_dir)
    assert_same_rows(
        encoded_df.filter("sample_no = 0 AND decodes_to_text").select("doc_id"),
        [row[:1] for row in rows],
    )


def test_full_run_drops_near_duplicates_after_shared_lines_are_removed(spark, tables):
    originals = [
        (n, "\n".join(generate_text(1000 * n + line, 40) for line in range(60)))
        for n in range(1, 21)
    ]
    near_duplicates = [
        (100 + n, text.replace(" ", " quite other ", 1)) for n, text in originals
    ]
    partial_overlap = (200, f"{generate_text(1001, 40)}\n{generate_text(7, 300)}")
    encoded_df = corpus_pipeline.run(
        spark, tables(documents=[*originals, *near_duplicates, partial_overlap])
    )
    retained_df = encoded_df.filter("sample_no = 0 AND decodes_to_text").select(
        "doc_id"
    )
    assert_same_rows(retained_df, [row[:1] for row in (*originals, partial_overlap)])


def test_keeps_documents_that_only_share_ids_with_stored_duplicates(spark, tables):
    table_dir = tables(documents=[(1, generate_text(1, 99)), (2, generate_text(1, 99))])
    distinct_docs_df = make_documents_df(
        spark, [(1, generate_text(2, 99)), (2, generate_text(3, 99))]
    )
    assert (
        corpus_pipeline.drop_near_duplicates(spark, distinct_docs_df, table_dir).count()
        == 2
    )


@pytest.mark.parametrize(
    "job",
    [
        queries.benchmark_contamination,
        queries.deduplicated_lines,
        queries.balanced_shards,
        queries.quality_verdicts,
        queries.archived_pages,
        queries.simhash_groups,
        queries.toxicity_scores,
        queries.sampled_segmentations,
        queries.repeated_passages,
        queries.personal_data,
        queries.whitened_embeddings,
        queries.byte_pair_round_trips,
        queries.phrase_collocations,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_empty_result(spark, tables, job):
    assert job(spark, tables()).collect() == []
