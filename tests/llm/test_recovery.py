"""Test that jobs return the same rows when tasks fail midway and are retried, as after executor loss.

The toxic terms and email addresses are made up.
"""

import re

import pytest
from pyspark import TaskContext

import corpus_pipeline
from gaugeline.llm import queries
from tests.llm.samples import generate_text
from tests.support import assert_same_rows, collect_rows


def fail_first_attempts(spark, monkeypatch, marker_path: str) -> None:
    """Fail the first attempt of every task that reads a table or runs ``mapInArrow``, after it yields a batch."""
    dataframe_cls = type(spark.range(0))
    load_table = queries.load_table
    map_in_arrow = dataframe_cls.mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def fail_after_first_batch(batches):
            for batch in func(batches):
                yield batch
                if TaskContext.get().attemptNumber() == 0:
                    open(marker_path, "a").close()
                    raise ConnectionError("a failure made up for the test")

        return map_in_arrow(df, fail_after_first_batch, schema)

    def flaky_load_table(*args):
        df = load_table(*args)
        return flaky_map_in_arrow(df, iter, df.schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", flaky_map_in_arrow)
    for module in (queries, corpus_pipeline):
        monkeypatch.setattr(module, "load_table", flaky_load_table)


@pytest.fixture
def retrying_spark(spark):
    if re.fullmatch(r"local(\[[^,]*\])?", spark.sparkContext.master):
        pytest.skip("this session does not try a task again")
    spark.sparkContext.setLogLevel("OFF")
    yield spark
    spark.sparkContext.setLogLevel("ERROR")


@pytest.mark.parametrize(
    "job",
    [
        queries.archived_pages,
        queries.balanced_shards,
        queries.benchmark_contamination,
        queries.byte_pair_round_trips,
        queries.deduplicated_lines,
        queries.personal_data,
        queries.phrase_collocations,
        queries.quality_verdicts,
        queries.repeated_passages,
        queries.sampled_segmentations,
        queries.simhash_groups,
        queries.toxicity_scores,
        queries.whitened_embeddings,
        corpus_pipeline.run,
    ],
)
def test_task_retries_do_not_drop_or_duplicate_rows(
    retrying_spark, tables, monkeypatch, tmp_path, job
):
    rows = [
        (
            n,
            f"{generate_text(n % 25, 300)}{'!' * (n % 2)}\n{generate_text(100 + n % 3, 50)}",
        )
        for n in range(200)
    ]
    rows += [
        (n, f"{generate_text(n, 60)} grumbleworm, mail a{n}@example.org")
        for n in range(200, 240)
    ]
    table_dir = tables(
        documents=rows,
        labels=[(n, int(n >= 200)) for n, _ in rows],
        benchmark=[(1, generate_text(3, 20))],
        embeddings=[(n, [n % 7, n % 11 / 3, n % 3 / 9]) for n, _ in rows],
        pages=[(n, f"https://example.org/{n}", text) for n, text in rows],
    )
    expected = collect_rows(job(retrying_spark, table_dir))
    fail_first_attempts(retrying_spark, monkeypatch, str(tmp_path / "failed"))
    assert_same_rows(job(retrying_spark, table_dir), expected)
    assert expected and (tmp_path / "failed").exists()
