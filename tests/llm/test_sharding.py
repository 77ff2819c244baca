"""Test shard assignment invariants."""

import hashlib
import random
import zlib

import numpy as np
import pandas as pd

from gaugeline.llm import queries
from gaugeline.llm.sharding import assign_shards, pack_bins
from tests.llm.samples import EDGE_CASE_DOCUMENTS, make_documents_df, generate_text
from tests.support import assert_same_rows


def assert_contiguous_slots(assignments: pd.DataFrame) -> None:
    for _, slots in assignments.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))


def compute_imbalance(loads: pd.Series) -> float:
    return (loads.max() - loads.min()) / loads.mean()


def test_pack_bins_picks_highest_dot_product_among_bins_with_capacity():
    capacities = np.array([[4.0, 1.0], [3.0, 5.0], [0.5, 9.0]])
    assert pack_bins(
        np.array([[1.0, 0.1], [1.0, 2.0], [0.5, 1.0], [9.0, 9.0]]), capacities
    ).tolist() == [0, 1, 2, 0]


def test_stored_and_edge_case_documents_fill_all_shards_evenly(spark, tables, stored):
    rows = [*stored("documents", "doc_id", "text"), *EDGE_CASE_DOCUMENTS[:-1]]
    result_df = queries.balanced_shards(spark, tables(documents=rows))
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes", None)
        for doc_id, text in encoded
    ]
    assert_same_rows(
        result_df.select("doc_id", "size", "text_crc32", "law", "grown_shard"), expected
    )
    assignments = result_df.toPandas()
    assert_contiguous_slots(assignments)
    assert set(assignments["shard"]) == set(range(24))
    assert assignments.groupby("text_crc32")["shard"].nunique().max() == 1
    assert compute_imbalance(assignments.groupby("shard")["size"].sum()) < 0.02


def test_multiple_lanes_balance_all_three_dimensions_regardless_of_partitioning(spark):
    rng = random.Random(1)
    texts = (
        generate_text(n, rng.choice([2, 20, 200])).replace(" ", rng.choice([" ", "_"]))
        for n in range(4000)
    )
    docs_df = make_documents_df(
        spark, [*enumerate(texts), *((5000 + n, "copy") for n in range(300))]
    )
    baseline, repartitioned = (
        assign_shards(df, 4, lane_groups=700).toPandas()
        for df in (docs_df, docs_df.repartition(5))
    )
    assert baseline.sort_values("doc_id", ignore_index=True).equals(
        repartitioned.sort_values("doc_id", ignore_index=True)
    )
    assert_contiguous_slots(baseline)
    loads = baseline.groupby("shard").agg(
        {"size": "sum", "n_tokens": "sum", "slot": "count"}
    )
    assert (
        compute_imbalance(loads["size"]) < 0.01
        and loads.apply(compute_imbalance).max() < 0.05
    )


def test_oversized_groups_are_not_split_and_remaining_shards_are_balanced(spark):
    rows = [(n, generate_text(n, 20)) for n in range(2, 600)]
    rows += [(0, generate_text(0, 20))] * 300 + [(1, generate_text(1, 20))] * 75
    assignments = assign_shards(make_documents_df(spark, rows), 12).toPandas()
    assert_contiguous_slots(assignments)
    assert (
        len(assignments) == len(rows)
        and assignments.groupby("text_crc32")["shard"].nunique().max() == 1
    )
    dedicated_counts = assignments.query("shard >= 10").value_counts(
        ["shard", "doc_id"]
    )
    assert dedicated_counts.to_dict() == {(10, 0): 300, (11, 1): 75}
    assert (
        compute_imbalance(
            assignments.query("shard < 10").groupby("shard")["size"].sum()
        )
        < 0.05
    )


def test_large_group_assignment_matches_greedy_reference(spark):
    texts = [
        generate_text(n, 40 + 3 * n).replace(" ", "_", 5 * n % 23) for n in range(12)
    ]
    copies = [3 + n % 3 - n // 6 for n in range(12)]
    demands = (
        np.array([[len(text.encode()) + 8, len(text.split()), 1] for text in texts])
        * np.c_[copies]
    )
    demands, residuals, expected = (
        5 * demands / demands.sum(axis=0),
        np.ones((5, 3)),
        [],
    )
    digests = [hashlib.md5(text.encode()).digest() for text in texts]
    for group in sorted(
        range(12), key=lambda group: (-max(demands[group]), digests[group])
    ):
        demand = demands[group]
        feasible = [shard for shard in range(5) if residuals[shard][0] >= demand[0]]
        shard = max(
            feasible,
            key=lambda shard: residuals[shard] @ demand,
            default=int(residuals[:, 0].argmax()),
        )
        residuals[shard] -= demand
        expected += [(group, shard)] * copies[group]
    docs_df = make_documents_df(spark, [(group, texts[group]) for group, _ in expected])
    assert_same_rows(assign_shards(docs_df, 5).select("doc_id", "shard"), expected)


def test_oversized_document_gets_dedicated_shard(spark):
    assignments = assign_shards(
        make_documents_df(spark, EDGE_CASE_DOCUMENTS), 3
    ).toPandas()
    assert (
        assignments["shard"] == assignments["shard"][assignments["size"].idxmax()]
    ).sum() == 1
