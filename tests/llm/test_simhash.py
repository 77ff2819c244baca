"""Test SimHash against a bit-counting reference, and the Golay join against all-pairs Hamming distance."""

import random
from itertools import combinations

import numpy as np
import xxhash

from gaugeline.llm import golay, queries
from gaugeline.llm.simhash import drop_near_duplicates, link_fingerprints
from gaugeline.storage import create_local_df
from tests.llm.samples import EDGE_CASE_DOCUMENTS, make_documents_df, generate_text
from tests.support import assert_same_rows


def simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1)) if words
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def min_reachable_labels(fingerprints: list[int], labels: list[float]) -> list[float]:
    unsigned = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(unsigned[:, None] ^ unsigned) <= 3
    min_labels = np.array(labels, float)
    while (
        (propagated := np.where(adjacency, min_labels, np.inf).min(axis=1)) < min_labels
    ).any():
        min_labels = propagated
    return min_labels.tolist()


def test_golay_code_is_perfect_and_yields_one_or_six_indices():
    input_positions, _ = golay.decode_codeword_indices(np.arange(2048))
    assert np.bincount(np.bincount(input_positions)).tolist() == [
        0,
        1 + 23 + 253,
        0,
        0,
        0,
        0,
        1771,
    ]


def test_fingerprints_within_hamming_distance_three_share_an_lsh_key():
    flip_masks = np.array(
        [
            sum(1 << bit for bit in bits)
            for n in range(4)
            for bits in combinations(range(64), n)
        ],
        np.uint64,
    )
    for original in np.random.default_rng(1).integers(-(2**63), 2**63, (6, 1)):
        row_indices, keys = golay.generate_lsh_keys(
            original ^ flip_masks.view(np.int64)
        )
        assert len(
            np.unique(row_indices[np.isin(keys, golay.generate_lsh_keys(original)[1])])
        ) == len(flip_masks)


def test_groups_match_reference_for_stored_synthetic_and_edge_case_documents(
    spark, tables, stored
):
    near_duplicates = [
        (8000 + n, f"{generate_text(1, 900)} {generate_text(n, n % 12)}")
        for n in range(40)
    ]
    rows = [
        *stored("documents", "doc_id", "text"),
        *near_duplicates,
        (8100, "A  É\tb"),
        (8101, "a É b"),
        (8102, "a é b"),
        *EDGE_CASE_DOCUMENTS,
    ]
    fingerprints = [simhash(text) for _, text in rows]
    roots = min_reachable_labels(
        fingerprints, [np.inf if doc_id is None else doc_id for doc_id, _ in rows]
    )
    expected = [
        (row[0], f"{fingerprint:016x}", int(root) if root < np.inf else None)
        for row, fingerprint, root in zip(rows, fingerprints, roots)
    ]
    assert len({fingerprint for _, fingerprint, root in expected if root == 8000}) > 10
    assert_same_rows(
        queries.simhash_groups(spark, tables(documents=rows)).drop("group_size"),
        expected,
    )


def test_links_dense_cluster_and_long_chains_with_small_buckets_and_chunks(spark):
    rng = random.Random(4)
    fingerprints = {0x0123456789ABCDEF ^ rng.getrandbits(9) << 18 for _ in range(80)}
    for step_bits in (3, 3, 4):
        current = rng.getrandbits(63)
        for _ in range(20):
            fingerprints.add(
                current := current
                ^ sum(1 << bit for bit in rng.sample(range(63), step_bits))
            )
    fingerprints = sorted(fingerprints)
    roots = [
        fingerprints[int(index)]
        for index in min_reachable_labels(fingerprints, range(len(fingerprints)))
    ]
    fingerprints_df = create_local_df(
        spark, [(fingerprint,) for fingerprint in fingerprints], "fingerprint bigint"
    )
    links_df = link_fingerprints(fingerprints_df, bucket_rows=16, chunk_links=400)
    assert_same_rows(
        links_df, [link for link in zip(fingerprints, roots) if link[0] != link[1]]
    )


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_schema(spark):
    docs_df = make_documents_df(
        spark,
        [
            *EDGE_CASE_DOCUMENTS,
            (5, generate_text(901, 60).upper().replace("Ä", "ä").replace("É", "é")),
        ],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduped_df.select("doc_id"),
        zip([5, 9001, 9004, 9005, None, 9006, 9007, 9007, -9008, 2**62]),
    )
