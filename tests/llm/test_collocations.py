"""Test the HAT-trie against a Counter, and collocations against brute-force n-gram counts."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from gaugeline.llm import collocations, queries, queries_sql, word_ids
from gaugeline.llm.collocations import find_collocations, top_collocations
from gaugeline.llm.hat_trie import HatTrie
from gaugeline.llm.phrase_counts import MemoryLimits, _BloomFilter, _CountingPass
from tests.llm.samples import EDGE_CASE_DOCUMENTS, make_documents_df
from tests.support import assert_same_rows, collect_rows, run_sql


def brute_force_collocations(
    rows: list[tuple], max_words: int, min_count: int
) -> list[tuple]:
    counts, totals = Counter(), Counter()
    for _, text, group in rows:
        for clause in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^ \t]+", clause)
            totals[group] += len(words)
            for size in range(1, max_words + 1):
                counts.update(
                    (group, *words[start : start + size])
                    for start in range(len(words) - size + 1)
                )
    frequent = {key: n for key, n in counts.items() if len(key) > 2 and n >= min_count}
    subsumed = {
        subphrase
        for (group, *words), n in frequent.items()
        for size in range(2, len(words))
        for start in range(len(words) - size + 1)
        if 100 * n >= 80 * counts[subphrase := (group, *words[start : start + size])]
    }
    results = []
    for group, *words in frequent.keys() - subsumed:
        n = counts[group, *words]
        split_counts = [
            (counts[group, *words[:split]], counts[group, *words[split:]])
            for split in range(1, len(words))
        ]
        weakest_split = min(split_counts, key=lambda pair: 2_000_000 * n // sum(pair))
        results.append(
            (
                group,
                totals[group],
                " ".join(words),
                n,
                *weakest_split,
                2_000_000 * n // sum(weakest_split),
            )
        )
    return results


@pytest.mark.parametrize("container_keys", [2, 7, 64])
def test_trie_preserves_counts_across_bursts_and_spills(container_keys):
    rng = np.random.default_rng(container_keys)
    trie = HatTrie(3, container_keys)
    ids = np.array([2**63 - 1, -(2**63), 0, 1, *rng.integers(-(2**62), 2**62, 60)])
    added, spilled = Counter(), Counter()
    for max_size in (500, 500, 40, 500, 500, 0):
        keys = ids[rng.zipf(1.5, (3, 400)) % len(ids) - 1]
        trie.add(keys, np.full(400, 2))
        added.update(2 * list(map(tuple, keys.T.tolist())))
        for subtree, counts in trie.spill(max_size):
            assert len(np.unique(subtree, axis=1).T) == len(counts) > 0
            spilled.update(dict(zip(map(tuple, subtree.T.tolist()), counts.tolist())))
        assert trie.size <= max_size
    assert spilled == added and trie.depth > 1


@pytest.mark.parametrize(
    ("max_words", "limits"),
    [
        (2, MemoryLimits()),
        (4, MemoryLimits(300, 16, 200, 50, 1)),
        (6, MemoryLimits(section_bytes=700)),
    ],
    ids=["pairs", "tiny_memory_and_full_filters", "six_words"],
)
def test_collocations_match_brute_force_under_any_memory_limits(
    spark, max_words, limits
):
    rng = random.Random(max_words)
    fragments = [
        "a",
        "A",
        "b",
        "c",
        "É",
        "é",
        "x\xa0y",
        "new York City",
        "of the",
        "as far as we can",
        "ha ha ha",
    ]
    separators = [" "] * 12 + ["\t ", ",", "!\r\n", "\f"]
    texts = (
        "".join(
            rng.choice(fragments) + rng.choice(separators)
            for _ in range(rng.choice([0, 5, 400]))
        )
        for _ in range(30)
    )
    rows = [(n, text, "xy"[n % 2]) for n, text in enumerate(texts)] + [
        (30, " ".join(fragments * 60), "z")
    ]
    docs_df = make_documents_df(spark, rows, "doc_id bigint, text string, kind string")
    expected = brute_force_collocations(rows, max_words, 4)
    assert len(expected) > 100
    assert_same_rows(
        find_collocations(docs_df, "kind", max_words, 4, limits=limits), expected
    )


def test_collocations_match_sql_on_stored_synthetic_and_edge_case_documents(
    spark, tables, stored
):
    synthetic_rows = [
        *[(1, "just enough. not quite", "xx")] * 29,
        (2, "Just\tENOUGH", "xx"),
        (3, "tight inner pair; " * 40 + "inner pair; " * 10, "xx"),
        (4, "loose other couple; " * 40 + "other couple; " * 11, "xx"),
    ]
    rows = [
        *stored("documents", "doc_id", "text", "lang"),
        *synthetic_rows,
        *EDGE_CASE_DOCUMENTS[:-1],
    ]
    table_dir = tables(documents=rows)
    result_df = queries.phrase_collocations(spark, table_dir)
    columns, expected = run_sql(table_dir, queries_sql.PHRASE_COLLOCATIONS)
    assert result_df.columns == columns
    assert_same_rows(result_df, expected)
    assert [row[2] for row in sorted(expected) if row[0] == "xx"] == [
        "other couple",
        "just enough",
        "tight inner pair",
        "loose other couple",
    ]
    n = 1_500_000
    assert collect_rows(
        queries.phrase_collocations(spark, tables(documents=[(5, "ha " * n)]))
    ) == [("und", 1, "ha ha ha ha", n - 3, n, n - 2, n, 999_998)]


def test_top_k_tree_reduce_breaks_ties_by_count_then_byte_order(spark, monkeypatch):
    monkeypatch.setattr(collocations, "_LISTS_PER_TASK", 2)
    rows = [
        (group, f"{'zéﬁ😀'[n % 4]} {n}", n % 3, n % 5)
        for group in "ab"
        for n in range(400)
    ]
    phrases_df = make_documents_df(
        spark, rows, "kind string, phrase string, n_phrase bigint, value bigint"
    )
    ranked_df = top_collocations(
        phrases_df.selectExpr("kind AS group", "phrase", "n_phrase", "value AS score"),
        30,
    )
    top_rows = sorted(rows[:400], key=lambda row: (-row[3], -row[2], row[1].encode()))[
        :30
    ]
    assert_same_rows(
        ranked_df,
        [
            (group, *row[1:], rank)
            for group in "ab"
            for rank, row in enumerate(top_rows, 1)
        ],
    )


def test_only_hot_words_are_spread_across_partitions(spark):
    hot_id = 0x1234_5678_9ABC
    rare_id = 0x0FED_CBA9_8765
    hot_key_filter = _BloomFilter(spark.range(hot_id, hot_id + 1).toDF("digest"), 8)
    counting_pass = _CountingPass(
        1, 2, hot_key_filter, hot_key_filter, 50, 0, MemoryLimits()
    )
    for first_word_id, n_partitions in ((hot_id, 50), (rare_id, 1)):
        keys = np.array([[first_word_id] * 5000, range(1, 5001)])
        assert len(set(counting_pass.partitions_of(keys))) == n_partitions


def test_rehashes_when_frequent_word_ids_collide(spark, monkeypatch):
    original_map_texts = word_ids.map_texts
    attempts = []

    def collide_on_first_attempt(*args):
        attempts.append(counts_df := original_map_texts(*args))
        return (
            counts_df
            if len(attempts) > 1
            else counts_df.withColumn("word_id", counts_df["word_id"] * 0)
        )

    monkeypatch.setattr(word_ids, "map_texts", collide_on_first_attempt)
    result_df = find_collocations(make_documents_df(spark, [(1, "odd couple. " * 30)]))
    assert (
        collect_rows(result_df) == [("", 60, "odd couple", 30, 30, 30, 1_000_000)]
        and len(attempts) == 2
    )
