"""Test induced sorting against a naive suffix sort, and deduplication against brute-force window counts."""

import hashlib
import os.path
import random
import re
import tracemalloc
from collections import Counter
from contextlib import closing
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugeline.llm import induced_sort, queries, suffix_dedup
from gaugeline.llm.spilling import BlockStore, SpillableArray
from gaugeline.llm.suffix_dedup import (
    MemoryLimits,
    remove_repeats,
    find_repeats_in_shard,
)
from tests.llm.samples import EDGE_CASE_DOCUMENTS, make_documents_df, generate_text
from tests.support import assert_same_rows


def assert_suffixes_sorted(text: bytes, max_lcp: int, store: BlockStore) -> None:
    with closing(
        SpillableArray(store, [np.frombuffer(text, np.uint8)], np.uint8)
    ) as text_array:
        positions, lcps = map(
            np.concatenate,
            zip(*induced_sort.sorted_suffixes(text_array, max_lcp, store)),
        )
    expected = sorted(range(len(text)), key=lambda start: text[start:], reverse=True)
    assert positions.tolist() == expected
    prefixes = (text[start : start + max_lcp] for start in expected)
    assert lcps.tolist() == [
        0,
        *(len(os.path.commonprefix(pair)) for pair in pairwise(prefixes)),
    ]


def remove_repeated_spans(rows: list[tuple], width: int) -> list[tuple]:
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        text[start : start + width]
        for _, text in texts
        for start in range(len(text) - width + 1)
    )
    results = []
    for doc_id, text in texts:
        removal_mask = bytearray(len(text))
        for start in range(len(text) - width + 1):
            if counts[text[start : start + width]] > 1:
                removal_mask[start : start + width] = b"x" * width
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"x+", removal_mask)
        ]
        results.append(
            (
                doc_id,
                len(text),
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(text, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([b"a", b"ab", b"\0", b"\xff", b"abaab" * 3]),
        min_size=1,
        max_size=40,
    ),
    st.integers(1, 300),
    st.sampled_from([2, 3, 7, 30, 2**16]),
)
def test_sorts_suffixes_of_small_repetitive_texts_with_any_block_size(
    parts, max_lcp, block_items
):
    store = BlockStore("unused", 2**30)
    store.block_items = block_items
    assert_suffixes_sorted(b"".join(parts), max_lcp, store)


def test_queues_over_memory_limit_spill_to_disk_and_clean_up(tmp_path):
    noise = bytes(random.Random(1).choices(b"abcdefgh", k=9000))
    store = BlockStore(tmp_path.as_uri(), memory_bytes=8000)
    assert_suffixes_sorted(
        noise + b"ab" * 300 + b"z" * 70 + bytes(range(90)) + noise[500:4000], 200, store
    )
    assert store.spilled_bytes > 100 * 8000 and not any(tmp_path.iterdir())


def test_shard_search_peak_memory_is_under_half_the_shard_size(tmp_path):
    n_texts, text_bytes = 250, 16_000

    def generate_batches():
        for doc_key in range(n_texts):
            words = np.random.default_rng(doc_key % (n_texts - 1)).integers(
                97, 105, (text_bytes // 8, 8)
            )
            data = np.sort(words).astype(np.uint8).tobytes()
            yield pa.record_batch(
                {"doc_key": [doc_key], "anchor": [0], "origin": [0], "data": [data]}
            )

    store = BlockStore(tmp_path.as_uri(), memory_bytes=2**18)
    find_repeats_in_shard(islice(generate_batches(), 1), 200, store)
    tracemalloc.start()
    repeats = find_repeats_in_shard(generate_batches(), 200, store)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert [(row["doc_key"], row["length"]) for row in repeats.to_pylist()] == [
        (0, 16_000),
        (249, 16_000),
    ]
    assert peak_bytes < n_texts * text_bytes / 2 and not any(tmp_path.iterdir())


def test_removes_nothing_when_suffix_sort_is_stubbed_out(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "sorted_suffixes", lambda *_: iter(()))
    docs_df = make_documents_df(
        spark, [*((n, generate_text(1, 300)) for n in range(5)), (5, "ha " * 400)]
    )
    assert remove_repeats(docs_df).filter("size(spans) > 0").isEmpty()


def test_removal_matches_reference_for_stored_synthetic_and_edge_case_documents(
    spark, tables, stored
):
    passage = generate_text(1, 80).encode("ascii", "ignore").decode()
    synthetic_docs = [
        (8001, f"<{passage[:200]}>"),
        (8002, f"é{passage[:200]}é"),
        (8003, f"[{passage[210:409]}]"),
        (8004, f"({passage[210:409]})"),
        (8005, passage[:120]),
        (8006, passage[120:200]),
        (8007, "z" * 200),
        (8008, "y" * 201),
        (8009, f"ä{generate_text(2, 60)}ä, Ä{generate_text(2, 60)}Ä"),
    ]
    rows = [
        *stored("documents", "doc_id", "text")[:200],
        *synthetic_docs,
        *EDGE_CASE_DOCUMENTS,
    ]
    expected = [
        (
            doc_id,
            size,
            size - len(deduped_text),
            len(spans),
            hashlib.sha256(deduped_text).hexdigest(),
        )
        for doc_id, size, spans, deduped_text in remove_repeated_spans(rows, 200)
    ]
    assert [row[2] for row in expected[200:208]] == [200, 200, 0, 0, 0, 0, 0, 201]
    assert_same_rows(queries.repeated_passages(spark, tables(documents=rows)), expected)


@pytest.mark.parametrize("width", [3, 41])
def test_skewed_anchors_exceeding_shard_size_are_repartitioned(spark, width):
    rng = random.Random(width)
    alphabet = "ab" if width > 3 else "abcdefghijklmnopqrstuvwxyz"
    rows = [
        (
            n,
            "a phrase that everyone uses".join(
                "".join(rng.choices(alphabet, k=20)) for _ in range(2)
            ),
        )
        for n in range(150)
    ]
    rows += [
        (200 + n, (generate_text(n, 3)[: 1 + n % 9] * 99)[: width + n % 7])
        for n in range(60)
    ]
    limits = MemoryLimits(section_bytes=25, shard_bytes=600, queue_bytes=3000)
    result_df = remove_repeats(make_documents_df(spark, rows), width, limits)
    assert_same_rows(result_df, remove_repeated_spans(rows, width))
