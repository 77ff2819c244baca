"""Compute exact counts of a corpus's frequent phrases, using one HAT-trie per task.

When a task's trie is full, whole subtrees are spilled as sorted runs. Runs are split by prefix partition, each
spill emits one block per partition, and each partition's runs are merged into final counts. The prefix is a
phrase's first word, extended while it is frequent enough to skew a partition, so hot words cause no stragglers.

A phrase cannot occur more often than any of its subphrases. Words are therefore counted first, then bigrams,
then all longer phrases, and each pass prunes candidates with a Bloom filter built from the previous pass. The
filter's size is bounded. If it saturates, more phrases are counted and then dropped, with the same result.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.llm.arrays import binary_array, get_data_and_offsets, run_starts
from gaugeline.llm.hat_trie import HatTrie, hash_keys, extend_digest
from gaugeline.llm.word_ids import (
    BREAK_ID,
    count_words,
    select_grouped_texts,
    iter_token_chunks,
)
from gaugeline.llm.workers import Batches, map_texts
from gaugeline.storage import materialize, task_count

_PARTITIONS_PER_TASK = 8


class MemoryLimits(NamedTuple):
    """Memory limits, none of which affects the result.

    They bound the bytes of text read per chunk, the number of keys per container, per task's trie and per
    average prefix partition, and the number of 64-bit cells in a Bloom filter.
    """

    section_bytes: int = 2**21
    container_keys: int = 2**15
    trie_keys: int = 2**20
    partition_keys: int = 2**19
    filter_cells: int = 2**21


class _BloomFilter:
    """A Bloom filter over digests, with no false negatives. Each digest sets two bits in one cell."""

    def __init__(self, digests: DataFrame, max_cells: int):
        n_cells = min(digests.count() // 2 + 1, max_cells)
        bitmask_sql = "shiftleft(1L, int(digest & 63)) | shiftleft(1L, int(shiftright(digest, 6) & 63))"
        cell_index = F.expr(f"pmod(shiftright(digest, 12), {n_cells:d}) AS cell")
        cell_bits = (
            digests.groupBy(cell_index)
            .agg(F.expr(f"bit_or({bitmask_sql}) AS bits"))
            .toArrow()
        )
        self._cells = np.zeros(n_cells, np.int64)
        self._cells[cell_bits["cell"].to_numpy()] = cell_bits["bits"].to_numpy()

    def may_hold(self, digests: np.ndarray) -> np.ndarray:
        cells = self._cells[(digests >> 12) % len(self._cells)]
        return (cells >> (digests & 63)) & (cells >> (digests >> 6 & 63)) & 1 == 1


def _to_sort_keys(keys: np.ndarray) -> np.ndarray:
    """View rows of ids as byte strings, so that keys with a common prefix sort next to each other."""
    return np.ascontiguousarray(keys).view(f"S{8 * keys.shape[1]}").ravel()


class _CountingPass(NamedTuple):
    """One pass over the texts that counts phrases of more than ``known`` and at most ``longest`` words."""

    known: int
    longest: int
    frequent: _BloomFilter
    crowding: _BloomFilter
    n_partitions: int
    seed: int
    limits: MemoryLimits

    def candidates(self, ids: np.ndarray, n_seen: int) -> Iterator[np.ndarray]:
        """Yield possibly frequent phrases that end after the first ``n_seen`` ids, padded to equal length."""
        windows = sliding_window_view(ids, self.known).T
        is_candidate = (windows != BREAK_ID).all(axis=0) & self.frequent.may_hold(
            hash_keys(windows)
        )
        for length in range(self.known + 1, self.longest + 1):
            is_candidate = is_candidate[:-1] & is_candidate[1:]
            starts = np.flatnonzero(is_candidate)
            starts = starts[starts + length > n_seen]
            keys = np.full((self.longest, len(starts)), BREAK_ID)
            keys[:length] = ids[starts + np.arange(length)[:, None]]
            yield keys

    def partitions_of(self, keys: np.ndarray) -> np.ndarray:
        """Return each phrase's prefix partition."""
        prefixes, should_extend = keys[0], True
        for length, ids in enumerate(keys[1:], start=1):
            if length <= self.known:
                should_extend &= self.crowding.may_hold(prefixes)
            prefixes = np.where(should_extend, extend_digest(prefixes, ids), prefixes)
        return (prefixes % self.n_partitions).astype(
            np.min_scalar_type(self.n_partitions)
        )

    def spill(self, trie: HatTrie, keep: int) -> Batches:
        """Spill subtrees as sorted runs of ids and counts, emitting one block per partition."""
        runs = [
            np.column_stack([keys.T, n])[np.argsort(_to_sort_keys(keys.T))]
            for keys, n in trie.spill(keep)
        ]
        if not runs:
            return
        partitions = np.concatenate([self.partitions_of(run[:, :-1].T) for run in runs])
        order = np.argsort(partitions, kind="stable")
        entries = np.vstack(runs).take(order, axis=0)
        starts = run_starts(partitions[order])
        offsets = np.append(starts, len(order)) * entries[0].nbytes
        blocks = binary_array(entries.ravel().view(np.uint8), offsets)
        yield pa.record_batch(
            {"partition": partitions[order[starts]].astype(np.int64), "block": blocks}
        )

    def runs(self, batches: Batches) -> Batches:
        """Count the phrases in a task's texts, spilling half of the trie as sorted runs whenever it is full."""
        trie = HatTrie(self.longest, self.limits.container_keys)
        max_keys = self.limits.trie_keys
        ids = np.full(self.longest, BREAK_ID)
        for chunk in iter_token_chunks(batches, self.seed, self.limits.section_bytes):
            ids = np.append(ids[-self.longest :], chunk.ids)
            for keys in self.candidates(ids, self.longest):
                trie.add(keys, np.ones(keys.shape[1], np.int64))
                if trie.size > max_keys:
                    yield from self.spill(trie, keep=max_keys // 2)
        yield from self.spill(trie, keep=0)


def _merge_sorted_runs(runs: list[np.ndarray]) -> np.ndarray:
    """Merge sorted runs, summing the counts of equal keys. The stable sort detects and merges the runs."""
    entries = np.vstack(runs)
    keys = _to_sort_keys(entries[:, :-1])
    order = np.argsort(keys, kind="stable")
    starts = run_starts(keys[order])
    merged = entries[order[starts]]
    merged[:, -1] = np.add.reduceat(entries[order, -1], starts)
    return merged


def _runs_by_partition(
    batches: Batches, width: int
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        partitions = batch["partition"].to_numpy()
        for start, end in pairwise([*run_starts(partitions), len(batch)]):
            data, _ = get_data_and_offsets(batch["block"][start:end])
            yield partitions[start], data.view(np.int64).reshape(-1, width + 1)


def _merge_partitions(
    width: int, min_count: int, limits: MemoryLimits, batches: Batches
) -> Batches:
    """Merge each partition's blocks and keep the frequent phrases. Input must be sorted by partition."""
    for _, partition_runs in groupby(_runs_by_partition(batches, width), itemgetter(0)):
        runs = []
        for _, run in partition_runs:
            runs.append(run)
            # A hot phrase appears in every run, so merge incrementally to bound memory use.
            if sum(map(len, runs[1:])) > max(len(runs[0]), limits.partition_keys):
                runs = [_merge_sorted_runs(runs)]
        entries = _merge_sorted_runs(runs)
        entries = entries[entries[:, -1] >= min_count]
        lengths = (entries[:, :-1] != BREAK_ID).sum(axis=1)
        for length in np.unique(lengths).tolist():
            rows = entries[lengths == length]
            keys = rows[:, :length]
            ids = pa.ListArray.from_arrays(
                np.arange(len(rows) + 1, dtype=np.int32) * length, keys.ravel()
            )
            yield pa.record_batch(
                {"ids": ids, "digest": hash_keys(keys.T), "n": rows[:, -1]}
            )


class PhraseCounts(NamedTuple):
    """The full vocabulary from ``count_words``, and the ``ids`` and count ``n`` of each frequent phrase."""

    vocabulary: DataFrame
    phrases: DataFrame


def count_phrases(
    docs: DataFrame,
    group: str,
    max_words: int,
    min_count: int,
    limits: MemoryLimits = MemoryLimits(),
) -> PhraseCounts:
    """Count phrases of 2 to ``max_words`` words that occur at least ``min_count`` times within a ``group``.

    ``group`` is a SQL expression that must never be null. Occurrences may overlap.
    """
    if max_words < 2 or min_count < 1:
        raise ValueError("max_words must be at least 2 and min_count at least 1")
    texts = select_grouped_texts(docs, group)
    n_tasks = task_count(docs.sparkSession)
    vocabulary, seed = count_words(texts, min_count, limits.section_bytes)
    frequent_words = vocabulary.filter(f"n >= {min_count:d}")
    all_counts = prev_counts = frequent_words.selectExpr(
        "array(word_id) AS ids", "word_id AS digest", "n"
    )
    for prev_length, max_length in pairwise(sorted({1, 2, max_words})):
        n_starts = prev_counts.agg(F.sum("n")).first()[0] or 0
        max_keys = n_starts * (max_length - prev_length)
        n_partitions = max(
            math.ceil(max_keys / limits.partition_keys), _PARTITIONS_PER_TASK * n_tasks
        )
        hot_prefixes = all_counts.filter(f"n > {n_starts // n_partitions}")
        filters = (
            _BloomFilter(phrases, limits.filter_cells)
            for phrases in (prev_counts, hot_prefixes)
        )
        counting_pass = _CountingPass(
            prev_length, max_length, *filters, n_partitions, seed, limits
        )
        blocks = map_texts(texts, counting_pass.runs, "partition bigint, block binary")
        shuffled = blocks.repartition(n_tasks, "partition").sortWithinPartitions(
            "partition"
        )
        merge = partial(_merge_partitions, max_length, min_count, limits)
        prev_counts = materialize(
            map_texts(shuffled, merge, "ids array<bigint>, digest bigint, n bigint")
        )
        all_counts = all_counts.unionByName(prev_counts)
    return PhraseCounts(vocabulary, all_counts.filter("size(ids) > 1").drop("digest"))
