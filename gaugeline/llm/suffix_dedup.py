"""Remove every passage that occurs more than once in a corpus, using sharded suffix arrays.

A window is a run of ``min_bytes`` bytes within one document. Its anchor (a minimizer) is the minimum hash of
its shorter substrings, so equal windows have equal anchors regardless of position. Consecutive windows with
the same anchor form a fragment, and sharding fragments by anchor co-locates each window with its duplicates.

Hashes only decide what is sorted together. Every repeat is found by external induced sorting, as adjacent
suffixes whose common prefix spans a whole window. A fragment with a unique anchor cannot contain a repeat and
is not shuffled. Among fragments with equal digests, only the first and last are sorted, as a pair merged with
adjacent fragments into passages, and the result applies to the other copies. A hot anchor, which has too much
text for one shard, is re-sharded by longer substrings, and ultimately by whole windows.
"""

from collections.abc import Iterator
from contextlib import closing
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.text import let
from gaugeline.llm.arrays import (
    SubstringHasher,
    split_batches_by_size,
    get_data_and_offsets,
    sizes_to_offsets,
    positions_in_runs,
    run_starts,
    splitmix64,
)
from gaugeline.llm.corpus import (
    DOC_KEY_TYPE,
    prepare_doc_key_join,
    to_keyed_texts,
    filter_duplicate_keys,
)
from gaugeline.llm.induced_sort import MAX_PREFIX, sorted_suffixes
from gaugeline.llm.spilling import BlockStore, SpillableArray, external_sort
from gaugeline.llm.workers import map_texts
from gaugeline.operators.joins import join_lookup
from gaugeline.operators.stationary import PrepartitionedTable
from gaugeline.sources.folders import as_uri
from gaugeline.storage import Folder, materialize, new_scratch_path, task_count

_HASH_BATCH_BYTES = 2**17
_RANGE_SCHEMA = f"doc_key {DOC_KEY_TYPE}, start int, length int"
_FRAGMENT_SCHEMA = f"{_RANGE_SCHEMA}, origin int, anchor bigint, digest bigint"
_REPEAT_SCHEMA = f"{_RANGE_SCHEMA}, anchor bigint"


class MemoryLimits(NamedTuple):
    """Size limits in bytes for each hashed document section, each sorted shard and each queue's memory."""

    section_bytes: int = 2**20
    shard_bytes: int = 2**21
    queue_bytes: int = 2**25


def _sliding_window_min(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _fragment_batches(
    min_bytes: int, choices: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split texts into fragments of at most ``choices`` windows, each with ``choices`` candidate anchors."""
    hasher = SubstringHasher()
    ngram_size = min_bytes - choices + 1
    for batch in split_batches_by_size(batches, "data", _HASH_BATCH_BYTES):
        texts = batch["data"].to_pylist()
        data, offsets = b"".join(texts), sizes_to_offsets(list(map(len, texts)))
        hasher.load(np.frombuffer(data, np.uint8))
        hashes = hasher(slice(len(data) - ngram_size + 1), slice(ngram_size, None))
        anchors = _sliding_window_min(hashes, choices)

        start_limits = offsets[1:] - min_bytes + 1
        splits = np.concatenate([run_starts(anchors), offsets[:-1], start_limits])
        # Windows within a fragment can be equal only if its anchor recurs. Splitting there gives two
        # fragments with the same anchor, so they pass the duplicate-anchor filter.
        recurrences = np.append(
            np.flatnonzero(hashes[choices:] == anchors[:-1]) + 1, len(anchors)
        )
        splits = np.union1d(
            splits, recurrences[np.searchsorted(recurrences[:-1], splits, "right")]
        )
        rows = np.searchsorted(offsets, splits[:-1], "right") - 1
        fragment_counts = np.where(
            splits[:-1] < start_limits[rows], -(-np.diff(splits) // choices), 0
        )
        run_ids = np.repeat(np.arange(len(fragment_counts)), fragment_counts)
        starts, rows = (
            splits[run_ids] + choices * positions_in_runs(fragment_counts),
            rows[run_ids],
        )
        ends = np.minimum(starts + choices, splits[run_ids + 1]) + min_bytes - 1
        digests = [
            xxhash.xxh3_64_intdigest(data[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        yield pa.record_batch(
            {
                "doc_key": batch["doc_key"].take(rows),
                "start": (
                    starts - offsets[rows] + batch["origin"].to_numpy()[rows]
                ).astype(np.int32),
                "length": (ends - starts).astype(np.int32),
                "origin": batch["origin"].take(rows),
                "anchor": splitmix64(anchors[starts]).view(np.int64),
                "digest": np.array(digests, np.uint64).view(np.int64),
            }
        )


def _find_repeated_windows(
    text: SpillableArray, ends: np.ndarray, min_bytes: int, store: BlockStore
) -> Iterator[np.ndarray]:
    """Yield the start positions of repeated windows, unordered. Windows never cross a boundary in ``ends``."""

    def may_contain_window_start(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        row_ends = ends[np.searchsorted(ends, starts, "right")]
        return (row_ends - starts >= min_bytes) | (stops > row_ends)

    last_start = 0
    last_group = -1
    last_emitted = False
    n_groups = 0
    for positions, lcp in sorted_suffixes(
        text, min_bytes, store, may_contain_window_start
    ):
        is_group_start = lcp < min_bytes
        group_ids = n_groups + np.cumsum(is_group_start)
        rows = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], False)))
        rows = rows[may_contain_window_start(positions[rows], positions[rows] + 1)]
        starts, groups = np.append(last_start, positions[rows]), np.append(
            last_group, group_ids[rows]
        )
        matches_previous = np.append(last_emitted, groups[1:] == groups[:-1])
        should_emit = matches_previous | np.append(matches_previous[1:], False)
        should_emit[0] &= not last_emitted
        yield starts[should_emit]
        last_start, last_group = starts[-1], groups[-1]
        last_emitted = matches_previous[-1]
        n_groups = group_ids[-1]


def find_repeats_in_shard(
    shard: Iterator[pa.RecordBatch], min_bytes: int, store: BlockStore
) -> pa.RecordBatch:
    """Return the ranges of repeated windows in a shard, streaming its ``data`` into a spillable array."""
    metadata_batches, sizes = [], []

    def iter_data() -> Iterator[np.ndarray]:
        for batch in shard:
            data, offsets = get_data_and_offsets(batch["data"])
            metadata_batches.append(
                batch.drop_columns("data").take(np.arange(len(batch)))
            )
            sizes.append(np.diff(offsets))
            yield data

    with closing(SpillableArray(store, iter_data(), np.uint8)) as text:
        offsets, boundaries = sizes_to_offsets(np.concatenate(sizes)), [
            np.zeros(0, np.int64)
        ]
        for starts in external_sort(
            store,
            _find_repeated_windows(text, offsets[1:], min_bytes, store),
            np.asarray,
        ):
            boundaries.append(np.setxor1d(starts, starts + 1, assume_unique=True))
    # A run that continues into the next block gets the same boundary from both blocks, so drop those.
    boundaries, counts = np.unique(np.concatenate(boundaries), return_counts=True)
    starts, ends = boundaries[counts == 1].reshape(-1, 2).T
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    matched_rows = pa.concat_batches(metadata_batches).take(row_indices)
    return pa.record_batch(
        {
            "doc_key": matched_rows["doc_key"],
            "start": (
                starts - offsets[row_indices] + matched_rows["origin"].to_numpy()
            ).astype(np.int32),
            "length": (ends - starts + min_bytes - 1).astype(np.int32),
            "anchor": matched_rows["anchor"],
        }
    )


def _assign_shard_ids(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Assign shard ids to batches sorted by anchor. A full shard ends at the next anchor boundary."""
    shard_id, n_bytes, last_anchor = 0, 0, None
    for batch in split_batches_by_size(batches, "data", -(-shard_bytes // 4)):
        anchors = batch["anchor"].to_numpy()
        if n_bytes >= shard_bytes and (
            split := np.searchsorted(anchors, last_anchor, "right")
        ) < len(batch):
            yield shard_id, batch.slice(0, split)
            shard_id = shard_id + 1
            n_bytes = 0
            batch = batch.slice(split)
        yield shard_id, batch
        n_bytes = n_bytes + batch["data"].nbytes
        last_anchor = anchors[-1]


def _find_repeats_in_batches(
    min_bytes: int, limits: MemoryLimits, uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    store = BlockStore(uri, limits.queue_bytes)
    for _, shard in groupby(
        _assign_shard_ids(batches, limits.shard_bytes), itemgetter(0)
    ):
        yield find_repeats_in_shard(map(itemgetter(1), shard), min_bytes, store)


def _extract_fragments(texts: DataFrame, fragments: DataFrame) -> DataFrame:
    """Extract each of ``fragments`` from ``texts`` as a separate row, with its ``anchor`` and ``side``."""
    ranges_by_text = fragments.groupBy("doc_key", "origin").agg(
        F.expr("collect_list(struct(anchor, side, start, length)) AS cuts")
    )
    data_sql = "substr(bytes, cut.start - origin + 1, cut.length) AS data"
    fragment_sql = f"struct(cut.anchor, cut.side, cut.start AS origin, {data_sql})"
    fragments_sql = let("bytes", "data", f"transform(cuts, cut -> {fragment_sql})")
    matched_texts = PrepartitionedTable(texts, ["doc_key", "origin"]).join(
        ranges_by_text, "inner"
    )
    return matched_texts.selectExpr("doc_key", f"inline({fragments_sql})")


def _assign_pair_ids(duplicates: DataFrame, min_bytes: int) -> DataFrame:
    """Assign the same ``pair`` id to fragments that are consecutive in both their ``first`` and ``last`` copy."""
    alignment_key = "first.doc_key, first.origin, last.doc_key, last.origin, last.start - first.start"
    over_clause = f"OVER (PARTITION BY {alignment_key} ORDER BY first.start)"
    is_contiguous = f"lag(first.start + first.length - {min_bytes - 1:d}) {over_clause} = first.start"
    return duplicates.selectExpr(
        "*", f"IF({is_contiguous}, NULL, first.start) AS opening"
    ).selectExpr(
        "* EXCEPT (opening)",
        f"xxhash64({alignment_key}, max(opening) {over_clause}) AS pair",
    )


def _merge_paired_fragments(paired: DataFrame) -> DataFrame:
    """Merge each side of a pair into a single fragment, using the pair id as its anchor."""
    sides = paired.selectExpr(
        "pair AS anchor", "posexplode(array(first, last)) AS (side, copy)"
    )
    return sides.groupBy("anchor", "side", "copy.doc_key", "copy.origin").agg(
        F.expr("min(copy.start) AS start"),
        F.expr("max(copy.start + copy.length) - min(copy.start) AS length"),
    )


def _find_repeated_ranges(
    texts: DataFrame, min_bytes: int, choices: int, limits: MemoryLimits
) -> DataFrame:
    """Find ranges that cover the repeats in ``data``, which starts at offset ``origin`` in its document."""
    spark = texts.sparkSession
    fragments = materialize(
        map_texts(
            texts, partial(_fragment_batches, min_bytes, choices), _FRAGMENT_SCHEMA
        )
    )
    candidates = materialize(filter_duplicate_keys(fragments, "anchor"))
    location_sql = "struct(doc_key, start, length, origin)"
    agg_exprs = (
        "count(*) AS copies",
        f"min({location_sql}) AS first",
        f"max({location_sql}) AS last",
    )
    digest_groups = materialize(
        candidates.groupBy("anchor", "digest").agg(*map(F.expr, agg_exprs))
    )
    paired = materialize(
        _assign_pair_ids(digest_groups.filter("copies > 1"), min_bytes)
    )
    unresolved_anchors = materialize(
        digest_groups.groupBy("anchor")
        .agg(F.min("copies").alias("fewest"), F.sum("first.length").alias("n_bytes"))
        .filter("fewest = 1")
        .selectExpr(
            "anchor", f"n_bytes > {limits.shard_bytes:d} AND {choices:d} > 1 AS is_hot"
        )
    )
    unresolved = join_lookup(
        digest_groups, unresolved_anchors, ["anchor"], "inner"
    ).selectExpr("anchor", "0 AS side", "first.*", "is_hot")

    spill_uri = as_uri(Folder(spark, new_scratch_path(spark)).qualified_path())
    to_extract = (
        unresolved.filter("NOT is_hot")
        .drop("is_hot")
        .unionByName(_merge_paired_fragments(paired))
    )
    partitioned = (
        _extract_fragments(texts, to_extract)
        .repartition(task_count(spark), "anchor")
        .distinct()
    )
    find_repeats = partial(_find_repeats_in_batches, min_bytes, limits, spill_uri)
    repeats = materialize(
        map_texts(
            partitioned.sortWithinPartitions("anchor"), find_repeats, _REPEAT_SCHEMA
        )
    )
    covers_first = """pair = found_in AND doc_key = first.doc_key
        AND start <= first.start AND start + length >= first.start + first.length"""
    confirmed = paired.filter("copies > 2").join(
        repeats.withColumnRenamed("anchor", "found_in"),
        F.expr(covers_first),
        "left_semi",
    )
    duplicates = join_lookup(
        candidates,
        confirmed.select("anchor", "digest"),
        ["anchor", "digest"],
        "left_semi",
    )
    ranges = repeats.drop("anchor").unionByName(
        duplicates.select("doc_key", "start", "length")
    )
    if unresolved_anchors.filter("is_hot").isEmpty():
        return ranges
    hot_texts = materialize(
        _extract_fragments(texts, unresolved.filter("is_hot"))
        .drop("anchor", "side")
        .distinct()
    )
    return ranges.unionByName(
        _find_repeated_ranges(hot_texts, min_bytes, max(choices // 10, 1), limits)
    )


def _split_into_sections(
    texts: DataFrame, min_bytes: int, limits: MemoryLimits
) -> DataFrame:
    """Split texts into overlapping sections of bounded length, so that every window lies in exactly one."""
    origins_sql = (
        f"sequence(0, length(bytes) - {min_bytes:d}, {limits.section_bytes:d})"
    )
    section_sql = f"struct(origin, substr(bytes, origin + 1, {limits.section_bytes + min_bytes - 1:d}) AS data)"
    sections_sql = let(
        "bytes", "data", f"transform({origins_sql}, origin -> {section_sql})"
    )
    return texts.filter(f"length(data) >= {min_bytes:d}").selectExpr(
        "doc_key", f"inline({sections_sql})"
    )


def remove_repeats(
    docs: DataFrame, min_bytes: int = 200, limits: MemoryLimits = MemoryLimits()
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes for each row.

    A byte is removed if it lies in a window of ``min_bytes`` UTF-8 bytes that also occurs at another
    position, even in the same document or overlapping itself. All occurrences are removed, and duplicate
    rows count as copies of each other. Spans are maximal, end-exclusive byte ranges. They may split a
    character, which is why ``kept`` is binary. Null text is treated as empty, and very long texts are
    searched in sections.
    """
    if not 2 <= min_bytes <= MAX_PREFIX:
        raise ValueError(f"min_bytes must be between 2 and {MAX_PREFIX}")
    texts = to_keyed_texts(docs).selectExpr(
        "doc_key", "CAST(coalesce(text, '') AS BINARY) AS data"
    )
    ranges = _find_repeated_ranges(
        _split_into_sections(texts, min_bytes, limits),
        min_bytes,
        min_bytes // 2,
        limits,
    )
    # Merge overlapping ranges. With starts and ends sorted independently, a gap occurs exactly where a start
    # exceeds the previous end.
    spans = (
        ranges.groupBy("doc_key")
        .agg(F.expr("collect_set(struct(start, start + length AS end)) AS ranges"))
        .selectExpr(
            "doc_key",
            "sort_array(ranges.start) AS starts",
            "sort_array(ranges.end) AS ends",
        )
        .selectExpr(
            "doc_key",
            """zip_with(filter(starts, (s, i) -> i = 0 OR s > ends[i - 1]),
                filter(ends, (e, i) -> i = size(ends) - 1 OR starts[i + 1] > e),
                (s, e) -> struct(s AS start, e AS end)) AS spans""",
        )
    )
    gaps_sql = """zip_with(array(0) || spans.end, spans.start || array(length(bytes)),
        (low, high) -> CAST(substr(bytes, low + 1, high - low) AS STRING))"""
    kept_sql = let("bytes", "data", f"CAST(array_join({gaps_sql}, '') AS BINARY)")
    return (
        prepare_doc_key_join(texts)
        .join(spans)
        .selectExpr(
            "doc_key.doc_id",
            "CAST(length(data) AS BIGINT) AS n_bytes",
            "coalesce(spans, array()) AS spans",
            f"IF(spans IS NULL, data, {kept_sql}) AS kept",
        )
    )
