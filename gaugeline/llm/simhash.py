"""Group near-duplicate documents using SimHash fingerprints and Golay-code LSH keys.

Fingerprints are deduplicated before keys are generated. Fingerprints that share a key form a bucket, and
oversized buckets are split using the pigeonhole principle until their size is bounded. Candidate pairs are
verified by Hamming distance, and buckets emit a spanning forest instead of all matching pairs.
"""

import math
import re
from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from gaugeline.llm import golay
from gaugeline.llm.arrays import run_starts, section_bounds
from gaugeline.llm.corpus import (
    prepare_doc_key_join,
    drop_documents,
    to_keyed_texts,
    to_keyed_rows,
)
from gaugeline.llm.workers import map_texts
from gaugeline.operators.components import connected_components
from gaugeline.operators.joins import join_lookup
from gaugeline.storage import materialize, task_count

SHINGLE_SEED = 42

_KEYS = "fingerprint bigint, key bigint"
_LINK_SCHEMA = "node bigint, parent bigint"
_SECTION_BYTES = 2**15
_SPACE = re.compile(rb"\s")


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash of UTF-8 ``text`` as a signed 64-bit integer.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set in more
    than half of the shingles' XXH64 hashes. A text with fewer than ``shingle_words`` words forms a single
    shingle, and a text with no words hashes to 0.
    """
    bit_counts, n_shingles, words = np.zeros(64, np.int64), 0, []
    for start, end in section_bounds(text, _SECTION_BYTES, _SPACE):
        words += text[start:end].lower().split()
        width = (
            shingle_words
            if n_shingles or end < len(text)
            else min(shingle_words, len(words))
        )
        shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles, words = n_shingles + len(hashes), words[len(hashes) :]
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles), "little", signed=True
    )


def _fingerprint_batches(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = [
            fingerprint(text.as_py() or b"", shingle_words) for text in batch["text"]
        ]
        yield batch.drop_columns("text").append_column(
            "fingerprint", pa.array(fingerprints, pa.int64())
        )


def _compute_fingerprints(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Replace the ``text`` column with its ``fingerprint`` and materialize the result."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    schema = StructType(list(texts.drop("text").schema)).add("fingerprint", LongType())
    texts = texts.withColumn("text", F.col("text").cast("binary"))
    return materialize(
        map_texts(texts, partial(_fingerprint_batches, shingle_words), schema)
    )


def _lsh_key_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            list(golay.generate_lsh_keys(batch["fingerprint"].to_numpy())),
            ["fingerprint", "key"],
        )


def _connected_components(left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Reduce an edge list to one edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = roots != np.arange(len(nodes))
    return pa.table({"node": nodes[is_child], "parent": nodes[roots[is_child]]})


def _link_within_buckets(
    keys: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> list[pa.RecordBatch]:
    """Compare fingerprints pairwise within each run of equal ``keys``, and return a spanning forest of matches."""
    left = [fingerprints[:0]]
    right = [fingerprints[:0]]
    rows, offset = np.arange(len(keys)), 0
    while len(rows):
        offset += 1
        rows = rows[rows + offset < len(keys)]
        rows = rows[keys[rows] == keys[rows + offset]]
        matches = rows[
            np.bitwise_count(
                (fingerprints[rows] ^ fingerprints[rows + offset]).view(np.uint64)
            )
            <= max_distance
        ]
        left.append(fingerprints[matches])
        right.append(fingerprints[matches + offset])
    return _connected_components(
        np.concatenate(left), np.concatenate(right)
    ).to_batches()


def _link_batches(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Link fingerprints in batches sorted by key. Each batch's last bucket carries over, as it may be incomplete."""
    pending = np.zeros((2, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [pending, [batch["key"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        complete, pending = np.split(rows, run_starts(rows[0])[-1:], axis=1)
        yield from _link_within_buckets(*complete, max_distance)
    yield from _link_within_buckets(*pending, max_distance)


def _split_oversized_buckets(keys: DataFrame, bucket_rows: int) -> DataFrame:
    """Drop singleton buckets and recursively split those with more than ``bucket_rows`` fingerprints.

    The bits that vary within an oversized bucket are distributed round-robin across four masks. Matching
    fingerprints agree on all bits of at least one mask, so rekeying by each mask loses no matches and leaves
    fewer varying bits.
    """
    varying_bits = "filter(transform(sequence(0, 63), bit -> shiftleft(1L, bit)), bit -> (bit & varying) != 0)"
    mask_bits = f"filter({varying_bits}, (bit, place) -> place % {golay.MAX_DISTANCE + 1} = part)"
    masks = f"transform(sequence(0, {golay.MAX_DISTANCE}), part -> aggregate({mask_bits}, 0L, (a, b) -> a | b))"
    is_oversized = f"n > {bucket_rows:d} AND bit_count(varying) > {golay.MAX_DISTANCE}"
    shared_keys = (
        keys.groupBy("key")
        .agg(
            F.count("*").alias("n"),
            F.expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying"),
        )
        .filter("n > 1")
        .selectExpr("key", f"IF({is_oversized}, {masks}, NULL) AS parts")
    )
    buckets = materialize(join_lookup(keys, shared_keys, ["key"], "inner", costly=True))
    bounded = buckets.filter("parts IS NULL").select("fingerprint", "key")
    oversized = buckets.selectExpr("fingerprint", "key", "explode(parts) AS part")
    if oversized.isEmpty():
        return bounded
    rekeyed = oversized.selectExpr(
        "fingerprint", "xxhash64(key, part, fingerprint & part) AS key"
    )
    return bounded.union(_split_oversized_buckets(rekeyed, bucket_rows))


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = 3,
    bucket_rows: int = 1024,
    chunk_links: int = 2**19,
) -> DataFrame:
    """Cluster distinct ``fingerprint`` values, mapping each ``node`` to its component's minimum as ``parent``.

    The buckets' spanning forests are contracted in chunks of about ``chunk_links`` edges before being merged.
    """
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(
            f"the keys find every link only up to {golay.MAX_DISTANCE} bits"
        )
    n_partitions = task_count(fingerprints.sparkSession)
    keys = fingerprints.repartition(n_partitions, "fingerprint").mapInArrow(
        _lsh_key_batches, _KEYS
    )
    forests = materialize(
        _split_oversized_buckets(keys, bucket_rows)
        .repartition(n_partitions, "key")
        .sortWithinPartitions("key")
        .mapInArrow(partial(_link_batches, max_distance), _LINK_SCHEMA)
        .distinct()
    )
    n_chunks = max(math.ceil(forests.count() / chunk_links), 1)
    contracted = (
        forests.withColumn("chunk", F.pmod(F.xxhash64("node"), F.lit(n_chunks)))
        .groupBy("chunk")
        .applyInArrow(
            lambda links: _connected_components(
                links["node"].to_numpy(), links["parent"].to_numpy()
            ),
            _LINK_SCHEMA,
        )
    )
    return connected_components(materialize(contracted))


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_key``, ``fingerprint``, ``component_id``, ``group_size`` and ``is_first`` for each row.

    Fingerprints within Hamming distance ``max_distance`` are linked, and each connected component is a group.
    ``component_id`` is the group's minimum ``doc_id``. ``is_first`` marks the document with that id, with ties
    broken by text hash. Null ids sort last. Null, empty and blank texts have fingerprint 0 and are linked like
    any other text. Duplicate rows each count towards ``group_size`` and get identical results. Long texts are
    processed in sections.
    """
    return _assign_groups(
        _compute_fingerprints(to_keyed_texts(docs), shingle_words), max_distance
    )


def _assign_groups(rows: DataFrame, max_distance: int) -> DataFrame:
    distinct_fingerprints = materialize(
        rows.groupBy("fingerprint").agg(
            F.expr("min(struct(doc_key.doc_id IS NULL AS lacks_id, doc_key)) AS first"),
            F.count("*").alias("n"),
        )
    )
    parents = link_fingerprints(
        distinct_fingerprints.select("fingerprint"), max_distance
    ).toDF("fingerprint", "parent")
    with_roots = join_lookup(
        distinct_fingerprints, parents, ["fingerprint"]
    ).withColumn("root", F.coalesce("parent", "fingerprint"))
    groups = (
        with_roots.groupBy("root")
        .agg(F.min("first").alias("first"), F.sum("n").alias("n"))
        .filter("n > 1")
    )
    members = join_lookup(
        with_roots.select("fingerprint", "root"), groups, ["root"], "inner"
    ).drop("root")
    return (
        join_lookup(rows, members, ["fingerprint"])
        .withColumn("first", F.coalesce("first.doc_key", "doc_key"))
        .selectExpr(
            "doc_key",
            "fingerprint",
            "first.doc_id AS component_id",
            "coalesce(n, 1) AS group_size",
            "first = doc_key AS is_first",
        )
    )


def drop_near_duplicates(docs: DataFrame, **matching) -> DataFrame:
    """Keep one row, with all columns, for the first document of each group from ``find_near_duplicate_groups``."""
    groups = find_near_duplicate_groups(docs, **matching).filter("group_size > 1")
    duplicate_keys = materialize(
        groups.groupBy("doc_key", "is_first")
        .count()
        .filter("count > 1 OR NOT is_first")
    )
    keyed_rows = prepare_doc_key_join(to_keyed_rows(docs))
    deduplicated_firsts = (
        keyed_rows.join(
            duplicate_keys.filter("is_first").select("doc_key"), "left_semi"
        )
        .groupBy("doc_key")
        .agg(F.expr("min_by(row, CAST(row AS STRING)) AS row"))
    )
    return (
        keyed_rows.join(duplicate_keys.select("doc_key"), "left_anti")
        .union(deduplicated_firsts)
        .select("row.*")
    )


def drop_near_duplicate_remnants(
    docs: DataFrame, originals: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Drop the rows of ``docs`` that were near duplicates before line-level deduplication.

    Line-level deduplication reduces a near duplicate to the lines that differed, so it no longer matches its
    group. Each document is therefore grouped by its original text: the one in ``originals`` that has the same
    id and contains all of its lines. The first document of each group is kept. Documents with no matching
    original are also kept, including their duplicate rows. Both sides are reduced to hashes before the join.
    """
    line_hashes = r"transform(split(text, '\n'), line -> xxhash64(line))"
    doc_lines = to_keyed_texts(docs).selectExpr(
        "doc_key.doc_id", "doc_key", f"{line_hashes} AS kept_lines"
    )
    original_lines = to_keyed_texts(originals).selectExpr(
        "doc_key.doc_id", f"{line_hashes} AS lines", "text"
    )
    original_fingerprints = materialize(
        join_lookup(
            _compute_fingerprints(original_lines, shingle_words),
            doc_lines,
            ["doc_id"],
            "inner",
        )
        .filter("size(array_except(kept_lines, lines)) = 0")
        .select("doc_key", "fingerprint")
    )
    keep_flags = (
        _assign_groups(original_fingerprints, max_distance)
        .groupBy("doc_key")
        .agg(F.bool_or("is_first").alias("is_first"))
    )
    return drop_documents(docs, keep_flags.filter("NOT is_first"))
