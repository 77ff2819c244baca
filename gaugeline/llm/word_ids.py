"""Tokenize texts into streams of word ids and build the matching vocabulary.

A word's id is a seeded hash of the word and its group, so tasks agree on ids without sharing a dictionary.
The vocabulary is checked for hash collisions and rebuilt with a new seed if one could change a count.
"""

import re
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.llm.arrays import (
    binary_array,
    split_batches_by_size,
    get_data_and_offsets,
    splitmix64,
    section_bounds,
)
from gaugeline.llm.workers import Batches, map_texts
from gaugeline.storage import materialize

# Sentinel id that separates text segments. Phrases never span it.
BREAK_ID = 0

# Delimiter bytes: breaks end a segment, while gaps only end a word.
_BREAKS, _GAPS = b".,;:!?\n\v\f\r", b" \t"
_END_OF_WORD = re.compile(b"[%s]" % re.escape(_BREAKS + _GAPS))
_IN_WORD, _AT_GAP, _AT_BREAK = range(3)
_BYTE_CLASSES = bytes(
    _AT_BREAK * (byte in _BREAKS) + _AT_GAP * (byte in _GAPS) for byte in range(256)
)


class TokenChunk(NamedTuple):
    """Consecutive word and break tokens, as parallel arrays of ``ids``, lower-cased ``words`` and ``groups``."""

    ids: np.ndarray
    words: pa.DictionaryArray
    groups: pa.DictionaryArray


def _hash_texts(texts: pa.DictionaryArray, seed: int) -> np.ndarray:
    hashes = [
        xxhash.xxh3_64_intdigest(text, seed)
        for text in texts.dictionary.to_numpy(False)
    ]
    return np.array(hashes, np.uint64)[texts.indices.to_numpy()]


def _tokenize_chunk(
    text: bytes, row_ends: np.ndarray, row_groups: pa.DictionaryArray, seed: int
) -> TokenChunk:
    byte_classes = np.frombuffer(text.translate(_BYTE_CLASSES), np.uint8)
    in_token = byte_classes != _AT_GAP
    is_start = in_token.copy()
    is_start[1:] &= (byte_classes[1:] == _AT_BREAK) | (byte_classes[:-1] != _IN_WORD)
    starts = np.flatnonzero(is_start)
    data = np.frombuffer(text.lower().translate(None, _GAPS), np.uint8)
    words = binary_array(
        data, np.append(np.flatnonzero(is_start[in_token]), len(data))
    ).dictionary_encode()
    group_codes = np.repeat(
        row_groups.indices.to_numpy(),
        np.diff(np.searchsorted(starts, row_ends), prepend=0),
    )
    groups = pa.DictionaryArray.from_arrays(group_codes, row_groups.dictionary)
    ids = np.maximum(
        splitmix64(_hash_texts(words, seed)) ^ _hash_texts(groups, seed), 1
    ).view(np.int64)
    ids[byte_classes[starts] == _AT_BREAK] = BREAK_ID
    return TokenChunk(ids, words, groups)


def iter_token_chunks(
    batches: Batches, seed: int, section_bytes: int
) -> Iterator[TokenChunk]:
    """Tokenize ``select_grouped_texts`` rows in chunks of about ``section_bytes``, split at word boundaries."""
    for batch in split_batches_by_size(batches, "text", section_bytes):
        data, offsets = get_data_and_offsets(batch["text"])
        groups = batch["group"].cast(pa.binary()).dictionary_encode()
        for start, end in section_bounds(data.data, section_bytes, _END_OF_WORD):
            yield _tokenize_chunk(
                data[start:end].tobytes(), offsets[1:] - start, groups, seed
            )


def select_grouped_texts(docs: DataFrame, group_sql: str) -> DataFrame:
    """Select ``group_sql`` as ``group``, and ``text`` as binary with a trailing newline as its final break."""
    return docs.selectExpr(
        f"string({group_sql}) AS group", r"binary(coalesce(text, '') || '\n') AS text"
    )


def count_words(
    texts: DataFrame, min_count: int, section_bytes: int
) -> tuple[DataFrame, int]:
    """Return the vocabulary (``group``, ``word``, ``word_id`` and count ``n``) and the hash seed used.

    Ids can collide only between words whose combined count is below ``min_count``.
    """
    for seed in count():

        def count_partition_words(batches: Batches, seed: int = seed) -> Batches:
            for ids, words, groups in iter_token_chunks(batches, seed, section_bytes):
                word_positions = np.flatnonzero(ids != BREAK_ID)
                packed_keys = (
                    groups.indices.to_numpy().astype(np.int64) << 32
                    | words.indices.to_numpy()
                )
                codes, unique_keys = pd.factorize(packed_keys[word_positions])
                key_positions = np.empty(len(unique_keys), np.int64)
                key_positions[codes] = word_positions
                decoded = (
                    column.take(key_positions).dictionary_decode()
                    for column in (groups, words)
                )
                columns = [*decoded, ids[key_positions], np.bincount(codes)]
                yield pa.record_batch(columns, ["group", "word", "word_id", "n"])

        vocabulary = materialize(
            map_texts(
                texts,
                count_partition_words,
                "group binary, word binary, word_id bigint, n bigint",
            )
            .groupBy(
                F.expr("string(group) AS group"),
                F.expr("string(word) AS word"),
                "word_id",
            )
            .agg(F.sum("n").alias("n"))
        )
        has_collision = F.expr(f"count(*) > 1 AND sum(n) >= {min_count:d} AS clashes")
        if vocabulary.groupBy("word_id").agg(has_collision).where("clashes").isEmpty():
            return vocabulary, seed
