"""Tokenize batches of texts into words, with their offsets and hashed features for tagging."""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from gaugeline.llm.arrays import (
    SubstringHasher,
    split_batches_by_size,
    sizes_to_offsets,
    section_bounds,
)

# A word's features are the word itself and its prefixes of these lengths, which generalise across inflections.
STEM_LENGTHS = (3, 4, 5, 6, 7, 8, 9, 10)
NO_FEATURE = 0
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

_BATCH_BYTES = 2**20
# Long texts may be split after a non-alphanumeric ASCII character, or an ideographic comma or full stop.
_WORD_SEPARATOR = re.compile(rb"[^0-9A-Za-z\x80-\xff]|" + "、|。".encode())


class Tokens(NamedTuple):
    """The tokens of several texts, concatenated into flat arrays.

    For each token, ``rows`` holds the index of its text, ``starts`` and ``ends`` its code point offsets in
    that text, and ``words`` its index among the distinct words. ``features`` has one row of hashes per
    distinct word, with the hash of the whole word first.
    """

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    words: np.ndarray
    features: np.ndarray

    @property
    def continues(self) -> np.ndarray:
        """Whether each token is followed by another token of the same text."""
        return np.diff(self.rows, append=-1) == 0

    @property
    def word_hashes(self) -> np.ndarray:
        """The unsigned hash of each token's word, which is stable across batches."""
        return self.features[self.words, 0].view(np.uint64)


def tokenize(texts: pa.Array, hasher: SubstringHasher) -> Tokens:
    """Split UTF-8 ``texts`` into case-insensitive alphanumeric tokens. A null text has no tokens."""
    decoded = [
        (text or b"").decode(errors="replace") + " " for text in texts.to_pylist()
    ]
    code_points = np.frombuffer("".join(decoded).encode("utf-32-le"), np.uint32)
    fold_table = np.zeros(int(code_points.max(initial=0)) + 1, np.uint32)
    fold_table[code_points] = 1
    seen = np.flatnonzero(fold_table)
    fold_table[seen] = [
        ord(char.lower()[0]) if char.isalnum() else 0 for char in map(chr, seen)
    ]
    normalized = fold_table[code_points]
    starts, ends = (
        np.flatnonzero(np.diff(normalized > 0, prepend=False)).reshape(-1, 2).T
    )

    hasher.load(normalized)
    word_ids, hashes = pd.factorize(hasher(starts, ends))
    token_by_word = np.empty(len(hashes), np.int64)
    token_by_word[word_ids] = np.arange(len(word_ids))
    word_starts = starts[token_by_word]
    word_ends = ends[token_by_word]
    stems = [
        np.where(
            word_starts + n < word_ends,
            ~hasher(word_starts, np.minimum(word_starts + n, word_ends)),
            NO_FEATURE,
        )
        for n in STEM_LENGTHS
    ]

    offsets = sizes_to_offsets(list(map(len, decoded)))
    rows = np.repeat(np.arange(len(decoded)), np.diff(np.searchsorted(starts, offsets)))
    features = np.column_stack([hashes, *stems]).view(np.int64)
    return Tokens(
        rows, starts - offsets[rows], ends - offsets[rows], word_ids, features
    )


def iter_sections(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    """Yield lists holding either one size-bounded batch with binary ``text`` or the sections of one long row."""
    for batch in split_batches_by_size(batches, "text", _BATCH_BYTES):
        last_row, text_index = batch.slice(
            len(batch) - 1
        ), batch.schema.get_field_index("text")
        text = last_row["text"][0].as_py() or b""
        if len(text) < 2 * _BATCH_BYTES:
            yield [batch]
            continue
        if len(batch) > 1:
            yield [batch.slice(0, len(batch) - 1)]
        bounds = section_bounds(text, _BATCH_BYTES, _WORD_SEPARATOR)
        yield [
            last_row.set_column(text_index, "text", pa.array([text[start:end]]))
            for start, end in bounds
        ]


def tokenize_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Tokens]]:
    """Yield size-bounded batches with their tokens. A long row is yielded once per section."""
    hasher = SubstringHasher()
    return (
        (part, tokenize(part["text"], hasher))
        for parts in iter_sections(batches)
        for part in parts
    )


def build_span_lists(
    row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray, n_rows: int
) -> pa.Array:
    """Group spans into one list per row. The spans must already be sorted by ``row_indices``."""
    offsets = sizes_to_offsets(np.bincount(row_indices, minlength=n_rows)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    )
