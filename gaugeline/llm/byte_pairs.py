"""Encode texts with a rank-based byte-level BPE vocabulary, and decode token ids back to bytes.

A regex pre-tokenizes each text into words, which are encoded independently. Each task encodes every distinct
word in a batch once, using the segment trees in ``merge_trees``. No shuffle is required.
"""

import base64
from collections.abc import Callable, Iterator, Mapping
from itertools import batched
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.llm.arrays import (
    binary_array,
    split_batches_by_size,
    get_data_and_offsets,
    sizes_to_offsets,
)
from gaugeline.llm.merge_trees import NO_TOKEN, PairRanks, TokenBoundaries, merge_words
from gaugeline.llm.workers import Batches, map_texts

# The standard byte-level BPE pre-tokenization pattern: contractions, letters, digits, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Code points assigned as letters or digits after Unicode 16.0. They are split as unassigned code points, as in
# that version, so that token ids do not depend on the Unicode tables shipped with the ``regex`` package.
_NEWER_CODE_POINTS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686
    16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191
    191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE
    1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479
    3D000-3FC3F"""
_NEWER_CHARACTER = (
    "["
    + regex.sub(r"\s*(\w+)", lambda match: chr(int(match[1], 16)), _NEWER_CODE_POINTS)
    + "]"
)
_NONCHARACTER = "\uffff"

_BATCH_BYTES = 2**22
_SECTION_WORDS = 2**18


class BytePairVocabulary:
    """A BPE vocabulary and its split ``pattern``. ``ranks`` serve as both token ids and merge priorities."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("every single byte must have a rank")
        id_to_token = {rank: token for token, rank in ranks.items()}
        if (
            len(id_to_token) < len(ranks)
            or min(id_to_token) < 0
            or max(id_to_token) >= NO_TOKEN
        ):
            raise ValueError(
                f"ranks must be distinct, not negative and below {NO_TOKEN}"
            )
        self._pattern = regex.compile(pattern)
        self._pairs = PairRanks(ranks)
        self._seams = TokenBoundaries(ranks)
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._spellings = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> Self:
        """Load a vocabulary from a file with one Base64-encoded token and its rank per line."""
        with open(path, "rb") as lines:
            entries = (line.split() for line in lines if line.strip())
            return cls(
                {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
            )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return a list of token ids for each text."""
        masked_texts = pc.replace_substring_regex(
            texts, _NEWER_CHARACTER, _NONCHARACTER
        )
        text_chunks = [
            list(self._split(text, masked))
            for text, masked in zip(texts, masked_texts, strict=True)
        ]
        words = pa.chunked_array(
            [chunk for chunks in text_chunks for chunk in chunks], pa.string()
        )
        dict_encoded = words.cast(pa.binary()).dictionary_encode().combine_chunks()
        ids_by_word = self._encode_words(dict_encoded.dictionary).take(
            dict_encoded.indices
        )
        text_offsets = sizes_to_offsets(
            [sum(map(len, chunks)) for chunks in text_chunks]
        )
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(text_offsets), ids_by_word.values
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes. Null and unknown ids are skipped."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._spellings.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._spellings)))
        )
        data, offsets = get_data_and_offsets(tokens)
        texts = binary_array(
            data, offsets[sizes_to_offsets(pc.list_value_length(ids).fill_null(0))]
        )
        return pc.if_else(ids.is_valid(), texts, None) if ids.null_count else texts

    def _split(self, original: pa.Scalar, masked: pa.Scalar) -> Iterator[pa.Array]:
        """Yield chunks of words from ``original``, using match offsets from its same-length ``masked`` copy.

        For a long text, only one chunk of words is held as Python strings at a time.
        """
        text = original.as_py()
        if (
            len(text) <= _SECTION_WORDS
            and not self._pattern.groups
            and original == masked
        ):
            chunks = [self._pattern.findall(text)]
        else:
            matches = self._pattern.finditer(masked.as_py())
            chunks = batched(
                (text[match.start() : match.end()] for match in matches), _SECTION_WORDS
            )
        return (pa.array(words, pa.string()) for words in chunks)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each word. A word in the vocabulary maps to its own id, even if no merge sequence produces it."""
        data, offsets = get_data_and_offsets(words)
        lengths = np.diff(offsets)
        whole_word_ids = (
            pc.index_in(words, self._spellings).fill_null(NO_TOKEN).to_numpy()
        )
        is_token = whole_word_ids != NO_TOKEN
        is_encoded = np.repeat(is_token, lengths)
        tokens = np.where(is_encoded, np.int32(NO_TOKEN), self._byte_ids[data])
        tokens[offsets[:-1][is_token]] = whole_word_ids[is_token]
        is_segment_start = np.append(self._seams.before(data), True)
        is_segment_start[offsets] = True
        segment_offsets = np.flatnonzero(is_segment_start)
        segment_sizes = np.diff(segment_offsets)
        merge_words(
            tokens,
            segment_sizes,
            ~is_encoded[segment_offsets[:-1]] & (segment_sizes > 1),
            self._pairs,
        )
        positions = np.flatnonzero(tokens != NO_TOKEN)
        return pa.ListArray.from_arrays(
            np.searchsorted(positions, offsets).astype(np.int32), tokens[positions]
        )


def encode_texts(docs: DataFrame, vocabulary: BytePairVocabulary) -> DataFrame:
    """Return ``doc_id`` and the ``token_ids`` of the full text for each row.

    Within a word, the lowest-ranked pair is merged first, with ties going to the leftmost pair. Special tokens
    are not supported and are encoded as ordinary text. A null or empty text produces no ids, invalid UTF-8 is
    replaced with U+FFFD, and duplicate rows get identical ids. Memory use is a few times the size of a very long
    text, plus tens of times the size of its distinct words. It reaches about 100x only for a run with no
    guaranteed token boundary, such as a single repeated letter.
    """
    return _encode_documents(
        docs, vocabulary, lambda ids: {"token_ids": ids}, "token_ids array<int>"
    )


def round_trip_texts(docs: DataFrame, vocabulary: BytePairVocabulary) -> DataFrame:
    """Return ``doc_id``, the ``encode_texts`` ids as ``packed_ids``, and their ``decoded`` bytes for each row.

    Encoding, packing and decoding run in one Python worker per task, which avoids serializing the ids to a second.
    """

    def build_columns(ids: pa.Array) -> dict[str, pa.Array]:
        return {"packed_ids": _pack_id_array(ids), "decoded": vocabulary.decode(ids)}

    return _encode_documents(
        docs, vocabulary, build_columns, "packed_ids binary, decoded binary"
    )


def _encode_documents(
    docs: DataFrame,
    vocabulary: BytePairVocabulary,
    columns: Callable[[pa.Array], dict],
    schema: str,
) -> DataFrame:
    def encode_batches(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, "text", _BATCH_BYTES):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **columns(vocabulary.encode(batch["text"]))}
            )

    texts = docs.selectExpr(
        "CAST(doc_id AS BIGINT)", "make_valid_utf8(coalesce(text, '')) AS text"
    )
    return map_texts(texts, encode_batches, f"doc_id bigint, {schema}")


def decode_ids(token_ids: Column | str, vocabulary: BytePairVocabulary) -> Column:
    """Decode an array of token ids to bytes, which may end mid-character. A null array returns null."""

    @F.arrow_udf("binary")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return vocabulary.decode(ids)

    return decode_udf(token_ids)


def pack_ids(token_ids: Column | str) -> Column:
    """Pack token ids as little-endian uint32 values for training data loaders, dropping null ids."""
    return F.arrow_udf(_pack_id_array, "binary")(token_ids)


def _pack_id_array(ids: pa.Array) -> pa.Array:
    flat_ids = ids.flatten()
    offsets = sizes_to_offsets(pc.list_value_length(ids).fill_null(0))
    offsets -= np.searchsorted(np.flatnonzero(flat_ids.is_null()), offsets)
    return binary_array(
        flat_ids.drop_null().to_numpy().astype("<u4").view(np.uint8), 4 * offsets
    )
