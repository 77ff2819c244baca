"""Test segment-tree BPE merging against a brute-force pair scan, and document encoding against tiktoken."""

import base64
import hashlib
import random
import struct
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from gaugeline.llm import byte_pairs, merge_trees, queries
from gaugeline.llm.byte_pairs import (
    SPLIT_PATTERN,
    BytePairVocabulary,
    decode_ids,
    encode_texts,
    pack_ids,
)
from gaugeline.storage import create_local_df
from tests.llm.samples import EDGE_CASE_DOCUMENTS, generate_text
from tests.support import assert_same_rows, collect_rows

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def load_tiktoken_encoding(name: str) -> tiktoken.Encoding:
    with open(queries.resolve_tokenizer_path(name), "rb") as lines:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def brute_force_bpe(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    parts = [word] if word in ranks else [bytes([byte]) for byte in word]
    while pairs := [
        (ranks[a + b], pos)
        for pos, (a, b) in enumerate(pairwise(parts))
        if a + b in ranks
    ]:
        _, pos = min(pairs)
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return [ranks[part] for part in parts]


@pytest.mark.parametrize("n_words", [3, 500], ids=["one_at_a_time", "side_by_side"])
@pytest.mark.parametrize("seed", range(5))
def test_merges_leftmost_lowest_rank_pair_for_any_rank_order(seed, n_words):
    rng = random.Random(seed)
    tokens = [
        bytes(letters)
        for size in range(2, 6)
        for letters in product(b"ab", repeat=size)
    ]
    ranks = SINGLE_BYTE_RANKS | {
        token: 300 + rank for rank, token in enumerate(rng.sample(tokens, 35))
    }
    words = ["".join(rng.choices("aab", k=rng.randint(0, 70))) for _ in range(n_words)]
    encoded = BytePairVocabulary(ranks, "(.)+").encode(pa.array(words))
    assert encoded.to_pylist() == [
        brute_force_bpe(word.encode(), ranks) for word in words
    ]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_mixed_scripts_and_whitespace_match_tiktoken_and_round_trip(name, monkeypatch):
    monkeypatch.setattr(byte_pairs, "_SECTION_WORDS", 20)
    rng = random.Random(3)
    fragments = [*"aeZ19 \n\t\r\x1c\x85\xa0 　\0.-é漢я٣½́😀"]
    fragments += ["'s", "'LL", "  ", "the", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(3000)]
    vocabulary = BytePairVocabulary.from_file(queries.resolve_tokenizer_path(name))
    encoded = vocabulary.encode(pa.array(texts))
    assert encoded.to_pylist() == list(
        map(load_tiktoken_encoding(name).encode_ordinary, texts)
    )
    assert vocabulary.decode(encoded[5:]).to_pylist() == [
        text.encode() for text in texts[5:]
    ]
    assert vocabulary.encode(pa.array(["", ""])).to_pylist() == [[], []]


@pytest.mark.parametrize("seed", range(5))
def test_no_token_spans_a_boundary_and_splitting_preserves_ids(seed):
    rng = random.Random(seed)
    tokens = [bytes([letter]) for letter in b"abcd"]
    while len(tokens) < 16:
        if (token := rng.choice(tokens) + rng.choice(tokens)) not in tokens and len(
            token
        ) < 6:
            tokens.append(token)
    ranks = SINGLE_BYTE_RANKS | {
        token: 300 + rank for rank, token in enumerate(rng.sample(tokens[4:], 12))
    }
    word = b"".join(rng.choices(tokens, k=300))
    boundaries = merge_trees.TokenBoundaries(ranks).before(
        np.frombuffer(word, np.uint8)
    )
    matches = [
        (pos, len(token))
        for token in tokens
        for pos in range(len(word))
        if word.startswith(token, pos)
    ]
    assert boundaries.sum() > 10 and not any(
        boundaries[pos + 1 : pos + length].any() for pos, length in matches
    )
    encoded = BytePairVocabulary(ranks).encode(pa.array([word.decode()]))
    assert encoded.to_pylist() == [brute_force_bpe(word, ranks)]


def test_tree_height_is_bounded_for_very_long_words(monkeypatch):
    heights, merge_all = [], merge_trees._merge_all
    monkeypatch.setattr(
        merge_trees,
        "_merge_all",
        lambda *args: heights.append(args[1]) or merge_all(*args),
    )
    cjk_text = "".join(
        map(chr, random.Random(1).choices(range(0x4E00, 0x5E00), k=100_000))
    )
    words = [generate_text(1, 60_000).replace(" ", ""), cjk_text]
    name = "byte_bpe_50k.tiktoken"
    encoded = BytePairVocabulary.from_file(queries.resolve_tokenizer_path(name)).encode(
        pa.array(words)
    )
    assert encoded.to_pylist() == list(
        map(load_tiktoken_encoding(name).encode_ordinary, words)
    )
    assert max(heights) <= 10


def test_pretokenization_matches_tiktoken_for_every_code_point():
    characters = [chr(code) for code in range(0x110000) if not 0xD800 <= code < 0xE000]
    texts = [
        "'s ".join(characters[start : start + 999]) + "'s"
        for start in range(0, len(characters), 999)
    ]
    name = "byte_bpe_50k.tiktoken"
    encoded = BytePairVocabulary.from_file(queries.resolve_tokenizer_path(name)).encode(
        pa.array(texts)
    )
    assert encoded.equals(
        pa.array(
            list(map(load_tiktoken_encoding(name).encode_ordinary, texts)), encoded.type
        )
    )


def test_round_trips_stored_edge_case_and_very_long_documents(spark, tables, stored):
    long_runs = [
        (8001, "a" * 70_001),
        (8002, generate_text(1, 9000).replace(" ", "")),
        (8003, " " * 5000 + "x"),
    ]
    rows = [
        *stored("documents", "doc_id", "text"),
        *long_runs,
        (8004, generate_text(2, 9000) * 150),
        *EDGE_CASE_DOCUMENTS,
    ]
    encode = load_tiktoken_encoding("byte_bpe_50k.tiktoken").encode_ordinary
    expected = []
    for doc_id, text in rows:
        ids = encode(text or "")
        payloads = (struct.pack(f"<{len(ids)}I", *ids), (text or "").encode())
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert_same_rows(
        queries.byte_pair_round_trips(spark, tables(documents=rows)), expected
    )


def test_handles_invalid_utf8_and_null_or_unknown_ids(spark):
    vocabulary = BytePairVocabulary(SINGLE_BYTE_RANKS)
    invalid_utf8_df = spark.range(1).selectExpr(
        "id AS doc_id", "string(X'61FF') AS text"
    )
    assert collect_rows(encode_texts(invalid_utf8_df, vocabulary)) == [
        (0, list("a\N{REPLACEMENT CHARACTER}".encode()))
    ]
    ids_df = create_local_df(
        spark, [(None,), ([],), ([104, None, 999, 0xC3],), ([1],)], "ids array<int>"
    )
    assert collect_rows(
        ids_df.coalesce(1).select(decode_ids("ids", vocabulary), pack_ids("ids"))
    ) == [
        (None, b""),
        (b"", b""),
        (b"h\xc3", struct.pack("<3I", 104, 999, 0xC3)),
        (b"\1", b"\1\0\0\0"),
    ]


def test_rejects_invalid_vocabulary_and_unset_tokenizer_dir(monkeypatch):
    with pytest.raises(ValueError, match="every single byte"):
        BytePairVocabulary({b"a": 0})
    with pytest.raises(ValueError, match="distinct"):
        BytePairVocabulary(SINGLE_BYTE_RANKS | {b"ab": 0})
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="set TOKENIZER_DIR"):
        queries.load_default_vocabulary()
