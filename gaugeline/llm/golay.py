"""Locality-sensitive hash (LSH) keys for 64-bit fingerprints, based on the binary Golay code.

The (23, 12) Golay code is perfect: every 23-bit word is within Hamming distance 3 of exactly one of its 4,096
codewords. Decoding a word and all its one-bit neighbours gives one or six codeword indices, and two words
that differ in at most one bit always share an index.

Each fingerprint is split into three segments. By the pigeonhole principle, if three bits differ, then either
one segment matches exactly and another differs in at most one bit, or each segment differs in exactly one bit.
In the latter case, one half of the second segment and one half of the third match exactly. Each case has a hash
table below, whose key combines one segment's codeword index with about 21 bits that must match exactly.
"""

from functools import reduce
from itertools import combinations, permutations, product

import numpy as np

MAX_DISTANCE = 3

# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
_WORD_BITS, _INDEX_BITS, _CHECK_BITS = 23, 12, 11
_SEGMENTS = (range(0, 22), range(22, 43), range(43, 64))


def _bit_mask(bits) -> int:
    return sum(1 << bit for bit in bits)


def _split_in_half(segment: range) -> tuple[range, range]:
    return segment[: len(segment) // 2], segment[len(segment) // 2 :]


_TABLES = [
    (fuzzy_segment, _bit_mask(exact_segment))
    for fuzzy_segment, exact_segment in permutations(_SEGMENTS, 2)
] + [
    (_SEGMENTS[0], _bit_mask(second) | _bit_mask(third))
    for second, third in product(
        _split_in_half(_SEGMENTS[1]), _split_in_half(_SEGMENTS[2])
    )
]


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's syndrome: its remainder modulo the generator polynomial over GF(2)."""
    shifts = reversed(range(_INDEX_BITS))
    return reduce(
        lambda acc, n: acc ^ (acc >> (n + _CHECK_BITS)) * (_GENERATOR_POLYNOMIAL << n),
        shifts,
        words,
    )


def _build_correction_table() -> np.ndarray:
    """Map each syndrome to the XOR masks from a word's index bits to each nearby codeword's, padded with -1."""
    errors = np.array(
        [
            _bit_mask(bits)
            for n in range(4)
            for bits in combinations(range(_WORD_BITS), n)
        ]
    )
    errors = errors[np.argsort(_compute_syndromes(errors))]
    flips = np.array([0, *(1 << bit for bit in range(_WORD_BITS))])
    corrections = (
        flips ^ errors[np.arange(len(errors))[:, None] ^ _compute_syndromes(flips)]
    ) >> _CHECK_BITS
    return np.array(
        [(sorted(set(row)) + [-1] * 5)[:6] for row in corrections.tolist()], np.int16
    )


_CORRECTION_TABLE = _build_correction_table()


def decode_codeword_indices(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode 23-bit words and their one-bit neighbours. Return positions in ``words`` and codeword indices."""
    corrections = _CORRECTION_TABLE[_compute_syndromes(words)]
    rows, cols = np.nonzero(corrections >= 0)
    return rows, (words[rows] >> _CHECK_BITS) ^ corrections[rows, cols]


def generate_lsh_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of signed fingerprints and their LSH keys, with up to 60 keys per fingerprint.

    Fingerprints within Hamming distance 3 share at least one key.
    """
    key_fingerprints, keys = [], []
    for table_id, (segment, exact_mask) in enumerate(_TABLES):
        rows, indices = decode_codeword_indices(
            (fingerprints >> segment.start) & ((1 << len(segment)) - 1)
        )
        key_fingerprints.append(fingerprints[rows])
        # The table id and codeword index replace the bits of the decoded segment.
        segment_key = (indices | (table_id << _INDEX_BITS)) << segment.start
        keys.append(
            segment_key
            | (key_fingerprints[-1] & np.uint64(exact_mask).astype(np.int64))
        )
    return np.concatenate(key_fingerprints), np.concatenate(keys)
