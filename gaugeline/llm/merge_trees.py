"""Byte-pair encoding (BPE) merges using a segment tree over the byte positions of each word.

A leaf holds the rank of the pair that starts at its position, with the position in the low bits, and an
internal node holds the minimum of its two children. The root is therefore the leftmost pair of the lowest
rank. Merging it changes three leaves: those of its left and right tokens and that of the previous unremoved
token. Each is a point update along one path, so a word of n bytes takes O(n log n) steps.

No merge can cross a boundary that no token can span. Words are split at these boundaries and each part gets
its own tree, which leaves the token ids unchanged and keeps the trees shallow even for very long words.
"""

from collections.abc import Callable, Collection, Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd

from gaugeline.llm.arrays import sizes_to_offsets, positions_in_runs

NO_TOKEN = 2**24 - 1

_POSITION_BITS = 32
_FOREST_LEAVES = 2**16
# With fewer unfinished words than this, the overhead of vectorization outweighs the speedup.
_MIN_VECTORIZED_WORDS = 12


class PairRanks:
    """A lookup from a pair of adjacent tokens to the rank of their merged token, or ``NO_TOKEN``."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._by_pair = {
            ranks[token[:split]] << _POSITION_BITS | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(self._by_pair), np.int64)
        self._ranks = np.array([*self._by_pair.values(), NO_TOKEN])

    def of_one(self, left: int, right: int) -> int:
        """Look up the merge rank of one pair."""
        return self._by_pair.get(left << _POSITION_BITS | right, NO_TOKEN)

    def of_many(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merge ranks of an array of pairs."""
        return self._ranks[
            self._pairs.get_indexer(left.astype(np.int64) << _POSITION_BITS | right)
        ]


class TokenBoundaries:
    """Finds the boundaries in a text that none of the given ``tokens`` can span.

    A token that spans two adjacent bytes is either exactly that bigram or contains a trigram that includes it.
    """

    def __init__(self, tokens: Collection[bytes]):
        trigrams = {
            token[start : start + 3]
            for token in tokens
            for start in range(len(token) - 2)
        }
        self._pairs = np.array(
            [int.from_bytes(token) for token in tokens if len(token) == 2], np.int32
        )
        self._triples = np.array(list(map(int.from_bytes, trigrams)), np.int32)

    def before(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes that are preceded by a boundary."""
        bigrams = data[:-1].astype(np.int32) << 8 | data[1:]
        is_known_trigram = np.isin(
            bigrams[:-1] << 8 | data[2:], self._triples, kind="table"
        )
        is_spanned = np.zeros(len(data), bool)
        is_spanned[1:] = np.isin(bigrams, self._pairs, kind="table")
        is_spanned[1:-1] |= is_known_trigram
        is_spanned[2:] |= is_known_trigram
        return ~is_spanned


class _Forest(NamedTuple):
    """Segment trees of equal height, stored level by level from the leaves, over linked lists of tokens.

    ``merge`` takes a scalar or an array with one value per tree, whichever ``rank_of`` and ``least`` accept.
    """

    tokens: np.ndarray
    following: np.ndarray
    preceding: np.ndarray
    levels: list[np.ndarray]
    rank_of: Callable
    least: Callable

    @classmethod
    def over(cls, tokens: np.ndarray, height: int, pairs: PairRanks) -> "_Forest":
        """Build one tree per ``2 ** height`` tokens. The last of each is a ``NO_TOKEN`` end-of-list sentinel."""
        positions = np.arange(len(tokens), dtype=np.int32).reshape(-1, 2**height)
        next_pos, prev_pos = (
            np.roll(positions, shift, axis=1).ravel() for shift in (-1, 1)
        )
        levels = [
            pairs.of_many(tokens, tokens[next_pos]) << _POSITION_BITS
            | positions.ravel()
        ]
        for _ in range(height):
            levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))
        return cls(tokens, next_pos, prev_pos, levels, pairs.of_many, np.minimum)

    def one_at_a_time(self, pairs: PairRanks) -> "_Forest":
        """Return a scalar view of the same trees that operates on plain integers."""
        return _Forest(
            *map(memoryview, self[:3]),
            list(map(memoryview, self.levels)),
            pairs.of_one,
            min,
        )

    def merge(self, root: int | np.ndarray) -> None:
        """Merge the pair whose rank and position are encoded in ``root``."""
        tokens, next_pos, prev_pos, levels, get_rank, min_fn = self
        left_pos = root & (2**_POSITION_BITS - 1)
        right_pos = next_pos[left_pos]
        tokens[left_pos], tokens[right_pos] = root >> _POSITION_BITS, NO_TOKEN
        next_pos[left_pos] = successor = next_pos[right_pos]
        prev_pos[successor] = left_pos
        for node in (prev_pos[left_pos], left_pos, right_pos):
            value = (
                get_rank(tokens[node], tokens[next_pos[node]]) << _POSITION_BITS | node
            )
            for level in levels[:-1]:
                level[node] = value
                value = min_fn(value, level[node ^ 1])
                node = node >> 1
            levels[-1][node] = value


def _merge_all(tokens: np.ndarray, height: int, pairs: PairRanks) -> None:
    """Merge in place until no mergeable pair remains, vectorizing across trees while enough are unfinished."""
    forest = _Forest.over(tokens, height, pairs)
    no_pair = NO_TOKEN << _POSITION_BITS
    roots = forest.levels[-1]
    unfinished = np.flatnonzero(roots < no_pair)
    while len(unfinished) >= _MIN_VECTORIZED_WORDS:
        forest.merge(roots[unfinished])
        unfinished = unfinished[roots[unfinished] < no_pair]
    forest = forest.one_at_a_time(pairs)
    for tree in unfinished.tolist():
        while (root := forest.levels[-1][tree]) < no_pair:
            forest.merge(root)


def merge_words(
    tokens: np.ndarray, lengths: np.ndarray, needs_merge: np.ndarray, pairs: PairRanks
) -> None:
    """Merge, in place, the single-byte ``tokens`` of the concatenated words selected by ``needs_merge``.

    A merged token is stored at the position of its first byte, with ``NO_TOKEN`` at its remaining positions.
    """
    starts = sizes_to_offsets(lengths)
    heights = np.frexp(lengths)[1]
    for height in np.unique(heights[needs_merge]).tolist():
        word_indices = np.flatnonzero(needs_merge & (heights == height))
        batch_size = max(_FOREST_LEAVES >> height, 1)
        for batch in np.split(
            word_indices, range(batch_size, len(word_indices), batch_size)
        ):
            sizes = lengths[batch]
            is_byte = (np.arange(2**height, dtype=np.int32) < sizes[:, None]).ravel()
            source_positions = np.repeat(starts[batch], sizes) + positions_in_runs(
                sizes
            )
            padded = np.full(len(is_byte), NO_TOKEN, np.int32)
            padded[is_byte] = tokens[source_positions]
            _merge_all(padded, height, pairs)
            tokens[source_positions] = padded[is_byte]
