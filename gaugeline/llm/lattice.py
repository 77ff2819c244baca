"""A SentencePiece vocabulary and the lattice of all possible segmentations of a batch of words."""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from gaugeline.llm.arrays import (
    binary_array,
    get_data_and_offsets,
    sizes_to_offsets,
    positions_in_runs,
    run_starts,
    splitmix64,
)

END = 0
_CODE_BITS = 21
# Traversal is vectorized across words up to this length. The rare longer words are processed individually.
_LONGEST_SIDE_BY_SIDE = 256


class Vocabulary:
    """The pieces of a SentencePiece model that has byte fallback and does not normalise text.

    A unigram model's scores are log-probabilities. A BPE model's are only ranks, which are converted to
    probabilities using Zipf's law. ``alpha`` scales the log-probabilities, so lower values sample more
    uniformly.
    """

    def __init__(self, model_path: str, alpha: float = 1.0):
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        ids = list(range(model.vocab_size()))
        self.byte_ids = np.array(
            model.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)]), np.int32
        )
        if (
            not model.is_byte(int(self.byte_ids[0]))
            or model.normalize("A  ﬁ") != "▁A▁▁ﬁ"
        ):
            raise ValueError(
                "the model must have byte fallback, add a leading space and not normalise text"
            )
        is_special = np.any(
            [
                check(ids)
                for check in (
                    model.is_byte,
                    model.is_control,
                    model.is_unknown,
                    model.is_unused,
                )
            ],
            0,
        )
        texts = [
            "" if special else piece.replace("▁", " ")
            for piece, special in zip(model.id_to_piece(ids), is_special)
        ]

        scores = np.where(is_special, -np.inf, model.get_score(ids))
        if np.all(scores == np.round(scores)):
            ranks = 1 + np.argsort(np.argsort(-scores, kind="stable"))
            scores = -np.log(ranks * np.sum(1 / ranks))
        self.scores = alpha * np.where(is_special, scores[~is_special].min(), scores)

        piece_bytes = [text.encode() for text in texts]
        self._joins = np.zeros(2**16, bool)
        self._joins[
            [
                left << 8 | right
                for piece in piece_bytes
                for left, right in pairwise(piece)
            ]
        ] = True
        self._joins.reshape(256, 256)[:, 0x80:0xC0] = True
        for byte, piece_id in enumerate(self.byte_ids):
            piece_bytes[piece_id] = bytes([byte])
        self._spellings = pa.array(piece_bytes, pa.large_binary())

        transitions, piece_by_state = {}, {}
        for piece_id, text in enumerate(texts):
            state = 0
            for char in text:
                state = transitions.setdefault(
                    state << _CODE_BITS | ord(char), len(transitions) + 1
                )
            piece_by_state[state] = piece_id if text else -1
        self._branches = pd.Index(list(transitions))
        self._leaves = np.array(
            [piece_by_state.get(state, -1) for state in range(len(transitions) + 1)],
            np.int32,
        )

    def matches(
        self, code_points: np.ndarray, remaining: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Search the trie from all positions at once. Return match starts and piece ids per length, from 1.

        An out-of-vocabulary character gets the bitwise complement of its code point as its id.
        """
        starts = np.arange(len(code_points))
        states = np.zeros(len(code_points), np.int64)
        results = []
        while len(starts):
            states = (
                self._branches.get_indexer(
                    states << _CODE_BITS | code_points[starts + len(results)]
                )
                + 1
            )
            pieces = self._leaves[states]
            is_match = pieces >= 0
            results.append(
                (starts[is_match], pieces[is_match])
                if results
                else (starts, np.where(is_match, pieces, ~code_points))
            )
            is_active = (states > 0) & (remaining[starts] > len(results))
            starts = starts[is_active]
            states = states[is_active]
        return results

    def spell_out(self, pieces: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Return lists of ids, replacing each out-of-vocabulary character with the ids of its UTF-8 bytes."""
        unknown = np.flatnonzero(pieces < 0)
        utf8_bytes = np.frombuffer(
            (~pieces[unknown]).tobytes().decode("utf-32-le").encode(), np.uint8
        )
        is_continuation = utf8_bytes & 0xC0 == 0x80
        pieces[unknown] = self.byte_ids[utf8_bytes[~is_continuation]]
        insert_after = unknown[np.cumsum(~is_continuation)[is_continuation] - 1]
        ids = np.insert(
            pieces, insert_after + 1, self.byte_ids[utf8_bytes[is_continuation]]
        )
        return pa.ListArray.from_arrays(
            (offsets + np.searchsorted(insert_after, offsets)).astype(np.int32), ids
        )

    def spell(self, ids: pa.Array) -> pa.Array:
        """Return the concatenated bytes of each list of ids. Control, unknown and null ids add no bytes."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        piece_bytes = self._spellings.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._spellings)))
        )
        data, offsets = get_data_and_offsets(piece_bytes)
        return binary_array(
            data, offsets[sizes_to_offsets(pc.list_value_length(ids).fill_null(0))]
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Return the UTF-8 text of each list of ids, without the leading space added by encoding."""
        texts = [text.removeprefix(b" ") for text in self.spell(ids).to_pylist()]
        return pa.array(texts, pa.binary(), mask=ids.is_null().to_numpy(False))

    def is_boundary(self, data: bytes) -> np.ndarray:
        """Return a mask over adjacent byte pairs that is true where no piece can span the pair."""
        return ~self._joins[np.ndarray(max(len(data) - 1, 0), ">u2", data, strides=1)]


def split_sections(text: bytes, vocabulary: Vocabulary, size: int) -> Iterator[bytes]:
    """Prepend a space to ``text`` and split it about every ``size`` bytes, at boundaries no piece can span."""
    text, start = b" " + text if text else b"", 0
    for offset in range(size, len(text) - size, size):
        if (is_boundary := vocabulary.is_boundary(text[offset : offset + size])).any():
            yield text[start : (start := offset + 1 + int(is_boundary.argmax()))]
    yield text[start:]


def split_words(
    sections: list[bytes], vocabulary: Vocabulary
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split at every boundary no piece can span. Return the words and each section's offset into them."""
    data = b"".join(sections)
    section_offsets = sizes_to_offsets(list(map(len, sections)))
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = vocabulary.is_boundary(data)
    is_boundary[section_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return words.dictionary_encode(), np.searchsorted(word_offsets, section_offsets)


class Lattice:
    """A segmentation lattice with a node per character, a shared ``END`` node and an edge per matching piece.

    A node's outgoing edges run from ``first[node]`` to ``first[node + 1]``. An edge's ``cost`` is the negative
    log-probability of taking it from that node, marginalised over all segmentations of the rest of the word.
    """

    def __init__(self, words: pa.Array, vocabulary: Vocabulary):
        lengths = pc.utf8_length(words).to_numpy()
        code_points = np.frombuffer(
            "".join(words.to_numpy(False)).encode("utf-32-le"), np.int32
        )
        remaining = np.repeat(lengths, lengths) - positions_in_runs(lengths)
        # Number the nodes by distance from the end of their word, so the backward pass works on slices.
        order = np.argsort(
            remaining.astype(np.min_scalar_type(lengths.max(initial=0))), kind="stable"
        )
        nodes = np.zeros(len(code_points) + 1, np.int32)
        nodes[order] = np.arange(1, len(code_points) + 1)
        self._nodes = nodes
        self._word_offsets = sizes_to_offsets(lengths)
        self._remaining = np.append(0, remaining[order]).view(np.uint64)

        matches = vocabulary.matches(code_points, remaining)
        out_degrees = np.zeros(len(code_points), np.int32)
        for starts, _ in matches:
            out_degrees[starts] += 1
        self.first = np.append(0, sizes_to_offsets(out_degrees[order]))
        self.piece, self.target = np.empty((2, self.first[-1]), np.int32)
        write_cursors = self.first[nodes[:-1] + 1]
        for length, (starts, pieces) in enumerate(matches, 1):
            write_cursors[starts] = edges = write_cursors[starts] - 1
            self.piece[edges] = pieces
            self.target[edges] = np.where(
                remaining[starts] > length, nodes[starts + length], END
            )
        self.cost = self._costs(
            vocabulary, sizes_to_offsets(np.bincount(remaining)[1:]) + 1
        )
        self._chance = np.exp(-self.cost).astype(np.float32)
        self._chance[self.first[2:] - 1] = math.inf

    def _costs(self, vocabulary: Vocabulary, level_offsets: np.ndarray) -> np.ndarray:
        costs = -vocabulary.scores[
            np.where(self.piece < 0, vocabulary.byte_ids[0], self.piece)
        ]
        backward_costs = np.zeros(len(self.first) - 1)
        level_offsets = level_offsets[: _LONGEST_SIDE_BY_SIDE + 1]
        for low, high in pairwise(level_offsets):
            edges = slice(self.first[low], self.first[high])
            sources = np.repeat(
                np.arange(high - low), np.diff(self.first[low : high + 1])
            )
            totals = costs[edges] + backward_costs[self.target[edges]]
            min_total = np.minimum.reduceat(totals, run_starts(sources))
            backward_costs[low:high] = min_total - np.log(
                np.bincount(sources, np.exp(min_total[sources] - totals))
            )
        first, target, cost, backward = map(
            memoryview, (self.first, self.target, costs, backward_costs)
        )
        for node in range(level_offsets[-1], len(backward)):
            totals = [
                cost[edge] + backward[target[edge]]
                for edge in range(first[node], first[node + 1])
            ]
            min_total = min(totals)
            backward[node] = min_total - math.log(
                sum(math.exp(min_total - total) for total in totals)
            )
        return (
            costs
            + backward_costs[self.target]
            - np.repeat(backward_costs, np.diff(self.first))
        )

    def _choose(self, nodes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        """Sample an outgoing edge per node. Each draw depends only on the seed and the position in the word."""
        edges = self.first[nodes]
        random_bits = splitmix64(seeds + self._remaining[nodes]) >> np.uint64(40)
        draws = random_bits.astype(np.float32) / 2**24 - self._chance[edges]
        pending = np.flatnonzero(draws >= 0)
        while len(pending):
            edges[pending] = candidates = edges[pending] + 1
            draws[pending] = residuals = draws[pending] - self._chance[candidates]
            pending = pending[residuals >= 0]
        return edges

    def _dive_alone(self, word_index: int, seed: np.uint64) -> np.ndarray:
        """Sample a path through one long word: draw an edge for every node, then follow them from the start."""
        nodes = self._nodes[
            self._word_offsets[word_index] : self._word_offsets[word_index + 1]
        ]
        edges = self._choose(nodes, seed)
        next_positions = memoryview(len(nodes) - self._remaining[self.target[edges]])
        visited = [0]
        while (position := next_positions[visited[-1]]) < len(nodes):
            visited.append(position)
        return edges[visited]

    def dive(
        self, word_indices: np.ndarray, seeds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample a path through each given word. Return the concatenated edges and each path's offset."""
        nodes, seeds = self._nodes[self._word_offsets[word_indices]], splitmix64(seeds)
        is_long = self._remaining[nodes] > _LONGEST_SIDE_BY_SIDE
        long_paths = {
            row: self._dive_alone(word_indices[row], seeds[row])
            for row in np.flatnonzero(is_long)
        }
        lengths = np.empty(len(word_indices), np.int64)
        lengths[is_long] = list(map(len, long_paths.values()))
        rows, steps = np.flatnonzero(~is_long), []
        nodes, seeds = nodes[rows], seeds[rows]
        while len(rows):
            edges = self._choose(nodes, seeds)
            steps.append((rows, edges))
            lengths[rows] = len(steps)
            nodes = self.target[edges]
            active = np.flatnonzero(nodes != END)
            rows, nodes, seeds = rows[active], nodes[active], seeds[active]
        offsets = sizes_to_offsets(lengths)
        path_edges = np.empty(offsets[-1], np.int32)
        for step, (rows, edges) in enumerate(steps):
            path_edges[offsets[rows] + step] = edges
        for row, edges in long_paths.items():
            path_edges[offsets[row] : offsets[row + 1]] = edges
        return path_edges, offsets
