"""Encode texts as distinct sampled SentencePiece segmentations, and decode piece ids back to text.

Uses the Gumbel-top-k trick: adding Gumbel noise to every segmentation's log-probability and taking the top k
samples k segmentations without replacement (Kool et al., 2019). An A* search finds them without enumerating
the rest. Its priority queue holds sets of segmentations, each keyed by its maximum perturbed score. That key
is a Gumbel variable located at the set's total log-probability and truncated at the parent set's key. The
lattice provides those totals exactly, so every set popped yields a segmentation without backtracking.

Long texts are split into sections at boundaries that no piece can span, so no segmentation is lost. The search
selects a section by its total cost before expanding it, so only one section's lattice is in memory at a time.
"""

import heapq
import math
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import accumulate, count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.llm.arrays import (
    split_batches_by_size,
    sizes_to_offsets,
    positions_in_runs,
    run_starts,
    splitmix64,
)
from gaugeline.llm.lattice import END, Lattice, Vocabulary, split_sections, split_words
from gaugeline.llm.workers import map_texts

_SECTION_BYTES = 2**20
_SAMPLE_SCHEMA = """doc_id bigint, sample_no int, piece_ids array<int>, log_probability double,
    inclusion_score double, decodes_to_text boolean"""


def _log_complement_probability(cost: float) -> float:
    """Return ``log(1 - exp(-cost))``, the log-probability of not following a subpath with this cost."""
    return math.log(-math.expm1(-cost))


class _Path(NamedTuple):
    """A segmentation, stored as the lattice edges and total cost of each section."""

    edges: list[np.ndarray]
    totals: list[float]


class _Deviations(NamedTuple):
    """The segmentations that share a prefix with ``path`` and deviate from it at an index in ``[low, high)``.

    Indices refer to sections if ``section`` is None, and otherwise to steps within that section. The prefix up
    to index ``i`` costs ``base + costs[i]``. If ``taken`` is not empty, the segmentations deviate at ``low``
    through any edge not in ``taken``.
    """

    path: _Path
    section: int | None
    base: float
    costs: list[float] | np.ndarray
    low: int
    high: int
    taken: tuple = ()

    def between(self, low: int, high: int, excluded_edges: tuple = ()) -> "_Deviations":
        return _Deviations(*self[:4], low, high, excluded_edges)


def _edge_probabilities(
    lattice: Lattice, node: int, excluded_edges: tuple = ()
) -> dict[int, float]:
    edges = range(lattice.first[node], lattice.first[node + 1])
    return {
        edge: math.exp(-lattice.cost[edge])
        for edge in edges
        if edge not in excluded_edges
    }


def _alternative_edge_probabilities(
    lattice: Lattice, excluded_edges: tuple
) -> dict[int, float]:
    return _edge_probabilities(
        lattice,
        lattice.first.searchsorted(excluded_edges[0], "right") - 1,
        excluded_edges,
    )


class _AStarSearch:
    """Gumbel-perturbed A* search over the segmentations of one text."""

    def __init__(self, get_lattice: Callable[[int], Lattice], seed: int):
        self._lattice_of = get_lattice
        self._random = random.Random(seed)
        self._queue, self._ties = [], count()
        self.samples: list[_Path] = []

    def _gumbel(self, log_mass: float, upper_bound: float) -> float:
        return -float(
            np.logaddexp(
                -upper_bound,
                math.log(self._random.expovariate(1) or math.ulp(0)) - log_mass,
            )
        )

    def _push(self, upper_bound: float, deviations: _Deviations) -> None:
        if deviations.taken:
            mass = sum(
                _alternative_edge_probabilities(
                    self._lattice_of(deviations.section), deviations.taken
                ).values()
            )
        else:
            mass = -math.expm1(
                deviations.costs[deviations.low] - deviations.costs[deviations.high]
            )
        if mass > 0:
            key = self._gumbel(
                math.log(mass) - deviations.base - deviations.costs[deviations.low],
                upper_bound,
            )
            heapq.heappush(self._queue, (-key, next(self._ties), deviations))

    def _narrow(self, key: float, deviations: _Deviations) -> int:
        """Sample the index where the set's best segmentation deviates, and enqueue the ranges on either side."""
        costs = deviations.costs
        low = deviations.low
        high = deviations.high
        sampled_cost = costs[low] - math.log1p(
            self._random.random() * math.expm1(costs[low] - costs[high])
        )
        index = (
            min(bisect_right(costs, sampled_cost), bisect_left(costs, costs[high])) - 1
        )
        self._push(key, deviations.between(low, index))
        self._push(key, deviations.between(index + 1, high))
        return index

    def _within(self, path: _Path, section: int, first_step: int) -> _Deviations:
        edges = path.edges[section]
        costs = np.zeros(len(edges) + 1)
        np.cumsum(self._lattice_of(section).cost[edges], out=costs[1:])
        return _Deviations(
            path, section, sum(path.totals[:section]), costs, first_step, len(edges)
        )

    def _draw(self, edge_weights: dict[int, float]) -> int:
        return self._random.choices(list(edge_weights), edge_weights.values())[0]

    def _emit(self, key: float, path: _Path, n_fixed_sections: int) -> None:
        self.samples.append(path)
        costs = list(accumulate(path.totals, initial=0.0))
        self._push(
            key, _Deviations(path, None, 0.0, costs, n_fixed_sections, len(path.totals))
        )

    def advance(self, rollout: _Path) -> None:
        """Emit the next sample, if any remain. Words the search leaves unconstrained are taken from ``rollout``."""
        if not self.samples:
            self._emit(self._gumbel(0, math.inf), rollout, 0)
            return
        if not self._queue:
            return
        neg_key, _, deviations = heapq.heappop(self._queue)
        if deviations.section is None:
            deviations = self._within(
                deviations.path, self._narrow(-neg_key, deviations), 0
            )
        section = deviations.section
        step = (
            deviations.low if deviations.taken else self._narrow(-neg_key, deviations)
        )
        lattice = self._lattice_of(section)
        edges = deviations.path.edges[section]
        excluded_edges = deviations.taken or (int(edges[step]),)
        branch_edges = [
            self._draw(_alternative_edge_probabilities(lattice, excluded_edges))
        ]
        self._push(
            -neg_key,
            deviations.between(step, step + 1, (*excluded_edges, branch_edges[0])),
        )
        while (node := lattice.target[branch_edges[-1]]) != END:
            branch_edges.append(self._draw(_edge_probabilities(lattice, node)))

        word_idx = np.count_nonzero(lattice.target[edges[:step]] == END)
        suffix = rollout.edges[section][
            np.flatnonzero(lattice.target[rollout.edges[section]] == END)[word_idx]
            + 1 :
        ]
        edges = np.concatenate([edges[:step], branch_edges, suffix], dtype=np.int32)
        path = _Path(
            [*deviations.path.edges[:section], edges, *rollout.edges[section + 1 :]],
            [
                *deviations.path.totals[:section],
                lattice.cost[edges].sum(),
                *rollout.totals[section + 1 :],
            ],
        )
        self._push(-neg_key, self._within(path, section, step + 1))
        self._emit(-neg_key, path, section + 1)

    def inclusion_score(self, log_probability: float) -> float:
        """Return the log-probability that a segmentation's perturbed score exceeds the best score not emitted."""
        margin = log_probability + self._queue[0][0] if self._queue else math.inf
        return (
            margin
            if margin < -40
            else _log_complement_probability(math.exp(min(margin, 40)))
        )


class _Sections:
    """The sections of a batch of texts. Adjacent sections share a lattice, and a typical batch needs only one."""

    def __init__(self, texts: pa.Array, vocabulary: Vocabulary):
        sections_by_row = [
            list(split_sections(text.as_py(), vocabulary, _SECTION_BYTES))
            for text in texts
        ]
        self._vocabulary = vocabulary
        self._counts = np.array(list(map(len, sections_by_row)))
        self._texts = sections = [
            section for row_sections in sections_by_row for section in row_sections
        ]
        self._places = [
            (row, i)
            for row, row_sections in enumerate(sections_by_row)
            for i in range(len(row_sections))
        ]
        self._first_of_row = sizes_to_offsets(self._counts).tolist()
        group_starts = run_starts(
            sizes_to_offsets(list(map(len, sections)))[:-1] // _SECTION_BYTES
        )
        self._bounds = bounds = [*group_starts.tolist(), len(sections)]

        @lru_cache(maxsize=1)
        def build_lattice(group: int) -> tuple[Lattice, np.ndarray, np.ndarray]:
            words, offsets = split_words(
                sections[bounds[group] : bounds[group + 1]], vocabulary
            )
            return (
                Lattice(words.dictionary, vocabulary),
                words.indices.to_numpy(),
                offsets,
            )

        self._build = build_lattice

    def lattice_of(self, row: int, section: int) -> Lattice:
        """Return the lattice containing the edges of the given row's section."""
        return self._build(
            bisect_right(self._bounds, self._first_of_row[row] + section) - 1
        )[0]

    def dives(self, seeds: np.ndarray, k: int) -> list[list[_Path]]:
        """Sample ``k`` independent paths (rollouts) for each text."""
        paths = [[_Path([], []) for _ in range(k)] for _ in seeds]
        seeds = np.repeat(seeds, self._counts) + positions_in_runs(self._counts).view(
            np.uint64
        )
        for group, (low, high) in enumerate(pairwise(self._bounds)):
            (lattice, words, offsets), group_seeds = self._build(group), seeds[low:high]
            word_positions = positions_in_runs(np.diff(offsets)).view(np.uint64)
            for sample_no in range(k):
                group_seeds = splitmix64(group_seeds)
                edges, starts = lattice.dive(
                    words, np.repeat(group_seeds, np.diff(offsets)) + word_positions
                )
                for (row, _), (start, end) in zip(
                    self._places[low:high], pairwise(starts[offsets].tolist())
                ):
                    paths[row][sample_no].edges.append(edges[start:end])
                    paths[row][sample_no].totals.append(
                        lattice.cost[edges[start:end]].sum()
                    )
        return paths

    def piece_ids(self, samples: list[list[_Path]]) -> tuple[pa.Array, list[bool]]:
        """Return the piece ids of every sample in row order, and whether each decodes back to its text."""
        chunks_by_sample = defaultdict(list)
        mismatched_keys = set()
        for group, (low, high) in enumerate(pairwise(self._bounds)):
            sample_keys, edges, texts = zip(
                *(
                    ((row, sample_no), path.edges[section], text)
                    for (row, section), text in zip(
                        self._places[low:high], self._texts[low:high]
                    )
                    for sample_no, path in enumerate(samples[row])
                )
            )
            pieces = self._build(group)[0].piece[np.concatenate(edges)]
            ids = self._vocabulary.spell_out(
                pieces, sizes_to_offsets(list(map(len, edges)))
            )
            is_mismatch = pc.not_equal(self._vocabulary.spell(ids), pa.array(texts))
            mismatched_keys.update(sample_keys[i] for i in np.flatnonzero(is_mismatch))
            for sample_key, section_ids in zip(sample_keys, ids.to_numpy(False)):
                chunks_by_sample[sample_key].append(section_ids)
        offsets = sizes_to_offsets(
            [sum(map(len, chunks)) for chunks in chunks_by_sample.values()]
        ).astype(np.int32)
        ids = np.concatenate(
            [chunk for chunks in chunks_by_sample.values() for chunk in chunks]
        )
        return pa.ListArray.from_arrays(offsets, ids), [
            key not in mismatched_keys for key in chunks_by_sample
        ]


def _sample_batch(
    vocabulary: Vocabulary, k: int, batch: pa.RecordBatch
) -> pa.RecordBatch:
    sections = _Sections(batch["text"], vocabulary)
    seeds = batch["seed"].to_numpy().view(np.uint64)
    samples, records = [], []
    for row, (seed, rollouts) in enumerate(
        zip(seeds.tolist(), sections.dives(seeds, k))
    ):
        search = _AStarSearch(partial(sections.lattice_of, row), seed)
        for rollout in rollouts:
            search.advance(rollout)
        samples.append(search.samples)
        for sample_no, log_probability in enumerate(
            0 - sum(path.totals) for path in search.samples
        ):
            records.append(
                (
                    row,
                    sample_no,
                    log_probability,
                    search.inclusion_score(log_probability),
                )
            )
    row_indices, sample_numbers, log_probabilities, inclusion_scores = map(
        list, zip(*records)
    )
    ids, decodes_to_text = sections.piece_ids(samples)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(row_indices),
            "sample_no": pa.array(sample_numbers, pa.int32()),
            "piece_ids": ids,
            "log_probability": log_probabilities,
            "inclusion_score": inclusion_scores,
            "decodes_to_text": decodes_to_text,
        }
    )


def _sample_batches(
    vocabulary: Vocabulary, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(
        batches, "text", math.ceil(_SECTION_BYTES * 2 / max(k, 2))
    ):
        yield _sample_batch(vocabulary, k, batch)


def sample_segmentations(
    docs: DataFrame, vocabulary: Vocabulary, k: int = 2, seed: int = 0
) -> DataFrame:
    """Sample ``k`` distinct segmentations of each row's text, or all of them if fewer exist.

    Each output row has ``doc_id``, ``sample_no`` (0-based, in sampling order), ``piece_ids`` and
    ``log_probability``. ``inclusion_score`` is the log-probability of being among the k samples, so importance
    weights of ``exp(log_probability - inclusion_score)`` give unbiased estimates over all segmentations.
    ``decodes_to_text`` is true if the ids round-trip to the input text.

    Sampling is deterministic given ``seed``, ``doc_id`` and the text, so duplicate rows and retried tasks get
    identical samples. A null or empty text has a single segmentation with no pieces. Invalid UTF-8 is replaced
    with U+FFFD. Very long texts are sampled exactly, using memory for only a few copies of their ids. The full
    lattice is needed at once only for a run with no safe split point, such as one long repeated character.
    """
    if k < 1:
        raise ValueError("k must be positive")
    seeded_df = docs.selectExpr(
        "CAST(doc_id AS BIGINT)",
        "CAST(make_valid_utf8(coalesce(text, '')) AS BINARY) AS text",
        f"xxhash64({seed:d}L, CAST(doc_id AS BIGINT)) AS seed",
    )
    return map_texts(seeded_df, partial(_sample_batches, vocabulary, k), _SAMPLE_SCHEMA)


def decode_pieces(piece_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of piece ids to text. Nulls are preserved, and invalid UTF-8 is replaced with U+FFFD."""

    @F.arrow_udf("binary")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return vocabulary.decode(ids)

    return F.make_valid_utf8(decode_udf(piece_ids).cast("string"))
