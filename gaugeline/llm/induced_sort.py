"""Sort suffixes and compute their longest common prefixes (LCP) with disk-backed priority queues.

This is the induced sorting (SA-IS) of Nong, Zhang and Chan (2009) in the external-memory form of Bingmann,
Fischer and Osipov (2013). A suffix is S-type if it sorts before the next one and L-type otherwise, and an
LMS suffix is an S-type suffix preceded by an L-type one. Given the order of the LMS suffixes, one ascending
pass induces the order of the L-type suffixes, and one descending pass that of the S-type ones. The LMS
suffixes are sorted by naming the LMS substrings between them and recursively sorting the reduced string of
names, until it is short enough to be ranked in memory.

No text-sized structure is held in memory: the text and the reduced strings are stored in spillable arrays.
Each queued suffix is a record that caches its preceding symbols, so a pass rereads the array only when an
LMS substring is longer than that cache. In the last two passes a record also holds its LCP with the
previous record.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import closing
from operator import itemgetter

import numpy as np

from gaugeline.llm.arrays import gather_windows, run_starts
from gaugeline.llm.spilling import BlockQueue, BlockStore, SpillableArray, external_sort

MAX_PREFIX = 2**16 - 2
MAX_TEXT_BYTES = 2**31 - 2**17

# Sentinel for an LCP length that cannot be induced because the previous record was in another block.
_UNKNOWN = -1
# Minimum number of ranges that the keys of a reduced string are partitioned into.
_KEY_RANGES = 16
# Recursion base case: a reduced string of at most this many blocks is ranked in memory.
_BASE_BLOCKS = 6
# Number of context symbols, by symbol size in bytes, that fills a record to 32 or 64 bytes.
_CONTEXT_SYMBOLS = {1: 15, 2: 7, 4: 11}
_PAIR = np.dtype([("place", np.int32), ("value", np.int32)])

# Takes the start and end positions of substrings and returns a mask of those with a suffix of interest.
SuffixPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


def _suffix_dtype(symbol_dtype: np.dtype) -> np.dtype:
    """Return the dtype of a suffix record.

    ``key`` is the suffix's sort key in the current pass and ``before`` is the key of the preceding suffix.
    ``mark`` is an equivalence class while LMS substrings are named, and an LCP length in the final passes.
    ``context`` holds the suffix's first symbol, preceded by ``left`` cached symbols.
    """
    int_fields = [(name, np.int32) for name in ("position", "key", "before", "mark")]
    return np.dtype(
        [
            *int_fields,
            ("left", symbol_dtype),
            ("context", symbol_dtype, _CONTEXT_SYMBOLS[symbol_dtype.itemsize]),
        ]
    )


def _pairs(positions: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.column_stack([positions, values]).astype(np.int32).view(_PAIR).ravel()


def _rank_by_prefix_doubling(names: np.ndarray) -> np.ndarray:
    """Return the 1-based suffix ranks of a short reduced string, using prefix doubling."""
    ranks, length = names.astype(np.int64), 1
    while ranks.max() < len(ranks):
        keys = ranks * (len(ranks) + 1)
        keys[:-length] += ranks[length:]
        keys, positions = np.divmod(
            np.sort(keys * len(ranks) + np.arange(len(ranks))), len(ranks)
        )
        ranks[positions], length = np.cumsum(np.diff(keys, prepend=0) > 0), 2 * length
    return ranks


def _compute_lcp_lengths(
    text: SpillableArray, left: np.ndarray, right: np.ndarray, max_lcp: int
) -> np.ndarray:
    """Compute LCP lengths up to ``max_lcp`` bytes, comparing one machine word first and then eight at a time."""
    limits = np.minimum(text.size - np.maximum(left, right), max_lcp)
    excerpts = [text.excerpt(starts, max_lcp + 64) for starts in (left, right)]
    lengths, tied, depth, width = limits.copy(), np.arange(len(left)), 0, 8
    while len(tied) and depth < max_lcp:
        left_words, right_words = (
            gather_windows(data, starts[tied] + depth, width).view("<u8")
            for data, starts in excerpts
        )
        diff_bits = (left_words ^ right_words).ravel()
        mismatches = np.flatnonzero(diff_bits != 0)
        mismatches = mismatches[run_starts(mismatches // (width // 8))]
        rows, offsets = np.divmod(8 * mismatches, width)
        trailing_zero_mask = (
            diff_bits[mismatches] & -diff_bits[mismatches]
        ) - np.uint64(1)
        lengths[tied[rows]] = (
            depth + offsets + (np.bitwise_count(trailing_zero_mask) >> 3)
        )
        tied, depth, width = np.delete(tied, rows), depth + width, 64
    return np.minimum(lengths, limits)


class _InductionPass:
    """One induction pass. A key is twice a symbol's rank in the pass's direction, plus one for a seed.

    Popping a suffix enqueues the preceding suffix, unless that would have a lower key. Byte strings use one
    priority per key. Reduced strings have too many keys for that, so they are range-partitioned by
    ``splitters``, with one priority per range, and each range is sorted when it is popped.
    """

    def __init__(self, level: "_Level", is_descending: bool):
        self._level = level
        self._is_descending = is_descending
        get_priority = itemgetter("key")
        if level.splitters is not None:
            bounds, counts = np.unique(
                self._key_of(level.splitters), return_counts=True
            )
            # A name frequent enough to appear twice as a splitter gets a separate priority for each of its keys.
            bounds = np.union1d(
                bounds, bounds[counts > 1, None] + np.array([1, 2], np.int32)
            )

            def get_priority(records: np.ndarray) -> np.ndarray:
                return np.searchsorted(bounds, records["key"], "right")

        self._queue = BlockQueue(level.store, level.tuple_type, get_priority)

    def run(self, seeds: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
        """Yield the ``seeds`` and all suffixes induced from them, as blocks in sorted order."""
        for records in seeds:
            records["key"] = (
                self._key_at(records, 0)
                * (records["position"] < self._level.symbols.size)
                + 1
            )
            self._push(self._looking_back(records))
        while self._queue:
            records = self._settle(self._queue.pop(self._level.store.block_items))
            self._mark(records, is_final=True)
            self._push(
                self._induced(
                    records, np.flatnonzero(records["before"] >= records["key"][-1])
                )
            )
            yield records

    def handed_on(self, records: np.ndarray) -> np.ndarray:
        """Return the records of a block that seed the pass in the opposite direction."""
        return records.take(np.flatnonzero(records["key"] & 1 == 0))

    def _key_of(self, symbols: np.ndarray) -> np.ndarray:
        symbols = symbols.astype(np.int32)
        return 2 * (
            self._level.alphabet - symbols if self._is_descending else symbols + 1
        )

    def _key_at(self, records: np.ndarray, steps_back: int) -> np.ndarray:
        flat = records.view(self._level.symbols.dtype)
        field_offset = records.dtype.fields["context"][1] // flat.itemsize - steps_back
        row_offsets = np.arange(
            field_offset, len(flat), records.itemsize // flat.itemsize
        )
        return self._key_of(flat[row_offsets + records["left"]])

    def _looking_back(self, records: np.ndarray) -> np.ndarray:
        """Set ``before`` to the key of the preceding suffix, or to 0 for the suffix at position 0."""
        if len(exhausted := np.flatnonzero(records["left"] == 0)):
            self._level.load_contexts(records, exhausted)
        records["before"] = self._key_at(records, 1) * (records["position"] > 0)
        return records

    def _induced(self, records: np.ndarray, inducers: np.ndarray) -> np.ndarray:
        induced = records.take(inducers)
        induced["key"] = induced["before"]
        induced["position"] -= 1
        induced["left"] -= 1
        return self._looking_back(induced)

    def _settle(self, pending: np.ndarray) -> np.ndarray:
        """Sort one key range, including the suffixes that its records induce within the same range."""
        if self._level.splitters is None or (min_key := pending["key"].min()) == (
            max_key := pending["key"].max()
        ):
            return pending
        raw_dtype = f"V{pending.itemsize}"
        sort_dtype = np.min_scalar_type(max_key - min_key)

        def concat_and_sort(*parts: np.ndarray) -> np.ndarray:
            records = np.concatenate([part.view(raw_dtype) for part in parts]).view(
                pending.dtype
            )
            return records.take(
                np.argsort((records["key"] - min_key).astype(sort_dtype), kind="stable")
            )

        def filter_inducers(records: np.ndarray) -> np.ndarray:
            prev_keys = records["before"]
            return records.take(
                np.flatnonzero((prev_keys >= records["key"]) & (prev_keys < max_key))
            )

        # Iterate to a fixed point, re-sorting only the few records that induce within the range.
        initial_inducers = filter_inducers(pending)
        induced = pending[:0]
        while len(
            inducers := concat_and_sort(initial_inducers, filter_inducers(induced))
        ) > len(induced):
            self._mark(inducers, is_final=False)
            induced = self._induced(inducers, np.arange(len(inducers)))
        return concat_and_sort(pending, induced)

    def _push(self, records: np.ndarray) -> None:
        self._queue.push(records)

    def _mark(self, records: np.ndarray, is_final: bool) -> None:
        """Subclass hook: compute each sorted record's own ``mark`` from the one it was enqueued with."""


class _NamingPass(_InductionPass):
    """A pass that sets ``mark`` to an equivalence class id, shared by suffixes equal up to their seeds."""

    _last_key = _last_inducer = _last_class = 0

    def handed_on(self, records: np.ndarray) -> np.ndarray:
        """Also drop suffixes that induce nothing in the reverse pass, since only LMS suffixes are named."""
        return records.take(
            np.flatnonzero(
                (records["key"] & 1 == 0) & (records["before"] < records["key"])
            )
        )

    def _mark(self, records: np.ndarray, is_final: bool) -> None:
        keys = np.append(self._last_key, records["key"])
        inducer_classes = np.append(self._last_inducer, records["mark"])
        is_new_class = (keys[1:] != keys[:-1]) | (
            inducer_classes[1:] != inducer_classes[:-1]
        )
        records["mark"] = self._last_class + np.cumsum(is_new_class)
        if is_final:
            self._last_key, self._last_inducer, self._last_class = (
                keys[-1],
                inducer_classes[-1],
                records["mark"][-1],
            )


class _LcpPass(_InductionPass):
    """A pass over bytes that sets ``mark`` to the LCP with the previous record, up to ``max_lcp``."""

    def __init__(self, level: "_Level", is_descending: bool, max_lcp: int):
        super().__init__(level, is_descending)
        self._cap = max_lcp
        self._last_position = level.symbols.size

    def handed_on(self, records: np.ndarray) -> np.ndarray:
        """Shift the LCP lengths by one record, since the next pass reads the suffixes in reverse order."""
        records["mark"] = np.append(records["mark"][1:], _UNKNOWN)
        return super().handed_on(records)

    def _push(self, records: np.ndarray) -> None:
        records["mark"][run_starts(records["key"])] = _UNKNOWN
        super()._push(records)

    def _mark(self, records: np.ndarray, is_final: bool) -> None:
        positions = records["position"]
        text = self._level.symbols
        if len(unknown := np.flatnonzero(records["mark"] == _UNKNOWN)):
            prev_positions = np.where(
                unknown, positions[unknown - 1], self._last_position
            )
            records["mark"][unknown] = _compute_lcp_lengths(
                text, prev_positions, positions[unknown], self._cap
            )
        self._last_position = positions[-1]

    def _induced(self, records: np.ndarray, inducers: np.ndarray) -> np.ndarray:
        """Induce suffixes. Neighbours in a bucket have an LCP of 1 plus the minimum between their inducers."""
        inducers = inducers[
            np.argsort(records["before"][inducers].astype(np.uint16), kind="stable")
        ]
        induced = super()._induced(records, inducers)
        lengths = np.append(records["mark"], 0).astype(np.uint16)
        induced["mark"][1:] = np.minimum(
            np.minimum.reduceat(lengths, inducers + 1)[:-1] + 1, self._cap
        )
        return induced


class _Level:
    """One recursion level: a string of ``symbols`` below ``alphabet``.

    The empty suffix at the end of the string is the smallest LMS suffix.
    """

    def __init__(
        self,
        symbols: SpillableArray,
        alphabet: int,
        splitters: np.ndarray | None,
        store: BlockStore,
    ):
        self.symbols = symbols
        self.alphabet = alphabet
        self.splitters = splitters
        self.store = store
        self.tuple_type = _suffix_dtype(symbols.dtype)

    def load_contexts(self, records: np.ndarray, rows: np.ndarray | slice) -> None:
        """Fill the ``context`` of the selected records with the symbols that end at their positions."""
        width = self.tuple_type["context"].shape[0]
        excerpt = self.symbols.excerpt(records["position"][rows] - (width - 1), width)
        records["context"][rows] = gather_windows(*excerpt, width)
        records["left"][rows] = width - 1

    def induce(
        self,
        lms_blocks: Iterable[np.ndarray],
        pass_cls: type[_InductionPass],
        *pass_args,
    ) -> Iterator[np.ndarray]:
        """Yield the suffixes in descending order, induced from LMS suffixes in ascending order."""
        return pass_cls(self, True, *pass_args).run(
            self._large_suffixes(pass_cls(self, False, *pass_args), lms_blocks)
        )

    def sorted_valleys(
        self, predicate: SuffixPredicate | None = None
    ) -> Iterator[np.ndarray]:
        """Yield the LMS suffixes in ascending order, with their rank as ``mark``.

        If ``predicate`` is given, keep only those that end an LMS substring it accepts.
        """
        return external_sort(
            self.store, self._ranked_valleys(predicate), itemgetter("mark")
        )

    def _large_suffixes(
        self, ascending_pass: _InductionPass, lms_blocks: Iterable[np.ndarray]
    ) -> Iterator[np.ndarray]:
        """Run the ascending pass and yield, in reverse, the L-type suffixes that seed the descending pass."""
        stack = BlockQueue(self.store, self.tuple_type, itemgetter("key"))
        priority = 2 * self.symbols.size // self.store.block_items + 2
        n_buffered = 0
        for l_suffixes in map(ascending_pass.handed_on, ascending_pass.run(lms_blocks)):
            if n_buffered + len(l_suffixes) > self.store.block_items:
                priority, n_buffered = priority - 1, 0
            l_suffixes["key"], n_buffered = priority, n_buffered + len(l_suffixes)
            stack.push(l_suffixes)
        while stack:
            l_suffixes = stack.pop(self.store.block_items)
            yield l_suffixes.take(np.arange(len(l_suffixes) - 1, -1, -1))

    def _valleys(self) -> Iterator[np.ndarray]:
        """Yield the LMS suffixes in text order within each block, starting with the last block."""
        size = self.symbols.size
        step = 2 * self.store.block_items
        last_is_s_type = True
        for last in range(size, 0, -step):
            first = max(last - step, 0)
            symbols = self.symbols.read(first, last + 1).astype(np.int32)
            symbols[size - first :] = -1
            starts = run_starts(symbols)
            run_is_s_type = np.append(
                symbols[starts[:-1]] < symbols[starts[1:]], last_is_s_type
            )
            is_s_type = np.repeat(run_is_s_type, np.diff(starts, append=len(symbols)))
            positions = first + 1 + np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1])
            last_is_s_type = is_s_type[0]
            if len(positions):
                records = np.zeros(len(positions), self.tuple_type)
                records["position"] = positions
                self.load_contexts(records, slice(None))
                yield records

    def _ranked_valleys(
        self, predicate: SuffixPredicate | None
    ) -> Iterator[np.ndarray]:
        with closing(self._valley_ranks()) as ranks:
            stop = ranks.size + 1
            for records in self._valleys():
                records["mark"], stop = ranks.read(
                    stop - len(records), stop
                ), stop - len(records)
                if predicate:
                    ends = records["position"]
                    records = records.take(
                        np.flatnonzero(predicate(np.append(0, ends[:-1]), ends))
                    )
                yield records

    def _valley_ranks(self) -> SpillableArray:
        """Return the 1-based rank of every LMS suffix except the last, in text order."""
        sample_step = min(
            max(self.symbols.size // 3 // _KEY_RANGES, 2**12),
            self.store.block_items // 2,
        )
        splitters, n_lms, n_names, last_class = [], 0, 0, 0

        def name_lms_substrings() -> Iterator[np.ndarray]:
            nonlocal n_lms, n_names, last_class
            for records in self.induce(self._valleys(), _NamingPass):
                keys, prev_keys = records["key"], records["before"]
                if len(
                    lms_rows := np.flatnonzero(
                        (keys & 1 == 0) & (0 < prev_keys) & (prev_keys < keys)
                    )
                ):
                    classes = records["mark"][lms_rows]
                    desc_names = n_names + np.cumsum(
                        np.diff(classes, prepend=last_class) != 0
                    )
                    splitters.extend(
                        desc_names[-n_lms % sample_step :: sample_step].tolist()
                    )
                    n_lms, n_names, last_class = (
                        n_lms + len(lms_rows),
                        int(desc_names[-1]),
                        classes[-1],
                    )
                    yield _pairs(records["position"][lms_rows], desc_names)

        def sort_by_position(pairs: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
            return (
                block["value"]
                for block in external_sort(self.store, pairs, itemgetter("place"))
            )

        def rank_suffixes(reduced_level: _Level) -> Iterator[np.ndarray]:
            rank = n_lms
            for records in reduced_level.induce(
                reduced_level.sorted_valleys(), _InductionPass
            ):
                yield _pairs(records["position"], rank - np.arange(len(records)))
                rank -= len(records)

        desc_names = sort_by_position(name_lms_substrings())
        names = SpillableArray(
            self.store,
            (n_names + 1 - block for block in desc_names),
            np.min_scalar_type(n_names),
        )
        if n_names == n_lms:
            return names
        with closing(names):
            if n_lms <= _BASE_BLOCKS * self.store.block_items:
                return SpillableArray(
                    self.store,
                    [_rank_by_prefix_doubling(names.read(0, n_lms))],
                    np.uint32,
                )
            reduced_level = _Level(
                names, n_names + 1, n_names + 1 - np.array(splitters), self.store
            )
            return SpillableArray(
                self.store, sort_by_position(rank_suffixes(reduced_level)), np.uint32
            )


def _with_lms_lcp(
    level: _Level, lms_blocks: Iterable[np.ndarray], max_lcp: int
) -> Iterator[np.ndarray]:
    """Set the ``mark`` of each sorted LMS suffix to its LCP with the previous one.

    Adjacent suffixes are grouped by the two text pages they lie in, so the text is read a page at a time.
    """
    text, store = level.symbols, level.store
    n_pages = text.size // store.page_bytes + 1

    def add_previous_positions() -> Iterator[np.ndarray]:
        last_position = text.size
        for records in lms_blocks:
            records["before"], last_position = (
                np.append(last_position, records["position"][:-1]),
                records["position"][-1],
            )
            records["key"] = records["mark"]
            yield records

    def add_lcp(records: np.ndarray) -> np.ndarray:
        records["mark"] = _compute_lcp_lengths(
            text, records["before"], records["position"], max_lcp
        )
        return records

    def get_page_pair_key(records: np.ndarray) -> np.ndarray:
        page, prev_page = (
            records[field] // store.page_bytes for field in ("position", "before")
        )
        return page * np.int64(n_pages) + prev_page

    def group_by_page_pair() -> Iterator[np.ndarray]:
        queue = BlockQueue(store, level.tuple_type, get_page_pair_key)
        for records in add_previous_positions():
            queue.push(records)
        while queue:
            yield queue.pop(store.block_items)

    if n_pages == 1:
        return map(add_lcp, add_previous_positions())
    return external_sort(store, map(add_lcp, group_by_page_pair()), itemgetter("key"))


def sorted_suffixes(
    text: SpillableArray,
    max_lcp: int,
    store: BlockStore,
    predicate: SuffixPredicate | None = None,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the suffixes of the bytes in ``text`` in descending order, in blocks.

    Each block holds the suffix positions and the LCP of each suffix with the previous one, up to ``max_lcp``
    bytes. An LMS suffix induces only the LMS substring that it ends, so the last two passes skip the
    substrings that ``predicate`` rejects.
    """
    if text.size > MAX_TEXT_BYTES:
        raise ValueError(f"a text may have at most {MAX_TEXT_BYTES} bytes")
    level = _Level(text, 256, None, store)
    lms_blocks = _with_lms_lcp(level, level.sorted_valleys(predicate), max_lcp)
    for records in level.induce(lms_blocks, _LcpPass, max_lcp):
        yield records["position"], records["mark"]
