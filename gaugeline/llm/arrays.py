"""NumPy and Arrow helpers for operators that process record batches on executors."""

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPLITMIX_GAMMA = 0x9E3779B97F4A7C15


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``max_bytes`` of ``column`` each, exceeding it by at most one row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        starts = run_starts(sizes_to_offsets(sizes)[:-1] // max_bytes)
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def section_bounds(
    text: bytes | memoryview, min_bytes: int, boundary: re.Pattern
) -> Iterator[tuple[int, int]]:
    """Yield (start, end) of chunks split after ``boundary`` matches. All but the last have at least ``min_bytes``."""
    start = 0
    while len(text) - start >= 2 * min_bytes and (
        match := boundary.search(text, start + min_bytes, len(text) - 1)
    ):
        yield start, match.end()
        start = match.end()
    yield start, len(text)


def sizes_to_offsets(sizes) -> np.ndarray:
    """Return the prefix sums of ``sizes``: each item's start offset, followed by the total size."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(np.asarray(sizes, np.int64), out=offsets[1:])
    return offsets


def get_data_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of ``texts`` and their offsets in it, as in ``sizes_to_offsets``."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = (binary := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of ``data`` between consecutive ``offsets``, without copying."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def positions_in_runs(run_lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, e.g. [2, 3] gives [0, 1, 0, 1, 2]."""
    offsets = sizes_to_offsets(run_lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], run_lengths)


def gather_windows(values: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return a 2D array with one window of ``width`` consecutive values per index in ``starts``."""
    windows = np.ndarray(
        len(values) - width + 1,
        f"V{width * values.itemsize}",
        values,
        strides=values.itemsize,
    )
    return windows[starts].view(values.dtype).reshape(-1, width)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with one SplitMix64 step. The mapping is bijective."""
    values = values + np.uint64(_SPLITMIX_GAMMA)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


class SubstringHasher:
    """Polynomial rolling hash that hashes any substring of the most recently loaded sequence in O(1)."""

    def __init__(self):
        self._powers = self._inverses = self._sums = np.zeros(0, np.uint64)

    def load(self, symbols: np.ndarray) -> None:
        """Precompute the prefix sums needed to hash substrings of ``symbols``."""
        if len(symbols) > len(self._powers):
            self._powers, self._inverses = (
                np.cumprod(np.full(len(symbols) * 5 // 4, base, np.uint64))
                for base in (_SPLITMIX_GAMMA, pow(_SPLITMIX_GAMMA, -1, 2**64))
            )
            self._powers *= np.uint64(_SPLITMIX_GAMMA)
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.multiply(symbols, self._powers[: len(symbols)], out=self._sums[1:])
        np.cumsum(self._sums, out=self._sums)

    def __call__(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._inverses[starts]
