"""Arrays and priority queues that spill to files in a shared directory when they exceed their memory budget."""

import uuid
from collections import defaultdict, deque
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from itertools import chain, count, pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs

from gaugeline.llm.arrays import run_starts

# A queue limits its bucket count so that each bucket can buffer about this many bytes.
_MIN_FILE_BYTES = 2**13
_ARRAY_OVERHEAD_BYTES = 128


class BlockStore:
    """Manages its own spill files under ``uri``, with size limits derived from the per-queue ``memory_bytes``.

    Items are processed in blocks of ``block_items``, and arrays of up to ``page_bytes`` stay in memory.
    """

    def __init__(self, uri: str, memory_bytes: int):
        self._uri = uri
        self._numbers = count()
        self.spilled_bytes = 0
        self.memory_bytes = memory_bytes
        self.page_bytes = memory_bytes // 4
        self.block_items = min(max(memory_bytes // 128, 2), 2**16)

    @cached_property
    def _location(self) -> tuple[fs.FileSystem, str]:
        filesystem, directory = fs.FileSystem.from_uri(self._uri)
        filesystem.create_dir(directory)
        return filesystem, f"{directory}/{uuid.uuid4().hex}"

    def write(self, blocks: Iterable[np.ndarray]) -> int:
        """Write blocks sequentially to a new file and return its id."""
        (filesystem, prefix), file_id = self._location, next(self._numbers)
        with filesystem.open_output_stream(
            f"{prefix}-{file_id}", compression=None
        ) as stream:
            self.spilled_bytes += sum(
                stream.write(block.view(np.uint8)) for block in blocks
            )
        return file_id

    def open(self, file_id: int) -> pa.NativeFile:
        """Open a file for random-access reads."""
        filesystem, prefix = self._location
        return filesystem.open_input_file(f"{prefix}-{file_id}")

    def delete(self, file_id: int) -> None:
        """Delete a file written by this store."""
        filesystem, prefix = self._location
        filesystem.delete_file(f"{prefix}-{file_id}")


class SpillableArray:
    """A write-once array built from ``blocks`` that supports range reads. Closing it deletes its spill file."""

    def __init__(self, store: BlockStore, blocks: Iterable[np.ndarray], dtype: type):
        self._store = store
        self.dtype = np.dtype(dtype)
        self._file = None
        blocks, buffered, self.size = (
            (block.astype(dtype, copy=False) for block in blocks),
            [],
            0,
        )
        for block in blocks:
            buffered.append(block)
            self.size += len(block)
            if self.size * self.dtype.itemsize > store.page_bytes:
                self._number = store.write(chain(buffered, blocks))
                self._file = store.open(self._number)
                self.size = self._file.size() // self.dtype.itemsize
                return
        self._values = np.concatenate([np.zeros(0, dtype), *buffered])

    def close(self) -> None:
        if self._file is not None:
            self._file.close()
            self._store.delete(self._number)

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the items in ``[start, stop)``, zero-padding positions that are out of bounds."""
        low = max(start, 0)
        high = min(stop, self.size)
        itemsize = self.dtype.itemsize
        if self._file is None and high - low == stop - start:
            return self._values[low:high]
        items = np.zeros(stop - start, self.dtype)
        if self._file is None:
            items[low - start : high - start] = self._values[low:high]
        elif low < high:
            content = self._file.read_at((high - low) * itemsize, low * itemsize)
            items[low - start : high - start] = np.frombuffer(content, self.dtype)
        return items

    def excerpt(self, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a buffer covering ``width`` items from each of ``starts``, and each range's offset in it."""
        low, high = int(starts.min()), int(starts.max())
        max_coalesced_bytes = min(self._store.page_bytes, len(starts) * _MIN_FILE_BYTES)
        if (
            self._file is None
            or (high - low) * self.dtype.itemsize <= max_coalesced_bytes
        ):
            return self.read(low, high + width), starts - low
        chunks = [self.read(start, start + width) for start in starts.tolist()]
        return np.concatenate(chunks), np.arange(len(starts)) * width


class _Bucket:
    """A FIFO queue holding at most one partially consumed block, then spill files, then in-memory blocks."""

    def __init__(self):
        self.stored = deque()
        self.buffered = deque()
        self.buffered_bytes = 0

    def __bool__(self) -> bool:
        return bool(self.stored or self.buffered)


class BlockQueue:
    """A radix heap of records that pops the lowest priority first, in FIFO order within a priority.

    The queue is monotone: pushed priorities must not be lower than the last one popped. Priorities far above
    that one share a coarse bucket, which is redistributed into finer buckets when it reaches the front. This
    keeps spill files large regardless of the number of distinct priorities.
    """

    def __init__(
        self,
        store: BlockStore,
        dtype: np.dtype,
        priority_fn: Callable[[np.ndarray], np.ndarray],
    ):
        self._store = store
        self._dtype = dtype
        self._priority_of = priority_fn
        self._digit_bits = max((store.memory_bytes // _MIN_FILE_BYTES).bit_length(), 3)
        self._buckets: dict[int, _Bucket] = defaultdict(_Bucket)
        self._floor = self._buffered_bytes = 0

    def __bool__(self) -> bool:
        return bool(self._buckets)

    def push(self, items: np.ndarray) -> None:
        """Add records, which may have different priorities."""
        if not len(items):
            return
        keys = np.ascontiguousarray(self._priority_of(items))
        if (int(keys.max()) ^ self._floor) >> self._digit_bits:
            highest_differing_bit = np.frexp(keys ^ self._floor | 1)[1] - 1
            shift = highest_differing_bit // self._digit_bits * self._digit_bits
            keys = keys >> shift << shift
        # NumPy copies records much faster as raw bytes than field by field.
        items = items.view(f"V{self._dtype.itemsize}")
        keys = keys.astype(np.min_scalar_type(keys.max()))
        order = np.argsort(keys, kind="stable")
        starts = run_starts(keys := keys[order])
        for key, (start, end) in zip(
            keys[starts].tolist(), pairwise([*starts.tolist(), len(items)])
        ):
            bucket = self._buckets[key]
            bucket.buffered.append(items.take(order[start:end]))
            bucket.buffered_bytes += (
                end - start
            ) * items.itemsize + _ARRAY_OVERHEAD_BYTES
        self._buffered_bytes += items.nbytes + len(starts) * _ARRAY_OVERHEAD_BYTES
        if self._buffered_bytes > self._store.memory_bytes:
            self._spill()

    def pop(self, max_items: int) -> np.ndarray:
        """Remove and return up to ``max_items`` records with the lowest priority."""
        while ((min_key := min(self._buckets)) ^ self._floor) >> self._digit_bits:
            coarse_bucket, self._floor = self._buckets.pop(min_key), min_key
            while coarse_bucket:
                self.push(self._take(coarse_bucket, self._store.block_items))
        items, self._floor = self._take(self._buckets[min_key], max_items), min_key
        if not self._buckets[min_key]:
            del self._buckets[min_key]
        return items

    def _spill(self) -> None:
        """Spill the largest buffers until half of the memory budget is free."""
        for bucket in sorted(
            self._buckets.values(), key=lambda bucket: -bucket.buffered_bytes
        ):
            if (
                2 * self._buffered_bytes <= self._store.memory_bytes
                or not bucket.buffered
            ):
                return
            bucket.stored.append(self._store.write([np.concatenate(bucket.buffered)]))
            bucket.buffered.clear()
            self._buffered_bytes, bucket.buffered_bytes = (
                self._buffered_bytes - bucket.buffered_bytes,
                0,
            )

    def _take(self, bucket: _Bucket, max_items: int) -> np.ndarray:
        blocks = []
        while bucket and max_items > 0:
            if not bucket.stored:
                block = bucket.buffered.popleft()
                bucket.buffered_bytes -= block.nbytes + _ARRAY_OVERHEAD_BYTES
                self._buffered_bytes -= block.nbytes + _ARRAY_OVERHEAD_BYTES
            elif isinstance(block := bucket.stored.popleft(), int):
                with self._store.open(file_id := block) as file:
                    block = np.frombuffer(file.read(), f"V{self._dtype.itemsize}")
                self._store.delete(file_id)
            if len(block) > max_items:
                bucket.stored.appendleft(block[max_items:])
            blocks.append(block[:max_items])
            max_items -= len(block)
        can_skip_copy = len(blocks) == 1 and blocks[0].flags.writeable
        return (blocks[0] if can_skip_copy else np.concatenate(blocks)).view(
            self._dtype
        )


def external_sort(
    store: BlockStore,
    blocks: Iterable[np.ndarray],
    key_fn: Callable[[np.ndarray], np.ndarray],
) -> Iterator[np.ndarray]:
    """Consume all records eagerly, and return an iterator of blocks sorted by a unique key, such as position."""
    queue, block_size = None, store.block_items
    for block in blocks:
        if queue is None:
            queue = BlockQueue(
                store, block.dtype, lambda items: key_fn(items) // block_size
            )
        queue.push(block)

    def iter_sorted_blocks() -> Iterator[np.ndarray]:
        while queue:
            items = queue.pop(block_size)
            yield items.take(
                np.argsort(
                    (key_fn(items) % block_size).astype(np.uint16), kind="stable"
                )
            )

    return iter_sorted_blocks()
