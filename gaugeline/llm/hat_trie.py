"""A HAT-trie (Askitis and Sinha, 2007) that counts sequences of word ids in batches.

Each trie node range-partitions the ids at one key position, and each range maps to a hash container holding
the keys in that range. A container that exceeds its size limit bursts: it is split into narrower ranges, and
any id that prefixes many keys gets its own child node. The trie is therefore deep only under frequent words,
and every container is small enough to be probed and sorted within the CPU cache.

Keys are the columns of an ``int64`` matrix with one row per position.
"""

from collections.abc import Iterator

import numpy as np

from gaugeline.llm.arrays import sizes_to_offsets, splitmix64

Entries = tuple[np.ndarray, np.ndarray]

_LEAST_ID, _BEYOND_IDS = -(2**63), 2**63


def extend_digest(digests: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return the digests of the keys after appending ``ids``. The digest of a single id is the id itself."""
    return splitmix64(digests.view(np.uint64)).view(np.int64) + ids


def hash_keys(keys: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each key."""
    digests = keys[0]
    for ids in keys[1:]:
        digests = extend_digest(digests, ids)
    return digests


class _Container:
    """A hash table with linear probing. A count of zero marks an empty slot."""

    def __init__(self, width: int):
        self._keys = np.zeros((width, 0), np.int64)
        self._counts = np.zeros(0, np.int64)
        self.size = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        if 2 * (self.size + len(counts)) > len(self._counts):
            existing_keys, existing_counts = self.drain()
            keys = np.hstack([existing_keys, keys])
            counts = np.append(existing_counts, counts)
            self._counts = np.zeros(2 << len(counts).bit_length(), np.int64)
            self._keys = np.zeros((len(keys), len(self._counts)), np.int64)
        slot_mask = len(self._counts) - 1
        slots = splitmix64(hash_keys(keys).view(np.uint64)).view(np.int64) & slot_mask
        slot_owners = np.empty(len(self._counts), np.int32)
        while len(slots):
            # When several keys collide on an empty slot, one is inserted and its duplicates then match it.
            candidates = np.flatnonzero(self._counts[slots] == 0)
            empty_slots = slots[candidates]
            slot_owners[empty_slots] = candidates
            inserted, matches = slot_owners[empty_slots], True
            for stored_ids, incoming_ids in zip(self._keys, keys, strict=True):
                stored_ids[empty_slots] = incoming_ids[inserted]
                matches &= stored_ids[slots] == incoming_ids
            np.add.at(self._counts, slots, counts * matches)
            unmatched = np.flatnonzero(~matches)
            keys = keys.take(unmatched, axis=1)
            counts = counts[unmatched]
            slots = (slots[unmatched] + 1) & slot_mask
        self.size = np.count_nonzero(self._counts)

    def drain(self) -> Entries:
        """Remove and return all keys and their counts."""
        occupied = np.flatnonzero(self._counts)
        entries = self._keys.take(occupied, axis=1), self._counts[occupied]
        self._keys, self._counts, self.size = (
            self._keys[:, :0].copy(),
            self._counts[:0].copy(),
            0,
        )
        return entries


class _Node:
    """A trie node, range-partitioned by leading id. A child node covers one id, which is stripped from its keys."""

    def __init__(self, width: int, max_container_keys: int):
        self._width = width
        self._container_keys = max_container_keys
        self._bounds = [_LEAST_ID]
        self.children: list[_Container | _Node] = [_Container(width)]

    @property
    def size(self) -> int:
        return sum(child.size for child in self.children)

    @property
    def depth(self) -> int:
        return 1 + max(
            (child.depth for child in self.children if isinstance(child, _Node)),
            default=0,
        )

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        child_indices = np.searchsorted(self._bounds, keys[0], "right") - 1
        order = np.argsort(
            child_indices.astype(np.min_scalar_type(len(self._bounds))), kind="stable"
        )
        keys = keys.take(order, axis=1)
        counts = counts[order]
        offsets = sizes_to_offsets(np.bincount(child_indices))
        # Iterate in reverse, because a burst shifts the indices of later children.
        for index in np.flatnonzero(np.diff(offsets))[::-1].tolist():
            child = self.children[index]
            child_slice = slice(offsets[index], offsets[index + 1])
            if isinstance(child, _Node):
                child.add(keys[1:, child_slice], counts[child_slice])
                continue
            child.add(keys[:, child_slice], counts[child_slice])
            if child.size > self._container_keys:
                self._burst(index)

    def _burst(self, index: int) -> None:
        keys, counts = self.children[index].drain()
        half = self._container_keys // 2
        leading_ids = np.sort(keys[0])
        hot_ids = set(
            np.unique(
                leading_ids[half:][leading_ids[half:] == leading_ids[:-half]]
            ).tolist()
        )
        low, high = [*self._bounds, _BEYOND_IDS][index : index + 2]
        bounds = {
            low,
            *leading_ids[half:-half:half].tolist(),
            *hot_ids,
            *(hot_id + 1 for hot_id in hot_ids),
        } - {high}
        self._bounds[index : index + 1] = sorted(bounds)
        self.children[index : index + 1] = [
            (
                _Node(self._width - 1, self._container_keys)
                if bound in hot_ids
                else _Container(self._width)
            )
            for bound in sorted(bounds)
        ]
        self.add(keys, counts)

    def drain_child(self, index: int) -> Entries:
        """Remove and return all keys and counts in a child's subtree, preserving its structure."""
        keys, counts = self.children[index].drain()
        if len(keys) < self._width:
            keys = np.vstack([np.full(len(counts), self._bounds[index]), keys])
        return keys, counts

    def drain(self) -> Entries:
        keys, counts = zip(
            *map(self.drain_child, range(len(self.children))), strict=True
        )
        return np.hstack(keys), np.concatenate(counts)


class HatTrie(_Node):
    """A counter for keys of ``width`` ids, with at most ``max_container_keys`` keys per container."""

    def __init__(self, width: int, max_container_keys: int = 2**15):
        if max_container_keys < 2:
            raise ValueError("a container must hold at least two keys")
        super().__init__(width, max_container_keys)

    def spill(self, keep: int = 0) -> Iterator[Entries]:
        """Drain and yield whole subtrees of the root, largest first, until at most ``keep`` keys remain."""
        sizes = [child.size for child in self.children]
        remaining = sum(sizes)
        for index in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
            if remaining <= keep:
                return
            remaining -= sizes[index]
            yield self.drain_child(index)
