"""A byte-level double-array trie with vectorised prefix search."""

from collections import deque
from collections.abc import Iterator, Mapping
from itertools import groupby

import numpy as np


class DoubleArrayTrie:
    """A trie where node `n` transitions on byte `b` to `t = base[n] + b` if `check[t] == n`."""

    def __init__(self, values: Mapping[bytes, int]):
        base, check, value = {}, {}, {}
        # Bit i is set if slot i is free. Slot 0 is reserved for the root.
        free_mask = ~1
        queue = deque([(0, 0, sorted(values))])
        while queue:
            node, depth, keys = queue.popleft()
            if keys and len(keys[0]) == depth:
                value[node] = values[keys.pop(0)]
            children = {
                byte: list(group)
                for byte, group in groupby(keys, lambda key: key[depth])
            }
            valid_bases = -1
            for byte in children:
                valid_bases &= free_mask >> byte
            base[node] = (valid_bases & -valid_bases).bit_length() - 1
            for byte, child_keys in children.items():
                slot = base[node] + byte
                free_mask ^= 1 << slot
                check[slot] = node
                queue.append((slot, depth + 1, child_keys))

        self._base, self._check, self._value = arrays = np.full(
            (3, max(base) + 256), -1, np.int32
        )
        for array, entries in zip(arrays, (base, check, value)):
            array[list(entries)] = list(entries.values())

    def matches(
        self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the start, end and value arrays of keys matching at `starts`, shortest first.

        A match starting at byte `i` must end at or before `limits[i]`.
        """
        nodes, length = np.zeros(len(starts), np.int32), 0
        while starts.size:
            slots = self._base[nodes] + data[starts + length]
            has_transition = self._check[slots] == nodes
            starts = starts[has_transition]
            nodes = slots[has_transition]
            length = length + 1
            values = self._value[nodes]
            is_key = values >= 0
            yield starts[is_key], starts[is_key] + length, values[is_key]
            in_bounds = starts + length < limits[starts]
            starts = starts[in_bounds]
            nodes = nodes[in_bounds]
