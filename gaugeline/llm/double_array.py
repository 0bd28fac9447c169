"""A byte-level double-array trie with vectorised search from many start positions."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby

import numpy as np

from gaugeline.llm.arrays import RaggedArray

_TERMINATOR = 256


@dataclass(frozen=True)
class DoubleArrayTrie:
    """State `s` transitions on byte `b` to `t = base[s] + b` if `check[t] == s`. `value[t]` is a key's id or -1."""

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def build(cls, key_to_id: Mapping[bytes, int]) -> DoubleArrayTrie:
        """Build the trie breadth first, placing each state's children at the first offset where their slots are all free."""
        occupied = bytearray([1]) + bytearray(2 * _TERMINATOR)
        base, check, value = {}, {}, {}
        search_from = 1
        queue = deque([(0, 0, sorted(key for key in key_to_id if key))])
        while queue:
            state, depth, keys = queue.popleft()
            if keys and len(keys[0]) == depth:
                value[state], keys = key_to_id[keys[0]], keys[1:]
            children = {
                byte: list(group)
                for byte, group in groupby(keys, lambda key: key[depth])
            }
            if not children:
                continue
            min_byte = min(children)
            slot = occupied.find(0, max(search_from, min_byte))
            while any(occupied[slot - min_byte + byte] for byte in children):
                slot = occupied.find(0, slot + 1)
            # Skip free slots far behind the current one to keep the search short.
            search_from = max(search_from, slot - 2 * _TERMINATOR)
            occupied.extend(bytes(max(slot + 3 * _TERMINATOR - len(occupied), 0)))
            base[state] = slot - min_byte
            for byte, group in children.items():
                child = base[state] + byte
                occupied[child], check[child] = 1, state
                queue.append((child, depth + 1, group))

        def to_dense_array(entries: dict[int, int], default: int) -> np.ndarray:
            array = np.full(len(occupied), default, np.int32)
            array[list(entries)] = list(entries.values())
            return array

        return cls(
            to_dense_array(base, 0),
            to_dense_array(check, -1),
            to_dense_array(value, -1),
        )

    def find_all(
        self, texts: RaggedArray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (length, start offsets, key ids) for each match length from 1 up. Matches never cross text boundaries."""
        starts = np.arange(len(texts.values))
        states = np.zeros(len(starts), np.int32)
        next_labels = np.append(texts.values.astype(np.int16), np.int16(_TERMINATOR))
        next_labels[texts.offsets] = _TERMINATOR
        length, labels = 0, texts.values
        while len(starts):
            next_states = self.base.take(states) + labels
            active = np.flatnonzero(self.check.take(next_states) == states)
            starts = starts.take(active)
            states = next_states.take(active)
            length = length + 1
            ids = self.value.take(states)
            matched = np.flatnonzero(ids >= 0)
            yield length, starts.take(matched), ids.take(matched)
            labels = next_labels[length:].take(starts)
