"""Map 64-bit keys to dense indices so that a task can store per-key state in plain arrays."""

import numpy as np
import pandas as pd

from feedgauge.llm.words import GOLDEN_GAMMA


class KeyIndexer:
    """Open-addressing hash table that assigns zero-based indices to distinct `keys` in insertion order.

    Unlike a pandas index, it does not rehash existing keys on every append, so keys can be added incrementally.
    """

    def __init__(self, keys: np.ndarray | None = None) -> None:
        self._reserve(np.empty(0, np.int64) if keys is None else keys)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each key, or -1 if it is not present."""
        indices = self._numbers.take(self._place(keys, 0))
        pending = np.flatnonzero(self._room.take(indices) != keys)
        probe = 0
        while len(pending := pending[indices[pending] >= 0]):
            probe, pending_keys = probe + 1, keys[pending]
            indices[pending] = candidates = self._numbers.take(
                self._place(pending_keys, probe)
            )
            pending = pending[self._room.take(candidates) != pending_keys]
        return indices

    def add(self, keys: np.ndarray) -> np.ndarray:
        """Insert any missing keys and return the index of each key."""
        indices = self.find(keys)
        next_index = len(self.keys)
        missing = np.flatnonzero(indices < 0)
        codes, new_keys = pd.factorize(keys[missing])
        indices[missing] = next_index + codes
        if next_index + len(new_keys) > len(self._room):
            self._reserve(np.concatenate([self.keys, new_keys]))
        else:
            self._append(new_keys)
        return indices

    def _reserve(self, keys: np.ndarray, chunk_size: int = 2**14) -> None:
        """Rebuild the table to hold `keys`. Earlier keys, which tend to be frequent, are assigned slots first."""
        self._bits = max(len(keys), chunk_size).bit_length() + 2
        self._numbers, self._room = np.full(2**self._bits, -1, np.int32), np.zeros(
            2**self._bits // 4, np.int64
        )
        self.keys = self._room[:0]
        for start in range(0, len(keys), chunk_size):
            self._append(keys[start : start + chunk_size])

    def _append(self, new_keys: np.ndarray) -> None:
        pending = np.arange(len(self.keys), len(self.keys) + len(new_keys))
        probe = 0
        self._room[pending] = new_keys
        self.keys = self._room[: len(self.keys) + len(new_keys)]
        while len(pending):
            slots = self._place(self._room[pending], probe)
            is_free = self._numbers.take(slots) < 0
            self._numbers[slots[is_free]] = pending[is_free]
            pending = pending[self._numbers.take(slots) != pending]
            probe = probe + 1

    def _place(self, keys: np.ndarray, probe: int) -> np.ndarray:
        """Return each key's slot after `probe` collisions, using quadratic probing."""
        slots = keys.view(np.uint64) * GOLDEN_GAMMA
        if probe:
            slots += np.uint64(
                probe * (probe + 1) // 2 % 2**self._bits << 64 - self._bits
            )
        slots >>= 64 - self._bits
        return slots.view(np.int64)
