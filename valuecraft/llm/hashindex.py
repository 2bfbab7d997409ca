"""A numpy hash table from 64-bit keys to row numbers, looked up for whole arrays at once.

Used inside tasks where millions of keys per batch have to be found in a table
that fits one worker: the pieces a tokenizer has met, the contexts of a byte
model.
"""

from __future__ import annotations

import numpy as np

_MIX = np.uint64(0x9E3779B97F4A7C15)


class HashIndex:
    """Open addressing with linear probing; rows are numbered in order of insertion."""

    def __init__(self, capacity: int = 1 << 12) -> None:
        self.size = 0
        self._allocate(capacity)

    def _allocate(self, wanted: int) -> None:
        bits = max(12, int(2 * wanted - 1).bit_length())
        self._shift = np.uint64(64 - bits)
        self._mask = (1 << bits) - 1
        self._keys = np.zeros(1 << bits, np.uint64)
        self._rows = np.full(1 << bits, -1, np.int32)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * _MIX) >> self._shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Row number of each key, -1 where it is missing."""
        slots = self._slots(keys)
        found = self._rows[slots]
        open_ = np.flatnonzero((found >= 0) & (self._keys[slots] != keys))
        slots = slots[open_]
        while open_.size:
            slots = (slots + 1) & self._mask
            rows = self._rows[slots]
            found[open_] = rows
            left = (rows >= 0) & (self._keys[slots] != keys[open_])
            open_, slots = open_[left], slots[left]
        return found

    def add(self, keys: np.ndarray) -> None:
        """Insert distinct keys that are not in the table yet."""
        if 2 * (self.size + keys.size) > self._mask:
            used = self._rows >= 0
            old = self._keys[used][np.argsort(self._rows[used])]
            self._allocate(2 * (self.size + keys.size))
            self._place(old, np.arange(old.size, dtype=np.int32))
        self._place(keys, np.arange(self.size, self.size + keys.size, dtype=np.int32))
        self.size += keys.size

    def _place(self, keys: np.ndarray, rows: np.ndarray) -> None:
        slots = self._slots(keys)
        while keys.size:
            free = self._rows[slots] < 0
            self._rows[slots[free]] = rows[free]  # of several keys for one slot, the last one stays
            self._keys[slots[free]] = keys[free]
            left = self._rows[slots] != rows
            keys, rows, slots = keys[left], rows[left], (slots[left] + 1) & self._mask
