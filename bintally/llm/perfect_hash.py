"""Minimal perfect hashing of 128-bit keys using multi-level bit arrays (Limasset et al., 2017)."""

from __future__ import annotations

import numpy as np

from bintally.llm.arrays import lengths_to_offsets, splitmix64

_CELLS_PER_KEY = 2


class PerfectHash:
    """Maps n distinct keys to slots 0 to n - 1. Each key is a row of two 64-bit integers.

    At each level, a key that hashes to a cell without a collision sets that cell's bit, and
    colliding keys move on to the next level. A key's slot is the rank of its bit, i.e. the number
    of set bits before it.

    Attributes:
        keys: The key stored in each slot.
    """

    def __init__(self, keys: np.ndarray) -> None:
        """Build the hash table from ``keys``, which may contain duplicates."""
        ordered = keys[np.lexsort(keys.T)]
        distinct = np.concatenate(
            [ordered[:1], ordered[1:][np.diff(ordered, axis=0).any(axis=1)]]
        )

        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        pending = distinct
        while len(pending):
            num_cells = -(-len(pending) * _CELLS_PER_KEY // 64) * 64
            cells = _hash_to_cells(pending, len(self._levels), num_cells)
            is_singleton = np.bincount(cells, minlength=num_cells) == 1
            bits = np.packbits(is_singleton, bitorder="little").view("<u8")
            rank_offsets = (
                len(distinct)
                - len(pending)
                + lengths_to_offsets(np.bitwise_count(bits))
            )
            self._levels.append((bits, rank_offsets))
            pending = pending[~is_singleton[cells]]

        self.keys = np.empty_like(distinct)
        self.keys[self._unverified_slots(distinct)] = distinct

    def __len__(self) -> int:
        return len(self.keys)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key.

        Raises:
            KeyError: If a key is not in the table. An unknown key can hash to another key's slot,
                so every key is checked against the one stored in its slot.
        """
        slots = self._unverified_slots(keys)
        if (slots < 0).any() or (self.keys[slots] != keys).any():
            raise KeyError("a key is not in the table")
        return slots

    def _unverified_slots(self, keys: np.ndarray) -> np.ndarray:
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, (bits, rank_offsets) in enumerate(self._levels):
            word_idx, bit_idx = np.divmod(
                _hash_to_cells(keys[pending], level, 64 * len(bits)), 64
            )
            bit_mask = np.uint64(1) << bit_idx.astype(np.uint64)
            is_set = bits[word_idx] & bit_mask != 0
            ranks = rank_offsets[word_idx] + np.bitwise_count(
                bits[word_idx] & (bit_mask - np.uint64(1))
            )
            slots[pending[is_set]] = ranks[is_set]
            pending = pending[~is_set]
        return slots


def _hash_to_cells(keys: np.ndarray, level: int, num_cells: int) -> np.ndarray:
    high, low = keys.astype(np.uint64).T
    return (
        splitmix64(splitmix64(high + np.uint64(level)) ^ low) % np.uint64(num_cells)
    ).astype(np.int64)
