"""Winnowing anchors: identical byte windows select the same anchor regardless of their offset.

A window's anchor is its leftmost n-gram with the minimum hash (Schleimer et al., 2003).
Adjacent windows usually share an anchor, so anchors are sparse.
"""

from typing import NamedTuple

import numpy as np

HASH_BASE = 0x9E3779B97F4A7C15
POSITION_MASK = np.uint64(2**24 - 1)


class Anchors(NamedTuple):
    """One entry per anchor, shared by ``windows`` consecutive windows beginning at ``start``."""

    piece: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    position: np.ndarray
    fingerprint: np.ndarray


class AnchorFinder:
    """Finds the anchors of ``length``-byte windows, in up to ``capacity`` bytes per call."""

    def __init__(self, length: int, gram: int, capacity: int):
        if capacity > POSITION_MASK:
            raise ValueError("too many bytes to search at a time")
        self.length, self.gram = length, gram
        self.powers = np.cumprod(np.full(capacity, HASH_BASE, np.uint64))
        self.inverse_powers = np.cumprod(
            np.full(capacity, pow(HASH_BASE, -1, 2**64), np.uint64)
        )
        self.inverse_powers *= np.uint64(HASH_BASE)

    def find(self, data: np.ndarray, offsets: np.ndarray) -> Anchors:
        """Find anchors in concatenated chunks. Windows never span chunks, so short ones get none."""
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self.powers[: len(data)], out=prefix_sums[1:])
        hashes = prefix_sums[self.gram :] - prefix_sums[: -self.gram]
        hashes *= self.inverse_powers[: len(hashes)]

        minimizers = (hashes & ~POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
        grams_covered = 1
        grams_per_window = self.length - self.gram + 1
        while grams_covered < grams_per_window:
            step = min(grams_covered, grams_per_window - grams_covered)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            grams_covered += step

        ends = np.maximum(offsets[1:] - self.length + 1, offsets[:-1])
        change_points = np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1
        boundaries = np.unique(np.concatenate([change_points, offsets[:-1], ends]))
        chunk_ids = np.searchsorted(offsets, boundaries[:-1], "right") - 1
        in_bounds = boundaries[:-1] < ends[chunk_ids]
        chunk_ids = chunk_ids[in_bounds]
        starts = boundaries[:-1][in_bounds]
        positions = (minimizers[starts] & POSITION_MASK).astype(np.int64)
        fingerprints = hashes[positions].view(np.int64)
        return Anchors(
            chunk_ids, starts, np.diff(boundaries)[in_bounds], positions, fingerprints
        )
