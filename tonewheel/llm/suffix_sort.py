"""Suffix sorting based on prefix hash comparison.

Two suffixes are assumed to share their first m symbols if the polynomial hashes of those prefixes
match, so a binary search finds their longest common prefix (LCP) in logarithmic time, and the next
symbol determines their order. A merge sort applies this comparison to all groups in a batch at
once. Hashes can collide, so the result is verified symbol by symbol, and the sort is retried with
another base if verification fails.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

MODULUS = 2**31 - 1
HASH_BASES = (
    1_583_458_089,
    784_588_716,
    1_343_714_438,
    950_706_376,
    742_938_285,
    397_204_094,
)


class SuffixArray(NamedTuple):
    """The rank of each suffix (``places``) and the LCP array in sorted order (``extensions``).

    Each LCP is relative to the previous suffix, and is -1 for the first suffix of a group.
    """

    places: np.ndarray
    extensions: np.ndarray

    def classes(self, depth: int, suffixes: np.ndarray) -> np.ndarray:
        """Return class ids that match iff suffixes share a group and a ``depth``-symbol prefix."""
        return np.cumsum(self.extensions < depth)[self.places[suffixes]]


class HashedSuffixes:
    """A matrix with one suffix per row, plus precomputed hashes of every prefix."""

    def __init__(self, symbols: np.ndarray, base: int):
        self.symbols = symbols
        self.depth = symbols.shape[1]
        terms = symbols * np.array(
            [pow(base, power, MODULUS) for power in range(self.depth)]
        )
        np.cumsum(terms, axis=1, out=terms)
        self.hashes = np.remainder(terms, MODULUS, out=terms).astype(np.int32).ravel()

    def extensions(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length for each pair of suffixes."""
        lcp = np.zeros(len(left), np.int64)
        left = left * self.depth - 1
        right = right * self.depth - 1
        for power in reversed(range(self.depth.bit_length())):
            candidate_lcp = np.minimum(lcp + 2**power, self.depth)
            hashes_match = (
                self.hashes[left + candidate_lcp] == self.hashes[right + candidate_lcp]
            )
            lcp = np.where(hashes_match, candidate_lcp, lcp)
        return lcp

    def precedes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each left suffix sorts before the right one, breaking ties by row."""
        mismatch_pos = np.minimum(self.extensions(left, right), self.depth - 1)
        left_sym = self.symbols[left, mismatch_pos]
        right_sym = self.symbols[right, mismatch_pos]
        return (left_sym < right_sym) | ((left_sym == right_sym) & (left < right))


def sort_suffixes(
    symbols: np.ndarray, bounds: np.ndarray, bases: Iterable[int] = HASH_BASES
) -> SuffixArray:
    """Sort the rows of ``symbols`` within each group delimited by ``bounds``."""
    for base in bases:
        order = _mergesort(HashedSuffixes(symbols, base), bounds)
        lcp = _compute_verified_lcp(symbols[order], bounds)
        if lcp is not None:
            return SuffixArray(np.argsort(order), lcp)
    raise RuntimeError("the prefix hashes collided for every base")


def _mergesort(suffixes: HashedSuffixes, bounds: np.ndarray) -> np.ndarray:
    """Run a bottom-up merge sort, ranking each suffix in the paired run by binary search."""
    lengths = np.diff(bounds)
    positions = np.arange(bounds[-1])
    group_start = np.repeat(bounds[:-1], lengths)
    group_end = np.repeat(bounds[1:], lengths)
    order = positions.copy()
    for level in range(int(lengths.max() - 1).bit_length()):
        run = (positions - group_start) >> level
        run_start = group_start + (run << level)
        other_start = group_start + ((run ^ 1) << level)
        low = other_start.copy()
        high = np.minimum(other_start + 2**level, group_end)
        while len(active := np.flatnonzero(low < high)):
            mid = (low[active] + high[active]) // 2
            is_before = suffixes.precedes(order[mid], order[active])
            low[active[is_before]], high[active[~is_before]] = (
                mid[is_before] + 1,
                mid[~is_before],
            )
        ranks = (
            np.minimum(run_start, other_start)
            + (positions - run_start)
            + (low - other_start)
        )
        # A hash collision can give two suffixes the same rank; argsort still yields a permutation.
        order = order[np.argsort(ranks, kind="stable")]
    return order


def _compute_verified_lcp(
    sorted_symbols: np.ndarray, bounds: np.ndarray
) -> np.ndarray | None:
    """Return the exact LCP array, or ``None`` if any adjacent suffixes are out of order."""
    rows = np.arange(1, len(sorted_symbols))
    mismatch_pos = (sorted_symbols[1:] != sorted_symbols[:-1]).argmax(axis=1)
    diff = np.append(
        0, sorted_symbols[rows, mismatch_pos] - sorted_symbols[rows - 1, mismatch_pos]
    )
    lcp = np.where(diff == 0, sorted_symbols.shape[1], np.append(0, mismatch_pos))
    diff[bounds[:-1]], lcp[bounds[:-1]] = 0, -1
    return None if (diff < 0).any() else lcp
