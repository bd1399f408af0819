"""Compute pairwise set intersection sizes by multiplying two sparse incidence matrix blocks."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tonewheel.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    run_bounds,
    slice_by_size,
)

PAIRS_PER_STEP = 2**21
PANEL_COLUMNS = 1024
# Approximate speedup per row pair of dense matrix multiplication over enumerating pairs.
DENSE_SPEEDUP = 200


class _SparseColumns(NamedTuple):
    """A column-major sparse block: ``rows[start : start + length]`` are a column's nonzero rows."""

    rows: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    height: int

    def entries(self, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the nonzero entries of ``columns`` as (row indices, indices into ``columns``)."""
        lengths = self.lengths[columns]
        rows = self.rows[concat_ranges(self.starts[columns], lengths)]
        return rows, np.repeat(np.arange(len(columns)), lengths)

    def dense(self, columns: np.ndarray) -> np.ndarray:
        panel = np.zeros((self.height, len(columns)), np.float32)
        panel[self.entries(columns)] = 1
        return panel


def overlap_counts(
    members: np.ndarray, sizes: np.ndarray, split: int | None
) -> np.ndarray:
    """Return the intersection sizes between the sets before ``split`` and the remaining sets.

    If ``split`` is None, all pairs of sets are compared. ``members`` holds the concatenated sets.
    Sparse columns are accumulated pair by pair, while columns shared by many rows, as with
    near-duplicates, are multiplied as dense panels.
    """
    left, right = _build_column_blocks(members, sizes, split)
    counts = np.zeros((left.height, right.height), np.int64)
    pair_counts = left.lengths * right.lengths
    is_dense = pair_counts * DENSE_SPEEDUP > counts.size
    for columns in _chunk_by_cost(
        np.flatnonzero(is_dense), np.ones_like(pair_counts), PANEL_COLUMNS
    ):
        counts += (left.dense(columns) @ right.dense(columns).T).astype(np.int64)
    for columns in _chunk_by_cost(
        np.flatnonzero(~is_dense & (pair_counts > 0)), pair_counts, PAIRS_PER_STEP
    ):
        left_rows, column_indices = left.entries(columns)
        right_rows, entry_indices = right.entries(columns[column_indices])
        np.add.at(
            counts.ravel(), left_rows[entry_indices] * right.height + right_rows, 1
        )
    return counts


def _build_column_blocks(
    members: np.ndarray, sizes: np.ndarray, split: int | None
) -> tuple[_SparseColumns, _SparseColumns]:
    order = np.argsort(members, kind="stable")
    rows = np.repeat(np.arange(len(sizes)), sizes)[order]
    bounds = run_bounds(members[order])
    starts, lengths = bounds[:-1], np.diff(bounds)
    if split is None:
        block = _SparseColumns(rows, starts, lengths, len(sizes))
        return block, block
    left_lengths = np.diff(lengths_to_offsets(rows < split)[bounds])
    return (
        _SparseColumns(rows, starts, left_lengths, split),
        _SparseColumns(
            rows - split,
            starts + left_lengths,
            lengths - left_lengths,
            len(sizes) - split,
        ),
    )


def _chunk_by_cost(
    columns: np.ndarray, costs: np.ndarray, limit: int
) -> Iterator[np.ndarray]:
    return (columns[chunk] for chunk in slice_by_size(costs[columns], limit))
