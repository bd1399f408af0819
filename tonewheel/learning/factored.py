"""Factored TF-IDF matrices that reduce the memory and time needed for matrix multiplication.

A document that contains an n-gram also contains its prefixes. If each n-gram's weight includes the
weights of its prefixes, a row only needs the longest in-vocabulary n-gram at each position. After
factoring out a per-row and a per-term scale, few distinct values remain, so multiplication reduces
to lookups and additions. The factorization is exact: products match the unfactored ones up to
rounding error.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tonewheel.learning.sparse import SparseRows

# Values gathered per chunk, sized to stay in the CPU cache until they are summed.
LOOKED_UP_VALUES = 65_536
# Row lengths are rounded up to this many significant bits, adding at most 12.5% padding.
LENGTH_BITS = 4
# Float64 cancellation residuals up to this size, relative to the row minimum, count as zero.
CANCELLATION_TOLERANCE = 1e-9


class FeatureHierarchy(NamedTuple):
    """A forest of features in preorder, where a row containing a feature also contains its parent.

    Roots have depth 0. ``scales`` holds the scale factor shared by all values of each feature.
    """

    parents: np.ndarray
    depths: np.ndarray
    scales: np.ndarray

    def spread(self, weights: np.ndarray) -> np.ndarray:
        """Scale each feature's row of weights and add its ancestors', for use with factored rows."""
        cumulative = np.multiply(
            weights, self.scales[:, None], dtype=weights.dtype, order="C"
        )
        for level in self._levels():
            cumulative[level] += cumulative.take(self.parents[level], axis=0)
        return cumulative

    def gathered(self, sums: np.ndarray) -> np.ndarray:
        """Convert a transposed product of factored rows to its unfactored equivalent."""
        subtree_sums = sums.T.copy()
        for level in reversed(self._levels()):
            parents = self.parents[level]
            for column in subtree_sums:
                np.add.at(column, parents, column.take(level))
        return np.multiply(subtree_sums, self.scales, dtype=sums.dtype).T

    def differences(self, matrix: SparseRows) -> tuple[np.ndarray, SparseRows]:
        """Return the row scales and a matrix of each normalized value minus its children's sum."""
        values = matrix.values / self.scales[matrix.indices]
        depths = self.depths[matrix.indices]
        row_scales = np.ones(len(matrix))
        nonempty_rows = np.flatnonzero(matrix.lengths)
        row_scales[nonempty_rows] = np.minimum.reduceat(
            values, matrix.offsets[nonempty_rows]
        )
        values /= row_scales.repeat(matrix.lengths)
        for depth in range(depths.max(initial=0)):
            # In preorder, the entries at depth + 1 before the next parent are exactly the children.
            parents = np.flatnonzero(depths == depth)
            values[parents] -= np.add.reduceat(values * (depths == depth + 1), parents)
        nonzero = np.flatnonzero(np.abs(values) > CANCELLATION_TOLERANCE)
        offsets = np.searchsorted(nonzero, matrix.offsets)
        return (
            row_scales,
            SparseRows(
                offsets, matrix.indices[nonzero], values[nonzero], matrix.width
            ).compact(),
        )

    def _levels(self) -> list[np.ndarray]:
        return [
            np.flatnonzero(self.depths == depth + 1)
            for depth in range(self.depths.max())
        ]


@dataclass(frozen=True)
class Pattern:
    """A sparse binary matrix, stored as column-major blocks of rows bucketed by padded length."""

    height: int
    rows: np.ndarray
    shapes: list[tuple[int, int]]
    indices: np.ndarray

    @classmethod
    def of(cls, matrix: SparseRows) -> "Pattern":
        """Build the sparsity pattern of ``matrix``. Padding indexes one past the last column."""
        lengths = matrix.lengths
        index_dtype = np.min_scalar_type(matrix.width)
        alignment = 1 << np.maximum(np.frexp(lengths)[1] - LENGTH_BITS, 0)
        padded_lengths = -(-lengths // alignment) * alignment
        order = np.argsort(padded_lengths, kind="stable")[
            np.count_nonzero(lengths == 0) :
        ]
        sizes, starts = np.unique(padded_lengths[order], return_index=True)
        columns = np.append(matrix.indices, matrix.width).astype(index_dtype)
        blocks = []
        for size, rows in zip(sizes, np.split(order, starts[1:])):
            positions = np.arange(size)[:, None]
            entries = np.where(
                positions < lengths[rows], matrix.offsets[rows] + positions, -1
            )
            blocks.append(columns[entries])
        indices = np.concatenate([columns[:0], *blocks], axis=None)
        rows = order.astype(np.min_scalar_type(len(matrix)))
        return cls(len(matrix), rows, [block.shape for block in blocks], indices)

    def __matmul__(self, dense: np.ndarray) -> np.ndarray:
        width = dense.shape[1]
        # NumPy copies rows of 1, 2, 4 or 8 values much faster than the widths in between.
        padded_width = 1 << (width - 1).bit_length() if width < 8 else width
        lookup = np.zeros((len(dense) + 1, padded_width), dense.dtype)
        lookup[:-1, :width] = dense
        sums = np.zeros((len(self.rows) + 1, padded_width), dense.dtype)
        flat_sums = sums.reshape(-1)
        read_pos = 0
        write_pos = 0
        for length, count in self.shapes:
            block = self.indices[
                read_pos : (read_pos := read_pos + length * count)
            ].reshape(length, count)
            ones = np.ones(length, dense.dtype)
            step = LOOKED_UP_VALUES // (length * padded_width) + 1
            for start in range(0, count, step):
                chunk = lookup.take(block[:, start : start + step], axis=0).reshape(
                    length, -1
                )
                np.dot(
                    ones,
                    chunk,
                    out=flat_sums[
                        write_pos : (write_pos := write_pos + chunk.shape[1])
                    ],
                )
        positions = np.full(self.height, len(self.rows))
        positions[self.rows] = np.arange(len(self.rows))
        return sums.take(positions, axis=0)[:, :width]


@dataclass(frozen=True)
class FactoredRows:
    """A matrix whose rows are scaled sums of items, each a distinct (column, value) pair.

    Multiply by weights from :meth:`FeatureHierarchy.spread`, and pass transposed products through
    :meth:`FeatureHierarchy.gathered`. ``units`` holds the row scales, and ``squares`` the
    per-feature sums of squares of the unfactored rows.
    """

    units: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    items_of_rows: Pattern
    rows_of_items: Pattern
    items_of_columns: Pattern
    squares: np.ndarray

    @classmethod
    def of(
        cls, chunks: Iterable[SparseRows], nesting: FeatureHierarchy
    ) -> "FactoredRows":
        """Factor consecutive chunks of rows. Their values must be float64."""
        width = len(nesting.scales)
        squares = 0
        differences = []
        for chunk in chunks:
            squares = squares + np.bincount(chunk.indices, chunk.values**2, width)
            differences.append(nesting.differences(chunk))
        row_scales, matrices = zip(*differences)
        matrix = SparseRows.stack(matrices)
        keys = matrix.indices.astype(np.int64) << 32 | matrix.values.view(np.uint32)
        encoded = pa.array(keys).dictionary_encode()
        items = encoded.dictionary.to_numpy()
        by_row = SparseRows(
            matrix.offsets, encoded.indices.to_numpy(), matrix.values, len(items)
        )
        values = items.astype(np.uint32).view(np.float32)
        by_item = SparseRows(
            np.arange(len(items) + 1), items >> 32, values, width
        ).compact()
        patterns = map(Pattern.of, (by_row, by_row.transposed(), by_item.transposed()))
        row_scales = np.float32(np.concatenate(row_scales))
        return cls(row_scales, by_item.indices, values, *patterns, np.float32(squares))

    def __len__(self) -> int:
        return len(self.units)

    def __matmul__(self, dense: np.ndarray) -> np.ndarray:
        by_item = dense.take(self.columns, axis=0) * self.values[:, None]
        return (self.items_of_rows @ by_item) * self.units[:, None]

    def transposed_times(self, dense: np.ndarray) -> np.ndarray:
        """Multiply the transpose by a dense matrix."""
        by_item = self.rows_of_items @ (dense * self.units[:, None])
        return self.items_of_columns @ (by_item * self.values[:, None])
