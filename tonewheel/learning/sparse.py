"""A sparse matrix that holds one batch of rows within a task."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

NARROW_PRODUCT = 8
# With at least PAIRED_ENTRIES entries per column, it is fastest to multiply by two float32
# columns at a time, provided the dense matrix is no wider than the matching product limit.
PAIRED_ENTRIES = 8
PAIRED_PRODUCT = 24
PAIRED_TRANSPOSED_PRODUCT = 48
PAIRED_RUN = 65_536
GATHERED_VALUES = 200_000
# A column uses dense multiplication once this fraction of all row pairs shares it.
DENSE_PAIR_SHARE = 0.003
DENSE_COLUMNS = 2_048
EXPANDED_PAIRS = 100_000


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix: row ``r`` holds the entries from ``offsets[r]`` to ``offsets[r + 1]``."""

    offsets: np.ndarray
    indices: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def from_entries(
        cls,
        rows: np.ndarray,
        indices: np.ndarray,
        values: np.ndarray,
        height: int,
        width: int,
    ) -> "SparseRows":
        """Build a matrix from entries that are sorted by row."""
        return cls(
            _offsets(np.bincount(rows, minlength=height)), indices, values, width
        )

    @classmethod
    def from_vectors(cls, vectors: pa.StructArray) -> "SparseRows":
        """Build a matrix from a non-empty batch of sparse or dense MLlib vectors."""
        lengths = pc.list_value_length(vectors.field("values")).to_numpy()
        is_sparse = vectors.field("type").to_numpy() == 0
        indices = spans(np.zeros_like(lengths), lengths)
        indices[np.repeat(is_sparse, lengths)] = (
            vectors.field("indices").flatten().to_numpy()
        )
        width = vectors.field("size")[0].as_py() if is_sparse[0] else int(lengths[0])
        return cls(
            _offsets(lengths),
            indices,
            vectors.field("values").flatten().to_numpy(),
            width,
        )

    @classmethod
    def stack(cls, matrices: list["SparseRows"]) -> "SparseRows":
        """Vertically stack matrices of the same width."""
        lengths, indices, values = zip(
            *((m.lengths, m.indices, m.values) for m in matrices)
        )
        offsets = _offsets(np.concatenate(lengths))
        return cls(
            offsets, np.concatenate(indices), np.concatenate(values), matrices[0].width
        )

    def to_vectors(self) -> pa.StructArray:
        """Return the rows as sparse MLlib vectors."""
        offsets = self.offsets.astype(np.int32)
        fields = {
            "type": np.zeros(len(self), np.int8),
            "size": np.full(len(self), self.width, np.int32),
            "indices": pa.ListArray.from_arrays(offsets, self.indices.astype(np.int32)),
            "values": pa.ListArray.from_arrays(offsets, self.values.astype(np.float64)),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, rows: np.ndarray) -> "SparseRows":
        starts = self.offsets[rows]
        lengths = self.offsets[rows + 1] - starts
        entries = spans(starts, lengths)
        indices = self.indices[entries].astype(
            np.result_type(self.indices, np.int32), copy=False
        )
        return SparseRows(_offsets(lengths), indices, self.values[entries], self.width)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def entry_rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), self.lengths)

    def with_values(self, values: np.ndarray) -> "SparseRows":
        return SparseRows(self.offsets, self.indices, values, self.width)

    def compact(self) -> "SparseRows":
        """Downcast to float32 and the smallest index dtype. Row selection upcasts the indices."""
        indices = self.indices.astype(np.min_scalar_type(self.width))
        return SparseRows(self.offsets, indices, np.float32(self.values), self.width)

    def squared_norms(self) -> np.ndarray:
        return np.bincount(
            self.entry_rows, np.square(self.values, dtype=float), len(self)
        )

    def transposed(self) -> "SparseRows":
        # Downcast the sort keys so that NumPy can use radix sort.
        order = np.argsort(
            self.indices.astype(np.min_scalar_type(self.width)), kind="stable"
        )
        offsets = _offsets(np.bincount(self.indices, minlength=self.width))
        return SparseRows(
            offsets, self.entry_rows[order], self.values[order], len(self)
        )

    def __matmul__(self, dense: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix, column by column or in batches of equal-length rows."""
        column_count = dense.shape[1]
        if self._pairs_up(dense, PAIRED_PRODUCT):
            return self._paired_times(dense)
        product = np.zeros(
            (len(self), column_count), np.result_type(self.values, dense)
        )
        if column_count <= NARROW_PRODUCT:
            rows = np.flatnonzero(self.lengths)
            for column_index, column in enumerate(np.ascontiguousarray(dense.T)):
                terms = column.take(self.indices) * self.values
                product[rows, column_index] = np.add.reduceat(terms, self.offsets[rows])
            return product
        dense = np.ascontiguousarray(dense)
        for rows, length in self._rows_by_length(GATHERED_VALUES // column_count):
            entries = self.offsets[rows, None] + np.arange(length)
            gathered = dense.take(self.indices[entries], axis=0)
            product[rows] = (self.values[entries][:, None, :] @ gathered)[:, 0]
        return product

    def transposed_times(self, dense: np.ndarray) -> np.ndarray:
        """Multiply the transpose by a dense matrix."""
        if self._pairs_up(dense, PAIRED_TRANSPOSED_PRODUCT):
            return self._paired_transposed_times(dense)
        if dense.shape[1] > NARROW_PRODUCT:
            return self.transposed() @ dense
        column_terms = (
            np.repeat(column, self.lengths) * self.values for column in dense.T
        )
        sums = [np.bincount(self.indices, terms, self.width) for terms in column_terms]
        return np.stack(sums, axis=1).astype(np.result_type(self.values, dense))

    def dot_products(self, other: "SparseRows") -> np.ndarray:
        """Return the dense matrix of pairwise dot products with the rows of ``other``.

        Frequent columns use BLAS. For the rest, only row pairs that share a column are multiplied.
        """
        self_t = self.transposed()
        other_t = self_t if other is self else other.transposed()
        is_frequent = self_t.lengths * other_t.lengths > DENSE_PAIR_SHARE * len(
            self
        ) * len(other)
        products = np.zeros((len(self), len(other)))
        frequent_columns = np.flatnonzero(is_frequent)
        for columns in np.array_split(
            frequent_columns, len(frequent_columns) // DENSE_COLUMNS + 1
        ):
            products += self_t[columns].to_dense().T @ other_t[columns].to_dense()

        match_counts = np.where(is_frequent, 0, other_t.lengths)
        batch_count = int(match_counts @ self_t.lengths) // EXPANDED_PAIRS + 1
        for rows in np.array_split(np.arange(len(self)), batch_count):
            batch = self[rows]
            repeats = match_counts[batch.indices]
            matched = spans(other_t.offsets[batch.indices], repeats)
            cells = (
                np.repeat(batch.entry_rows * len(other), repeats)
                + other_t.indices[matched]
            )
            terms = (
                np.repeat(batch.values.astype(float), repeats) * other_t.values[matched]
            )
            sums = np.bincount(cells, terms, len(batch) * len(other))
            products[rows] += sums.reshape(len(batch), len(other))
        return products

    def against(self, other: "SparseRows") -> np.ndarray:
        """Return :meth:`dot_products` with each row's squared norm appended as the last column."""
        return np.column_stack([self.dot_products(other), self.squared_norms()])

    def to_dense(self, dtype: type = np.float64) -> np.ndarray:
        dense = np.zeros((len(self), self.width), dtype)
        dense[self.entry_rows, self.indices] = self.values
        return dense

    def _pairs_up(self, dense: np.ndarray, max_columns: int) -> bool:
        is_float32 = self.values.dtype == dense.dtype == np.float32
        has_enough_entries = len(self.values) >= PAIRED_ENTRIES * self.width
        return is_float32 and has_enough_entries and dense.shape[1] <= max_columns

    def _paired_times(self, dense: np.ndarray) -> np.ndarray:
        pairs = _pack_as_complex(dense)
        product = np.zeros((len(self), len(pairs)), np.complex64)
        for rows, chunk in self._complex_runs():
            for pair_index, pair in enumerate(pairs):
                terms = pair.take(chunk.indices)
                terms *= chunk.values
                product[rows, pair_index] = np.add.reduceat(terms, chunk.offsets[:-1])
        return product.view(np.float32)[:, : dense.shape[1]]

    def _paired_transposed_times(self, dense: np.ndarray) -> np.ndarray:
        pairs = _pack_as_complex(dense)
        product = np.zeros((len(pairs), self.width), np.complex64)
        for rows, chunk in self._complex_runs():
            for sums, pair in zip(product, pairs):
                terms = pair[rows].repeat(chunk.lengths)
                terms *= chunk.values
                np.add.at(sums, chunk.indices, terms)
        return product.T.copy().view(np.float32)[:, : dense.shape[1]]

    def _complex_runs(self) -> Iterator[tuple[np.ndarray, "SparseRows"]]:
        """Yield the indices and complex-valued entries of non-empty rows in cache-sized chunks."""
        non_empty_rows = np.flatnonzero(self.lengths)
        split_points = (
            np.flatnonzero(np.diff(self.offsets[non_empty_rows] // PAIRED_RUN)) + 1
        )
        for rows in np.split(non_empty_rows, split_points):
            offsets = np.append(self.offsets[rows], self.offsets[rows[-1] + 1])
            chunk = slice(offsets[0], offsets[-1])
            entries = self.indices[chunk].astype(int), self.values[chunk].astype(
                np.complex64
            )
            yield rows, SparseRows(offsets - offsets[0], *entries, self.width)

    def _rows_by_length(self, max_entries: int) -> Iterator[tuple[np.ndarray, int]]:
        """Yield groups of non-empty rows of equal length, each small enough to stay in cache."""
        order = np.argsort(self.lengths, kind="stable")
        lengths, starts = np.unique(self.lengths[order], return_index=True)
        for length, rows in zip(lengths.tolist(), np.split(order, starts[1:])):
            if length:
                step = max(1, max_entries // length)
                yield from (
                    (rows[i : i + step], length) for i in range(0, len(rows), step)
                )


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for every start and length."""
    offsets = _offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def _pack_as_complex(dense: np.ndarray) -> np.ndarray:
    """Pack each pair of columns into one complex row, so that a single lookup fetches both."""
    padded = np.zeros((len(dense), dense.shape[1] + dense.shape[1] % 2), np.float32)
    padded[:, : dense.shape[1]] = dense
    return padded.view(np.complex64).T.copy()


def _offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
