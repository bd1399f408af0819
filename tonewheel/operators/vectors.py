"""Featurizers that produce feature vectors from text or from an existing vector column."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewheel.learning.containment import Containment
from tonewheel.learning.factored import FeatureHierarchy
from tonewheel.learning.sparse import SparseRows


class Featurizer(ABC):
    """Extracts ``width`` features from a column in two steps: in the JVM, then in a Python worker."""

    width: int
    is_projection = True
    # Whether the first step already produces full vectors, which are much larger than the text.
    prepares_vectors = False
    # Implication relationships between features, if known.
    nesting: FeatureHierarchy | None = None
    containment: Containment | None = None

    @abstractmethod
    def with_prepared(self, df: DataFrame, column: str, name: str) -> DataFrame:
        """Add the column ``name`` as input for :meth:`matrices`."""

    @abstractmethod
    def matrices(self, prepared: pa.Array) -> Iterator[SparseRows]:
        """Yield a feature matrix for each consecutive chunk of a batch."""

    def matrix(self, prepared: pa.Array) -> SparseRows:
        """Return the feature matrix for a whole batch."""
        return SparseRows.stack(list(self.matrices(prepared)))

    def vectors(self, prepared: Column) -> Column:
        """Return each row's sparse MLlib vector."""

        @F.arrow_udf(VectorUDT())
        def vectorize(batch: pa.Array) -> pa.Array:
            return self.matrix(batch).to_vectors()

        return vectorize(prepared)

    def with_vectors(self, df: DataFrame, column: str, name: str) -> DataFrame:
        """Add the sparse MLlib vectors of ``column`` as ``name``."""
        return self.with_prepared(df, column, name).withColumn(
            name, self.vectors(F.col(name))
        )

    def nonzeros(self, prepared: Column) -> Column:
        """Count each row's non-zero features."""

        @F.arrow_udf("bigint")
        def count_nonzeros(batch: pa.Array) -> pa.Array:
            counts = [
                np.bincount(
                    matrix.entry_rows[matrix.values != 0], minlength=len(matrix)
                )
                for matrix in self.matrices(batch)
            ]
            return pa.array(np.concatenate(counts))

        return count_nonzeros(prepared)


@dataclass(frozen=True)
class StoredVectors(Featurizer):
    """Reads features from an existing column of MLlib vectors."""

    width: int
    prepares_vectors = True

    def with_prepared(self, df: DataFrame, column: str, name: str) -> DataFrame:
        return df.withColumn(name, F.unwrap_udt(column))

    def matrices(self, prepared: pa.Array) -> Iterator[SparseRows]:
        yield SparseRows.from_vectors(prepared)


@dataclass(frozen=True)
class PackedVectors(Featurizer):
    """Packs unwrapped MLlib vectors as binary, halving their size with narrow indices and float32."""

    width: int

    @property
    def _entry(self) -> np.dtype:
        return np.dtype(
            [("index", np.min_scalar_type(self.width)), ("value", np.float32)]
        )

    def with_prepared(self, df: DataFrame, column: str, name: str) -> DataFrame:
        @F.arrow_udf("binary")
        def pack(vectors: pa.Array) -> pa.Array:
            matrix = SparseRows.from_vectors(vectors)
            entries = np.empty(len(matrix.values), self._entry)
            entries["index"], entries["value"] = matrix.indices, matrix.values
            arrays = (
                np.int32(matrix.offsets * entries.itemsize),
                entries.view(np.uint8),
            )
            buffers = [None, *map(pa.py_buffer, arrays)]
            return pa.Array.from_buffers(pa.binary(), len(matrix), buffers)

        return df.withColumn(name, pack(column))

    def matrices(self, prepared: pa.Array) -> Iterator[SparseRows]:
        rows = prepared.to_pylist()
        entries = np.frombuffer(b"".join(rows), self._entry)
        offsets = np.cumsum([0, *map(len, rows)]) // entries.itemsize
        yield SparseRows(
            offsets, entries["index"].astype(int), entries["value"].copy(), self.width
        )
