"""Labelled feature vectors, as a DataFrame for MLlib and as batches for model-sized aggregates."""

import gc
import math
import operator
import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from itertools import groupby
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewheel.functions.expressions import draw
from tonewheel.learning.factored import FactoredRows, FeatureHierarchy
from tonewheel.learning.sparse import SparseRows
from tonewheel.operators.vectors import Featurizer, PackedVectors, StoredVectors
from tonewheel.runtime import get_core_count, materialize, ensure_shared_folder

# Sentinel fold ids. Holding out NO_FOLD trains on all rows, VALIDATION marks validation rows, and
# NEVER_HELD_OUT marks rows that are in every fold's training set.
NO_FOLD, VALIDATION, NEVER_HELD_OUT = -1, -2, -3

# MLlib jobs start faster, but each MLlib fit caches a copy of the rows at twice their size.
MAX_MLLIB_ROWS = 50_000
MIN_PARTITION_ROWS = 1_000
MAX_PARTITION_ROWS = 120_000
BATCH_ROWS = 4_096
# Factored rows are smaller, so a batch or partition holds this many times more of them.
MIN_FACTORING_GAIN = 4
MERGE_FAN_IN = 16
# Up to this many partitions, merging on the driver is cheaper than an extra stage.
MAX_COLLECTED_SUMS = 3
SHUFFLE_SEED = 7
# Lower bound on the number of objects in a process after importing PySpark and NumPy.
MIN_IMPORTED_OBJECTS = 10_000

# ((element index, partition index), that partition's sum for the list element).
PartialSum = tuple[tuple[int, int], Any]


class Batch(NamedTuple):
    """A batch of rows as arrays. ``draws`` holds deterministic random bits for each row."""

    matrix: SparseRows | FactoredRows | np.ndarray
    labels: np.ndarray
    folds: np.ndarray
    draws: np.ndarray
    margins: np.ndarray | None = None

    def trains(self, held_out: int | np.ndarray) -> np.ndarray:
        """Return the training mask for a held-out fold, or one column per fold for an array."""
        return np.not_equal.outer(self.folds, held_out)

    def lots(self, *seed: int) -> np.ndarray:
        """Return a pseudorandom number in [0, 1) per row, determined only by the row and seed."""
        offset, factor = np.random.SeedSequence(seed).generate_state(2, np.uint64)
        return ((self.draws.view(np.uint64) ^ offset) * (factor | 1) >> 11) / 2.0**53


@dataclass(frozen=True)
class Examples:
    """A dataset with ``features``, ``label``, ``fold`` and ``draw`` columns.

    ``table`` holds the features as MLlib vectors, and ``source`` holds them in the input format of
    ``reader``. The context manager returns a checkpointed dataset, so the hundreds of jobs in a fit
    do not each ship the upstream plan. For large datasets, only the compact ``source`` is written.
    """

    table: DataFrame
    source: DataFrame
    reader: Featurizer
    row_count: int
    width: int
    class_count: int
    is_stored: bool = False
    validation: "Examples | None" = None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        column: str,
        id_column: str,
        features: Featurizer,
        class_count: int,
        fold: Column | int = 0,
        is_stored: bool = False,
    ) -> "Examples":
        """Vectorize a DataFrame that has a ``label_index`` column.

        Rows are partitioned and sorted by a hash of their id, so partitions are balanced and
        shuffled regardless of input order, and a lost partition is recomputed deterministically.
        A large table already stored as vectors (``is_stored``) is read in place, never rewritten.
        """
        row_count = rows.count()
        parallelism = min(
            get_core_count(rows.sparkSession), math.ceil(row_count / MIN_PARTITION_ROWS)
        )
        selected_df = rows.select(
            F.col(column).alias("features"),
            F.col("label_index").alias("label"),
            F.lit(fold).alias("fold"),
            draw(SHUFFLE_SEED, id_column).alias("draw"),
        )
        source = features.with_prepared(selected_df, "features", "features")
        is_large = _exceeds_mllib_limit(row_count)
        if not (is_large and is_stored):
            if is_large and features.prepares_vectors:
                features = PackedVectors(features.width)
                source = features.with_prepared(source, "features", "features")
            partition_count = max(
                2, parallelism, math.ceil(row_count / MAX_PARTITION_ROWS)
            )
            source = source.repartition(partition_count, "draw").sortWithinPartitions(
                "draw"
            )
        table = _with_vectors(source, features)
        return cls(
            table, source, features, row_count, features.width, class_count, is_stored
        )

    @property
    def is_large(self) -> bool:
        """Whether all linear fits should share passes over the batches, rather than use MLlib."""
        return _exceeds_mllib_limit(self.row_count)

    @cached_property
    def batches(self) -> RDD[Batch]:
        """The dataset as an RDD of batches, each with a few thousand rows."""
        return self._packed(
            lambda reader, rows: reader.matrix(rows).compact(), BATCH_ROWS
        )

    @cached_property
    def nesting(self) -> FeatureHierarchy | None:
        """The feature hierarchy of :attr:`linear_batches`, or None if they are not factored."""
        return self.reader.nesting if self.is_large else None

    @cached_property
    def linear_batches(self) -> RDD[Batch]:
        """The training batches for linear models, factored for large text datasets."""
        if not self.nesting:
            return self.batches
        hierarchy_bc = self.source.sparkSession.sparkContext.broadcast(self.nesting)
        factored = self._packed(
            lambda reader, rows: FactoredRows.of(
                reader.matrices(rows), hierarchy_bc.value
            ),
            MIN_FACTORING_GAIN * BATCH_ROWS,
        )
        cores = get_core_count(self.source.sparkSession)
        tasks_per_core = math.ceil(
            factored.getNumPartitions() / (MIN_FACTORING_GAIN * cores)
        )
        return factored.coalesce(tasks_per_core * cores)

    def _packed(
        self, build_matrix: Callable[[Featurizer, pa.Array], Any], size: int
    ) -> RDD[Batch]:
        # Broadcast the featurizer to avoid resending its vocabulary on each pass over the cache.
        reader_bc = self.source.sparkSession.sparkContext.broadcast(
            cloudpickle.dumps(self.reader)
        )

        def serialize_batches(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            reader = pickle.loads(reader_bc.value)
            for rows in _rebatch(record_batches, size):
                matrix = build_matrix(reader, rows["features"].combine_chunks())
                metadata = (
                    rows[name].to_numpy().astype(int)
                    for name in ("label", "fold", "draw")
                )
                yield pa.record_batch(
                    {"batch": [cloudpickle.dumps(Batch(matrix, *metadata))]}
                )

        return self.source.mapInArrow(serialize_batches, "batch binary").rdd.map(
            lambda r: pickle.loads(r[0])
        )

    def all_batches(self) -> RDD[Batch]:
        """Return the union of the training and validation batches."""
        return (
            self.batches.union(self.validation.batches)
            if self.validation
            else self.batches
        )

    @cached_property
    def _stored(self) -> "Examples":
        validation = self.validation and self.validation._stored
        if self.is_large:
            source = self.source if self.is_stored else materialize(self.source)
            table = _with_vectors(source, self.reader)
            reader = self.reader
        else:
            table = materialize(self.table)
            reader = StoredVectors(self.width)
            source = reader.with_prepared(table, "features", "features")
        return replace(
            self, table=table, source=source, reader=reader, validation=validation
        )

    def __enter__(self) -> "Examples":
        for dataset in filter(None, (self._stored, self._stored.validation)):
            cache_batches(dataset.batches)
        if self._stored.nesting:
            cache_batches(self._stored.linear_batches, compressed=False)
        return self._stored

    def __exit__(self, *_) -> None:
        for dataset in filter(None, (self._stored, self._stored.validation)):
            dataset.batches.unpersist()
        if self._stored.nesting:
            self._stored.linear_batches.unpersist()


def total(
    batches: RDD[Batch],
    compute: Callable[[Batch], list],
    combine: Callable[[Any, Any], Any] = operator.add,
    shard_count: int = 1,
) -> list:
    """Sum the ``compute(batch)`` lists element-wise. Return an empty list if there are no batches.

    Partial sums are tree-aggregated in a deterministic order, so the driver receives one result
    however many there are. A long list can be split across ``shard_count`` reduce tasks.
    """

    # Quote the annotation to avoid pickling the classes it references on every pass.
    def aggregate_partition(
        partition_id: int, partition: "Iterator[Batch]"
    ) -> Iterator[PartialSum]:
        _freeze_worker_gc()
        sums = []
        for batch_sums in map(compute, partition):
            sums = list(map(combine, sums, batch_sums)) if sums else batch_sums
        return (((index, partition_id), value) for index, value in enumerate(sums))

    def merge_partials(partials: Iterable[PartialSum]) -> Iterator[PartialSum]:
        ordered = sorted(partials, key=operator.itemgetter(0))
        for key, group in groupby(
            ordered, lambda kv: (kv[0][0], kv[0][1] // MERGE_FAN_IN)
        ):
            yield key, reduce(combine, (value for _, value in group))

    def get_partition(key: tuple[int, int]) -> int:
        return key[1] // MERGE_FAN_IN * shard_count + key[0] % shard_count

    partials, group_count = (
        batches.mapPartitionsWithIndex(aggregate_partition),
        batches.getNumPartitions(),
    )
    if group_count > MAX_COLLECTED_SUMS:
        while group_count > 1:
            group_count = math.ceil(group_count / MERGE_FAN_IN)
            partials = partials.partitionBy(
                group_count * shard_count, get_partition
            ).mapPartitions(merge_partials)
    sums = [value for _, value in merge_partials(partials.collect())]
    # Otherwise each pass's shuffle files would remain until the driver runs garbage collection.
    partials.cleanShuffleDependencies()
    return sums


def total_with(
    batches: RDD[Batch], weights: Any, compute: Callable[[Batch, Any], list]
) -> list:
    """Run :func:`total` with ``weights`` broadcast for just this pass."""
    weights_bc = batches.context.broadcast(weights)
    try:
        return total(batches, lambda batch: compute(batch, weights_bc.value))
    finally:
        weights_bc.destroy()


def cache_batches(batches: RDD[Batch], compressed: bool = True) -> RDD[Batch]:
    """Persist batches in memory, spilling to disk as needed.

    ``compressed`` batches are decompressed on every pass, which can cost as much as a light
    computation.
    """
    level = (
        StorageLevel.MEMORY_AND_DISK
        if compressed
        else StorageLevel.MEMORY_AND_DISK_DESER
    )
    return batches.persist(level)


class Evolving:
    """Cached batches that are updated during a fit, with periodic checkpoints to truncate lineage.

    ``prepare`` is first applied to each batch, then ``transform_partition`` to each partition.
    """

    CHANGES_PER_CHECKPOINT = 12

    def __init__(
        self,
        examples: Examples,
        prepare: Callable[[Batch], Any],
        transform_partition: Callable[[Iterator], Iterator] = iter,
    ):
        ensure_shared_folder(examples.table.sparkSession)
        prepared = examples.batches.map(prepare).mapPartitions(transform_partition)
        self.batches = cache_batches(prepared, compressed=False)
        self._previous = None
        self._changes = 0

    def total(
        self, compute: Callable[[Any], list], combine: Callable, shard_count: int
    ) -> list:
        """Run :func:`total` over the current batches."""
        return total(self.batches, compute, combine, shard_count)

    def change(self, update: Callable[[Any], Any]) -> None:
        """Apply ``update`` lazily. The next pass computes the new batches from the cached ones."""
        if self._previous:
            self._previous.unpersist()
        self._previous = self.batches
        self.batches = cache_batches(self.batches.map(update), compressed=False)
        self._changes += 1
        if self._changes % self.CHANGES_PER_CHECKPOINT == 0:
            self.batches.checkpoint()

    def __enter__(self) -> "Evolving":
        return self

    def __exit__(self, *_) -> None:
        for batches in filter(None, (self._previous, self.batches)):
            batches.unpersist()


def _freeze_worker_gc() -> None:
    """Exclude imported objects from garbage collection, once per Python worker.

    Spark workers run garbage collection after every task, which otherwise outlasts a short pass.
    """
    if gc.get_freeze_count() < MIN_IMPORTED_OBJECTS:
        gc.collect()
        gc.freeze()


def _exceeds_mllib_limit(row_count: int) -> bool:
    return row_count > MAX_MLLIB_ROWS


def _with_vectors(source: DataFrame, reader: Featurizer) -> DataFrame:
    return source.withColumn("features", reader.vectors(F.col("features")))


def _rebatch(record_batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Yield tables of ``size`` rows, then any remainder, regardless of the Arrow batch size."""
    buffer = None
    for chunk in map(pa.table, record_batches):
        buffer = pa.concat_tables([buffer, chunk]) if buffer else chunk
        while len(buffer) >= size:
            yield buffer[:size]
            buffer = buffer[size:]
    if buffer:
        yield buffer
