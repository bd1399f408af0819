"""Near-duplicate vector detection using an exact range join over Voronoi cells.

On the unit sphere, cosine similarity >= t is equivalent to distance <= r = sqrt(2 - 2t). Each
vector is assigned to the cell of its nearest pivot. If two neighbours fall in different cells, the
segment between them crosses the hyperplane separating those cells, so both are within r of it. For
each pair of cells, vectors that close to the boundary are replicated in one direction only. Each
cell then independently joins its primary vectors with each other and with the replicas it received,
so no pair is compared twice.

Pruning depends on how clustered the vectors are: for uniformly distributed vectors, the cost stays
nearly quadratic. Large cells are split into tiles to avoid skew.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewheel.functions.expressions import named
from tonewheel.llm.batches import (
    lengths_to_offsets,
    flatten_lists,
    groups,
    to_list_array,
)
from tonewheel.llm.columns import hash_join_key
from tonewheel.llm.components import (
    LINK_SUMMARY_SCHEMA,
    LinkAccumulator,
    build_equivalence_classes,
    label_classes,
    label_members,
)
from tonewheel.runtime import materialize, repartition_across_cores

CHUNK_ROWS = 128
# Tolerance well above the rounding error of a dot product of unit vectors.
EPSILON = 1e-9
TILE_KEYS = ("width", "cell", "part", "other_part")


def find_near_duplicates(
    df: DataFrame,
    min_cosine: float = 0.9,
    id_column: str = "vec_id",
    column: str = "embedding",
    rows_per_pivot: int = 2048,
    max_pivots: int = 4096,
    tile_rows: int = 4096,
) -> DataFrame:
    """Return the id, ``n_links``, ``component_id`` and ``kept`` flag for each row.

    Rows are linked if their double-precision cosine similarity is at least ``min_cosine``.
    ``component_id`` is the smallest id in the connected component, and the row with that id is
    marked ``kept``. Pivots are a sample of at most ``max_pivots`` vectors. The pivots and
    ``tile_rows`` affect performance only, not the result.

    Null, empty and zero vectors are never linked, nor are vectors with null or non-finite elements
    or vectors of different dimensions. Duplicate rows are linked like any other identical vectors.
    ``component_id`` is null only if every id in the component is null. Other columns are dropped,
    and empty input produces empty output.
    """
    vector = named(column)
    is_finite = F.forall(vector, lambda value: F.abs(value) < F.lit(math.inf))
    is_valid = is_finite & F.exists(vector, lambda value: value != 0)
    keyed_df = df.select(
        named(id_column).alias("id"),
        F.when(is_valid, hash_join_key(vector.cast("string"))).alias("key"),
        vector.alias("vector"),
    )
    keyed_df = materialize(keyed_df)
    members_df = keyed_df.drop("vector")
    classes_df = build_equivalence_classes(members_df)
    vectors_df = (
        keyed_df.select("key", "vector")
        .dropDuplicates(["key"])
        .join(classes_df, "key")
        .select("node", "copies", "vector", F.size("vector").alias("width"))
    )

    pivot_count = min(max_pivots, 1 + classes_df.count() // rows_per_pivot)
    pivot_keys_df = F.broadcast(
        classes_df.orderBy("key").limit(pivot_count).select("key")
    )
    pivots = (
        keyed_df.join(pivot_keys_df, "key")
        .dropDuplicates(["key"])
        .select("key", "vector")
        .toArrow()
    )
    assigned_df = materialize(
        _assign_cells(vectors_df, pivots.sort_by("key"), min_cosine)
    )

    def join_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_join_tile(tile, min_cosine) for tile in groups(batches, *TILE_KEYS))

    link_summary_df = (
        repartition_across_cores(_assign_tiles(assigned_df, tile_rows), *TILE_KEYS)
        .sortWithinPartitions(*TILE_KEYS, "own_part")
        .mapInArrow(join_tiles, LINK_SUMMARY_SCHEMA)
    )
    return label_members(members_df, label_classes(classes_df, link_summary_df)).select(
        F.col("id").alias(id_column),
        "n_links",
        "component_id",
        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"),
    )


def _stack_and_scale(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors, scaling each by a power of two so squaring cannot overflow."""
    matrix = flatten_lists(vectors)[0].astype(float).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _group_by_dimension(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[int, pa.Table | pa.RecordBatch]]:
    dims = pc.list_value_length(rows["vector"])
    return (
        (dim, rows.filter(pc.equal(dims, dim))) for dim in dims.unique().to_pylist()
    )


def _assign_cells(
    vectors_df: DataFrame, pivot_table: pa.Table, min_cosine: float
) -> DataFrame:
    """Add each vector's primary cell (``home``) and the cells it is replicated to (``visits``)."""
    radius = math.sqrt(max(2 - 2 * min_cosine, 0) + EPSILON)
    pivots_by_dim = {
        dim: _l2_normalize(_stack_and_scale(rows["vector"]))
        for dim, rows in _group_by_dimension(pivot_table)
    }
    broadcast_pivots = vectors_df.sparkSession.sparkContext.broadcast(pivots_by_dim)

    def assign_chunk(rows: pa.RecordBatch, pivots: np.ndarray) -> pa.RecordBatch:
        cosines = _l2_normalize(_stack_and_scale(rows["vector"])) @ pivots.T
        primary_cells = cosines.argmax(axis=1)
        pivot_distances = np.sqrt(
            np.maximum(2 - 2 * pivots[primary_cells] @ pivots.T, 0) + EPSILON
        )
        replica_mask = (
            cosines.max(axis=1, keepdims=True) - cosines
            <= radius * pivot_distances + EPSILON
        )
        # Alternate the replication direction by parity, so each cell receives from half the others.
        cell_offsets = np.arange(len(pivots)) - primary_cells[:, None]
        replica_mask &= (cell_offsets != 0) & (
            (cell_offsets > 0) == (cell_offsets % 2 == 1)
        )
        replica_cells = to_list_array(
            np.nonzero(replica_mask)[1], lengths_to_offsets(replica_mask.sum(axis=1))
        )
        return rows.append_column("home", pa.array(primary_cells)).append_column(
            "visits", replica_cells
        )

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for dim, rows in (
            group for batch in batches for group in _group_by_dimension(batch)
        ):
            pivots = broadcast_pivots.value.get(dim, np.eye(1, dim))
            for start in range(0, len(rows), 4 * CHUNK_ROWS):
                yield assign_chunk(rows.slice(start, 4 * CHUNK_ROWS), pivots)

    cell_columns = {
        "home": F.lit(0).cast("bigint"),
        "visits": F.lit(None).cast("array<bigint>"),
    }
    return vectors_df.mapInArrow(
        assign_batches, vectors_df.withColumns(cell_columns).schema
    )


def _assign_tiles(assigned_df: DataFrame, tile_rows: int) -> DataFrame:
    """Replicate each vector to every tile that may contain one of its neighbours.

    A cell's primary vectors are hash-partitioned into parts, and its replicas into additional,
    higher-numbered parts. A tile pairs a primary part with itself or with one higher-numbered part.
    """
    cell = F.col("cell")
    own_part = F.col("own_part")
    is_primary = F.col("cell") == F.col("home")
    exploded_df = assigned_df.withColumn(
        "cell", F.explode(F.array_prepend("visits", F.col("home")))
    )
    part_counts_df = exploded_df.groupBy("width", cell).agg(
        F.ceil(F.count_if(is_primary) / tile_rows).alias("resident_parts"),
        F.ceil(F.count_if(~is_primary) / tile_rows).alias("visitor_parts"),
    )
    primary_parts = F.col("resident_parts")
    replica_parts = F.col("visitor_parts")
    node_hash = F.xxhash64("node")
    part_id = F.when(is_primary, F.pmod(node_hash, primary_parts)).otherwise(
        primary_parts + F.pmod(node_hash, replica_parts)
    )
    max_paired_part = (
        F.when(is_primary, primary_parts + replica_parts).otherwise(primary_parts) - 1
    )
    return (
        exploded_df.join(
            F.broadcast(part_counts_df.filter(primary_parts > 0)), ["width", "cell"]
        )
        .withColumn("own_part", part_id)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), max_paired_part)))
        .withColumns(
            {
                "part": F.least(own_part, "partner"),
                "other_part": F.greatest(own_part, "partner"),
            }
        )
        .select(*TILE_KEYS, own_part, "node", "copies", "vector")
    )


def _join_tile(tile: pa.Table, min_cosine: float) -> pa.RecordBatch:
    """Join a tile's two parts (or self-join its only part) by cosine and summarise the links."""
    part, other_part = (tile[name][0].as_py() for name in TILE_KEYS[2:])
    split = int(np.searchsorted(tile["own_part"].to_numpy(), part, "right"))
    scaled = _stack_and_scale(tile["vector"])
    accumulator = LinkAccumulator(tile)
    unit_vectors = _l2_normalize(scaled)
    squared_norms = (scaled**2).sum(axis=1)

    for left_start in range(0, split, CHUNK_ROWS):
        right_start = left_start if part == other_part else split
        cosines = (
            unit_vectors[left_start : min(left_start + CHUNK_ROWS, split)]
            @ unit_vectors[right_start:].T
        )
        candidates = np.flatnonzero(cosines >= min_cosine - EPSILON)
        left, right = np.divmod(candidates, max(cosines.shape[1], 1))
        left = left + left_start
        right = right + right_start
        is_linked = left < right
        borderline = np.flatnonzero(cosines.ravel()[candidates] < min_cosine + EPSILON)
        dot_products = (scaled[left[borderline]] * scaled[right[borderline]]).sum(
            axis=1
        )
        norm_products = np.sqrt(
            squared_norms[left[borderline]] * squared_norms[right[borderline]]
        )
        is_linked[borderline] &= dot_products / norm_products >= min_cosine
        accumulator.add(left[is_linked], right[is_linked])
    return accumulator.rows()
