"""Exact Jaccard self-join on word shingles, computed as a blocked sparse matrix product.

If A is the text-by-shingle incidence matrix, A times its transpose gives all pairwise overlaps. At
threshold t, a set of n shingles can only match sets that share at least t * n of them. This bound
determines which parts of the product need to be computed:

1. Exact deduplication: identical texts are collapsed into one row.
2. Pruning: rows with more than (1 - t) * n shingles found in no other row are dropped. This removes
   most rows.
3. Prefix filtering: two rows can only match if they share one of their (1 - t) * n + 1 rarest
   shingles. Such rows are grouped into blocks, and large blocks are split.
4. Verification: each pair of blocks that shares a prefix shingle and has compatible set sizes is
   multiplied in full.

No step introduces false negatives. Shingles are compared by 64-bit hash; for two texts of a million
words each, the probability of a collision is about one in ten million.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonewheel.functions.expressions import named
from tonewheel.llm.batches import (
    lengths_to_offsets,
    flatten_lists,
    groups,
    to_list_array,
    run_bounds,
)
from tonewheel.llm.columns import (
    hash_join_key,
    aggregate_by_key,
    text_or_empty,
    join_lookup_row,
)
from tonewheel.llm.components import (
    LINK_SUMMARY_SCHEMA,
    LinkAccumulator,
    build_equivalence_classes,
    label_classes,
    label_members,
)
from tonewheel.llm.overlaps import overlap_counts
from tonewheel.llm.shingles import iter_shingle_sets
from tonewheel.runtime import (
    materialize,
    repartition_across_cores,
    get_default_task_count,
)

ENTRIES_PER_COLUMN_BLOCK = 2_000_000
BLOCK_SCHEMA = "block int, keys array<bigint>, values array<bigint>"
# When sizing row blocks, each multiple of this many shingles in a row counts as one extra row.
SHINGLES_PER_ROW = 2048
TILE_KEYS = ("block", "other_block")


def link_documents(
    docs_df: DataFrame,
    width: int = 5,
    min_similarity: float = 0.8,
    id_column: str = "doc_id",
    column: str = "text",
    block_rows: int = 512,
) -> DataFrame:
    """Return the id, ``n_shingles``, ``component_id`` and ``n_links`` for each row.

    Two rows are linked if the Jaccard similarity of their ``width``-word shingle sets is at least
    ``min_similarity``, compared as exact fractions. ``component_id`` is the smallest id in the
    connected component. ``block_rows`` affects performance only, not the result.

    A text shorter than ``width`` words is a single shingle. Null and blank texts have no shingles
    and are never linked. Duplicate rows are linked like any other identical texts. ``component_id``
    is null only if every id in the component is null. Other columns are dropped, and empty input
    produces empty output.
    """
    texts_df = docs_df.select(
        named(id_column).alias("id"), text_or_empty(column).alias("text")
    )
    return label_members(
        *_similarity_join(texts_df, width, min_similarity, block_rows)
    ).select(
        F.col("id").alias(id_column),
        F.col("size").alias("n_shingles"),
        "component_id",
        "n_links",
    )


def deduplicate_documents(
    docs_df: DataFrame,
    width: int = 5,
    min_similarity: float = 0.8,
    id_column: str = "doc_id",
    column: str = "text",
    block_rows: int = 512,
) -> DataFrame:
    """Return the original row with the smallest id in each :func:`link_documents` component.

    Exactly one row is kept per component, even if its id is duplicated or null.
    """
    rows_df = docs_df.select(
        F.struct("*").alias("row"),
        named(id_column).alias("id"),
        text_or_empty(column).alias("text"),
    )
    _, labels_df = _similarity_join(
        rows_df.drop("row"), width, min_similarity, block_rows
    )
    linked_df = materialize(labels_df.select("key", "group", "component_id"))
    joined_df = join_lookup_row(
        rows_df, "found", hash_join_key(F.col("text")), linked_df, linked_df.count()
    )
    min_id_df = joined_df.filter("found IS NOT NULL AND id <=> found.component_id")
    representatives_df = min_id_df.groupBy("found.group").agg(
        F.min_by("row", "found.key").alias("row")
    )
    return (
        joined_df.filter("found IS NULL")
        .select("row.*")
        .union(representatives_df.select("row.*"))
    )


def _similarity_join(
    texts_df: DataFrame, width: int, min_similarity: float, block_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Self-join (id, text) rows. Return the members (id, size, key, owner) and class labels."""
    threshold = Fraction(min_similarity).limit_denominator(10**6)
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "width must be positive, and min_similarity above 0 and at most 1"
        )

    @F.arrow_udf("bigint")
    def set_size(values: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate([sizes for _, _, sizes in iter_shingle_sets(values, width)])
        )

    @F.arrow_udf("array<bigint>")
    def shingle_set(values: pa.Array) -> pa.Array:
        chunks = iter_shingle_sets(values, width)
        return pa.concat_arrays(
            [
                to_list_array(shingles, lengths_to_offsets(sizes))
                for _, shingles, sizes in chunks
            ]
        )

    join_key = hash_join_key(F.col("text"))
    text_hash = F.xxhash64("text")
    members_df = materialize(
        texts_df.withColumn("size", set_size("text")).select(
            "id",
            "size",
            F.when(F.col("size") > 0, join_key).alias("key"),
            text_hash.alias("owner"),
        )
    )
    classes_df = build_equivalence_classes(members_df)

    candidates_df = materialize(
        _filter_candidates(
            texts_df.select(text_hash.alias("owner"), "text"),
            members_df,
            width,
            threshold,
        )
    )
    shingle_sets_df = materialize(
        join_lookup_row(
            texts_df, "suspect", text_hash, candidates_df, candidates_df.count()
        )
        .filter(F.isnotnull("suspect"))
        .select(join_key.alias("key"), "text")
        .dropDuplicates(["key"])
        .join(classes_df, "key")
        .select("node", "copies", shingle_set("text").alias("shingles"))
    )

    def link_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_link_tile(tile, threshold) for tile in groups(batches, *TILE_KEYS))

    tiles_df = _plan_tiles(
        materialize(_select_prefix_shingles(shingle_sets_df, threshold)),
        threshold,
        block_rows,
    )
    link_summary_df = (
        repartition_across_cores(
            shingle_sets_df.hint("merge").join(tiles_df, "node"), *TILE_KEYS
        )
        .sortWithinPartitions(*TILE_KEYS, "own_block")
        .mapInArrow(link_tiles, LINK_SUMMARY_SCHEMA)
    )
    return members_df, label_classes(classes_df, link_summary_df)


def _max_missing_shingles(size: Column, threshold: Fraction) -> Column:
    """Return the maximum number of a set's shingles that can be missing from a matching set."""
    scaled = size.cast("bigint") * (threshold.denominator - threshold.numerator)
    return F.call_function("div", scaled, F.lit(threshold.denominator))


def _max_counted_hash(threshold: Fraction) -> int:
    """Return the hash cutoff for sampling shingles, at about twice the allowed missing fraction.

    Any sample of shingles gives valid bounds, and this one prunes nearly as well as counting all.
    """
    return int(min(2 * (1 - threshold) + Fraction(1, 100), 1) * (2**64 - 1)) - 2**63


def _filter_candidates(
    texts_df: DataFrame, members_df: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Prune texts with too many unshared shingles and return the remaining text hashes as ``key``.

    Matrix entries are shuffled by column block (shingle), then their counts by row block (owner,
    i.e. text hash). To avoid skew, a shingle shared within a batch is emitted once, with no owner.
    """
    max_hash = _max_counted_hash(threshold)
    estimated_entries = (
        (members_df.agg(F.sum("size")).first()[0] or 0) * (max_hash + 2**63) // 2**64
    )
    task_count = get_default_task_count(texts_df.sparkSession)
    block_count = max(task_count, estimated_entries // ENTRIES_PER_COLUMN_BLOCK)

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, shingles, sizes in iter_shingle_sets(batch["text"], width):
                is_sampled = shingles <= max_hash
                owners = np.repeat(batch["owner"][rows].to_numpy(), sizes)[is_sampled]
                yield _partition_into_blocks(
                    *_find_unique_owners(shingles[is_sampled], owners), block_count
                )

    def count_unshared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in groups(batches, "block"):
            _, owners = _find_unique_owners(
                flatten_lists(block["keys"])[0], flatten_lists(block["values"])[0]
            )
            yield _partition_into_blocks(
                *np.unique(owners[owners != 0], return_counts=True), block_count
            )

    def sum_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in groups(batches, "block"):
            owners, owner_indices = np.unique(
                flatten_lists(block["keys"])[0], return_inverse=True
            )
            counts = np.bincount(
                owner_indices, flatten_lists(block["values"])[0]
            ).astype(np.int64)
            yield pa.record_batch({"owner": owners, "unshared": counts})

    def shuffle_by_block(df: DataFrame) -> DataFrame:
        return df.repartitionById(task_count, "block").sortWithinPartitions("block")

    column_blocks_df = shuffle_by_block(
        texts_df.mapInArrow(partition_shingles, BLOCK_SCHEMA)
    )
    row_blocks_df = shuffle_by_block(
        column_blocks_df.mapInArrow(count_unshared, BLOCK_SCHEMA)
    )
    unshared_df = row_blocks_df.mapInArrow(
        sum_partial_counts, "owner bigint, unshared bigint"
    )
    grouped_by_owner = members_df.filter("size > 0").groupBy("owner")
    # A text hash collision merges the counts of different texts, making them unsafe for pruning.
    sizes_df = grouped_by_owner.agg(
        F.max("size").alias("size"), (F.min("key") != F.max("key")).alias("pooled")
    )
    is_pruned = ~F.col("pooled") & (
        F.col("unshared") > _max_missing_shingles(F.col("size"), threshold)
    )
    candidates_df = sizes_df.join(unshared_df, "owner", "left").filter(
        ~is_pruned.eqNullSafe(True)
    )
    return candidates_df.select(F.col("owner").alias("key"))


def _partition_into_blocks(
    keys: np.ndarray, values: np.ndarray, block_count: int
) -> pa.RecordBatch:
    """Partition entries by their already hashed keys and return one row per block."""
    block_ids = (keys % block_count).astype(np.min_scalar_type(block_count))
    order = np.argsort(block_ids, kind="stable")
    bounds = run_bounds(block_ids[order])
    list_columns = {
        "keys": to_list_array(keys[order], bounds),
        "values": to_list_array(values[order], bounds),
    }
    return pa.record_batch(
        {"block": np.int32(block_ids[order[bounds[:-1]]]), **list_columns}
    )


def _find_unique_owners(
    shingles: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate shingles, preserving order, and return each with its owner, or 0 if shared."""
    if not len(shingles):
        return shingles, owners
    order = np.argsort(shingles)
    starts = run_bounds(shingles[order])[:-1]
    sorted_owners = owners[order]
    is_shared = np.minimum.reduceat(sorted_owners, starts) != np.maximum.reduceat(
        sorted_owners, starts
    )
    owners, keep_mask = owners.copy(), np.zeros(len(owners), bool)
    owners[order[starts[is_shared]]], keep_mask[order[starts]] = 0, True
    return shingles[keep_mask], owners[keep_mask]


def _select_prefix_shingles(
    shingle_sets_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return (shingle, node, size) for each set's prefix, omitting shingles known to be unshared.

    All sets use the same ordering: sampled shingles by ascending frequency, then the rest by hash.
    """
    size = F.col("size")
    shingle = F.col("shingle")
    max_hash = _max_counted_hash(threshold)
    entries_df = (
        shingle_sets_df.withColumn("size", F.size("shingles"))
        .select("node", size, F.posexplode("shingles").alias("position", "shingle"))
        .filter(
            (shingle <= max_hash)
            | (F.col("position") <= _max_missing_shingles(size, threshold))
        )
        .drop("position")
    )
    counts_df = aggregate_by_key(
        entries_df.filter(shingle <= max_hash), "shingle", F.count("*").alias("count")
    )
    frequency_window = Window.partitionBy("node").orderBy(
        shingle > max_hash, F.asc_nulls_first("count"), shingle
    )
    return (
        entries_df.join(counts_df.filter("count > 1"), "shingle", "left")
        .withColumn("rank", F.row_number().over(frequency_window))
        .filter(F.col("rank") <= _max_missing_shingles(size, threshold) + 1)
        .filter(F.isnotnull("count") | (shingle > max_hash))
        .select(shingle, "node", size)
    )


def _plan_tiles(
    prefixes_df: DataFrame, threshold: Fraction, block_rows: int
) -> DataFrame:
    """Return each node's ``own_block`` and every candidate block pair that includes it.

    Nodes are grouped by the smallest node they share a prefix shingle with. Near-duplicates
    therefore fall into a few blocks, and pairs are generated per block rather than per node.
    """
    shingle_stats_df = aggregate_by_key(
        prefixes_df, "shingle", F.min("node").alias("first"), F.count("*").alias("n")
    )
    node_groups_df = (
        prefixes_df.join(shingle_stats_df.filter("n > 1"), "shingle")
        .groupBy("node", "size")
        .agg(F.min("first").alias("leader"))
    )
    weighted_row_count = F.sum(1 + F.floor(F.col("size") / SHINGLES_PER_ROW))
    part_counts_df = aggregate_by_key(
        node_groups_df, "leader", F.ceil(weighted_row_count / block_rows).alias("parts")
    )
    block_id = F.xxhash64("leader", F.pmod(F.xxhash64("node"), "parts")).alias(
        "own_block"
    )
    blocks_df = materialize(
        node_groups_df.join(part_counts_df, "leader").select("node", block_id)
    )

    size_ranges_df = (
        prefixes_df.join(blocks_df, "node")
        .groupBy("shingle", "own_block")
        .agg(F.min("size").cast("bigint"), F.max("size").cast("bigint"))
    )

    def passes_size_filter(max_column: str, min_column: str) -> Column:
        return (
            F.col(max_column) * threshold.denominator
            >= F.col(min_column) * threshold.numerator
        )

    block_pairs_df = (
        size_ranges_df.toDF("shingle", "block", "least", "most")
        .join(
            size_ranges_df.toDF("shingle", "other_block", "other_least", "other_most"),
            "shingle",
        )
        .filter("block <= other_block")
        .filter(
            passes_size_filter("most", "other_least")
            & passes_size_filter("other_most", "least")
        )
        .select(*TILE_KEYS)
        .distinct()
    )
    tile_blocks_df = block_pairs_df.withColumn(
        "own_block", F.explode(F.array_distinct(F.array(*TILE_KEYS)))
    )
    return blocks_df.join(tile_blocks_df, "own_block")


def _link_tile(tile: pa.Table, threshold: Fraction) -> pa.RecordBatch:
    """Multiply a tile's two blocks (or its only block by itself) and summarise the links."""
    block, other_block = (tile[name][0].as_py() for name in TILE_KEYS)
    shingles, sizes = flatten_lists(tile["shingles"])
    split = int(np.searchsorted(tile["own_block"].to_numpy(), other_block))
    overlaps = overlap_counts(shingles, sizes, None if block == other_block else split)
    union_sizes = sizes[: len(overlaps), None] - overlaps + sizes[split:]
    left, right = np.nonzero(
        overlaps * threshold.denominator >= union_sizes * threshold.numerator
    )
    is_ordered = left < right + split
    accumulator = LinkAccumulator(tile)
    accumulator.add(left[is_ordered], right[is_ordered] + split)
    return accumulator.rows()
