"""Ranks, running totals and top-N queries that avoid processing a whole group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonewheel.runtime import (
    materialize,
    get_shuffle_partitions,
    get_task_count_for_rows,
)

# monotonically_increasing_id stores the row offset in this many low bits, below the partition id.
PARTITION_SHIFT = 33
SLICES_PER_PARTITION = 4
MAX_MERGED_ROWS = 4_000_000


def add_row_positions(
    df: DataFrame,
    order: Sequence[Column | str],
    by: Sequence[str] = (),
    row_count: int = 0,
) -> DataFrame:
    """Add a zero-based row number, ``position``, sorted by ``order`` within each ``by`` group.

    The rows are range-sorted and checkpointed to keep their partitioning stable. A position is the
    row's offset within its group and partition, plus the group's row count in earlier partitions.
    ``order`` must have no ties. An approximate ``row_count`` bounds the rows sorted per task.
    """
    row_id = F.col("_row")
    if row_count:
        partitioned_df = df.repartitionByRange(
            get_task_count_for_rows(df.sparkSession, row_count), *by, *order
        )
        sorted_df = partitioned_df.sortWithinPartitions(*by, *order)
    else:
        sorted_df = df.orderBy(*by, *order)
    checkpointed_df = materialize(
        sorted_df.withColumn("_row", F.monotonically_increasing_id())
    )
    partition_group_key = F.struct(
        F.shiftright(row_id, PARTITION_SHIFT).alias("_partition"), *by
    )
    keyed_df = checkpointed_df.withColumn("_part", partition_group_key)
    window = Window.partitionBy(*(F.col("_part")[name] for name in by)).orderBy(
        "_part._partition"
    )
    offsets_df = (
        keyed_df.groupBy("_part")
        .agg(F.count("*").alias("size"), F.max(row_id).alias("last"))
        .select(
            "_part", (F.sum("size").over(window) - 1 - F.col("last")).alias("_shift")
        )
    )
    return keyed_df.join(offsets_df, "_part").select(
        *df.columns, (row_id + F.col("_shift")).alias("position")
    )


def get_slice_count(spark: SparkSession) -> int:
    """Return the number of slices per group needed for full parallelism."""
    return SLICES_PER_PARTITION * get_shuffle_partitions(spark)


def assign_random_slice(drawn: Column, spark: SparkSession) -> Column:
    """Bucket values from :func:`~tonewheel.functions.expressions.draw` into equal-width slices."""
    return F.shiftright(drawn, 63 - get_slice_count(spark).bit_length())


def compute_slice_offsets(
    df: DataFrame, by: Sequence[str], measures: Mapping[str, Column]
) -> DataFrame:
    """Sum ``measures`` over the preceding slices of each group, and over the whole group.

    ``df`` needs a ``slice`` column that increases with the sort order. Returns one row per group
    and slice with ``<name>_before`` and ``<name>_total``. Adding these offsets to a window sum
    within each slice gives running totals over a group of any size.
    """
    sums_df = df.groupBy(*by, "slice").agg(
        *(F.sum(m).alias(name) for name, m in measures.items())
    )
    window = Window.partitionBy(*by).orderBy("slice")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return sums_df.select(
        *by,
        "slice",
        *(
            (F.sum(name).over(window) - F.col(name)).alias(f"{name}_before")
            for name in measures
        ),
        *(F.sum(name).over(full_window).alias(f"{name}_total") for name in measures),
    )


def get_top_rows(df: DataFrame, count: int, *order: Column | str) -> DataFrame:
    """Return the top ``count`` rows of an aggregated DataFrame, sorted by ``order``.

    Spark merges every partition's top rows on a single node. If that could exceed
    ``MAX_MERGED_ROWS``, those rows are first shuffled into fewer partitions and limited again.
    """
    if get_shuffle_partitions(df.sparkSession) * count > MAX_MERGED_ROWS:
        offset = F.monotonically_increasing_id() % 2**PARTITION_SHIFT
        ranked_df = df.sortWithinPartitions(*order).withColumn("_offset", offset)
        candidates_df = ranked_df.filter(F.col("_offset") < count).drop("_offset")
        df = candidates_df.repartition(max(2, MAX_MERGED_ROWS // count))
    return df.orderBy(*order).limit(count)


def get_top_rows_per_group(
    df: DataFrame, count: int, by: Sequence[str], *order: Column | str
) -> DataFrame:
    """Return the top ``count`` rows of each group, with their one-based rank as ``place``.

    Spark also applies the limit map-side, so a skewed group shuffles only ``count`` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("place", rank).filter(F.col("place") <= count)
