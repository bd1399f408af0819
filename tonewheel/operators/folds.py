"""Stratified folds for cross-validation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonewheel.functions.expressions import draw
from tonewheel.operators.ranking import assign_random_slice, compute_slice_offsets


def assign_stratified_folds(
    df: DataFrame, id_column: str, fold_count: int = 5, seed: int = 42
) -> DataFrame:
    """Add a ``fold`` column to labelled rows so that fold sizes per label differ by at most one.

    Each label's rows are ordered by a seeded hash of their id and assigned round-robin, so folds do
    not depend on partitioning or row order. Rows are ranked within slices of the hash range, which
    avoids skew by spreading even the largest class across all tasks.
    """
    if fold_count < 2:
        raise ValueError("cross-validation needs at least two folds")
    seeded_hash = draw(seed, id_column)
    sliced_df = df.withColumn(
        "slice", assign_random_slice(seeded_hash, df.sparkSession)
    )
    offsets = compute_slice_offsets(sliced_df, ["label"], {"rows": F.lit(1)})
    slice_window = Window.partitionBy("label", "slice").orderBy(seeded_hash, id_column)
    row_index = F.col("rows_before") + F.row_number().over(slice_window) - 1
    return sliced_df.join(offsets, ["label", "slice"]).select(
        *df.columns, (row_index % fold_count).cast("int").alias("fold")
    )
