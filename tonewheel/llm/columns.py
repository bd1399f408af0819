"""Text column expressions, and helpers that add results to a DataFrame with any schema."""

import string
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewheel.functions.expressions import named
from tonewheel.runtime import get_core_count

WHITE_SPACE = r"\x20\x09-\x0D"
# Assumes a few fixed-width values per row, or tens of megabytes in total.
MAX_BROADCAST_ROWS = 500_000


def text_or_empty(column: str) -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return F.coalesce(named(column), F.lit(""))


def split_on_separators(text: Column, separators: str = WHITE_SPACE) -> Column:
    """Split on ``separators``, the body of a regex character class, and drop empty strings."""
    return F.array_remove(F.split(text, f"[{separators}]+"), "")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def hash_join_key(value: Column) -> Column:
    """Hash a string to a 16-byte join key."""
    return F.substring(F.unhex(F.sha2(value, 256)), 1, 16)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if its files have too few row groups to use them all.

    Non-empty partitions are counted only if there are fewer files than cores; this reads no columns.
    """
    core_count = get_core_count(df.sparkSession)
    partition_ids_df = df.select(F.spark_partition_id()).distinct()
    uses_all_cores = (
        len(df.inputFiles()) >= core_count or partition_ids_df.count() >= core_count
    )
    return df if uses_all_cores else df.repartition(core_count)


def get_unused_column_name(df: DataFrame) -> str:
    """Return a column name that ``df`` does not use."""
    existing_names = {name.lower() for name in df.columns}
    return next(name for n in count() if (name := f"_spare_{n}") not in existing_names)


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add a struct's fields as columns, replacing existing columns with the same names.

    The struct is evaluated once per row. Exploding it prevents Catalyst from inlining the
    expression into every filter and projection that uses a field.
    """
    name = get_unused_column_name(df)
    struct_df = df.withColumn(name, F.explode(F.array(struct_column)))
    fields = struct_df.schema[name].dataType.names
    return struct_df.withColumns({field: F.col(name)[field] for field in fields}).drop(
        name
    )


def aggregate_by_key(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate by a possibly skewed ``key``, for joining the result back to the input rows.

    Adaptive query execution cannot split a skewed join that shares its stage with an aggregate.
    Grouping by a struct of the key forces a separate shuffle of the small result.
    """
    aggregated_df = df.groupBy(F.struct(key).alias(key)).agg(*aggregates)
    return aggregated_df.withColumn(key, F.col(key)[key])


def join_lookup_row(
    df: DataFrame, name: str, key: Column, table: DataFrame, size: int
) -> DataFrame:
    """Left join ``table`` on its unique ``key`` column, adding the match or null as struct ``name``.

    ``size`` is the measured number of fixed-width records in the table. If it is small enough, the
    table is broadcast to avoid shuffling the texts in ``df``.
    """
    lookup_df = table.select(F.struct("*").alias(name))
    lookup_df = lookup_df.hint("broadcast" if size <= MAX_BROADCAST_ROWS else "merge")
    return df.join(lookup_df, key == F.col(name)["key"], "left")
