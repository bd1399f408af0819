"""Broadcast and salted lookup joins for low-cardinality, skewed join keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewheel.functions.expressions import named
from tonewheel.runtime import collect_if_within_limit, get_shuffle_partitions

MAX_BROADCAST_ROWS = 100_000
MAX_SALTS = 64
HOT_KEYS = 2_000
HOT_KEY_SAMPLE_FRACTION = 0.01


def lookup_join(
    df: DataFrame, table: DataFrame, key: str, row_weight: int = 1
) -> DataFrame:
    """Left-join a lookup ``table``, using a broadcast join if it is small, else a salted join.

    ``table`` must be unique on ``key``. Each of its rows counts toward the broadcast limit as
    ``row_weight`` rows of a few hundred bytes.
    """
    collected = collect_if_within_limit(table, MAX_BROADCAST_ROWS // row_weight)
    if collected is None:
        return salted_join(df, table, key, F.struct(*map(named, df.columns)), "left")
    return df.join(F.broadcast(df.sparkSession.createDataFrame(collected)), key, "left")


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return the most frequent values of ``key``, estimated from a sample."""
    counts_df = (
        df.select(key).sample(HOT_KEY_SAMPLE_FRACTION, seed=0).groupBy(key).count()
    )
    return [row[0] for row in counts_df.orderBy(F.desc("count"), key).take(HOT_KEYS)]


def salted_join(
    df: DataFrame,
    table: DataFrame,
    key: str,
    row: Column,
    how: str = "inner",
    hot_keys: list | None = None,
) -> DataFrame:
    """Join on ``key`` plus a salt hashed from ``row``, replicating ``table`` once per salt.

    If ``hot_keys`` is given (see :func:`find_hot_keys`), only those keys are salted. This affects
    how the work is distributed across tasks, not the result.
    """
    num_salts = F.lit(min(MAX_SALTS, get_shuffle_partitions(df.sparkSession)))
    if hot_keys is not None:
        num_salts = F.when(F.col(key).isin(hot_keys), num_salts).otherwise(1)
    salted_df = df.withColumn("_salt", F.pmod(F.hash(row), num_salts))
    replicated_df = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    # Spark's size estimates ignore explode, so without the hint it may broadcast either side.
    return salted_df.join(replicated_df.hint("merge"), [key, "_salt"], how).drop(
        "_salt"
    )
