"""Corpus word frequencies. Words are whitespace-delimited tokens, compared verbatim."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonewheel.functions.characters import words
from tonewheel.operators.profile import ALL_SPLITS, add_overall_split
from tonewheel.operators.ranking import get_top_rows_per_group
from tonewheel.runtime import coalesce_for_sketching

# At this sketch size, the error is less than 0.0002 of the total word count.
MAX_TRACKED_WORDS = 20_000
SKETCH_MERGE_GROUPS = 64
FILLER_BUCKETS = 65_536


def top_words(df: DataFrame, column: str, id_column: str, top_n: int = 30) -> DataFrame:
    """Return the most frequent words, breaking ties by first occurrence (id, then position)."""
    row_start = F.col(id_column).cast("decimal(19, 0)") * 2**31
    words_df = df.select(
        row_start.alias("row_start"), F.posexplode(words(F.col(column)))
    )
    counts_df = words_df.groupBy(F.col("col").alias("word")).agg(
        F.count("*").alias("word_count"),
        F.min(F.col("row_start") + F.col("pos")).alias("first_seen"),
    )
    ranked_df = rank_top_rows(counts_df, top_n, F.desc("word_count"), "first_seen")
    return ranked_df.select("place", "word", "word_count")


def get_top_words_per_group(
    df: DataFrame, column: str, group_columns: Sequence[str], top_n: int = 30
) -> DataFrame:
    """Return each group's most frequent words, breaking ties by code-point order."""
    words_df = df.select(*group_columns, F.explode(words(F.col(column))).alias("word"))
    counts_df = words_df.groupBy(*group_columns, "word").agg(
        F.count("*").alias("word_count")
    )
    ranked_df = get_top_rows_per_group(
        counts_df, top_n, group_columns, F.desc("word_count"), "word"
    )
    return ranked_df.select(*group_columns, "place", "word", "word_count")


def estimate_top_words(
    df: DataFrame, column: str, top_n: int = 30, tracked: int = MAX_TRACKED_WORDS
) -> DataFrame:
    """Estimate the most frequent words with frequent-item sketches to avoid shuffling words.

    Per-task sketches are merged in two stages. A sketch only reports words above its error bound.
    If too few qualify, the rest are indistinguishable, so arbitrary words are added and counted.
    """
    words_df = coalesce_for_sketching(df).select(
        F.explode(words(F.col(column))).alias("word")
    )
    sketch_size = F.lit(tracked)
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), sketch_size
    )
    heavy_hitters = (
        words_df.withColumn("merger", F.spark_partition_id() % SKETCH_MERGE_GROUPS)
        .groupBy("merger")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("word"), sketch_size
            ).alias("sketch")
        )
        # Without a grouping key, the merge fails on partitions that contain no sketch.
        .groupBy(F.lit(ALL_SPLITS))
        .agg(
            F.call_function("approx_top_k_estimate", merged_sketch, F.lit(top_n)).alias(
                "leaders"
            )
        )
        .select(F.inline("leaders"))
        .toArrow()
    )
    if len(heavy_hitters) == top_n:
        estimates_df = df.sparkSession.createDataFrame(heavy_hitters)
    else:
        buckets = words_df.groupBy(F.pmod(F.hash("word"), FILLER_BUCKETS))
        min_max_df = buckets.agg(
            F.array_distinct(F.array(F.min("word"), F.max("word"))).alias("ends")
        )
        fallback_rows = (
            min_max_df.select(F.explode("ends").alias("word"))
            .orderBy("word")
            .take(top_n)
        )
        candidates = [
            *heavy_hitters.column(0).to_pylist(),
            *(row.word for row in fallback_rows),
        ]
        estimates_df = (
            words_df.filter(F.col("word").isin(candidates)).groupBy("word").count()
        )
    estimates_df = estimates_df.toDF("word", "count_estimate")
    ranked_df = rank_top_rows(estimates_df, top_n, F.desc("count_estimate"), "word")
    return ranked_df.select("place", "word", "count_estimate")


def count_words_by_split(df: DataFrame, column: str, is_emptied: Column) -> DataFrame:
    """Count each ``word``, all rows and rows matching ``is_emptied`` per split, in a single pass.

    Each row is counted under its first word, or under a null word if it has none.
    """
    words_df = df.select(
        "split", is_emptied.alias("emptied"), F.posexplode_outer(words(F.col(column)))
    )
    is_row_start = F.zeroifnull("pos") == 0
    return words_df.groupBy("split", F.col("col").alias("word")).agg(
        F.count("col").alias("word_count"),
        F.count_if(is_row_start).alias("row_count"),
        F.count_if(is_row_start & F.col("emptied")).alias("emptied_count"),
    )


def compute_corpus_sizes(counts_df: DataFrame) -> DataFrame:
    """Roll up :func:`count_words_by_split` into row and word totals per split and for ``(all)``."""
    count_columns = ("row_count", "emptied_count", "word_count")
    # Add a row of zeros so that empty input still produces an overall total.
    zeros_df = counts_df.sparkSession.range(1, numPartitions=1).select(
        F.lit(ALL_SPLITS).alias("split"),
        *(F.lit(0).alias(name) for name in count_columns),
    )
    combined_df = add_overall_split(counts_df).unionByName(
        zeros_df, allowMissingColumns=True
    )
    per_word_df = combined_df.groupBy("split", "word").agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )
    return per_word_df.groupBy("split").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("emptied_count").alias("emptied_count"),
        F.sum("word_count").alias("total_words"),
        F.count("word").alias("distinct_words"),
    )


def rank_top_rows(df: DataFrame, top_n: int, *order_by: Column | str) -> DataFrame:
    """Return the first ``top_n`` rows by ``order_by``, with their 1-based rank in ``place``."""
    top_df = df.orderBy(*order_by).limit(top_n)
    return top_df.withColumn("place", F.row_number().over(Window.orderBy(*order_by)))
