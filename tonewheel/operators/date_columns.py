"""Detect date columns, whether they have a date or timestamp type or store dates as strings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tonewheel.functions.dates import is_date_text
from tonewheel.functions.expressions import draw, named
from tonewheel.operators.lookups import MAX_BROADCAST_ROWS
from tonewheel.operators.profile import nan_to_null, classify_data_type
from tonewheel.operators.ranking import (
    assign_random_slice,
    get_slice_count,
    compute_slice_offsets,
)

MIN_SAMPLE_SIZE = 10


def date_match_rates(df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Check every value and flag columns whose date match rate is at least ``threshold``.

    Values of date and timestamp columns always match, and numbers and booleans never do.
    """
    matches = _count_matches(_unpivot_text_columns(df))
    counts = _count_values(df).join(matches, "column_name", "left")
    match_count = F.when(F.col("is_typed"), F.col("value_count")).otherwise(
        F.zeroifnull("matches")
    )
    rates = counts.select(
        "column_name",
        "value_count",
        match_count.alias("match_count"),
        F.try_divide(match_count, "value_count").alias("match_share"),
    )
    return rates.withColumn("is_date", _meets_threshold(threshold))


def detect_date_columns(
    df: DataFrame,
    id_column: str,
    fraction: float = 0.05,
    threshold: float = 0.5,
    seed: int = 42,
) -> DataFrame:
    """Detect date columns by uniformly sampling ``fraction`` of their values (at least ten).

    The sample consists of the values with the lowest seeded hash of their row id. Hash range slices
    entirely outside the sample are filtered at the scan, so little more than the sample is
    shuffled. Date and timestamp columns are not sampled.
    """

    def compute_sample_size(count_column: str) -> Column:
        target_size = F.floor(
            F.col(count_column) * F.lit(fraction).cast("decimal(12, 9)")
        ).cast("bigint")
        return F.least(count_column, F.greatest(F.lit(MIN_SAMPLE_SIZE), target_size))

    seeded_hash = draw(seed, "column_name", id_column)
    unpivoted_df = _unpivot_text_columns(df, id_column).withColumns(
        {
            "draw": seeded_hash,
            "slice": assign_random_slice(seeded_hash, df.sparkSession),
        }
    )
    # One row per column and slice, regardless of the input row count.
    offsets = compute_slice_offsets(unpivoted_df, ["column_name"], {"values": F.lit(1)})
    if 2 * get_slice_count(df.sparkSession) * len(df.columns) <= MAX_BROADCAST_ROWS:
        offsets = F.broadcast(offsets)
    slice_window = Window.partitionBy("column_name", "slice").orderBy("draw", id_column)
    sample = (
        unpivoted_df.join(offsets, ["column_name", "slice"])
        .filter(F.col("values_before") < compute_sample_size("values_total"))
        .withColumn("rank", F.col("values_before") + F.row_number().over(slice_window))
        .filter(F.col("rank") <= compute_sample_size("values_total"))
    )
    sample_size = F.when(~F.col("is_typed"), compute_sample_size("value_count"))
    return (
        _count_values(df)
        .join(_count_matches(sample), "column_name", "left")
        .withColumn("match_share", F.try_divide(F.zeroifnull("matches"), sample_size))
        .select(
            "column_name",
            sample_size.alias("sample_size"),
            "match_share",
            (F.col("is_typed") | _meets_threshold(threshold)).alias("is_date"),
        )
    )


def _count_values(df: DataFrame) -> DataFrame:
    counts = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(classify_data_type(field.dataType) == "datetime").alias("is_typed"),
            F.count(nan_to_null(field)).alias("value_count"),
        )
        for field in df.schema
    ]
    return df.agg(F.array(*counts).alias("columns")).select(F.inline_outer("columns"))


def _unpivot_text_columns(df: DataFrame, *passthrough_columns: str) -> DataFrame:
    entries = [
        F.struct(F.lit(field.name), named(field.name)).cast(
            "struct<a: string, b: string>"
        )
        for field in df.schema
        if isinstance(field.dataType, StringType)
    ]
    entry_array = F.array(*entries).cast(
        "array<struct<column_name: string, value: string>>"
    )
    return df.select(*passthrough_columns, F.inline(entry_array)).filter(
        F.col("value").isNotNull()
    )


def _count_matches(unpivoted_df: DataFrame) -> DataFrame:
    match_flags = unpivoted_df.select(
        "column_name", is_date_text(F.col("value")).alias("matched")
    )
    return match_flags.groupBy("column_name").agg(
        F.count_if("matched").alias("matches")
    )


def _meets_threshold(threshold: float) -> Column:
    return F.coalesce(F.col("match_share") >= threshold, F.lit(False))
