"""Data profiling: column kinds, missing and distinct values, and value counts.

Every operator scans the table once and uses map-side aggregation, so frequent values cause no skew.
"""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    NumericType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from tonewheel.functions.characters import words
from tonewheel.functions.expressions import named
from tonewheel.operators.ranking import add_row_positions
from tonewheel.runtime import coalesce_for_sketching

ALL_SPLITS = "(all)"
DATETIME_TYPES = (DateType, TimestampType, TimestampNTZType)
# 2**14 registers give a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def classify_data_type(data_type: DataType) -> str:
    """Classify a type as ``numeric``, ``datetime`` or ``categorical`` (which includes booleans)."""
    if isinstance(data_type, NumericType):
        return "numeric"
    return "datetime" if isinstance(data_type, DATETIME_TYPES) else "categorical"


def group_columns_by_kind(df: DataFrame) -> dict[str, list[str]]:
    """Return the column names grouped by kind."""
    return {
        kind: [
            field.name
            for field in df.schema
            if classify_data_type(field.dataType) == kind
        ]
        for kind in ("numeric", "datetime", "categorical")
    }


def nan_to_null(field: StructField) -> Column:
    """Replace NaN with null in a column, so that both count as missing."""
    value = named(field.name)
    if isinstance(field.dataType, (FloatType, DoubleType)):
        return F.when(~F.isnan(value), value)
    return value


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each column: position, type, kind, and exact filled, missing and distinct counts."""
    kind_counts = Counter(classify_data_type(field.dataType) for field in df.schema)
    profiles = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(position).alias("column_no"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.lit(classify_data_type(field.dataType)).alias("kind"),
            F.lit(kind_counts[classify_data_type(field.dataType)]).alias("kind_size"),
            F.count("*").alias("row_count"),
            F.count(nan_to_null(field)).alias("filled_count"),
            F.count_distinct(nan_to_null(field)).alias("distinct_count"),
        )
        for position, field in enumerate(df.schema, start=1)
    ]
    profile_df = df.agg(F.array(*profiles).alias("columns")).select(
        F.inline_outer("columns")
    )
    return profile_df.withColumn(
        "missing_count", F.col("row_count") - F.col("filled_count")
    )


def get_distinct_values(
    df: DataFrame, columns: Sequence[str], id_column: str
) -> DataFrame:
    """Return each column's distinct values, including null, with the minimum id for each value."""
    return (
        _unpivot_columns(df, columns, id_column)
        .groupBy("column_name", "column_value")
        .agg(F.min(id_column).alias(f"first_{id_column}"))
    )


def count_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows per non-null value and rank each column's values by descending frequency."""
    values_df = _unpivot_columns(df, columns).filter(F.col("column_value").isNotNull())
    counts_df = values_df.groupBy("column_name", "column_value").agg(
        F.count("*").alias("row_count")
    )
    ranked_df = add_row_positions(
        counts_df, [F.desc("row_count"), "column_value"], by=["column_name"]
    )
    return ranked_df.select(
        *counts_df.columns, (F.col("position") + 1).cast("int").alias("place")
    )


def compute_label_distribution(df: DataFrame) -> DataFrame:
    """Count rows at each ``grain``: per split and label, per split, per label and in total."""
    counts_df = df.groupBy("split", "label").count()
    row_count = F.zeroifnull(F.sum("count")).alias("row_count")
    grain = F.lit(["split_label", "split", "label"])[F.grouping_id().cast("int")].alias(
        "grain"
    )
    grouped = counts_df.groupingSets(
        [["split", "label"], ["split"], ["label"]], "split", "label"
    )
    # Aggregate the total separately because a cube returns no total row for empty input.
    total_df = counts_df.agg(F.lit("total").alias("grain"), row_count)
    distribution_df = grouped.agg(grain, row_count).unionByName(
        total_df, allowMissingColumns=True
    )
    return distribution_df.select("grain", "split", "label", "row_count")


def get_preview_rows(df: DataFrame, id_column: str, limit: int = 5) -> DataFrame:
    """Return the rows with the lowest ids. Only the id column is fully scanned."""
    lowest_ids = df.select(id_column).dropna().orderBy(id_column).take(limit)
    max_id = F.lit(lowest_ids[-1][0] if lowest_ids else None)
    return df.filter(F.col(id_column) <= max_id).orderBy(id_column).limit(limit)


def estimate_distinct_counts(
    df: DataFrame, columns: Sequence[str], text_column: str
) -> DataFrame:
    """Estimate distinct counts for each column and for the ``words`` in the text column.

    Returns one row per ``measure`` and split, including an ``(all)`` split merged from the
    per-split HyperLogLog sketches. Only the sketches are shuffled.
    """

    def build_measure(name: str, values: Column) -> Column:
        return F.struct(F.lit(name).alias("measure"), values.alias("values"))

    measures = [
        build_measure(name, F.array(named(name).cast("string"))) for name in columns
    ]
    measures.append(build_measure("words", words(F.col(text_column))))
    measures_df = coalesce_for_sketching(df).select(
        "split", F.inline(F.array(*measures))
    )
    values_df = measures_df.select(
        "split", "measure", F.explode_outer("values").alias("value")
    )
    # Hash the values first because sketches ignore empty strings.
    value_hash = F.when(F.col("value").isNotNull(), F.xxhash64("value"))
    sketches_df = values_df.groupBy("split", "measure").agg(
        F.hll_sketch_agg(value_hash, HLL_LG_CONFIG_K).alias("sketch")
    )
    # Add placeholder rows so the overall measures are present even for empty input.
    overall_df = df.sparkSession.range(1, numPartitions=1).select(
        F.lit(ALL_SPLITS).alias("split"),
        F.explode(F.lit([*columns, "words"])).alias("measure"),
    )
    return (
        add_overall_split(sketches_df)
        .unionByName(overall_df, allowMissingColumns=True)
        .groupBy("split", "measure")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).alias(
                "distinct_estimate"
            )
        )
    )


def add_overall_split(df: DataFrame) -> DataFrame:
    """Duplicate each row into the ``(all)`` split, so grouping by split also yields a total."""
    return df.withColumn("split", F.explode(F.array("split", F.lit(ALL_SPLITS))))


def _unpivot_columns(
    df: DataFrame, columns: Sequence[str], *id_columns: str
) -> DataFrame:
    values = [named(name).cast("string").alias(name) for name in columns]
    return df.unpivot(list(id_columns), values, "column_name", "column_value")
