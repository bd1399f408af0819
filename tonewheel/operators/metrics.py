"""Classification metrics, all derived from one small table of confusion counts.

Only :func:`confusion_counts` scans the predictions. ``by`` names the grouping columns, such as
the run or the model. Averages cover the classes that occur as a true or predicted label, and 0/0
is treated as 0.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tonewheel.functions.scores import class_name, argmax, ratio

METRIC_NAMES = ("precision", "recall", "f1")


def confusion_counts(predictions_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the rows for each observed pair of ``label`` and ``predicted_label``.

    Either column may be a one-hot or probability array, which is reduced to its argmax (the lowest
    index on ties).
    """

    def resolve_class(name: str) -> Column:
        is_array = isinstance(predictions_df.schema[name].dataType, ArrayType)
        return argmax(F.col(name)).alias(name) if is_array else F.col(name)

    grouped = predictions_df.groupBy(
        *by, resolve_class("label"), resolve_class("predicted_label")
    )
    return grouped.agg(F.count("*").alias("row_count"))


def with_class_names(counts_df: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Replace the class indices in the confusion counts with class names."""
    columns = ("label", "predicted_label")
    return counts_df.withColumns(
        {name: class_name(F.col(name), classes) for name in columns}
    )


def class_metrics(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute per-class support, predicted and correct counts, precision, recall and F1."""
    exploded_df = counts_df.select(
        "*", F.posexplode(F.array("label", "predicted_label"))
    )
    is_actual = F.col("pos") == 0

    def count_rows(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("row_count")).otherwise(0))

    class_counts_df = exploded_df.groupBy(*by, "col").agg(
        count_rows(is_actual).alias("support"),
        count_rows(~is_actual).alias("predicted_count"),
        count_rows(is_actual & (F.col("label") == F.col("predicted_label"))).alias(
            "correct_count"
        ),
    )
    return class_counts_df.withColumnRenamed("col", "label").withColumns(
        {
            "precision": ratio("correct_count", "predicted_count"),
            "recall": ratio("correct_count", "support"),
            "f1": ratio(
                2 * F.col("correct_count"), F.col("support") + F.col("predicted_count")
            ),
        }
    )


def macro_metrics(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute accuracy and macro-averaged precision, recall and F1."""
    averages_df = (
        class_metrics(counts_df, by)
        .groupBy(*by)
        .agg(
            F.sum("support").alias("row_count"),
            ratio(F.sum("correct_count"), F.sum("support")).alias("accuracy"),
            *(F.avg(metric).alias(f"macro_{metric}") for metric in METRIC_NAMES),
        )
    )
    return averages_df.filter(F.col("row_count") > 0)


def classification_report(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return per-class metrics plus ``accuracy``, ``macro avg`` and ``weighted avg`` rows."""
    # Every row of the report is a weighted mean of class rows; accuracy is the weighted recall.
    row_specs = [
        (F.col("label").cast("string"), F.lit(1), METRIC_NAMES),
        (F.lit("accuracy"), F.col("support"), ("recall",) * 3),
        (F.lit("macro avg"), F.lit(1), METRIC_NAMES),
        (F.lit("weighted avg"), F.col("support"), METRIC_NAMES),
    ]
    contributions = [
        F.struct(
            name.alias("row_name"),
            weight.cast("bigint").alias("weight"),
            *(
                F.col(source).alias(metric)
                for source, metric in zip(sources, METRIC_NAMES)
            ),
        )
        for name, weight, sources in row_specs
    ]
    return (
        class_metrics(counts_df, by)
        .select(*by, "support", F.inline(F.array(*contributions)))
        .groupBy(*by, "row_name")
        .agg(
            *(
                ratio(F.sum(F.col(m) * F.col("weight")), F.sum("weight")).alias(m)
                for m in METRIC_NAMES
            ),
            F.sum("support").alias("support"),
        )
    )


def confusion_matrix(
    counts_df: DataFrame, classes: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return counts for all pairs of ``classes``, including zeros.

    Each count is also normalised by its row total, its column total and the grand total.
    """

    def sum_cells(*match_columns: str) -> Column:
        def add_cell(acc: Column, cell: Column) -> Column:
            count = cell["row_count"]
            for name in match_columns:
                count = F.when(cell[name] == F.col(name), count).otherwise(0)
            return acc + count

        return F.aggregate("cells", F.lit(0).cast("bigint"), add_cell)

    valid_df = counts_df.filter(
        F.col("label").isin(*classes) & F.col("predicted_label").isin(*classes)
    )
    cells = F.collect_list(F.struct("label", "predicted_label", "row_count"))
    return (
        valid_df.groupBy(*by)
        .agg(cells.alias("cells"))
        .withColumn("label", F.explode(F.lit(list(classes))))
        .withColumn("predicted_label", F.explode(F.lit(list(classes))))
        .withColumn("row_count", sum_cells("label", "predicted_label"))
        .withColumns(
            {
                "share_of_true": ratio("row_count", sum_cells("label")),
                "share_of_predicted": ratio("row_count", sum_cells("predicted_label")),
                "share_of_all": ratio("row_count", sum_cells()),
            }
        )
        .drop("cells")
    )


def leaderboard(counts_df: DataFrame, name_column: str) -> DataFrame:
    """Compute :func:`macro_metrics` per name and add a ``place`` rank by macro F1, then name."""
    # Round to nine decimals so that floating-point summation order cannot break ties.
    window = Window.orderBy(F.round("macro_f1", 9).desc(), name_column)
    return macro_metrics(counts_df, [name_column]).withColumn(
        "place", F.row_number().over(window)
    )
