"""One-vs-rest ROC and precision-recall curves, and the areas under them.

The input has a class index ``label`` and finite ``scores``: an array with one score per class or,
for binary classification, the single score of class 1. Tied scores form one point.

A curve is a cumulative sum over a class's sorted scores. Scores are range-partitioned into slices
by quantile, each slice is summed in its own task, and the totals of the preceding slices are added
as an offset.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tonewheel.functions.expressions import bin_index, collection_literal
from tonewheel.operators.lookups import lookup_join
from tonewheel.operators.ranking import get_slice_count, compute_slice_offsets
from tonewheel.runtime import coalesce_for_sketching, materialize

QUANTILES_PER_CURVE = 2_000
EDGES_PER_LOOKUP_ROW = 40


def roc_curve(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute true and false positive rates per threshold; null where the denominator is zero."""
    return _exact_points(df, by).select(
        *by,
        "class_index",
        "threshold",
        "true_positives",
        "false_positives",
        F.try_divide("true_positives", "positives").alias("tpr"),
        F.try_divide("false_positives", "negatives").alias("fpr"),
    )


def pr_curve(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute precision and recall per threshold; recall is null if there are no positives."""
    predicted_positives = F.col("true_positives") + F.col("false_positives")
    return _exact_points(df, by).select(
        *by,
        "class_index",
        "threshold",
        predicted_positives.alias("flagged"),
        "true_positives",
        (F.col("true_positives") / predicted_positives).alias("precision"),
        F.try_divide("true_positives", "positives").alias("recall"),
    )


def curve_areas(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact trapezoidal ``auc`` and the uninterpolated ``average_precision``."""
    return _compute_auc(_exact_points(df, by), by)


def roc_and_pr_curves(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ROC and PR points from one ranking, with each curve's AUC and average precision."""
    points = materialize(_exact_points(df, by))
    curve_key = F.struct(*by, "class_index").alias("curve")
    areas = _compute_auc(points, by).select(curve_key, "auc", "average_precision")
    predicted_positives = F.col("true_positives") + F.col("false_positives")
    return lookup_join(points.select("*", curve_key), areas, "curve").select(
        *by,
        "class_index",
        "threshold",
        predicted_positives.alias("flagged"),
        "true_positives",
        F.try_divide("true_positives", "positives").alias("tpr"),
        F.try_divide("false_positives", "negatives").alias("fpr"),
        (F.col("true_positives") / predicted_positives).alias("precision"),
        "auc",
        "average_precision",
    )


def approx_curve_areas(
    df: DataFrame, by: Sequence[str] = (), quantiles: int = QUANTILES_PER_CURVE
) -> DataFrame:
    """Estimate :func:`curve_areas` from a histogram, without shuffling the scores.

    Scores are binned at the quantiles of each curve's positive rows. Each edge gets its own bin,
    so ties stay exact and every other bin holds about ``1 / quantiles`` of the positives. The error
    is at most half that fraction for ROC AUC and ``2 + ln(quantiles)`` times that fraction for
    average precision, regardless of class imbalance.
    """
    scored_df = _explode_one_vs_rest(df, by)
    percentiles = F.percentile_approx("threshold", _levels(quantiles), 10 * quantiles)
    curve_edges = (
        coalesce_for_sketching(scored_df.filter("hit = 1"))
        .groupBy("curve")
        .agg(percentiles.alias("edges"))
    )
    with_edges = lookup_join(
        scored_df, curve_edges, "curve", 1 + quantiles // EDGES_PER_LOOKUP_ROW
    )
    bucket_index = F.col("passed")
    is_on_edge = F.col("threshold").eqNullSafe(F.get("edges", bucket_index - 1))
    binned_df = _with_bucket_index(with_edges, quantiles + 1).withColumn(
        "threshold", 2 * bucket_index - is_on_edge.cast("int")
    )
    curve_window = Window.partitionBy("curve").orderBy(F.desc("threshold"))
    points = _count_by_threshold(binned_df, "curve").select(
        "curve.*",
        "hits",
        "misses",
        F.sum("hits").over(curve_window).alias("true_positives"),
        F.sum("misses").over(curve_window).alias("false_positives"),
    )
    return _compute_auc(points, by)


def _explode_one_vs_rest(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Explode to a row per input row and class, with its ``curve`` key, score and binary label."""
    if isinstance(df.schema["scores"].dataType, ArrayType):
        scored_df = df.select(
            *by, "label", F.posexplode("scores").alias("class_index", "score")
        )
    else:
        scored_df = df.withColumns({"class_index": F.lit(1), "score": F.col("scores")})
    return scored_df.select(
        F.struct(*by, "class_index").alias("curve"),
        # Adding zero normalizes -0.0 to 0.0.
        (F.col("score").cast("double") + 0.0).alias("threshold"),
        (F.col("label") == F.col("class_index")).cast("int").alias("hit"),
    )


def _levels(steps: int) -> Column:
    return collection_literal(
        [step / steps for step in range(steps + 1)], "array<double>"
    )


def _with_bucket_index(df: DataFrame, edge_count: int) -> DataFrame:
    """Add ``passed``, the number of ``edges`` at or below each score, using binary search.

    Each step is a plain projection, so codegen fuses it with the join and never copies the edges.
    """
    bucket_index = F.col("passed")
    df = df.withColumn("passed", F.lit(0))
    for stride in (2**power for power in reversed(range(edge_count.bit_length()))):
        should_advance = F.get("edges", bucket_index + stride - 1) <= F.col("threshold")
        df = df.withColumn(
            "passed",
            F.when(should_advance, bucket_index + stride).otherwise(bucket_index),
        )
    return df


def _count_by_threshold(scored_df: DataFrame, *keys: str) -> DataFrame:
    return scored_df.groupBy(*keys, "threshold").agg(
        F.sum("hit").alias("hits"), F.sum(1 - F.col("hit")).alias("misses")
    )


def _exact_points(df: DataFrame, by: Sequence[str]) -> DataFrame:
    scored_df = _explode_one_vs_rest(df, by)
    slice_count = get_slice_count(df.sparkSession)
    percentiles = F.percentile_approx(
        "threshold", _levels(slice_count), max(slice_count, 1_000)
    )
    edges = coalesce_for_sketching(scored_df).agg(percentiles).first()[0]
    sliced_df = scored_df.withColumn(
        "slice", -bin_index(F.col("threshold"), sorted(set(edges or ())))
    )
    offsets = compute_slice_offsets(
        sliced_df, ["curve"], {"hits": F.col("hit"), "misses": 1 - F.col("hit")}
    )
    slice_window = Window.partitionBy("curve", "slice").orderBy(F.desc("threshold"))
    return (
        _count_by_threshold(sliced_df, "curve", "slice")
        .join(offsets, ["curve", "slice"])
        .select(
            "curve.*",
            "threshold",
            "hits",
            "misses",
            (F.col("hits_before") + F.sum("hits").over(slice_window)).alias(
                "true_positives"
            ),
            (F.col("misses_before") + F.sum("misses").over(slice_window)).alias(
                "false_positives"
            ),
            F.col("hits_total").alias("positives"),
            F.col("misses_total").alias("negatives"),
        )
    )


def _compute_auc(points: DataFrame, by: Sequence[str]) -> DataFrame:
    true_positives = F.col("true_positives")
    new_positives = F.col("hits")
    concordant_pairs = F.sum(F.col("misses") * (true_positives - new_positives / 2))
    precision_sum = F.sum(
        new_positives * (true_positives / (true_positives + F.col("false_positives")))
    )
    return points.groupBy(*by, "class_index").agg(
        F.sum(new_positives).alias("positives"),
        F.sum("misses").alias("negatives"),
        F.try_divide(
            concordant_pairs, F.sum(new_positives).cast("double") * F.sum("misses")
        ).alias("auc"),
        F.try_divide(precision_sum, F.sum(new_positives)).alias("average_precision"),
    )
