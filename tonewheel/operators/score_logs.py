"""Predictions derived from logged class scores.

A score log has ``score_id`` (higher is later), ``run_name``, ``comment_id``, the true class index
``label`` and an array ``scores`` with one score per class.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tonewheel.functions.scores import class_name, argmax, is_valid_score_array
from tonewheel.operators.lookups import lookup_join

SUM_TOLERANCE = 0.00002


def filter_valid_scores(log_df: DataFrame, class_count: int) -> DataFrame:
    """Keep the rows with a valid class index and one finite score per class."""
    is_valid_label = F.col("label").between(0, class_count - 1)
    return log_df.filter(
        is_valid_label & is_valid_score_array(F.col("scores"), class_count)
    )


def derive_predictions(log_df: DataFrame, class_count: int) -> DataFrame:
    """Return valid rows with the score argmax as ``predicted_label`` (the lowest index on ties)."""
    return filter_valid_scores(log_df, class_count).withColumn(
        "predicted_label", argmax(F.col("scores"))
    )


def convert_scores_to_labels(log_df: DataFrame, class_count: int) -> DataFrame:
    """Add a ``predicted_index`` to the rows of runs that logged probabilities or one-hot vectors.

    Each run is validated as a whole, using its well-formed rows. ``status`` is ``ok``,
    ``malformed`` or ``not_probabilities``. If ``scores`` holds class indices, they pass through.
    """
    scores = F.col("scores")
    if not isinstance(log_df.schema["scores"].dataType, ArrayType):
        status = F.when(scores.isNull(), "malformed").otherwise("ok")
        return log_df.withColumns(
            {"status": status, "predicted_index": scores.cast("int")}
        )

    is_valid = is_valid_score_array(scores, class_count)
    score_sum = F.aggregate(scores, F.lit(0.0), lambda acc, score: acc + score)
    all_in_range = F.bool_and((F.array_min(scores) >= 0) & (F.array_max(scores) <= 1))
    all_sum_to_one = F.bool_and(F.abs(score_sum - 1) <= SUM_TOLERANCE)
    all_binary = F.bool_and(F.forall(scores, lambda score: (score == 0) | (score == 1)))
    invalid_runs_df = (
        log_df.filter(is_valid)
        .groupBy("run_name")
        .agg((~(all_in_range & (all_sum_to_one | all_binary))).alias("failed"))
        .filter("failed")
    )
    status = (
        F.when(~is_valid, "malformed")
        .when(F.col("failed"), "not_probabilities")
        .otherwise("ok")
    )
    return (
        lookup_join(log_df, invalid_runs_df, "run_name")
        .select(*log_df.columns, status.alias("status"))
        .withColumn("predicted_index", F.when(F.col("status") == "ok", argmax(scores)))
    )


def get_common_predictions(log_df: DataFrame, class_count: int) -> DataFrame:
    """Keep each run's latest prediction for the comments that every run has scored."""
    predictions_df = derive_predictions(log_df, class_count)
    latest_df = predictions_df.groupBy("comment_id", "run_name").agg(
        F.max_by("label", "score_id").alias("label"),
        F.max_by("predicted_label", "score_id").alias("predicted_label"),
    )
    run_count = predictions_df.agg(F.count_distinct("run_name")).scalar()
    runs_per_comment = F.count("*").over(Window.partitionBy("comment_id"))
    return (
        latest_df.withColumn("runs", runs_per_comment)
        .filter(F.col("runs") == run_count)
        .drop("runs")
    )


def attach_predictions(
    comments_df: DataFrame, log_df: DataFrame, run_name: str, classes: Sequence[str]
) -> DataFrame:
    """Add a run's latest ``predicted_label`` and ``confidence`` per comment (null if unscored)."""
    scores = F.col("scores")
    latest_df = (
        log_df.filter(
            (F.col("run_name") == run_name) & is_valid_score_array(scores, len(classes))
        )
        .groupBy("comment_id")
        .agg(
            F.max_by(argmax(scores), "score_id").alias("predicted_label"),
            F.max_by(F.array_max(scores), "score_id").alias("confidence"),
        )
        .withColumn("predicted_label", class_name(F.col("predicted_label"), classes))
    )
    return comments_df.join(latest_df, "comment_id", "left")
