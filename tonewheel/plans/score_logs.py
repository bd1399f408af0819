"""Queries that evaluate runs from their logged class scores."""

from pyspark.sql import DataFrame, SparkSession

from tonewheel.functions.scores import SENTIMENTS
from tonewheel.operators import curves, metrics, score_logs
from tonewheel.runtime import make_unique_path
from tonewheel.sources.tables import read_table, store

RUN_KEYS = ["run_name"]
CLASS_COUNT = len(SENTIMENTS)


def scores_to_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert logged probabilities or one-hot scores to class indices."""
    labelled = score_logs.convert_scores_to_labels(
        _read_score_log(spark, data_dir), CLASS_COUNT
    )
    return labelled.select("score_id", "run_name", "status", "predicted_index")


def macro_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's accuracy and macro precision, recall and F1."""
    return metrics.macro_metrics(_compute_confusion_counts(spark, data_dir), RUN_KEYS)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's per-class metrics, with accuracy, macro and weighted average rows."""
    return metrics.classification_report(
        _compute_confusion_counts(spark, data_dir), RUN_KEYS
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's confusion matrix, with raw and normalised counts."""
    return metrics.confusion_matrix(
        _compute_confusion_counts(spark, data_dir), SENTIMENTS, RUN_KEYS
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the runs on the comments that all of them scored."""
    common_predictions = score_logs.get_common_predictions(
        _read_score_log(spark, data_dir), CLASS_COUNT
    )
    return metrics.leaderboard(
        metrics.confusion_counts(common_predictions, RUN_KEYS), "run_name"
    )


def metrics_by_car(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's metrics for each car model."""
    predictions = score_logs.derive_predictions(
        _read_score_log(spark, data_dir), CLASS_COUNT
    )
    car_models = read_table(spark, data_dir, "car_comments").select(
        "comment_id", "model"
    )
    # Aggregate before the join so that a repeatedly logged comment does not skew the join key.
    counts = metrics.confusion_counts(predictions, ["run_name", "comment_id"])
    return metrics.macro_metrics(
        counts.join(car_models, "comment_id"), ["run_name", "model"]
    )


def predict_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the validation comments with the boosted run's predicted label and confidence."""
    comments = read_table(spark, data_dir, "car_comments").filter("split = 'val'")
    annotated = score_logs.attach_predictions(
        comments.select("comment_id", "comment", "label"),
        _read_score_log(spark, data_dir),
        "boosted",
        SENTIMENTS,
    )
    return store(annotated, make_unique_path(spark, "confidence"), "comments")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute true and false positive rates at every threshold, per run and class."""
    return curves.roc_curve(_read_valid_scores(spark, data_dir), RUN_KEYS)


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall at every threshold, per run and class."""
    return curves.pr_curve(_read_valid_scores(spark, data_dir), RUN_KEYS)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per run and class."""
    return curves.curve_areas(_read_valid_scores(spark, data_dir), RUN_KEYS).drop(
        "average_precision"
    )


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact average precision per run and class."""
    return curves.curve_areas(_read_valid_scores(spark, data_dir), RUN_KEYS).drop(
        "negatives", "auc"
    )


def approx_curve_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC and average precision per run and class from histograms."""
    areas = curves.approx_curve_areas(_read_valid_scores(spark, data_dir), RUN_KEYS)
    return areas.withColumnsRenamed(
        {"auc": "auc_estimate", "average_precision": "average_precision_estimate"}
    )


def _read_score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "class_scores")


def _read_valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_logs.filter_valid_scores(_read_score_log(spark, data_dir), CLASS_COUNT)


def _compute_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    predictions = score_logs.derive_predictions(
        _read_score_log(spark, data_dir), CLASS_COUNT
    )
    return metrics.with_class_names(
        metrics.confusion_counts(predictions, RUN_KEYS), SENTIMENTS
    )
