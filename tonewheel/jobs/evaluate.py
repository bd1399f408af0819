"""Evaluate a classifier on labelled text."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewheel.functions.scores import class_name
from tonewheel.operators import curves, labels, metrics
from tonewheel.operators.classify import Classifier
from tonewheel.operators.columns import select_text_and_label
from tonewheel.operators.preprocessing import Preprocessor
from tonewheel.runtime import materialize
from tonewheel.sources.tables import write_tables

# Probabilities that are equal after rounding to this precision share one point on a curve.
SCORE_DECIMALS = 9


def evaluate(
    comments: DataFrame,
    classifier: Classifier,
    output: str,
    preprocessor: Preprocessor | None = None,
    with_curves: bool = False,
    is_processed: bool = False,
) -> dict[str, DataFrame]:
    """Score a table with ``label`` and ``comment`` or ``text`` columns, and write the reports.

    Unless ``is_processed`` is set, a model bundle applies its own preprocessor. Other classifiers
    need a ``preprocessor`` for raw text; without one, the text is assumed to be preprocessed. Rows
    with a null or unseen label are dropped and counted in ``set_aside``. For models that output
    probabilities, ``with_curves`` also writes the ROC and precision-recall ``curves``.
    """
    input_df = select_text_and_label(comments)
    labelled_df = labels.labelled(input_df, classifier.classes)
    if not is_processed and (
        active_preprocessor := classifier.preprocessor or preprocessor
    ):
        labelled_df = active_preprocessor.transform(labelled_df, "text")
    tables = {"set_aside": labels.set_aside(input_df, classifier.classes)}
    if with_curves:
        predictions = materialize(
            classifier.predict_probabilities(labelled_df, "text").drop("text")
        )
        tables["curves"] = probability_curves(predictions, classifier.classes)
    else:
        predictions = classifier.predict(labelled_df, "text")
    written = write_tables(
        tables | {"label_pairs": metrics.confusion_counts(predictions)}, output
    )
    return written | write_reports(written["label_pairs"], classifier.classes, output)


def probability_curves(predictions: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Compute per-class ROC and PR curves and their AUCs from ``label_index`` and probabilities."""
    scores = F.array(
        *(F.round(F.col(f"`p_{name}`"), SCORE_DECIMALS) for name in classes)
    )
    points = curves.roc_and_pr_curves(
        predictions.select("label_index", scores).toDF("label", "scores")
    )
    decoded_df = points.withColumn(
        "class_index", class_name(F.col("class_index"), classes)
    )
    return decoded_df.withColumnRenamed("class_index", "label")


def write_reports(
    counts: DataFrame, classes: Sequence[str], output: str, group_by: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Write the ``summary``, per-class ``report`` and ``confusion_matrix`` from saved counts."""
    # There are only a few rows per class pair, so coalesce to one partition to avoid shuffles.
    counts = counts.coalesce(1)
    reports = {
        "summary": metrics.macro_metrics(counts, group_by),
        "report": metrics.classification_report(counts, group_by),
        "confusion_matrix": metrics.confusion_matrix(counts, classes, group_by),
    }
    return write_tables(reports, output)
