"""Logistic regression and linear SVM training with MLlib."""

import math
from functools import partial

import numpy as np
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewheel.learning.examples import Examples
from tonewheel.learning.models import Network, PairVoting, class_pairs
from tonewheel.learning.parameters import Logistic, Svm
from tonewheel.runtime import run_concurrently

ABSENT_CLASS_BIAS = -100.0
# Roughly the second derivative of a row's loss, averaged over rows near the optimum.
TYPICAL_CURVATURE = 0.15
VARIANCE_PADDING_VALUE = 1e9
# About 100 MB. For smaller partitions, merging a gradient takes longer than computing it.
VALUES_PER_PARTITION = 8_000_000


def fit_logistic(examples: Examples, parameters: Logistic, held_out: int) -> Network:
    """Fit logistic regression, excluding the held-out fold. Unseen classes are never predicted."""
    train_df, class_sizes = _training_rows(examples, held_out)
    seen_labels = sorted(class_sizes)
    weights = np.zeros((examples.width, examples.class_count))
    biases = np.where(
        np.isin(range(examples.class_count), seen_labels), 0, ABSENT_CLASS_BIAS
    )
    if len(seen_labels) > 1:
        estimator = LogisticRegression(
            family="multinomial",
            elasticNetParam=parameters.l1_share,
            **_solver_settings(parameters, sum(class_sizes.values())),
        )
        label_index = F.array_position(F.lit(seen_labels), F.col("label")) - 1
        partitions = _estimate_partition_count(
            sum(class_sizes.values()), _values_per_row(train_df)
        )
        model = estimator.fit(
            train_df.withColumn("label", label_index).coalesce(partitions)
        )
        weights[:, seen_labels] = model.coefficientMatrix.toArray().T
        biases[seen_labels] = model.interceptVector.toArray()
    return Network([weights], [biases])


def fit_linear_svm(
    examples: Examples, parameters: Svm, held_out: int, is_dense: bool = False
) -> PairVoting:
    """Fit one binary SVM per class pair concurrently, excluding the held-out fold."""
    train_df, class_sizes = _training_rows(examples, held_out)
    row_size = examples.width if is_dense else _values_per_row(train_df)
    label = F.col("label")

    def fit_pair(lower: int, higher: int) -> np.ndarray:
        if lower not in class_sizes or higher not in class_sizes:
            return np.append(
                np.zeros(examples.width), -1.0 if higher in class_sizes else 1.0
            )
        pair_df = train_df.filter(label.isin(lower, higher)).select(
            "features",
            (label == lower).cast("double").alias("label"),
            F.lit(1.0).alias("weight"),
        )
        settings = _solver_settings(
            parameters, class_sizes[lower] + class_sizes[higher]
        )
        partitions = _estimate_partition_count(
            class_sizes[lower] + class_sizes[higher], row_size
        )
        padded_df = pair_df.union(
            _variance_padding_rows(examples, parameters)
        ).coalesce(partitions)
        model = LinearSVC(weightCol="weight", **settings).fit(padded_df)
        return np.append(model.coefficients.toArray(), model.intercept)

    jobs = (partial(fit_pair, *pair) for pair in class_pairs(examples.class_count))
    hyperplanes = np.stack(run_concurrently(train_df.sparkSession, jobs), axis=1)
    return PairVoting(hyperplanes[:-1], hyperplanes[-1])


def _training_rows(
    examples: Examples, held_out: int
) -> tuple[DataFrame, dict[int, int]]:
    train_df = examples.table.filter(F.col("fold") != held_out)
    return train_df, dict(train_df.groupBy("label").count().collect())


def _values_per_row(rows: DataFrame) -> float:
    return rows.agg(F.avg(F.size(F.unwrap_udt("features")["values"]))).first()[0] or 0


def _estimate_partition_count(row_count: int, values_per_row: float) -> int:
    return math.ceil(row_count * (1 + values_per_row) / VALUES_PER_PARTITION)


def _solver_settings(parameters: Logistic | Svm, row_count: int) -> dict:
    """Build MLlib solver settings, converting ``c`` (summed loss) to ``regParam`` (mean loss)."""
    return {
        "regParam": 1 / (parameters.c * row_count),
        "standardization": False,
        "maxIter": parameters.max_iterations,
        "tol": parameters.tolerance,
    }


def _variance_padding_rows(examples: Examples, parameters: Svm) -> DataFrame:
    """Return two opposite-signed rows that inflate every feature's variance with negligible loss.

    MLlib always scales features by their standard deviation internally. For rare terms that is
    tiny, so regularisation makes the problem ill-conditioned. These rows add variance matching the
    penalty's contribution to the curvature. Variance grows quadratically with a value and hinge
    loss only linearly, so very large values allow a sample weight too small to shift the optimum.
    """
    weight = 1 / (2 * TYPICAL_CURVATURE * parameters.c * VARIANCE_PADDING_VALUE**2)
    values = F.array_repeat(
        (2 * F.col("id") - 1) * VARIANCE_PADDING_VALUE, examples.width
    )
    ids_df = examples.table.sparkSession.range(2, numPartitions=1)
    return ids_df.select(array_to_vector(values), F.lit(0.0), F.lit(weight))
