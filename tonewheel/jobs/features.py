"""Feature jobs for preprocessed splits: vectorizer fitting, dense export and class balancing."""

import logging
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewheel.functions.scores import SENTIMENTS
from tonewheel.operators import labels, oversampling, tfidf
from tonewheel.operators.neighbours import Points
from tonewheel.operators.tfidf import AnyVectorizer, TfidfSettings
from tonewheel.runtime import run_concurrently
from tonewheel.sources.model_store import save_classes, save_vectorizer
from tonewheel.sources.tables import store

log = logging.getLogger(__name__)

DENSE_VALUES_PER_GROUP = 1_000_000


def vectorize(
    corpus: DataFrame,
    output: str,
    settings: TfidfSettings = TfidfSettings(),
    column: str = "comment",
    classes: Sequence[str] | None = SENTIMENTS,
    approximate: bool = False,
) -> DataFrame:
    """Fit the vectorizer on the training split and save it along with the class labels.

    If ``classes`` is None or empty, it is inferred from that split. Returns the saved vocabulary.
    """
    spark = corpus.sparkSession
    train_df = corpus.filter("split = 'train'")
    fit = tfidf.fit_approx_vectorizer if approximate else tfidf.fit_vectorizer

    def fit_and_save() -> DataFrame:
        vectorizer = fit(train_df, column, settings)
        log.info(
            "fitted %d terms on %d rows", vectorizer.width, vectorizer.training_rows
        )
        return save_vectorizer(spark, vectorizer, output)

    def save_labels() -> DataFrame:
        return save_classes(spark, classes or labels.fit_classes(train_df), output)

    return run_concurrently(spark, [fit_and_save, save_labels])[0]


def export_dense(
    corpus: DataFrame, vectorizer: AnyVectorizer, output: str, column: str = "comment"
) -> DataFrame:
    """Write the ``dense`` table, replacing the text column with float32 ``features`` arrays."""
    sparse_df = vectorizer.with_vectors(corpus, column, "features")
    # Cap the Parquet row group size, since readers otherwise decode thousands of rows per batch.
    options = {
        "parquet.block.row.count.limit": max(
            1, DENSE_VALUES_PER_GROUP // vectorizer.width
        ),
        "parquet.enable.dictionary": False,
    }
    dense_df = sparse_df.withColumn(
        "features", vector_to_array("features", "float32")
    ).drop(column)
    return store(dense_df, output, "dense", options=options)


def dense_checksums(dense_df: DataFrame, id_column: str) -> DataFrame:
    """Compute each feature array's width, non-zero count, sum and position-weighted sum."""

    @F.arrow_udf("width int, nonzeros int, weight_sum double, position_sum double")
    def compute_checksums(arrays: pa.Array) -> pa.Array:
        dense = arrays.flatten().to_numpy().reshape(len(arrays), -1)
        rows, positions = np.divmod(np.flatnonzero(dense != 0), dense.shape[1])
        values = dense[rows, positions].astype(float)
        checksums = {
            "width": np.full(len(dense), dense.shape[1], np.int32),
            "nonzeros": np.bincount(rows, minlength=len(dense)).astype(np.int32),
            "weight_sum": np.bincount(rows, values, len(dense)).astype(float),
            "position_sum": np.bincount(rows, values * positions, len(dense)).astype(
                float
            ),
        }
        return pa.StructArray.from_arrays(list(checksums.values()), list(checksums))

    checksums_df = dense_df.select(
        id_column, compute_checksums("features").alias("sums")
    )
    return checksums_df.select(id_column, "sums.*")


def balance_classes(
    points: Points, output: str, seed: int = 42
) -> dict[str, DataFrame]:
    """Write the oversampled points to ``balanced``, with before and after ``class_counts``.

    Features are stored as MLlib vectors, so any MLlib estimator can also train on them.
    """
    balanced_df = store(oversampling.oversample(points, seed), output, "balanced")
    counts = store(oversampling.balance_report(balanced_df), output, "class_counts")
    return {"balanced": balanced_df, "class_counts": counts}
