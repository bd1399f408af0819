"""Tests that large-dataset training matches the small-dataset path and uses bounded memory."""

import weakref
from unittest.mock import Mock

import numpy as np
import pytest

from tests.helpers import to_sparse, simulate_executor_loss, get_physical_plan
from tests.test_learning import (
    accuracy,
    make_training_df,
    hinge_dual_bound,
    make_noisy_dataset,
    make_examples,
)
from tonewheel.jobs.train import Experiment
from tonewheel.learning import examples as examples_module
from tonewheel.learning import grids, kernels, linear, sparse
from tonewheel.learning.examples import Examples
from tonewheel.learning.parameters import PENALTIES, Logistic, Svm
from tonewheel.learning.selection import fit, fit_all
from tonewheel.operators.tfidf import fit_vectorizer
from tonewheel.operators.vectors import StoredVectors

MATRIX, LABELS = make_noisy_dataset(300, seed=0)
FOLDS = np.arange(300) % 3


def force_large_dataset_path(monkeypatch):
    monkeypatch.setattr(examples_module, "MAX_MLLIB_ROWS", 0)
    monkeypatch.setattr(linear, "LogisticRegression", None)
    monkeypatch.setattr(linear, "LinearSVC", None)


def fit_and_score(spark, candidates, held_out_folds):
    with make_examples(spark, MATRIX, LABELS, FOLDS) as dataset:
        fits = fit_all(dataset, candidates, held_out_folds)
    return np.array(
        [
            fold_fit.model.scores(to_sparse(MATRIX))
            for fold_fits in fits
            for fold_fit in fold_fits
        ]
    )


def test_all_penalties_match_mllib(spark, monkeypatch):
    candidates = [Logistic(c=0.5, penalty=name) for name in PENALTIES]
    mllib_scores = fit_and_score(spark, candidates, [1])
    force_large_dataset_path(monkeypatch)
    assert (
        np.abs(fit_and_score(spark, candidates, [1]) - mllib_scores)
        .mean(axis=(1, 2))
        .max()
        < 0.002
    )


def test_checkpoints_texts_instead_of_vectors(spark, monkeypatch):
    # The comment texts are synthetic test data.
    samples = [("xe rất đẹp", "good"), ("động cơ ồn", "bad"), (None, "bad")]
    rows = [(n, "train", *samples[n % 3]) for n in range(30)]
    corpus_df = spark.createDataFrame(
        rows, ["row_id", "split", "comment", "label"]
    ).coalesce(1)
    experiment = Experiment(
        corpus_df, fit_vectorizer(corpus_df, "comment"), ("bad", "unused", "good")
    )
    force_large_dataset_path(monkeypatch)
    monkeypatch.setattr(examples_module, "BATCH_ROWS", 4)
    with experiment.examples() as dataset:
        assert dict(dataset.source.dtypes)["features"] == "array<string>"
        model = fit(dataset, Logistic()).model
        simulate_executor_loss(spark)
        batches = dataset.batches.collect()
    assert sum(len(batch.labels) for batch in batches) == 30
    assert all(
        (model.scores(batch.matrix).argmax(1) == batch.labels).all()
        for batch in batches
    )


def test_stored_vectors_are_not_shuffled_or_rewritten(spark, monkeypatch, tmp_path):
    make_training_df(spark, MATRIX, LABELS).coalesce(2).write.parquet(
        str(tmp_path / "vectors")
    )
    vectors_df = spark.read.parquet(str(tmp_path / "vectors"))
    force_large_dataset_path(monkeypatch)
    monkeypatch.setattr(examples_module, "materialize", None)
    with Examples.of(
        vectors_df, "features", "id", StoredVectors(12), 3, is_stored=True
    ) as dataset:
        assert "Exchange" not in get_physical_plan(dataset.source)
        moments = grids.feature_moments(dataset.batches)
    assert moments.rows == 300
    np.testing.assert_allclose(moments.means, MATRIX.mean(axis=0), atol=1e-6)


def test_batched_kernel_fit_matches_mllib(spark, monkeypatch):
    candidates = [Svm(kernel="rbf", landmarks=60)]
    mllib_scores = fit_and_score(spark, candidates, [1])
    force_large_dataset_path(monkeypatch)
    monkeypatch.setattr(kernels, "MAX_MLLIB_VALUES", 0)
    monkeypatch.setattr(kernels, "MAPPED_ROWS", 64)
    assert np.abs(fit_and_score(spark, candidates, [1]) - mllib_scores).mean() < 0.05


@pytest.mark.parametrize("columns", [1, 2, 15])
def test_paired_sparse_products_match_dense_products(monkeypatch, columns):
    monkeypatch.setattr(sparse, "PAIRED_RUN", 50)
    dense = np.float32(MATRIX)
    rng = np.random.default_rng(1)
    dense[[0, 7, 8, -1]] = 0
    matrix = to_sparse(dense).compact()
    weights, gradients = (rng.random((size, columns), np.float32) for size in (12, 300))
    np.testing.assert_allclose(matrix @ weights, dense @ weights, rtol=1e-5)
    np.testing.assert_allclose(
        matrix.transposed_times(gradients), dense.T @ gradients, rtol=1e-5
    )


def test_only_current_pass_optimizers_stay_in_memory(spark, monkeypatch):
    live_optimizers = weakref.WeakSet()
    live_counts = []
    original_minimise = grids.minimise

    def minimise_spy(*args):
        live_optimizers.add(optimizer := original_minimise(*args))
        live_counts.append(len(live_optimizers))
        return optimizer

    monkeypatch.setattr(grids, "minimise", minimise_spy)
    monkeypatch.setattr(grids, "WEIGHTS_PER_PASS", 2 * 3 * 13)
    tasks = [
        (Logistic(c=c, max_iterations=2), fold) for c in (1, 2, 3) for fold in range(3)
    ]
    with make_examples(spark, MATRIX, LABELS, FOLDS) as dataset:
        assert (
            len(grids.logistic_trials(grids.FeatureSpace(dataset.batches, 3), tasks))
            == len(live_counts)
            == 9
        )
    assert max(live_counts) == 2


def test_all_folds_share_data_passes(spark, monkeypatch):
    force_large_dataset_path(monkeypatch)
    monkeypatch.setattr(
        grids, "_sum_losses", sum_losses_spy := Mock(wraps=grids._sum_losses)
    )
    assert len(fit_and_score(spark, [Logistic(max_iterations=4)], range(3))) == 3
    assert sum_losses_spy.call_count == 4


def test_input_vectors_round_trip_through_shuffle_as_binary(spark, monkeypatch):
    expected_batches = make_examples(spark, MATRIX, LABELS).batches.collect()
    force_large_dataset_path(monkeypatch)
    dataset = make_examples(spark, MATRIX, LABELS)
    assert dict(dataset.source.dtypes)["features"] == "binary"
    for expected, actual in zip(
        expected_batches, dataset.batches.collect(), strict=True
    ):
        np.testing.assert_array_equal(
            expected.matrix.to_dense(), actual.matrix.to_dense()
        )
        np.testing.assert_array_equal(expected.labels, actual.labels)


def test_shared_pass_svm_is_near_hinge_optimum(spark, monkeypatch):
    force_large_dataset_path(monkeypatch)
    matrix = MATRIX[LABELS != 1]
    labels = LABELS[LABELS != 1]
    with make_examples(spark, matrix, labels) as dataset:
        model = fit(dataset, Svm()).model
    signs, weights = 1 - labels, model.weights[:, 1]
    hinge_loss = np.maximum(0, 1 - signs * (matrix @ weights + model.biases[1])).sum()
    assert Svm.c * hinge_loss + weights @ weights / 2 <= 1.01 * hinge_dual_bound(
        matrix, signs, Svm.c
    )
    assert accuracy(model, MATRIX, 1) == 0


def test_partition_count_scales_with_row_count(spark, monkeypatch):
    df = make_training_df(spark, MATRIX[:1], LABELS[:1])
    monkeypatch.setattr(type(df), "count", lambda _: 12_000_000)
    assert ", 100)" in get_physical_plan(
        Examples.of(df, "features", "id", StoredVectors(12), 3).table
    )
