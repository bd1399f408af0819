"""Tests for distributed learners against exact solutions and datasets with known structure."""

from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors

from tests.brute_force import softmax
from tests.helpers import to_sparse
from tonewheel.learning import grids, kernels, network
from tonewheel.learning import examples as examples_module
from tonewheel.learning.examples import NO_FOLD, VALIDATION, Examples
from tonewheel.learning.models import KernelMap, Network, PairVoting
from tonewheel.learning.parameters import (
    Boosted,
    FeedForward,
    Logistic,
    Svm,
    parse_parameters,
)
from tonewheel.learning.selection import fit_all, evaluate_candidates
from tonewheel.operators.vectors import StoredVectors


def make_training_df(spark, matrix, labels, folds=0):
    folds = np.broadcast_to(folds, len(labels))
    rows = zip(
        range(len(labels)), map(Vectors.dense, matrix), labels.tolist(), folds.tolist()
    )
    return spark.createDataFrame(list(rows), ["id", "features", "label_index", "fold"])


def make_examples(spark, matrix, labels, folds=0, class_count=3):
    df = make_training_df(spark, matrix, labels, folds)
    features = StoredVectors(matrix.shape[1])
    return Examples.of(df, "features", "id", features, class_count, df["fold"])


def make_noisy_dataset(row_count, seed):
    rng = np.random.default_rng(seed)
    matrix = rng.random((row_count, 12)) * (rng.random((row_count, 12)) < 0.4)
    return matrix, (4 * matrix[:, :3] + rng.gumbel(size=(row_count, 3))).argmax(axis=1)


def accuracy(model, matrix, labels):
    return np.mean(model.choose(model.scores(to_sparse(matrix))) == labels)


@pytest.fixture(scope="module")
def problem():
    return make_noisy_dataset(300, seed=0)


@pytest.fixture(scope="module")
def examples(spark, problem):
    with make_examples(spark, *problem, folds=np.arange(300) % 3) as dataset:
        yield dataset


def test_tree_aggregation_handles_empty_partitions(spark, problem, monkeypatch):
    monkeypatch.setattr(examples_module, "MAX_PARTITION_ROWS", 1)
    matrix, labels = (array[:20] for array in problem)
    batches = make_examples(spark, matrix, labels).batches
    assert batches.getNumPartitions() == 20
    np.testing.assert_allclose(
        grids.feature_moments(batches).means, matrix.mean(axis=0), atol=1e-6
    )


def test_logistic_fits_and_trials_converge_to_optimum(spark, problem, examples):
    candidates = [Logistic(c=0.5, penalty=name) for name in ("l1", "l2", "elasticnet")]
    tasks = [(candidate, NO_FOLD) for candidate in candidates]
    trials = grids.logistic_trials(grids.FeatureSpace(examples.batches, 3), tasks)
    for parameters, (fit,), trial in zip(
        candidates, fit_all(examples, candidates), trials
    ):
        mllib_model = LogisticRegression(
            labelCol="label_index",
            regParam=1 / (parameters.c * 300),
            elasticNetParam=parameters.l1_share,
            standardization=False,
        ).fit(make_training_df(spark, *problem).coalesce(1))
        margins = (
            problem[0] @ mllib_model.coefficientMatrix.toArray().T
            + mllib_model.interceptVector.toArray()
        )
        for model in (fit.model, trial):
            assert np.abs(model.scores(problem[0]) - softmax(margins)).mean() < 0.002
            assert (model.weights[0] == 0).any() == (parameters.penalty != "l2")


def hinge_dual_bound(matrix, signs, c):
    """Return a lower bound on the hinge objective using pairwise dual coordinate ascent."""
    alphas = np.zeros(len(signs))
    weights = np.zeros(matrix.shape[1])
    rng = np.random.default_rng(0)
    for i, j in rng.integers(len(signs), size=(150_000, 2)):
        direction = matrix[i] - matrix[j]
        if direction.any():
            step = (signs[i] - signs[j] - weights @ direction) / (direction @ direction)
            for row, sign in ((i, signs[i]), (j, -signs[j])):
                step = sign * min(max(sign * step, -alphas[row]), c - alphas[row])
            alphas[[i, j]] += step * signs[i], -step * signs[j]
            weights += step * direction
    return alphas.sum() - weights @ weights / 2


def test_each_pairwise_svm_is_within_one_percent_of_hinge_optimum(problem, examples):
    ((fit,),) = fit_all(examples, [Svm()])
    (trial,) = grids.svm_trials(
        grids.FeatureSpace(examples.batches, 3), [(Svm(), NO_FOLD)]
    )
    for pair_index, pair in enumerate([(0, 1), (0, 2), (1, 2)]):
        pair_mask = np.isin(problem[1], pair)
        matrix = problem[0][pair_mask]
        signs = np.where(problem[1][pair_mask] == pair[0], 1, -1)
        lower_bound = hinge_dual_bound(matrix, signs, Svm.c)
        for model in (fit.model, trial):
            weights = model.weights[:, pair_index]
            bias = model.biases[pair_index]
            hinge_loss = np.maximum(0, 1 - signs * (matrix @ weights + bias)).sum()
            assert Svm.c * hinge_loss + weights @ weights / 2 <= 1.01 * lower_bound


def test_vote_tie_resolves_to_lowest_class_index():
    margins = np.array([[1, -1, 1], [-1, 1, -1], [0, 0, 0], [-1, 1, 1]])
    assert PairVoting(np.eye(3), np.zeros(3)).choose(margins).tolist() == [0, 0, 2, 1]


def test_shared_pass_training_matches_separate_fits(
    spark, problem, examples, monkeypatch
):
    monkeypatch.setattr(grids, "WEIGHTS_PER_PASS", 160)
    tasks = [(Logistic(c=c), fold) for c in (0.1, 1, 10) for fold in range(3)]
    trial = grids.logistic_trials(grids.FeatureSpace(examples.batches, 3), tasks)[5]
    matrix, labels = problem
    train_mask = np.arange(300) % 3 != 2
    with make_examples(spark, matrix[train_mask], labels[train_mask]) as train_examples:
        ((separate_fit,),) = fit_all(train_examples, [Logistic(c=1)])
    np.testing.assert_allclose(
        trial.scores(matrix), separate_fit.model.scores(matrix), atol=0.005
    )
    ((confusion,),) = evaluate_candidates(examples, [Logistic(c=1)], [2])
    assert confusion.sum() == 100
    assert np.trace(confusion) / 100 == accuracy(
        trial, matrix[~train_mask], labels[~train_mask]
    )


def test_resolves_scale_auto_and_numeric_gamma(problem, examples):
    assert kernels.resolve_gamma(examples, "scale") == pytest.approx(
        1 / (12 * problem[0].var())
    )
    assert kernels.resolve_gamma(examples, "auto") == 1 / 12
    assert kernels.resolve_gamma(examples, 0.25) == 0.25


@pytest.mark.parametrize("kernel", ["rbf", "poly"])
def test_kernel_approximation_is_exact_when_all_rows_are_landmarks(
    problem, examples, kernel
):
    matrix = problem[0]
    sq_distances = ((matrix[:, None] - matrix) ** 2).sum(axis=2)
    expected = (
        np.exp(-0.5 * sq_distances)
        if kernel == "rbf"
        else (0.5 * matrix @ matrix.T) ** 3
    )
    landmarks = kernels.Landmarks.of(examples, Svm())
    kernel_map = KernelMap(kernel, 0.5, landmarks.rows)
    features = kernel_map.similarities(to_sparse(matrix)) @ landmarks.whitening(
        kernel_map
    )
    np.testing.assert_allclose(features @ features.T, expected, atol=0.001)


def test_kernel_trials_match_fits_and_exclude_held_out_landmarks(problem, examples):
    parameters = Svm(kernel="rbf", landmarks=60)
    landmarks = kernels.Landmarks.of(examples, parameters)
    comparisons = landmarks.compared_with(examples.batches)
    (trial,) = kernels.kernel_trials(
        examples, landmarks, comparisons, [(parameters, 1)]
    )
    ((fit,),) = fit_all(examples, [parameters], [1])
    for model in (trial, fit.model):
        assert (model.voting.weights.any(axis=1) == (landmarks.folds != 1)).all()
    margins = [model.scores(to_sparse(problem[0])) for model in (trial, fit.model)]
    assert np.abs(margins[0] - margins[1]).mean() < 0.05


def test_jointly_fitted_kernels_share_landmarks_and_gamma(
    problem, examples, monkeypatch
):
    candidates = [
        Svm(kernel=name, landmarks=30, max_iterations=5) for name in ("rbf", "poly")
    ]
    ((separate_fit,),) = fit_all(examples, candidates[1:])
    spies = {
        name: Mock(wraps=getattr(kernels, name))
        for name in ("resolve_gamma", "_whitenings")
    }
    for name, spy in spies.items():
        monkeypatch.setattr(kernels, name, spy)
    (rbf_fit,), (poly_fit,) = fit_all(examples, candidates)
    assert [spy.call_count for spy in spies.values()] == [1, 1]
    assert rbf_fit.model.mapping.landmarks is poly_fit.model.mapping.landmarks
    np.testing.assert_allclose(
        *(fit.model.scores(to_sparse(problem[0])) for fit in (poly_fit, separate_fit))
    )


def test_only_rbf_kernel_separates_concentric_circles(spark):
    angles = np.random.default_rng(1).uniform(0, 7, 600)
    labels = np.arange(600) % 2
    matrix = np.stack([np.cos(angles), np.sin(angles)], axis=1) * (1 + labels[:, None])
    with make_examples(spark, matrix[:400], labels[:400], class_count=2) as dataset:
        (linear_fit,), (rbf_fit,) = fit_all(
            dataset, [Svm(), Svm(kernel="rbf", landmarks=50)]
        )
    assert accuracy(linear_fit.model, matrix[400:], labels[400:]) < 0.75
    assert accuracy(rbf_fit.model, matrix[400:], labels[400:]) == 1


def test_tree_uses_best_splits_and_newton_steps(spark):
    # Four feature patterns of six rows each, whose class 0 gradients sum to -3, -3, 0 and 3.
    patterns = np.float64(np.arange(4)[:, None] >> np.arange(2) & 1)
    labels = np.repeat([0, 1], [15, 9])
    parameters = Boosted(
        max_depth=2, rounds=1, learning_rate=0.5, row_share=1, feature_share=1
    )
    overrides = [
        {},
        {"max_depth": 1},
        {"min_gain": 1},
        {"min_child_weight": 4},
        {"leaf_l1": 20},
    ]
    with make_examples(
        spark, patterns.repeat(6, axis=0), labels, class_count=2
    ) as dataset:
        fits = fit_all(
            dataset, [replace(parameters, **override) for override in overrides]
        )
    margins = [
        fit.model.forest.margins(to_sparse(patterns), 2)[:, 0] for (fit,) in fits
    ]
    stump_margins = [3 / 7, 3 / 7, -3 / 14, -3 / 14]
    expected = [
        [3 / 7, 3 / 7, 0, -3 / 8],
        stump_margins,
        stump_margins,
        stump_margins,
        [0] * 4,
    ]
    np.testing.assert_allclose(margins, expected, atol=1e-6)


def reference_tree_leaves(matrix, bin_edges, grad_hess, node_mask, depth, parameters):
    """Return a row mask for each leaf of a tree built by exhaustive split search."""

    def node_score(mask):
        return grad_hess[mask].sum().real ** 2 / (
            grad_hess[mask].sum().imag + parameters.leaf_l2
        )

    split_masks = [
        column > edge for column, edges in zip(matrix.T, bin_edges) for edge in edges
    ]
    splits = [(node_mask & mask, node_mask & ~mask) for mask in split_masks]
    splits = [
        pair
        for pair in splits
        if min(grad_hess[child].sum().imag for child in pair) >= 1
    ]
    best_split = max(splits, key=lambda pair: sum(map(node_score, pair)), default=())
    if (
        not depth
        or sum(map(node_score, best_split)) - node_score(node_mask)
        <= parameters.min_gain
    ):
        return [node_mask]
    child_leaves = (
        reference_tree_leaves(
            matrix, bin_edges, grad_hess, child, depth - 1, parameters
        )
        for child in best_split
    )
    return [leaf for leaves in child_leaves for leaf in leaves]


def test_boosting_learns_from_many_sparse_features(spark):
    terms = np.arange(3_000) % 300
    matrix, labels = np.eye(300)[terms], terms % 3
    parameters = Boosted(rounds=20, max_depth=8, learning_rate=0.5)
    with make_examples(spark, matrix, labels) as dataset:
        ((fit,),) = fit_all(dataset, [parameters])
    assert accuracy(fit.model, matrix, labels) > 0.99


def test_boosting_learns_interactions_and_thresholds(spark):
    rng = np.random.default_rng(2)
    matrix = rng.choice([0, 0.2, 0.9], size=(1_200, 30))
    labels = np.where(matrix[:, 0] > 0.5, 2, (matrix[:, 1] > 0) ^ (matrix[:, 2] > 0))
    parameters = Boosted(rounds=45, max_depth=4, learning_rate=0.2)
    with make_examples(spark, matrix[:900], labels[:900]) as dataset:
        (full_fit,), (short_fit,) = fit_all(
            dataset, [parameters, replace(parameters, rounds=7)]
        )
    assert accuracy(full_fit.model, matrix[900:], labels[900:]) > 0.98
    assert [len(fit.model.forest.roots) for fit in (full_fit, short_fit)] == [
        3 * 45,
        3 * 7,
    ]


def test_backpropagation_matches_finite_differences(problem):
    rng = np.random.default_rng(3)
    arrays = [rng.normal(size=shape) for shape in [(12, 5), (5, 4), (4, 3), 5, 4, 3]]
    matrix, labels = problem[0][:30], problem[1][:30]

    def compute_loss(weights):
        return -np.log(
            Network.from_arrays(weights).scores(matrix)[np.arange(30), labels]
        ).sum()

    model = Network.from_arrays(arrays)
    gradients = network.compute_gradients(model, to_sparse(matrix), labels)
    deltas = [1e-7 * rng.normal(size=array.shape) for array in arrays]
    predicted_change = sum(
        (gradient * delta).sum() for gradient, delta in zip(gradients, deltas)
    )
    actual_change = compute_loss(
        [array + delta for array, delta in zip(arrays, deltas)]
    ) - compute_loss(arrays)
    assert predicted_change == pytest.approx(actual_change, rel=1e-3)


def test_learning_rate_halves_after_each_three_epoch_plateau():
    losses = [1, 0.99995, 0.99992, 1.1, 0.9, 1, 1, 1, 1, 1, 1]
    rates = [
        network.next_learning_rate(losses[:n], FeedForward(learning_rate=6e-7))
        for n in range(12)
    ]
    assert rates == [6e-7] * 4 + [3e-7] * 4 + [1.5e-7] * 3 + [1e-7]


def test_early_stopping_restores_the_best_epoch(spark, problem):
    matrix, labels = make_noisy_dataset(200, seed=4)
    parameters = FeedForward((64, 64), 0.03, max_epochs=60, patience=3)
    validation = make_examples(spark, matrix, labels, VALIDATION)
    with replace(make_examples(spark, *problem), validation=validation) as dataset:
        ((fit,),) = fit_all(dataset, [parameters])
        ((confusion,),) = evaluate_candidates(
            dataset, [replace(parameters, max_epochs=1)]
        )
    losses = [epoch.val_loss for epoch in fit.history]
    assert len(losses) == np.argmin(losses) + 1 + 3 < 60
    restored_loss = -np.log(fit.model.scores(matrix)[np.arange(200), labels]).mean()
    assert restored_loss == pytest.approx(min(losses), rel=1e-4)
    assert confusion.sum() == 200


@pytest.mark.parametrize(
    "parameters",
    [
        Logistic(),
        Svm(),
        Svm(kernel="rbf"),
        Boosted(rounds=10),
        FeedForward(learning_rate=0.01),
    ],
    ids=lambda parameters: parameters.family,
)
def test_class_without_training_rows_is_never_predicted(spark, parameters):
    labels = np.arange(60) % 2 * 2
    matrix = np.eye(4)[labels]
    with make_examples(spark, matrix, labels) as dataset:
        ((fit,),) = fit_all(dataset, [parameters])
    assert accuracy(fit.model, matrix, labels) == 1


@pytest.mark.parametrize(
    "family, config",
    [
        ("forest", {}),
        ("logistic", {"solver": "saga"}),
        ("logistic", {"penalty": "l3"}),
        ("svm", {"gamma": "wide"}),
        ("boosted", {"row_share": 0}),
        ("fnn", {"hidden": []}),
    ],
)
def test_unsupported_parameters_are_rejected(family, config):
    with pytest.raises(ValueError):
        parse_parameters(family, config)
