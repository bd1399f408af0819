"""End-to-end training tests: held-out accuracy, model persistence and hyperparameter tuning."""

from collections import Counter
from dataclasses import replace
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.brute_force import CLASSES, macro_f1
from tests.helpers import assert_same_rows, collect_rows
from tonewheel.jobs import train
from tonewheel.jobs.evaluate import evaluate
from tonewheel.learning.parameters import Boosted, FeedForward, Logistic, Svm
from tonewheel.operators.classify import Classifier
from tonewheel.plans import inputs, training
from tonewheel.runtime import run_concurrently
from tonewheel.sources.model_store import load_classifier, save_classifier

FAST_PARAMETERS = [
    Logistic(penalty="elasticnet", max_iterations=10),
    Svm(max_iterations=10),
    Svm(kernel="sigmoid", landmarks=40, max_iterations=10),
    Boosted(rounds=4, max_depth=3),
    FeedForward(hidden=(8, 4), max_epochs=2),
]


@pytest.fixture(scope="module")
def experiment(spark, data_dir):
    return inputs.prepare_experiment(spark, data_dir)


@pytest.fixture(scope="module")
def labelled_val(spark, medium_dir):
    val_df = inputs.segmented_comments(spark, medium_dir).filter("split = 'val'")
    return collect_rows(
        val_df.filter(F.col("label").isin(*CLASSES)).select("row_id", "label")
    )


@pytest.fixture(scope="module")
def trained(spark, medium_dir):
    """Run the training queries concurrently, since each mostly waits on small Spark jobs."""
    queries = [
        training.train_boosted_trees,
        training.train_kernel_svm,
        training.cross_validate,
        training.tune_on_given_folds,
        training.train_on_oversampled,
        training.raw_to_report,
        training.train_linear_svm,
        training.train_logistic,
        training.train_feedforward,
        training.train_early_stopping,
    ]
    tasks = (partial(query, spark, medium_dir) for query in queries)
    return dict(zip(queries, run_concurrently(spark, tasks, at_once=4)))


def compute_macro_f1(rows):
    return macro_f1([(row.label, row.predicted_label) for row in rows])


@pytest.mark.parametrize(
    "query",
    [training.train_logistic, training.train_boosted_trees, training.train_feedforward],
)
def test_probabilistic_models_generalise(trained, labelled_val, query):
    rows = trained[query].collect()
    assert_same_rows((row[:2] for row in rows), labelled_val)
    probs = np.array([row[3:] for row in rows])
    np.testing.assert_allclose(probs.sum(axis=1), 1)
    assert probs.min() >= 0
    assert [row.predicted_label for row in rows] == [
        CLASSES[i] for i in probs.argmax(axis=1)
    ]
    assert compute_macro_f1(rows) > 0.65


def test_linear_svm_generalises_and_predicts_by_vote(trained, labelled_val):
    rows = trained[training.train_linear_svm].collect()
    assert_same_rows((row[:2] for row in rows), labelled_val)
    assert all(
        row.predicted_label == brute_force.predict_by_vote(row[3:]) for row in rows
    )
    assert compute_macro_f1(rows) > 0.65


def test_kernel_models_generalise(trained):
    rows = trained[training.train_kernel_svm].collect()
    for kernel in ("rbf", "sigmoid"):
        assert compute_macro_f1(row for row in rows if row.kernel == kernel) > 0.55
    assert len({row.gamma for row in rows}) == 1


def test_early_stopping_history_flags_best_epoch(trained):
    history = sorted(trained[training.train_early_stopping].collect())
    best = min(history, key=lambda epoch: epoch.val_loss)
    assert [epoch.epoch for epoch in history] == list(
        range(1, min(best.epoch + 5, 20) + 1)
    )
    assert [epoch for epoch in history if epoch.is_best] == [
        best
    ] and best.val_loss < 0.8


@pytest.mark.parametrize(
    "query", [training.train_on_oversampled, training.raw_to_report]
)
def test_end_to_end_pipelines_generalise(trained, query):
    rows = trained[query].collect()
    assert sum(row.support for row in rows) == sum(row.predicted_count for row in rows)
    assert np.mean([row.f1 for row in rows]) > 0.65


def logistic_dual_bound(features, targets, l1_ratio):
    """Return a dual lower bound on the logistic objective, using proximal gradient descent."""
    centred = np.column_stack(
        [features - features.mean(axis=0), np.full(len(features), 0.1)]
    )
    penalty_mask = np.append(np.ones(features.shape[1]), 0)[:, None]
    step = 1 / (Logistic.c * np.linalg.eigvalsh(centred @ centred.T)[-1] / 2)
    weights = lookahead = np.zeros((len(penalty_mask), 3))
    for iteration in range(800):
        gradient = (
            Logistic.c
            * centred.T
            @ (brute_force.softmax(centred @ lookahead) - targets)
        )
        updated = lookahead - step * gradient
        threshold = step * l1_ratio * penalty_mask
        updated = (updated - np.clip(updated, -threshold, threshold)) / (
            1 + step * (1 - l1_ratio) * penalty_mask
        )
        weights, lookahead = updated, updated + iteration / (iteration + 3) * (
            updated - weights
        )
    residuals = brute_force.softmax(centred @ weights) - targets
    abs_gradient = np.abs(Logistic.c * centred[:, :-1].T @ residuals)
    dual = targets + residuals / (max(abs_gradient.max(), 1) if l1_ratio == 1 else 1)
    conjugate = (
        0
        if l1_ratio == 1
        else (np.maximum(abs_gradient - l1_ratio, 0) ** 2).sum() / (2 - 2 * l1_ratio)
    )
    return -Logistic.c * (dual * np.log(dual)).sum() - conjugate


def test_logistic_coefficients_minimise_each_regularised_objective(
    spark, data_dir, tables
):
    rows = [row for row in tables["segmented_comments"] if row["split"] == "train"]
    idf = brute_force.fit_idf([row["comment"] for row in rows])
    rows = [row for row in rows if row["label"] in CLASSES]
    features = brute_force.tfidf_matrix([row["comment"] for row in rows], idf)
    targets = np.array([[row["label"] == name for name in CLASSES] for row in rows])
    coefs = {
        row[:3]: row[3]
        for row in collect_rows(training.logistic_penalties(spark, data_dir))
    }
    for penalty, l1_ratio in {"l1": 1, "l2": 0, "elasticnet": 0.5}.items():
        weights = np.array(
            [[coefs.get((penalty, c, term), 0) for c in CLASSES] for term in idf]
        )
        intercepts = [coefs[penalty, name, "(intercept)"] for name in CLASSES]
        probs = brute_force.softmax(features @ weights + intercepts)
        penalty_term = (
            l1_ratio * np.abs(weights).sum() + (1 - l1_ratio) * (weights**2).sum() / 2
        )
        objective = -Logistic.c * np.log(probs[targets]).sum() + penalty_term
        assert objective <= 1.02 * logistic_dual_bound(features, targets, l1_ratio)


def test_logistic_model_roundtrip_preserves_predictions(spark, data_dir, tables):
    rows = training.model_roundtrip(spark, data_dir).collect()
    assert len(rows) == sum(
        row["split"] == "test" for row in tables["segmented_comments"]
    )
    for row in rows:
        assert row.predicted_before == row.predicted_after in CLASSES
        assert row.confidence_before == row.confidence_after >= 1 / 3


@pytest.mark.parametrize(
    "parameters", FAST_PARAMETERS, ids=lambda parameters: parameters.family
)
def test_every_family_is_saved_reloaded_and_evaluated(
    spark, experiment, tmp_path, parameters
):
    fitted, outputs = train.train(
        experiment, parameters, str(tmp_path / "model"), {"note": "quick"}
    )
    loaded = load_classifier(spark, str(tmp_path / "model"))
    assert (loaded.parameters, loaded.config) == (parameters, {"note": "quick"})
    assert (loaded.classes, loaded.score) == (CLASSES, fitted.score)
    val_df = experiment.corpus.filter("split = 'val'")
    assert_same_rows(loaded.predict(val_df, "comment"), outputs["predictions"])
    summary = evaluate(val_df, loaded, str(tmp_path / "evaluation"))["summary"].first()
    assert summary.macro_f1 == pytest.approx(loaded.score)


@pytest.mark.parametrize(
    "parameters", FAST_PARAMETERS[1:], ids=lambda parameters: parameters.family
)
def test_every_family_is_cross_validated(experiment, tmp_path, parameters):
    outputs = train.cross_validate(experiment, parameters, str(tmp_path), fold_count=2)
    assert (
        outputs["predictions"].dropna().count() == experiment.labelled("train").count()
    )
    assert outputs["fold_scores"].count() == 2


@pytest.mark.parametrize(
    "parameters", [FAST_PARAMETERS[0], FAST_PARAMETERS[3]], ids=["logistic", "boosted"]
)
def test_fit_is_independent_of_held_out_splits_and_partitioning(
    experiment, tmp_path, parameters
):
    repartitioned_df = experiment.corpus.filter("split = 'train'").repartition(3)
    train_only = replace(experiment, corpus=repartitioned_df)
    baseline = train.train(experiment, parameters, str(tmp_path / "a")).classifier
    refitted = train.train(train_only, parameters, str(tmp_path / "b")).classifier
    assert refitted.score is None
    for left, right in zip(
        baseline.model.arrays(), refitted.model.arrays(), strict=True
    ):
        np.testing.assert_array_equal(left, right)


def test_rejects_unfitted_classifier_and_unlabelled_training_data(
    spark, experiment, tmp_path
):
    unfitted = Classifier(experiment.vectorizer)
    with pytest.raises(ValueError, match="not fitted"):
        save_classifier(spark, unfitted, str(tmp_path))
    with pytest.raises(ValueError, match="not fitted"):
        unfitted.predict(experiment.corpus, "comment")
    with pytest.raises(ValueError, match="no labelled rows"):
        train.train(replace(experiment, classes=("x", "y")), Logistic(), str(tmp_path))


def test_tuning_on_held_out_car_segments(spark, medium_dir, trained):
    result_df = trained[training.tune_on_given_folds]
    comments = (
        inputs.read_raw_comments(spark, medium_dir).filter("split = 'train'").collect()
    )
    folds = {"suv": 0, "sedan": 1, "mpv": 2, "crossover": 3}
    labelled = (row for row in comments if row.label in CLASSES)
    counts = Counter(
        (folds.get((row.segment or "").lower(), 4), row.label) for row in labelled
    )
    expected = [
        (candidate, *key, count)
        for candidate in range(10)
        for key, count in counts.items()
    ]
    assert_same_rows(
        result_df.select("candidate_no", "fold", "label", "support"), expected
    )
    best = result_df.filter("is_best").collect()
    recalls = [row.correct_count / row.support for row in best]
    assert len(best) == 15 and 0.6 < best[0].mean_score == pytest.approx(
        np.mean(recalls)
    )
