"""Tests that linear model tuning reuses the same factored rows for fitting and evaluation."""

import numpy as np

from tests.test_factored_rows import make_examples
from tests.test_many_rows import force_large_dataset_path
from tonewheel.learning.parameters import Logistic, Svm
from tonewheel.learning.selection import (
    compute_confusion_matrices,
    fit_all,
    evaluate_candidates,
)


def test_trials_are_evaluated_without_caching_rows_twice(spark, monkeypatch):
    force_large_dataset_path(monkeypatch)
    candidates = [Logistic(max_iterations=5), Svm(max_iterations=5)]
    folds = [0, 1]
    with make_examples(spark) as examples:
        confusion_matrices = evaluate_candidates(examples, candidates, folds)
        cached_rdd_ids = {
            rdd_info.id()
            for rdd_info in spark.sparkContext._jsc.sc().getRDDStorageInfo()
        }
        assert examples.batches.id() not in cached_rdd_ids
        models = (
            [fit.model for fit in fold_fits]
            for fold_fits in fit_all(examples, candidates, folds)
        )
        np.testing.assert_array_equal(
            confusion_matrices,
            [
                compute_confusion_matrices(examples, fold_models, folds)
                for fold_models in models
            ],
        )
