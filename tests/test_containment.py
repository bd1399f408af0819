"""Tests that preconditioning with n-gram containment makes linear models converge in fewer passes."""

from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from tests.test_factored_rows import tokenize_texts, make_vectorizer
from tests.test_many_rows import force_large_dataset_path
from tonewheel.jobs.train import Experiment
from tonewheel.learning import grids
from tonewheel.learning.parameters import Logistic
from tonewheel.learning.selection import fit
from tonewheel.operators.ngrams import NgramConfig
from tonewheel.operators.tfidf import TfidfSettings, Vectorizer, fit_vectorizer


@pytest.mark.parametrize(
    "grams, terms, parents, depths",
    [
        (
            NgramConfig(),
            ["abc", "bc", "xyabc", "yabc", "zzabc"],
            [-1, -1, 3, 0, 0],
            [0, 0, 2, 1, 1],
        ),
        (
            NgramConfig("word", 1, 2),
            ["aa", "baa", "cc aa", "cc baa"],
            [-1, -1, 0, 1],
            [0, 0, 1, 1],
        ),
    ],
)
def test_suffixes_returns_expected_parents_and_depths(grams, terms, parents, depths):
    assert [array.tolist() for array in grams.suffixes(terms)] == [parents, depths]


@pytest.mark.parametrize(
    "grams",
    [NgramConfig(), NgramConfig("char_wb", 2, 6), NgramConfig("word", 1, 3)],
    ids=str,
)
def test_inverse_is_symmetric_positive_definite_for_any_counts(grams):
    vectorizer = make_vectorizer(TfidfSettings(grams), share=0.7)
    diagonal = np.random.default_rng(0).choice([0, 1, 1e4], vectorizer.width)
    solve = vectorizer.containment.inverse(diagonal)
    inverse = np.apply_along_axis(solve, 1, np.eye(vectorizer.width))
    np.testing.assert_allclose(inverse, inverse.T, atol=1e-12)
    assert np.linalg.eigvalsh(inverse).min() > 0


def test_containment_reduces_passes_without_worsening_objective(spark, monkeypatch):
    # Synthetic words and comments.
    rng = np.random.default_rng(0)
    words = [
        "".join(rng.choice(list("abcdefgh"), rng.integers(2, 7))) for _ in range(40)
    ]
    word_indices = rng.integers(len(words), size=(6_000, 6))
    logits = rng.normal(size=(len(words), 3))[word_indices].sum(axis=1)
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    texts = [" ".join(row) for row in np.take(words, word_indices)]
    columns = {
        "row_id": range(len(texts)),
        "comment": texts,
        "label": np.take(list("abc"), labels),
    }
    corpus_df = spark.createDataFrame(pa.table(columns)).selectExpr(
        "*", "'train' split"
    )
    vectorizer = fit_vectorizer(corpus_df, "comment")

    def measure_convergence():
        with Experiment(corpus_df, vectorizer, tuple("abc")).examples() as examples:
            batches = examples.linear_batches.collect()

            def aggregate_locally(_, weights, compute):
                return list(
                    map(sum, zip(*(compute(batch, weights) for batch in batches)))
                )

            monkeypatch.setattr(
                grids, "total_with", aggregate_spy := Mock(wraps=aggregate_locally)
            )
            model = fit(examples, Logistic()).model
        true_class_probs = model.scores(vectorizer.matrix(tokenize_texts(texts)))[
            np.arange(len(texts)), labels
        ]
        penalty = np.sum(model.weights[0] ** 2) / 2
        return (
            aggregate_spy.call_count,
            penalty - Logistic.c * np.log(true_class_probs).sum(),
        )

    force_large_dataset_path(monkeypatch)
    passes, objective = measure_convergence()
    monkeypatch.setattr(Vectorizer, "containment", None, raising=False)
    baseline_passes, baseline_objective = measure_convergence()
    assert passes < 0.8 * baseline_passes
    assert objective <= baseline_objective * (1 + Logistic.tolerance)
