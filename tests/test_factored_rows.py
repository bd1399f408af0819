"""Tests that factoring rows preserves matrix products and models while storing far fewer entries."""

import numpy as np
import pyarrow as pa
import pytest

from tests.test_many_rows import force_large_dataset_path
from tonewheel.jobs.train import Experiment
from tonewheel.learning import factored
from tonewheel.learning.factored import FactoredRows
from tonewheel.learning.parameters import Logistic, Svm
from tonewheel.learning.selection import fit_all
from tonewheel.operators.ngrams import NgramConfig
from tonewheel.operators.tfidf import TfidfSettings, Vectorizer

# Synthetic comments.
WORDS = ["xe", "xem", "rất", "đẹp", "động_cơ", "ồn", "tiết_kiệm", "aaaaaaa", "😀😀"]
TEXTS = [
    "",
    *(" ".join(np.random.default_rng(n).choice(WORDS, n % 23)) for n in range(88)),
    "",
]


def tokenize_texts(texts, grams=NgramConfig()):
    tokenizers = {
        "char": lambda t: [t],
        "char_wb": lambda t: [f" {word} " for word in t.split()],
    }
    return pa.array(
        map(tokenizers.get(grams.analyzer, str.split), texts), pa.list_(pa.string())
    )


def make_vectorizer(settings=TfidfSettings(), share=1.0):
    """Build a vectorizer from a sampled fraction of the n-grams plus one term too short to be an n-gram."""
    ((_, all_terms),) = settings.grams.count(tokenize_texts(TEXTS, settings.grams))
    rng = np.random.default_rng(0)
    terms = sorted(
        {"x", *(term for term in all_terms.to_pylist() if rng.random() < share)}
    )
    return Vectorizer(
        pa.table({"term": terms, "idf": 1 + rng.random(len(terms))}), settings
    )


def make_examples(spark):
    rows = [
        (row_id, "train", text, "abc"[text.count("xe") % 3])
        for row_id, text in enumerate(TEXTS)
    ]
    corpus_df = spark.createDataFrame(
        rows, ["row_id", "split", "comment", "label"]
    ).coalesce(1)
    experiment = Experiment(
        corpus_df.selectExpr("*", "row_id % 2 own"), make_vectorizer(), tuple("abc")
    )
    return experiment.examples(experiment.folds("own"))


@pytest.mark.parametrize("texts", [TEXTS, ["", "unknown"]], ids=["mixed", "zero rows"])
@pytest.mark.parametrize("sublinear", [True, False])
@pytest.mark.parametrize(
    "grams",
    [NgramConfig(), NgramConfig("char_wb", 2, 6), NgramConfig("word", 1, 3)],
    ids=str,
)
def test_factored_products_match_dense(monkeypatch, grams, sublinear, texts):
    monkeypatch.setattr(factored, "LOOKED_UP_VALUES", 200)
    vectorizer = make_vectorizer(TfidfSettings(grams, sublinear=sublinear), share=0.7)
    tokens = tokenize_texts(texts, grams)
    nesting = vectorizer.nesting
    rng = np.random.default_rng(1)
    rows = FactoredRows.of(map(vectorizer.matrix, (tokens[:1], tokens[1:])), nesting)
    dense = vectorizer.matrix(tokens).to_dense()
    np.testing.assert_allclose(rows.squares, (dense**2).sum(axis=0), rtol=1e-6)
    for num_columns in (1, 3, 10):
        weights, gradients = (
            rng.random((size, num_columns), np.float32) for size in dense.shape[::-1]
        )
        np.testing.assert_allclose(
            rows @ nesting.spread(weights), dense @ weights, rtol=1e-5
        )
        weight_gradients = nesting.gathered(rows.transposed_times(gradients))
        np.testing.assert_allclose(weight_gradients, dense.T @ gradients, rtol=1e-5)


def test_row_stores_only_longest_ngram_per_position():
    vectorizer = make_vectorizer()
    _, residual = vectorizer.nesting.differences(
        vectorizer.matrix(tokenize_texts(["động_cơ"]))
    )
    stored_terms = vectorizer.vocabulary["term"].take(residual.indices).to_pylist()
    assert stored_terms == sorted(["động_", "ộng_c", "ng_cơ", "g_cơ", "_cơ"])
    assert residual.values.tolist() == [1] * 5


def test_factoring_preserves_linear_model_weights(spark, monkeypatch):
    def fit_weights(is_factored):
        with make_examples(spark) as examples:
            assert (
                isinstance(examples.linear_batches.first().matrix, FactoredRows)
                == is_factored
            )
            fits = fit_all(
                examples, [Logistic(max_iterations=5), Svm(max_iterations=5)], [0, 1]
            )
        return np.concatenate(
            [a for fold_fits in fits for fit in fold_fits for a in fit.model.arrays()],
            None,
        )

    force_large_dataset_path(monkeypatch)
    factored_weights = fit_weights(is_factored=True)
    monkeypatch.setattr(Vectorizer, "nesting", None)
    np.testing.assert_allclose(
        factored_weights, fit_weights(is_factored=False), atol=1e-4
    )
