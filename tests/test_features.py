"""Tests for label encoding, n-grams, TF-IDF vectorizers and sparse matrix operations."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.errors import AnalysisException, PySparkException
from pyspark.ml.classification import NaiveBayes
from pyspark.sql import functions as F

from tests.helpers import (
    to_sparse,
    assert_same_rows,
    collect_sorted_by_id,
    get_physical_plan,
    collect_rows,
    make_text_df,
)
from tonewheel.jobs import features
from tonewheel.learning import sparse
from tonewheel.operators import labels, ngrams, tfidf
from tonewheel.operators.ngrams import NgramConfig
from tonewheel.operators.tfidf import TfidfSettings
from tonewheel.plans import inputs
from tonewheel.sources.model_store import load_classes, load_vectorizer, save_classes
from tonewheel.sources.tables import read_table

TRIGRAMS = TfidfSettings(NgramConfig("char", 3, 3))
CORPUS = ["abcabcd", "abcd", "abc", "xy"]


@pytest.mark.parametrize(
    "sublinear, first", [(True, [0.807868, 0.589363]), (False, [0.850816, 0.525464])]
)
def test_tfidf_weights_match_known_values(spark, sublinear, first):
    corpus_df = make_text_df(spark, CORPUS)
    vectorizer = tfidf.fit_vectorizer(
        corpus_df, "text", replace(TRIGRAMS, sublinear=sublinear)
    )
    assert vectorizer.vocabulary["term"].to_pylist() == ["abc", "bcd"]
    assert vectorizer.vocabulary["idf"].to_pylist() == pytest.approx(
        [1.223144, 1.510826]
    )
    vectors_df = corpus_df.select(
        "id", vectorizer.features(F.col("text")).alias("vector")
    )
    assert "Exchange" not in get_physical_plan(vectors_df)
    actual = [row.vector.toArray() for row in vectors_df.orderBy("id").collect()]
    np.testing.assert_allclose(
        actual, [first, [0.629228, 0.777221], [1, 0], [0, 0]], atol=1e-6
    )


@pytest.mark.parametrize(
    "limits, terms",
    [
        ({"min_df": 1}, ["abc", "bca", "bcd", "cab"]),
        ({"min_df": 0.75}, ["abc"]),
        ({"max_df": 2}, ["bcd"]),
        ({"max_df": 0.75}, ["abc", "bcd"]),
        ({"min_df": 1, "max_terms": 3}, ["abc", "bca", "bcd"]),
    ],
)
def test_vocabulary_respects_document_frequency_and_size_limits(spark, limits, terms):
    vectorizer = tfidf.fit_vectorizer(
        make_text_df(spark, CORPUS), "text", replace(TRIGRAMS, **limits)
    )
    assert vectorizer.vocabulary["term"].to_pylist() == terms


def test_empty_vocabulary_raises(spark):
    with pytest.raises(ValueError, match="vocabulary is empty"):
        tfidf.fit_vectorizer(make_text_df(spark, ["abc", None, ""]), "text")


@pytest.mark.parametrize(
    "grams, terms",
    [
        (NgramConfig("word", 1, 2), ["xe", "xe êm", "êm"]),
        (NgramConfig("char_wb", 4, 4), [" xe ", " êm "]),
    ],
)
def test_vectorizer_with_custom_ngrams_round_trips(spark, tmp_path, grams, terms):
    corpus_df = make_text_df(spark, ["Xe ở êm", "xe\têm", None]).withColumn(
        "split", F.lit("train")
    )
    features.vectorize(corpus_df, str(tmp_path / "new"), TfidfSettings(grams), "text")
    loaded = load_vectorizer(spark, str(tmp_path / "new"))
    assert (loaded.settings, loaded.training_rows) == (TfidfSettings(grams), 3)
    assert loaded.vocabulary["term"].to_pylist() == terms
    weights_df = tfidf.weights(corpus_df, "text", "id", loaded).filter("id = 0")
    assert_same_rows(
        weights_df, [(0, index, len(terms) ** -0.5) for index in range(len(terms))]
    )


def test_loading_missing_vectorizer_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        load_vectorizer(spark, str(tmp_path))


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.lists(st.text("aệ𝐀 ", max_size=7), max_size=3), max_size=6),
    st.integers(1, 4),
)
def test_char_ngrams_match_substrings_regardless_of_chunking(rows, min_n):
    actual = []
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ngrams, "TEXT_BYTES_AT_ONCE", 30)
        batch = pa.array([["skipped"], *rows], pa.list_(pa.string()))[1:]
        for counts, terms in NgramConfig("char", min_n, 4).count(batch):
            actual += [
                np.repeat(terms.to_pylist(), row).tolist()
                for row in counts.to_dense(int)
            ]
    lengths = range(min_n, 5)
    expected = [
        [
            token[i : i + n]
            for token in row
            for n in lengths
            for i in range(len(token) - n + 1)
        ]
        for row in rows
    ]
    assert list(map(sorted, actual)) == list(map(sorted, expected))


def test_vocabulary_join_matches_in_memory_vectorizer(spark, data_dir, monkeypatch):
    corpus_df = read_table(spark, data_dir, "segmented_comments")
    tfidf_settings = TfidfSettings(max_terms=500)
    vocabulary_table = tfidf.fit_vocabulary_table(corpus_df, "comment", tfidf_settings)
    vectorizer = tfidf.fit_vectorizer(corpus_df, "comment", tfidf_settings)
    monkeypatch.setattr(tfidf, "MAX_TERMS", 499)
    joined_df = tfidf.compute_weights_from_table(
        corpus_df, "comment", "row_id", vocabulary_table, tfidf_settings
    )
    assert "Join" in get_physical_plan(joined_df)
    assert_same_rows(
        joined_df, tfidf.weights(corpus_df, "comment", "row_id", vectorizer)
    )


def test_approx_vocabulary_stays_accurate_when_sketches_overflow(spark, medium_dir):
    corpus_df = inputs.segmented_comments(spark, medium_dir)
    tfidf_settings = TfidfSettings(max_terms=200)
    exact, approx = (
        {
            row["term"]: row
            for row in fit(corpus_df, "comment", tfidf_settings).vocabulary.to_pylist()
        }
        for fit in (tfidf.fit_vectorizer, tfidf.fit_approx_vectorizer)
    )
    assert len(approx) == 200
    matched_count = sum(
        row["total_count"] for term, row in approx.items() if exact.get(term) == row
    )
    assert matched_count >= 0.98 * sum(row["total_count"] for row in exact.values())


def test_vectors_are_compatible_with_mllib(spark):
    corpus_df = make_text_df(spark, ["xe đẹp", "xe xấu"] * 3).withColumn(
        "label", F.col("id") % 2
    )
    vectorizer = tfidf.fit_vectorizer(corpus_df, "text")
    vectors_df = corpus_df.withColumn("features", vectorizer.features(F.col("text")))
    assert (
        collect_sorted_by_id(
            NaiveBayes().fit(vectors_df).transform(vectors_df), "prediction"
        )
        == [0, 1] * 3
    )


def test_classes_round_trip_and_strict_encoding_rejects_unseen_labels(spark, tmp_path):
    train_df = make_text_df(spark, ["b", "B", "b", None, "á"]).withColumnRenamed(
        "text", "label"
    )
    save_classes(spark, labels.fit_classes(train_df), str(tmp_path))
    classes = load_classes(spark, str(tmp_path))
    assert labels.class_names(classes) == ("B", "b", "á")
    assert collect_sorted_by_id(
        labels.encode(train_df, classes, strict=True), "label_index"
    ) == [1, 0, 1, None, 2]
    with pytest.raises(PySparkException, match="unseen label: b "):
        collect_rows(labels.encode(train_df.replace("b", "b "), classes, strict=True))


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    *2
    * [
        arrays(
            float, st.tuples(st.integers(0, 6), st.just(5)), elements=st.integers(-1, 2)
        )
    ],
    st.sampled_from([1, 12]),
    st.sampled_from([0, 0.3, 1]),
)
def test_sparse_arithmetic_matches_dense(left, right, num_columns, density_threshold):
    matrix = to_sparse(left)
    rng = np.random.default_rng(0)
    weights = rng.random((5, num_columns))
    gradients = rng.random((len(left), num_columns))
    np.testing.assert_allclose(matrix @ weights, left @ weights, atol=1e-12)
    np.testing.assert_allclose(
        matrix.transposed_times(gradients), left.T @ gradients, atol=1e-12
    )
    np.testing.assert_array_equal(
        matrix[np.arange(len(left))[::-2]].to_dense(), left[::-2]
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(sparse, "DENSE_PAIR_SHARE", density_threshold)
        patch.setattr(sparse, "EXPANDED_PAIRS", 7)
        np.testing.assert_allclose(
            matrix.dot_products(to_sparse(right)), left @ right.T
        )
