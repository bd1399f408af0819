"""Test that TF-IDF weights are computed in size-limited chunks of text."""

from tests.helpers import assert_same_rows, get_physical_plan, make_text_df
from tonewheel.operators import ngrams, tfidf


def test_chunked_weights_match_vectors_without_scalar_udf(spark, monkeypatch):
    df = make_text_df(
        spark, [None, "", "abcd abc", "zz", "abcde", "bcde bcde", None, "q"]
    )
    vectorizer = tfidf.fit_vectorizer(df, "text")
    expected = [
        (row.id, *entry)
        for row in vectorizer.with_vectors(df, "text", "vector").collect()
        for entry in list(zip(row.vector.indices, row.vector.values)) or [(-1, 0.0)]
    ]
    monkeypatch.setattr(ngrams, "TEXT_BYTES_AT_ONCE", 20)
    weights_df = tfidf.weights(df, "text", "id", vectorizer)
    assert "EvalPython" not in get_physical_plan(weights_df)
    assert_same_rows(weights_df, expected)
