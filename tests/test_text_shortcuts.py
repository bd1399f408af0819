"""Tests that the fast paths for noise-free and lowercase text produce the same results."""

from itertools import product

from pyspark.sql import functions as F

from tests.helpers import collect_sorted_by_id, make_text_df
from tonewheel.functions import cleaning, tokens
from tonewheel.functions.characters import build_alternation


def test_text_without_noise_is_scanned_only_once(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "squeeze_repeats", lambda _: F.lit("rescanned"))
    clean = ["xoong?! a-b", "\n\n\n", "", None]
    noisy = ["a!!", "a-_b", "aaa", "👍👍👍"]
    result_df = make_text_df(spark, clean + noisy).withColumn(
        "text", cleaning.squeeze_noise(F.col("text"))
    )
    assert collect_sorted_by_id(result_df) == clean + ["rescanned"] * len(noisy)


def test_stopword_removal_skips_tokenization_for_lowercase_text(spark, monkeypatch):
    monkeypatch.setattr(F, "zip_with", lambda *_: F.array(F.lit("split")))
    filtered_col = tokens.drop_tokens(F.col("text"), F.lit(build_alternation(["là"])))
    result_df = make_text_df(spark, ["là xe  là làm", "Là xe"]).withColumn(
        "text", filtered_col
    )
    assert collect_sorted_by_id(result_df) == ["xe làm", "split"]


def test_fast_and_slow_paths_drop_exactly_the_listed_tokens(spark):
    samples = [
        "".join(chars)
        for length in range(6)
        for chars in product("aB𝐀 \n", repeat=length)
    ]
    for stopwords in ([], ["a", "aa", "ab", "a𝐀"]):
        filtered_col = tokens.drop_tokens(
            F.col("text"), F.lit(build_alternation(stopwords))
        )
        expected_tokens = (
            [t for t in raw.split(" ") if t and t.lower() not in stopwords]
            for raw in samples
        )
        result = collect_sorted_by_id(
            make_text_df(spark, [None, *samples]).withColumn("text", filtered_col)
        )
        assert result == [None, *(" ".join(words).strip() for words in expected_tokens)]
