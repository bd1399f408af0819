"""Test spelling variant grouping against an all-pairs reference. The misspellings are synthetic."""

import random
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    add_conflicting_columns,
)
from tonewheel.llm import spelling
from tonewheel.llm.spelling import SortedWords, count_words, group_variants


def is_one_edit_apart(left, right):
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(left, right)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def reference_spelling_groups(counts):
    neighbours = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    candidates = {
        word: min(neighbours[word], key=lambda w: (-counts[w], w))
        for word in counts
        if neighbours[word]
    }
    parents = {
        word: parent
        for word, parent in candidates.items()
        if counts[parent] >= 5 * counts[word]
    }

    def find_root(word):
        return find_root(parents[word]) if word in parents else word

    return [
        (
            word,
            parents.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(parents.get(word)),
        )
        for word, n in counts.items()
    ]


def vocabulary(spark, rows):
    return spark.createDataFrame(list(rows), "word string, n bigint").coalesce(2)


@given(st.sets(st.text("ab🙂", max_size=5)), st.text("ab🙂", max_size=5))
def test_scan_finds_exactly_the_words_at_edit_distance_one(words, query):
    assert list(SortedWords(words).near(query)) == sorted(
        w for w in words if is_one_edit_apart(w, query)
    )


def test_scan_reuses_dp_rows_and_prunes_non_matching_ranges(monkeypatch):
    words = SortedWords(map("".join, product("abcdefgh", repeat=5)))
    calls = []
    next_band = spelling._next_band
    monkeypatch.setattr(
        spelling, "_next_band", lambda *args: calls.append(args) or next_band(*args)
    )
    assert len(list(words.near("badge"))) == 5 * 7
    assert len(calls) < len(words.words) / 20


@pytest.mark.parametrize("list_words", [spelling.BUCKET_WORDS, 6])
def test_variant_groups_match_brute_force(
    spark, small_batches, no_broadcast, list_words
):
    rng = random.Random(0)
    words = {"".join(rng.choices("abÿ", k=rng.randint(0, 8))) for _ in range(900)}
    counts = {word: 5 ** rng.choice([0, 0, 0, 1, 1, 2, 3, 4]) for word in sorted(words)}
    expected = reference_spelling_groups(counts)
    assert any(parent and parent != root for _, parent, root, *_ in expected)
    result = group_variants(vocabulary(spark, counts.items()), list_words=list_words)
    assert_same_rows(result, expected)


def test_bucket_size_is_bounded_for_words_with_long_common_prefix(spark):
    words = [
        ("international" + "".join(suffix), 9)
        for suffix in product("abcdefgh", repeat=4)
    ]
    bucketed = spelling._assign_buckets(vocabulary(spark, words), 100)
    assert bucketed.groupBy("list").count().agg(F.max("count")).first()[0] <= 100


def test_parents_ties_and_roots_match_hand_computed_values(spark):
    counts = {
        "colour": 500,
        "dolour": 500,
        "olour": 100,
        "olur": 20,
        "lur": 4,
        "lura": 1,
        "x": 3,
    }
    assert_same_rows(
        group_variants(vocabulary(spark, counts.items())),
        [
            ("colour", None, "colour", 500, 2, None),
            ("dolour", None, "dolour", 500, 2, None),
            ("olour", "colour", "colour", 100, 3, 500),
            ("olur", "olour", "colour", 20, 2, 100),
            ("lur", "olur", "colour", 4, 2, 20),
            ("lura", None, "lura", 1, 1, None),
            ("x", None, "x", 3, 0, None),
        ],
    )


def test_count_words_splits_on_non_letters_and_lowercases_only_ascii(spark):
    long_word = "ab" * 100_000
    texts = [
        "ÉCLAIR éclair,Éclair short",
        f"Strasse1straße {long_word}_{long_word}c",
        *EDGE_CASE_TEXTS,
    ] * 2
    docs = add_conflicting_columns(
        make_documents_df(spark, [*texts, "seldom"], ids=[None, 1] * len(texts))
    )
    word_counts = count_words(docs.withColumn("run", F.lit(1)), min_count=2)
    expected = {
        "Éclair": 4,
        "éclair": 2,
        "strasse": 2,
        "straße": 2,
        long_word: 2,
        long_word + "c": 2,
    }
    expected |= {"stanbul": 2, "endoftext": 2}
    assert_same_rows(word_counts, expected.items())
    variant_lengths = (
        group_variants(word_counts).filter("n_near = 1").select(F.length("word"))
    )
    assert_same_rows(variant_lengths, [(6,), (6,), (200_000,), (200_001,)])


def test_group_variants_handles_edge_cases(spark):
    rows = [
        ("banana", 3),
        ("banana", 2),
        ("banan", 1),
        (None, 7),
        ("bananas", None),
        ("bnana", 0),
    ]
    expected = [
        ("banana", None, "banana", 5, 1, None),
        ("banan", "banana", "banana", 1, 1, 5),
    ]
    assert_same_rows(
        group_variants(add_conflicting_columns(vocabulary(spark, rows))), expected
    )
    assert group_variants(count_words(make_documents_df(spark, []))).collect() == []
    with pytest.raises(ValueError, match="circles"):
        group_variants(vocabulary(spark, rows), dominance=1)
