"""Tests for periodic run detection, using synthetic texts and a brute-force reference."""

import random
import time

import pytest

from tests.helpers import get_physical_plan, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_words,
    add_conflicting_columns,
)
from tonewheel.llm.periodic import RunThreshold, find_runs


def reference_periodic_runs(text, threshold):
    words = [word.decode() for word in (text or "").encode().split()]
    periods = {}
    for lag in range(1, len(words) // 3 + 1):
        mismatches = [i for i in range(len(words) - lag) if words[i] != words[i + lag]]
        for before, after in zip([-1, *mismatches], [*mismatches, len(words) - lag]):
            length = after - before - 1 + lag
            if length >= max(threshold.min_length, threshold.min_repeats * lag):
                periods.setdefault((before + 1, length), lag)
    runs = sorted(
        ((*span, lag) for span, lag in periods.items()), key=lambda run: run[::2]
    )
    dropped = {
        i for start, length, lag in runs for i in range(start + lag, start + length)
    }
    return runs, " ".join(word for i, word in enumerate(words) if i not in dropped)


def collect_periodic_runs(spark, texts, threshold=RunThreshold()):
    rows = sorted(find_runs(make_documents_df(spark, texts), threshold).collect())
    return [([tuple(run) for run in row.runs], row.collapsed) for row in rows]


def generate_nested_repeats(rng, depth):
    if not depth:
        return rng.choices("abc", k=rng.randint(1, 3))
    return [
        w
        for _ in range(2)
        for w in generate_nested_repeats(rng, depth - 1) * rng.randint(1, 4)
    ]


def fibonacci_word(length):
    previous, current = "a", "ab"
    while len(current) < length:
        previous, current = current, current + previous
    return " ".join(current[:length])


@pytest.mark.parametrize(
    "threshold", [RunThreshold(), RunThreshold(1, 3), RunThreshold(9, 5)]
)
def test_nested_and_overlapping_runs_match_reference(spark, small_batches, threshold):
    rng = random.Random(0)
    texts = [
        " ".join(generate_nested_repeats(rng, 1 + n % 4)[:900]) for n in range(120)
    ]
    texts += [" ".join(rng.choices("ab", k=200)), fibonacci_word(700), *EDGE_CASE_TEXTS]
    expected = [reference_periodic_runs(text, threshold) for text in texts]
    assert sum(len(runs) for runs, _ in expected) > 100
    assert collect_periodic_runs(spark, texts, threshold) == expected


def test_min_length_and_min_repeats_are_inclusive(spark):
    def make_text(period, length):
        return " ".join(["intro", *(f"w{i % period}" for i in range(length)), "end"])

    cases = [(1, 24), (7, 24), (8, 24), (9, 27), (16, 48), (17, 51), (500, 1500)]
    texts = [
        make_text(period, length - delta)
        for period, length in cases
        for delta in (0, 1)
    ]
    expected = [
        runs for period, length in cases for runs in ([(1, length, period)], [])
    ]
    assert [runs for runs, _ in collect_periodic_runs(spark, texts)] == expected


def test_words_are_compared_exactly_within_each_document(spark):
    texts = ["go " * 20, "go " * 20, "go\tgo\r\n" * 12, "Go go " * 12, "go\xa0" * 30]
    (first, _), (second, _), *rest = collect_periodic_runs(spark, texts)
    assert first == second == []
    assert rest == [([(0, 24, 1)], "go"), ([(0, 24, 2)], "Go go"), ([], texts[-1])]


def test_long_runs_do_not_take_quadratic_time(spark):
    passage = " ".join(generate_words(1, 50_000))
    texts = ["la " * 200_000 + "end " + "la " * 200_000, " ".join([passage] * 6)]
    start_time = time.monotonic()
    assert collect_periodic_runs(spark, texts) == [
        ([(0, 200_000, 1), (200_001, 200_000, 1)], "la end la"),
        ([(0, 300_000, 50_000)], passage),
    ]
    assert time.monotonic() - start_time < 60


def test_handles_edge_case_inputs(spark):
    docs = make_documents_df(spark, ["ha " * 30, "ha " * 30, None], ids=[1, 1, None])
    result_df = find_runs(
        add_conflicting_columns(docs).withColumn("runs", docs["text"])
    )
    assert collect_rows(result_df.select("doc_id", "collapsed")) == [
        (1, "ha"),
        (1, "ha"),
        (None, ""),
    ]
    assert_conflicting_columns_preserved(result_df)
    assert "Exchange" not in get_physical_plan(result_df)
    assert find_runs(docs.limit(0)).collect() == []
    with pytest.raises(ValueError, match="three times"):
        RunThreshold(min_repeats=2)
