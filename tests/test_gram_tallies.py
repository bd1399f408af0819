"""Tests that n-gram counting is exact and minimizes conversions to strings and JVM rows."""

from collections import Counter
from unittest.mock import Mock

import pyarrow as pa
import pytest

from tests.test_factored_rows import TEXTS, tokenize_texts
from tonewheel.operators import ngrams, tfidf
from tonewheel.operators.ngrams import NgramConfig


def reference_ngrams(tokens, grams):
    sequences, separator = ([tokens], " ") if grams.analyzer == "word" else (tokens, "")
    lengths = range(grams.shortest, grams.longest + 1)
    windows = (
        seq[i : i + n]
        for seq in sequences
        for n in lengths
        for i in range(len(seq) - n + 1)
    )
    return list(map(separator.join, windows))


@pytest.mark.parametrize("key_bits", [0, 63])
@pytest.mark.parametrize(
    "texts", [TEXTS, ["", ""], ["xe", "ô"]], ids=["mixed", "empty", "short"]
)
@pytest.mark.parametrize(
    "grams",
    [
        NgramConfig(),
        NgramConfig("char", 1, 30),
        NgramConfig("char_wb", 2, 6),
        NgramConfig("word", 1, 3),
    ],
    ids=str,
)
def test_frequencies_match_reference(monkeypatch, grams, texts, key_bits):
    monkeypatch.setattr(ngrams, "KEY_BITS", key_bits)
    tokens = tokenize_texts(texts, grams)
    ngrams_by_doc = [
        reference_ngrams(doc_tokens, grams) for doc_tokens in tokens.to_pylist()
    ]
    doc_freqs, total_counts = (
        Counter(g for doc in ngrams_by_doc for g in container(doc))
        for container in (set, list)
    )
    ((terms, *counts),) = grams.frequencies(tokens)
    assert sorted(zip(terms.to_pylist(), *counts)) == sorted(
        (g, doc_freqs[g], total_counts[g]) for g in doc_freqs
    )


def test_each_distinct_ngram_is_looked_up_once(monkeypatch):
    monkeypatch.setattr(
        ngrams.pc, "index_in", lookup_spy := Mock(wraps=ngrams.pc.index_in)
    )
    (counts,) = NgramConfig().count_terms(
        tokenize_texts(["aaaaaa"] * 50), pa.array(["aaa", "aaaaa", "b"])
    )
    assert counts.to_dense().tolist() == [[4, 2, 0]] * 50
    assert len(lookup_spy.call_args.args[0]) == 3


@pytest.mark.parametrize("held, most_rows", [(1_000, 41), (20, 46)])
def test_task_combines_partial_counts_in_bounded_memory(monkeypatch, held, most_rows):
    monkeypatch.setattr(tfidf, "HELD_TALLIES", held)
    counts = {"doc_freq": [1, 1], "total_count": [2, 1]}
    partial_counts = (
        pa.record_batch({"term": ["common", str(n)], **counts}) for n in range(40)
    )
    combined = list(tfidf._combine_partial_counts(partial_counts))
    assert sum(map(len, combined)) <= most_rows and max(map(len, combined)) <= held + 2
    totals = {
        tuple(row.values()) for row in tfidf._sum_term_counts(combined).to_pylist()
    }
    assert totals == {("common", 40, 80), *((str(n), 1, 1) for n in range(40))}
