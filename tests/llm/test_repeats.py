import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    write_tables,
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_near_duplicate,
    generate_words,
    add_conflicting_columns,
)
from tonewheel.llm import queries, repeats
from tonewheel.llm.suffix_sort import sort_suffixes
from tonewheel.llm.units import WordUnits


def reference_window_dedup(
    texts: list[str | None], length: int
) -> list[tuple[list, bytes]]:
    """Return each text's removed byte spans and remaining bytes, computed by brute force."""
    encoded = [(text or "").encode() for text in texts]
    windows = [
        [data[n : n + length] for n in range(len(data) - length + 1)]
        for data in encoded
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    results = []
    for data, doc_windows in zip(encoded, windows):
        mask = bytearray(len(data))
        for start, window in enumerate(doc_windows):
            if counts[window] > 1:
                mask[start : start + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", mask)]
        results.append(
            (spans, bytes(byte for byte, removed in zip(data, mask) if not removed))
        )
    return results


def reference_repeated_passages(
    texts: list[str | None], length: int
) -> list[list[tuple[int, int]]]:
    """Return the word spans of each text's repeated passages, computed by brute force."""
    tokenized = [tuple((text or "").encode().split()) for text in texts]
    windows = [
        [words[n : n + length] for n in range(len(words) - length + 1)]
        for words in tokenized
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    results = []
    for words, doc_windows in zip(tokenized, windows):
        mask = bytearray(len(words))
        for start, window in enumerate(doc_windows):
            if counts[window] > 1:
                mask[start : start + length] = b"x" * length
        results.append([match.span() for match in re.finditer(b"x+", mask)])
    return results


def collect_passages(df) -> list[list[tuple[int, int]]]:
    rows = sorted(collect_rows(df.select("doc_id", "passages")), key=lambda row: row[0])
    return [[(span["start"], span["end"]) for span in spans] for _, spans in rows]


def collect_dedup_results(df) -> list[tuple[list, bytes]]:
    rows = sorted(
        collect_rows(df.select("doc_id", "removed", "kept")), key=lambda row: row[0]
    )
    return [
        ([(span["start"], span["end"]) for span in spans], kept)
        for _, spans, kept in rows
    ]


@pytest.mark.parametrize(
    "length, tile_contexts", [(1, 8192), (12, 8192), (12, 4), (40, 3)]
)
def test_substring_dedup_matches_brute_force(
    spark, small_batches, length, tile_contexts
):
    rng = random.Random(length)
    words = generate_words(0, 60)
    passage = "é" * 3 + " ".join(generate_words(1, 9))
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices("ab", k=rng.randrange(90))) for _ in range(40)),
        *(make_near_duplicate(words, seed, seed % 5) for seed in range(25)),
        *(
            f"{' '.join(generate_words(seed, 9))}{passage}{seed * 7919}"
            for seed in range(10, 40)
        ),
        *(
            "z" * length,
            "y" * (length + 1),
            "uvw" * 50,
            "ÄÖ" * length + "Ü",
            "ÄÖ" * length + "ß",
        ),
    ]
    result = repeats.remove_repeats(
        make_documents_df(spark, texts), length, tile_contexts=tile_contexts
    )
    assert collect_dedup_results(result) == reference_window_dedup(texts, length)


def test_min_length_is_exact_and_spans_merge_across_chunks(spark, no_broadcast):
    long_text = " ".join(generate_words(0, 60_000))
    boundary = repeats.CHUNK_BYTES
    texts = [
        long_text,
        f"<{long_text[boundary - 150 : boundary + 250]}>",
        f"<{long_text[1000:1399]}>",
        long_text[-400:],
    ]
    texts += [long_text[5000:5200], long_text[5200:5400]]
    result = collect_dedup_results(
        repeats.remove_repeats(make_documents_df(spark, texts))
    )
    assert result == reference_window_dedup(texts, 400)
    assert [len(spans) for spans, _ in result] == [2, 1, 0, 1, 0, 0]


def test_substring_dedup_handles_edge_case_tables(spark):
    texts = ["repeated row", "repeated row", "other words", "null id here"]
    result = repeats.remove_repeats(
        add_conflicting_columns(make_documents_df(spark, texts, [1, 1, 1, None])), 8
    )
    assert_same_rows(
        result.select("kept"), [(b"",), (b"",), (b"other words",), (b"null id here",)]
    )
    assert_conflicting_columns_preserved(result, "kept", "removed")
    assert repeats.remove_repeats(make_documents_df(spark, [])).count() == 0


@pytest.mark.parametrize(
    "length, tile_contexts", [(1, 8192), (8, 8192), (8, 4), (20, 3)]
)
def test_repeated_passages_match_brute_force(
    spark, small_batches, length, tile_contexts
):
    rng = random.Random(length)
    words = generate_words(0, 60)
    passage = generate_words(1, length)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(rng.choices(["ab", "ba"], k=rng.randrange(50))) for _ in range(30)),
        *(make_near_duplicate(words, seed, seed % 5) for seed in range(25)),
        *(
            sep.join([*generate_words(n, 9), *passage, str(n)])
            for n, sep in enumerate(" \t\n\r\v\f", 10)
        ),
        *(
            " z" * length,
            "y  " * (length + 1),
            "u v w " * 30,
            "Ä ö " * length,
            "ä ö " * length,
        ),
    ]
    docs = make_documents_df(spark, texts)
    result = repeats.remove_repeats(docs, tile_contexts=tile_contexts, min_words=length)
    assert collect_passages(result) == reference_repeated_passages(texts, length)
    assert collect_dedup_results(result) == reference_window_dedup(texts, 400)


def test_passages_merge_across_chunk_boundaries(spark, no_broadcast):
    boundary = repeats.CHUNK_WORDS
    long_doc = generate_words(0, 2 * boundary + 51)
    parts = [
        long_doc,
        long_doc[boundary - 30 : boundary + 70],
        long_doc[1000:1050],
        long_doc[-51:],
    ]
    texts = [
        " ".join(words) for words in [*parts, long_doc[5000:5030], long_doc[5030:5060]]
    ]
    assert len(texts[0]) > repeats.CHUNK_BYTES
    texts.append("".join(long_doc) + " few words")
    result = repeats.remove_repeats(make_documents_df(spark, texts), min_words=51)
    long_doc_spans = [(boundary - 30, boundary + 70), (2 * boundary, 2 * boundary + 51)]
    assert collect_passages(result) == [
        long_doc_spans,
        [(0, 100)],
        [],
        [(0, 51)],
        [],
        [],
        [],
    ]
    assert collect_dedup_results(result) == reference_window_dedup(texts, 400)


def test_passage_detection_handles_edge_cases(spark):
    texts = ["repeated row", "repeated row", "other words", "a repeated row", None]
    docs = add_conflicting_columns(
        make_documents_df(spark, texts, [1, 1, 1, None, None])
    )
    result = repeats.remove_repeats(docs, min_words=2)
    assert_same_rows(
        result.select("passages.start"), [([0],), ([0],), ([],), ([1],), ([],)]
    )
    assert_conflicting_columns_preserved(result, "kept", "removed")
    assert (
        repeats.remove_repeats(make_documents_df(spark, []), min_words=2).count() == 0
    )
    assert "passages" not in repeats.remove_repeats(docs).columns
    with pytest.raises(ValueError, match="min_words"):
        repeats.remove_repeats(docs, min_words=0)


def test_report_flags_passages_over_fifty_words_below_removal_threshold(
    spark, tmp_path
):
    shared = " ".join(generate_words(1, 51))
    shorter = " ".join(generate_words(2, 50))
    assert len(shared.encode()) < 400
    texts = [f"a {shared} b", f"c {shared} d", f"e {shorter} f", f"g {shorter} h", None]
    input_dir = write_tables(tmp_path, documents=make_documents_df(spark, texts))
    report = queries.repeated_passages(spark, input_dir)
    flags = report.select("doc_id", "n_removed", "has_repeats")
    assert_same_rows(flags, [(n, 0, n < 2) for n in range(5)])
    assert_same_rows(
        report.select("doc_id", "n_passage_words"), enumerate([51, 51, 0, 0, 0])
    )


def test_word_hash_uses_every_byte_and_ignores_context():
    words = [
        b"a" * before + b"b" + b"a" * after
        for before in range(20)
        for after in range(20)
    ]
    words += [b"\0" * size for size in range(1, 20)]
    hashes = WordUnits(pa.array([b" ".join(words)])).hashes().tolist()
    assert len(set(hashes)) == len(words)
    assert WordUnits(pa.array(words[::-1])).hashes().tolist() == hashes[::-1]
    assert not len(WordUnits(pa.array([b"", b" "])).hashes())


def test_suffix_sort_detects_hash_collision_and_retries():
    symbols = np.random.default_rng(0).integers(0, 3, (300, 20)).astype(np.int16)
    bounds = np.array([0, 1, 120, 300])
    # With base 1, all prefixes with the same sum collide.
    with pytest.raises(RuntimeError):
        sort_suffixes(symbols, bounds, bases=[1])
    ordered = symbols[
        np.argsort(sort_suffixes(symbols, bounds, bases=[1, 48271]).places)
    ]
    for start, end in zip(bounds, bounds[1:]):
        assert ordered[start:end].tolist() == sorted(symbols[start:end].tolist())


def test_report_matches_brute_force_on_standard_table(spark, data_root):
    input_dir = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{input_dir}/documents.parquet").select("doc_id", "text")
    ids, texts = zip(*collect_rows(docs))
    expected = [
        (
            doc_id,
            size := len(text.encode()),
            size - len(kept),
            len(spans),
            hashlib.sha256(kept).hexdigest(),
        )
        for doc_id, text, (spans, kept) in zip(
            ids, texts, reference_window_dedup(texts, 400)
        )
    ]
    word_counts = [
        sum(end - start for start, end in spans)
        for spans in reference_repeated_passages(texts, 51)
    ]
    expected = [
        (*r, r[2] > 0 or count > 0, count) for r, count in zip(expected, word_counts)
    ]
    assert_same_rows(queries.repeated_passages(spark, input_dir), expected)
