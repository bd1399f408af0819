import random
import re
from collections import Counter
from itertools import chain, combinations

import numpy as np
import pytest

from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_near_duplicate,
    generate_words,
    reference_connected_components,
    add_conflicting_columns,
)
from tonewheel.llm import jaccard, overlaps, queries
from tonewheel.llm.components import connected_components


def brute_force_jaccard_groups(
    texts: list[str | None], width: int, percent: int
) -> list[tuple]:
    def get_shingles(text: str) -> set:
        words = re.findall(rb"[^ \t-\r]+", text.encode().lower())
        starts = range(max(len(words) - width + 1, 1)) if words else ()
        return {tuple(words[start : start + width]) for start in starts}

    shingle_sets = [get_shingles(text or "") for text in texts]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2)
        if x and 100 * min(len(x), len(y)) >= percent * max(len(x), len(y))
        if 100 * len(x & y) >= percent * len(x | y)
    ]
    labels = reference_connected_components(len(shingle_sets), edges)
    degrees = Counter(chain(*edges))
    return [
        (n, len(shingles), labels[n], degrees[n])
        for n, shingles in enumerate(shingle_sets)
    ]


def make_near_duplicate_corpus() -> list[str | None]:
    """Build a corpus of exact duplicates and near-duplicates above and below each threshold.

    Also includes a chain of overlapping texts and texts that share a common passage.
    """
    base = generate_words(1, 150)
    chain_words = generate_words(2, 400)
    passage = generate_words(3, 60)
    return [
        *EDGE_CASE_TEXTS * 2,
        *("two\twords ", "ONE", "İSTANBUL", "istanbul", "i̇stanbul"),
        *(make_near_duplicate(base, seed, seed % 7) for seed in range(90)),
        *(" ".join(chain_words[start : start + 100]) for start in range(300, 0, -4)),
        *(" ".join(passage + generate_words(100 + seed, seed)) for seed in range(40)),
        *(
            " ".join(generate_words(seed, 4 + seed % 9, vocabulary=2))
            for seed in range(120)
        ),
        *(" ".join(base[:length]) for length in range(1, 25)),
    ]


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80), (1, 50), (2, 100)])
def test_link_documents_matches_brute_force(spark, small_batches, width, percent):
    texts = make_near_duplicate_corpus()
    docs = add_conflicting_columns(make_documents_df(spark, texts))
    result_df = jaccard.link_documents(docs, width, percent / 100, block_rows=16)
    assert_same_rows(result_df, brute_force_jaccard_groups(texts, width, percent))


def test_long_texts_are_compared_without_truncation(spark, no_broadcast):
    words = generate_words(0, 200_000)
    texts = [
        " ".join(words),
        make_near_duplicate(words, 1, 100),
        " ".join(words[:150_000] + generate_words(9, 50_000)),
    ]
    assert_same_rows(
        jaccard.link_documents(make_documents_df(spark, texts)),
        brute_force_jaccard_groups(texts, 5, 80),
    )


def test_deduplication_keeps_one_row_per_group(spark):
    words = generate_words(0, 200)
    other = " ".join(generate_words(1, 200))
    texts = [make_near_duplicate(words, 0, 0)] * 2 + [
        make_near_duplicate(words, 1, 1),
        other,
        other,
        None,
        "",
        "alone",
    ]
    docs = add_conflicting_columns(
        make_documents_df(spark, texts, [4, 4, 7, None, None, 8, 9, 4])
    )
    deduplicated_df = jaccard.deduplicate_documents(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [(4, texts[0]), (None, other), (8, None), (9, ""), (4, "alone")]
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_empty_input_returns_no_rows(spark):
    assert jaccard.deduplicate_documents(make_documents_df(spark, [])).count() == 0


def test_report_matches_brute_force_on_standard_dataset(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet").orderBy("doc_id")
    texts = [text for (text,) in collect_rows(docs.select("text"))]
    assert_same_rows(
        queries.jaccard_groups(spark, medium_dir),
        brute_force_jaccard_groups(texts, 3, 90),
    )


@pytest.mark.parametrize("split", [None, 40])
def test_overlap_counts_match_dense_matrix_product(monkeypatch, split):
    monkeypatch.setattr(overlaps, "PAIRS_PER_STEP", 50)
    monkeypatch.setattr(overlaps, "PANEL_COLUMNS", 16)
    matrix = (
        np.random.default_rng(0).random((100, 400)) < np.geomspace(0.002, 0.9, 400)
    ) * 1
    counts = overlaps.overlap_counts(np.nonzero(matrix)[1], matrix.sum(axis=1), split)
    assert (counts == matrix[:split] @ matrix[split:].T).all()


def test_connected_components_labels_path_and_star_graphs_by_min_node(spark):
    path = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (700, 700),
    ]
    roots_df = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    expected = [(n, 0) for n in range(1, 200)] + [
        (n, 500) for n in (*range(501, 600), 999)
    ]
    assert_same_rows(roots_df, expected)
