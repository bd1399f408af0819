import math

import numpy as np
import pytest

from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpora import reference_connected_components, add_conflicting_columns
from tonewheel.llm import embeddings, queries


def table(spark, vectors, ids=None):
    rows = list(enumerate(vectors) if ids is None else zip(ids, vectors))
    return spark.createDataFrame(
        rows, "vec_id bigint, embedding array<double>"
    ).coalesce(3)


def brute_force_cosine_groups(matrix: np.ndarray, min_cosine: float) -> list[tuple]:
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (normalized @ normalized.T >= min_cosine) & ~np.eye(
        len(normalized), dtype=bool
    )
    labels = reference_connected_components(
        len(normalized), zip(*np.nonzero(adjacency))
    )
    return [
        (n, int(adjacency[n].sum()), label, label == n)
        for n, label in enumerate(labels)
    ]


@pytest.mark.parametrize("width, min_cosine", [(3, 0.99), (8, 0.9)])
def test_partitioned_search_finds_each_pair_once(
    spark, small_batches, width, min_cosine
):
    rng = np.random.default_rng(width)
    vectors = rng.normal(size=(400, width))
    cluster = vectors[0] + 0.01 * rng.normal(size=(200, width))
    matrix = np.vstack(
        [vectors, cluster, np.repeat(vectors[1:3], 20, axis=0), 3 * vectors[:10]]
    )
    result_df = embeddings.find_near_duplicates(
        table(spark, matrix.tolist()), min_cosine, rows_per_pivot=40, tile_rows=16
    )
    assert_same_rows(result_df, brute_force_cosine_groups(matrix, min_cosine))


def test_handles_edge_case_vectors(spark, no_broadcast):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ] * 2
    pairs = [[1e200, 1e200], [1e-200, 1e-200], [3.0, 1.0, 0.0], [3.0, 0.0, 1.0]]
    result_df = embeddings.find_near_duplicates(
        add_conflicting_columns(table(spark, [*pairs, [1.0], *invalid]))
    )
    expected_matches = [
        (0, 1, 0, True),
        (1, 1, 0, False),
        (2, 1, 2, True),
        (3, 1, 2, False),
    ]
    assert_same_rows(
        result_df, expected_matches + [(n, 0, n, True) for n in range(4, 17)]
    )


def test_handles_duplicate_and_null_ids(spark):
    vectors = [[1.0, 0.0], [1.0, 0.0], [1.0, 0.1], [0.0, 1.0]]
    result_df = embeddings.find_near_duplicates(table(spark, vectors, [5, 5, None, 5]))
    assert_same_rows(
        result_df, [(5, 2, 5, True)] * 2 + [(None, 2, 5, False), (5, 0, 5, True)]
    )


def test_empty_input_returns_no_rows(spark):
    assert embeddings.find_near_duplicates(table(spark, [])).count() == 0


def test_report_matches_brute_force_on_standard_dataset(spark, data_root):
    embeddings_df = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet").orderBy(
        "vec_id"
    )
    matrix = np.array(
        [vector for (vector,) in collect_rows(embeddings_df.select("embedding"))]
    )
    result_df = queries.embedding_duplicates(spark, f"{data_root}/sf0.1")
    assert_same_rows(result_df, brute_force_cosine_groups(matrix, 0.9))
