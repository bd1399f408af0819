"""Test the vector index against brute-force inner product search."""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpora import add_conflicting_columns
from tests.test_runtime import simulate_executor_loss
from tonewheel.llm import centroids, queries, vector_index
from tonewheel.llm.centroids import CentroidGraph
from tonewheel.llm.vector_index import IndexConfig, build_index


def table(spark, vectors):
    arrow_table = pa.table(
        {"vec_id": np.arange(len(vectors)), "embedding": list(vectors)}
    )
    return spark.createDataFrame(arrow_table)


def brute_force_search(ids, vectors, k=20):
    neighbours = {}
    for query_idx in np.flatnonzero(ids % 20 == 0):
        scores = (vectors.astype(float) * vectors[query_idx]).sum(axis=1)
        top_k = [idx for idx in np.lexsort((ids, -scores)) if idx != query_idx][:k]
        neighbours[ids[query_idx]] = list(zip(ids[top_k], scores[top_k]))
    return neighbours


def group_by_query(result):
    neighbours = defaultdict(list)
    for query_id, rank, vec_id, score in sorted(collect_rows(result)):
        neighbours[query_id].append((vec_id, score))
        assert rank == len(neighbours[query_id])
    return neighbours


def recall(actual, expected):
    assert {key: len(set(hits)) for key, hits in actual.items()} == dict.fromkeys(
        expected, 20
    )
    return np.mean(
        [
            len(set(actual[key]) & set(hits)) / len(hits)
            for key, hits in expected.items()
        ]
    )


def make_clustered_vectors(size, num_clusters, seed=0):
    rng = np.random.default_rng(seed)
    points = rng.normal(size=(num_clusters, 24))[rng.integers(num_clusters, size=size)]
    points += 0.3 * rng.normal(size=points.shape)
    return np.float32(points / np.linalg.norm(points, axis=1, keepdims=True))


def test_report_meets_recall_target_with_exact_scores(spark, data_root):
    input_dir = data_root / "sf0.1"
    embeddings = pq.read_table(input_dir / "embeddings.parquet")
    vectors = np.array(embeddings["embedding"].to_pylist(), np.float32)
    result = queries.nearest_embeddings(spark, str(input_dir))
    assert result.columns == ["query_id", "rank", "vec_id", "score"]
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert (
        recall(
            group_by_query(result),
            brute_force_search(embeddings["vec_id"].to_numpy(), vectors),
        )
        >= 0.95
    )


def test_clustered_search_probes_few_lists_and_calibration_generalises(spark):
    vectors = make_clustered_vectors(12_000, 150)
    df = table(spark, vectors)
    index = build_index(df)
    query_df = df.filter("vec_id % 20 = 0")
    pruning = index.calibrate(query_df, max_queries=100)
    actual = group_by_query(index.search(query_df, ratio=pruning.ratio))
    assert (
        pruning.recall >= 0.96
        and recall(actual, brute_force_search(np.arange(12_000), vectors)) > 0.93
    )

    points = np.pad(vectors[::20], [(0, 0), (0, 1)])
    _, probed_lists = index.graph.select(
        points, vector_index.EXTRA_CANDIDATES * 21, pruning.ratio
    )
    assert index.list_sizes[probed_lists].sum() < 0.05 * len(points) * len(vectors)
    replica_counts = dict(collect_rows(index.postings.groupBy(F.size("lists")).count()))
    assert (
        sum(replica_counts.values()) == 12_000
        and min(replica_counts) == 1 < max(replica_counts) <= IndexConfig.max_copies
    )


def test_search_ranks_by_inner_product_rather_than_distance(spark):
    vectors = make_clustered_vectors(3_000, 30) * np.random.default_rng(1).lognormal(
        size=(3_000, 1)
    )
    df = table(spark, vectors)
    index = build_index(df, IndexConfig(max_sample=500))
    actual = group_by_query(index.search(df.filter("vec_id % 20 = 0")))
    assert recall(actual, brute_force_search(np.arange(3_000), vectors)) >= 0.95


def test_duplicate_vectors_span_shards_and_ties_break_by_lowest_id(
    spark, monkeypatch, small_batches
):
    monkeypatch.setattr(vector_index, "SHARD_VALUES", 24 * 90)
    vectors = make_clustered_vectors(900, 10)
    vectors[::3] = vectors[0]
    df = table(spark, vectors)
    expected = brute_force_search(np.arange(900), vectors)
    index = build_index(df)
    query_df = df.filter("vec_id % 20 = 0")
    assert index.list_sizes.max() > 3 * 90
    assert group_by_query(index.search(query_df, ratio=math.inf)) == expected
    pruned_result = group_by_query(index.search(query_df, ratio=1))
    assert all(pruned_result[key] == expected[key] for key in range(0, 900, 60))
    assert {len(hits) for hits in pruned_result.values()} == {20}


def test_search_recovers_from_executor_loss(spark):
    df = table(spark, make_clustered_vectors(600, 10))
    result = build_index(df).search(df.filter("vec_id % 20 = 0"), ratio=1.1)
    expected = collect_rows(result)
    simulate_executor_loss(spark)
    assert_same_rows(result, expected)


def test_clusters_are_balanced_on_skewed_data():
    points = np.vstack(
        [make_clustered_vectors(4_000, 1), make_clustered_vectors(2_400, 2_400, seed=1)]
    )
    centroid_vectors = centroids.balanced_centroids(points, 100, seed=0)
    sizes = np.bincount(
        centroids.find_nearest_centroids(points, centroid_vectors, 1)[0][:, 0],
        minlength=100,
    )
    assert np.quantile(sizes, 0.1) > 64 / 2 and sizes.max() < 64 * 2


def test_centroid_graph_selects_lists_within_distance_ratio():
    centroid_vectors, points = np.split(make_clustered_vectors(2_100, 40), [2_000])
    graph = CentroidGraph.of(centroid_vectors, np.full(2_000, 10))
    distances = np.linalg.norm(points[:, None] - centroid_vectors, axis=2)
    expected = set(zip(*np.nonzero(distances <= 1.2 * np.sort(distances)[:, 2:3])))
    assert len(expected ^ set(zip(*graph.select(points, 25, 1.2)))) < 0.02 * len(
        expected
    )
    assert graph.select(points[:2], 10**6, 1.0).shape == (2, 2 * 2_000)


def test_index_handles_edge_case_tables(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        (0, [1.0, 2.0]),
        (1, [3.0]),
        (1, [3.0]),
        (1, [4.0, 4.0]),
        (2, [-1.0, 0.0, 5.0]),
    ]
    rows += [
        (None, [9.0, 9.0]),
        *((20 * (n + 1), vector) for n, vector in enumerate(invalid_vectors)),
    ]
    df = add_conflicting_columns(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    )
    index = build_index(df)
    query_df = df.filter("vec_id % 20 = 0")
    assert_same_rows(index.search(query_df), [(0, 1, 1, 3.0), (0, 2, 2, -1.0)])
    assert index.search(df.limit(0)).collect() == []
    assert build_index(df.limit(0)).search(query_df).collect() == []
