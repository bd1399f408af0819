"""Tests for saving, loading and updating a vector index."""

import math
import shutil

import numpy as np
import pytest

from tests.helpers import assert_same_rows
from tests.llm.corpora import add_conflicting_columns
from tests.llm.test_vector_index import (
    group_by_query,
    make_clustered_vectors,
    brute_force_search,
    recall,
    table,
)
from tonewheel.llm import centroids
from tonewheel.llm.index_store import load_index, save_index
from tonewheel.llm.vector_index import IndexConfig, build_index

SCHEMA = "vec_id bigint, embedding array<float>"


def test_copied_index_matches_original_and_partial_copy_is_rejected(
    spark, tmp_path, uncoalesced
):
    df = table(spark, make_clustered_vectors(1_200, 20))
    index = build_index(df, IndexConfig(list_size=32))
    query_df = df.filter("vec_id % 20 = 0")
    save_index(index, str(tmp_path), "original")
    shutil.copytree(tmp_path / "original", tmp_path / "copy")
    copy = load_index(spark, str(tmp_path), "copy")
    assert copy.layout == index.layout and np.array_equal(
        copy.graph.edges, index.graph.edges
    )
    assert group_by_query(copy.search(query_df, ratio=1.05)) == group_by_query(
        index.search(query_df, ratio=1.05)
    )

    ignore_last_part = shutil.ignore_patterns(
        max(tmp_path.glob("copy/postings/part-*")).name
    )
    shutil.copytree(tmp_path / "copy", tmp_path / "partial", ignore=ignore_last_part)
    with pytest.raises(ValueError, match="of its .* postings"):
        load_index(spark, str(tmp_path), "partial")


def test_update_upserts_and_deletes_vectors(spark, tmp_path):
    # The new vectors come from clusters that were not in the centroids' training data.
    old = make_clustered_vectors(1_500, 20)
    new = make_clustered_vectors(2_000, 10, seed=1)
    save_index(build_index(table(spark, old)), str(tmp_path), "index")
    deletes_df = spark.createDataFrame(
        [(vec_id, None) for vec_id in range(100)], SCHEMA
    )
    changes_df = table(spark, new).filter("vec_id >= 1400").union(deletes_df)
    save_index(
        load_index(spark, str(tmp_path), "index").updated(changes_df),
        str(tmp_path),
        "index",
    )

    index = load_index(spark, str(tmp_path), "index")
    vectors = np.vstack([old[:1400], new[1400:]])
    query_df = table(spark, vectors).filter("vec_id >= 100 AND vec_id % 20 = 0")
    expected = brute_force_search(np.arange(100, 2_000), vectors[100:])
    assert group_by_query(index.search(query_df, ratio=math.inf)) == expected
    assert recall(group_by_query(index.search(query_df)), expected) >= 0.95


def test_update_handles_edge_cases(spark):
    df = spark.createDataFrame(
        [(0, [1.0, 2.0]), (1, [3.0, 0.0]), (2, [0.0, 1.0])], SCHEMA
    )
    index = build_index(df)
    query_df = df.filter("vec_id = 0")
    changes = [
        (None, [9.0, 9.0]),
        (1, [math.nan, 1.0]),
        (3, [5.0]),
        (3, [5.0]),
        (3, None),
        (4, []),
    ]
    updated_index = index.updated(
        add_conflicting_columns(spark.createDataFrame(changes, SCHEMA))
    )
    assert_same_rows(
        updated_index.search(query_df, ratio=1), [(0, 1, 3, 5.0), (0, 2, 2, 2.0)]
    )
    assert_same_rows(index.updated(df.limit(0)).postings, index.postings)
    with pytest.raises(ValueError, match="at most 2 components"):
        index.updated(spark.createDataFrame([(5, [1.0, 1.0, 1.0])], SCHEMA))


def test_high_dimensional_vectors_reduce_sample_size_but_are_all_indexed(
    spark, monkeypatch
):
    samples = []
    original_fit = centroids.balanced_centroids
    monkeypatch.setattr(
        centroids,
        "balanced_centroids",
        lambda *args: samples.append(args[0]) or original_fit(*args),
    )
    index = build_index(
        table(spark, make_clustered_vectors(2_000, 20)),
        IndexConfig(max_sample_values=24 * 200),
    )
    assert 150 < len(samples[0]) <= 200 and index.graph.residents.sum() == 2_000
