"""Tests for stratified fold assignment, plus sampling test helpers."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.helpers import collect_rows
from tonewheel.operators.folds import assign_stratified_folds


def repartition_points(points):
    return replace(points, rows=points.rows.repartition(3))


@pytest.fixture(scope="module")
def training_rows(tables):
    """Map each labelled training row's ID to its label and TF-IDF vector."""
    train = [row for row in tables["segmented_comments"] if row["split"] == "train"]
    idf = brute_force.fit_idf([row["comment"] for row in train], 35_000)
    rows = [row for row in train if row["label"] in brute_force.CLASSES]
    vectors = brute_force.tfidf_matrix(
        [row["comment"] for row in rows], idf, sublinear=False
    )
    return {row["row_id"]: (row["label"], vector) for row, vector in zip(rows, vectors)}


def test_folds_are_randomized_by_seed_and_independent_of_data_layout(
    spark, uncoalesced
):
    df = spark.range(2_000).withColumn("label", F.lit("a"))
    folds = dict(collect_rows(assign_stratified_folds(df, "id").drop("label")))
    repartitioned_df = df.orderBy(F.desc("id")).repartition(3)
    assert (
        dict(
            collect_rows(assign_stratified_folds(repartitioned_df, "id").drop("label"))
        )
        == folds
    )
    assert (
        dict(collect_rows(assign_stratified_folds(df, "id", seed=1).drop("label")))
        != folds
    )
    offset_counts = Counter((folds[i + 1] - folds[i]) % 5 for i in range(1_999))
    assert max(offset_counts.values()) < 500
