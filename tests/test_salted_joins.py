"""Tests for hot-key replication and broadcast prevention in salted joins."""

from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, get_physical_plan
from tonewheel.operators import lookups


def make_join_inputs(spark):
    key = F.when(F.col("id") < 2_000, 0).when(F.col("id") < 2_090, F.col("id") - 2_000)
    lookup_df = spark.range(100).select(
        (F.col("id") % 50).alias("key"), F.col("id").alias("value")
    )
    return spark.range(2_100).withColumn("key", key), lookup_df


def test_replicated_table_is_not_broadcast(spark):
    assert "Broadcast" not in get_physical_plan(
        lookups.salted_join(*make_join_inputs(spark), "key", F.col("id"))
    )


def test_salting_only_hot_keys_matches_unsalted_join(spark, monkeypatch):
    monkeypatch.setattr(lookups, "HOT_KEYS", 1)
    skewed_df, lookup_df = make_join_inputs(spark)
    hot_keys = lookups.find_hot_keys(skewed_df, "key")
    assert hot_keys == [0]
    joined_df = lookups.salted_join(
        skewed_df, lookup_df, "key", F.col("id"), "left", hot_keys
    )
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", "left"))
