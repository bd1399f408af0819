"""Tests that partial sums are merged on executors, so the driver receives a single result."""

import operator

import pytest
from pyspark import TaskContext

from tonewheel.learning.examples import total


def test_partial_sums_are_not_merged_on_driver(spark):
    def add_on_executor(left, right):
        assert TaskContext.get()
        return left + right

    numbers_rdd = spark.sparkContext.parallelize(range(12), 6)
    assert total(numbers_rdd, lambda n: [n, 1], add_on_executor) == [66, 12]


@pytest.mark.parametrize("lanes", [1, 2])
def test_tree_aggregation_preserves_order_across_lanes_and_empty_partitions(
    spark, lanes
):
    letters_rdd = spark.sparkContext.parallelize("abcdefgh", 20)
    totals = total(
        letters_rdd, lambda letter: [letter, letter.upper(), 1], operator.add, lanes
    )
    assert totals == ["abcdefgh", "ABCDEFGH", 8]
