"""Test helpers for building inputs, comparing results and inspecting query plans."""

import math
from collections.abc import Iterable
from contextlib import contextmanager

import numpy as np
from pyspark.sql import DataFrame

from tonewheel.learning.sparse import SparseRows


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows match in any order, with a float tolerance to allow for summation order."""

    def sort_rows(rows) -> list[tuple]:
        rows = collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows)
        return sorted(
            rows, key=lambda row: [(value is not None, value) for value in row]
        )

    def is_close(left, right) -> bool:
        if isinstance(left, float) and right is not None:
            return math.isclose(left, right, rel_tol=1e-7, abs_tol=1e-9)
        return left == right

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        matches = len(row) == len(expected_row) and all(
            map(is_close, row, expected_row)
        )
        assert matches, f"{row!r:.500} != {expected_row!r:.500}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def setting(spark, key: str, value):
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


def simulate_executor_loss(spark) -> None:
    """Drop all cached blocks and shuffle outputs to simulate losing every executor."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def lines(spark, *texts: str) -> DataFrame:
    rows = [(line_no, "main", text) for line_no, text in enumerate(texts)]
    return spark.createDataFrame(
        rows, "line_no bigint, list_name string, line_text string"
    )


def make_text_df(spark, values: Iterable[str | None]) -> DataFrame:
    return spark.createDataFrame(
        list(enumerate(values)), "id bigint, text string"
    ).coalesce(2)


def to_sparse(dense: np.ndarray) -> SparseRows:
    rows, columns = np.nonzero(dense)
    return SparseRows.from_entries(rows, columns, dense[rows, columns], *dense.shape)


def collect_sorted_by_id(df: DataFrame, column: str = "text") -> list:
    return [value for _, value in sorted(collect_rows(df.select("id", column)))]
