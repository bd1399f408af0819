"""Tests that training passes avoid unnecessary garbage collection and decompression overhead."""

import gc

from tests.test_factored_rows import make_examples
from tests.test_many_rows import force_large_dataset_path
from tonewheel.learning.examples import total


def test_workers_exclude_imported_modules_from_gc(spark):
    def is_tracked_by_gc(_):
        import pyspark

        return [any(obj is vars(pyspark) for obj in gc.get_objects())]

    assert total(spark.sparkContext.parallelize(range(4), 4), is_tracked_by_gc) == [0]


def test_factored_rows_are_cached_deserialized(spark, monkeypatch):
    force_large_dataset_path(monkeypatch)
    with make_examples(spark) as dataset:
        storage_level = dataset.linear_batches.getStorageLevel()
    assert (
        storage_level.deserialized and storage_level.useMemory and storage_level.useDisk
    )
