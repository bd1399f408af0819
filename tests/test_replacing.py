"""Tests for overwriting existing tables in an output directory."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, collect_rows
from tonewheel.sources.csv_files import store_csv
from tonewheel.sources.replacing import RollingTableWriter, replace_partitions
from tonewheel.sources.tables import read_document, store, write_document


def table(spark, *rows):
    return spark.createDataFrame(list(rows), "id bigint, split string").coalesce(1)


def list_names(directory) -> set[str]:
    return {path.name for path in directory.iterdir()}


def read_files(directory) -> dict:
    files = (path for path in directory.rglob("*") if path.is_file())
    return {path.relative_to(directory): path.read_bytes() for path in files}


@pytest.mark.parametrize("write", [store, store_csv])
def test_overwrite_replaces_table_and_backs_up_existing_files(spark, tmp_path, write):
    write(table(spark, (1, "train"), (2, "stale")), str(tmp_path), "rows", "split")
    assert list_names(tmp_path) == {"rows"}
    (tmp_path / "rows/notes.txt").write_text("put here by hand")
    original_files = read_files(tmp_path / "rows")

    stored_df = write(table(spark, (3, "train")), str(tmp_path), "rows", "split")
    assert collect_rows(stored_df) == [(3, "train")]
    assert list_names(tmp_path) == {"rows", "_replaced"}
    assert [read_files(backup) for backup in tmp_path.glob("_replaced/*/rows")] == [
        original_files
    ]


def test_failed_overwrite_leaves_files_unchanged(spark, tmp_path):
    stored_df = store(table(spark, (1, "train")), str(tmp_path), "rows")
    original_files = read_files(tmp_path)
    failing_df = stored_df.withColumn(
        "id", F.raise_error(F.col("split")).cast("bigint")
    )
    with pytest.raises(SparkRuntimeException):
        store(failing_df, str(tmp_path), "rows")
    assert read_files(tmp_path) == original_files and list_names(tmp_path) == {"rows"}


def test_can_overwrite_cached_source_table(spark, tmp_path):
    cached_df = store(table(spark, (1, "train")), str(tmp_path), "rows").cache()
    assert cached_df.count() == 1
    updated_df = store(
        cached_df.withColumn("id", F.col("id") + 1), str(tmp_path), "rows"
    )
    assert collect_rows(updated_df) == [(2, "train")]
    cached_df.unpersist()


def test_document_backups_sort_chronologically(spark, tmp_path):
    for version in range(3):
        write_document(spark, {"version": version}, str(tmp_path), "steps/manifest")
    version_dirs = [*sorted(tmp_path.glob("_replaced/*")), tmp_path]
    documents = [
        read_document(spark, str(path), "steps/manifest") for path in version_dirs
    ]
    assert documents == [{"version": version} for version in range(3)]


def test_overwrites_only_partitions_present_in_input(spark, tmp_path):
    def write_batch(batch_no: int, *rows) -> None:
        batch_df = table(spark, *rows).withColumn("batch_no", F.lit(batch_no))
        replace_partitions(batch_df, str(tmp_path), "rows", "split", "batch_no")

    write_batch(0, (1, "a/b: 50%"), (2, None))
    write_batch(1, (3, "a/b: 50%"))
    write_batch(1, (4, "a/b: 50%"), (5, "val"))
    write_batch(2)
    expected = [(1, "a/b: 50%", 0), (2, None, 0), (4, "a/b: 50%", 1), (5, "val", 1)]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/rows"), expected)
    (backup,) = tmp_path.glob("_replaced/*/rows")
    assert collect_rows(spark.read.parquet(str(backup))) == [(3, "a/b: 50%", 1)]


def test_rolling_writer_discards_only_versions_from_current_run(spark, tmp_path):
    for versions in ([1, 2, 3], [4, 5, 6]):
        writer = RollingTableWriter()
        for version in versions:
            stored_df = writer.store(
                table(spark, (version, "val")), str(tmp_path), "totals"
            )
    assert collect_rows(stored_df) == [(6, "val")]
    (backup,) = tmp_path.glob("_replaced/*/totals")
    assert collect_rows(spark.read.parquet(str(backup))) == [(3, "val")]
