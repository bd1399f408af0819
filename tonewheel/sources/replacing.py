"""Staged table overwrites that keep a backup of the previous version.

An existing table stays readable until its replacement is fully written, so a failed rerun changes
nothing. The previous version is then archived under ``_replaced``, which Spark's readers skip, for
the folder's owner to restore or delete. An initial write goes directly to the target path, without
a rename.
"""

import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tonewheel.runtime import resolve_hadoop_path, scratch_folder

REPLACED, INCOMING = "_replaced", "_incoming"


def write_table(
    spark: SparkSession, write_fn: Callable[[str], None], folder: str, name: str
) -> str:
    """Write ``<folder>/<name>`` using ``write_fn`` and return that path.

    If the table already exists, write to a staging path first and then swap it in.
    """
    path = f"{folder}/{name}"
    fs, target = resolve_hadoop_path(spark, path)
    if not fs.exists(target):
        write_fn(path)
        return path
    with scratch_folder(spark, INCOMING, folder) as staging_dir:
        write_fn(f"{staging_dir}/{name}")
        _swap_in_staged_paths(spark, staging_dir, folder, [name])
    spark.catalog.refreshByPath(path)
    return path


def replace_partitions(
    df: DataFrame, folder: str, name: str, *partition_by: str
) -> None:
    """Overwrite the partitions present in ``df``, leaving all other partitions unchanged."""
    spark, partitions = df.sparkSession, [name]
    fs, table_path = resolve_hadoop_path(spark, f"{folder}/{name}")
    with scratch_folder(spark, INCOMING, folder) as staging_dir:
        df.write.partitionBy(*partition_by).parquet(f"{staging_dir}/{name}")
        for _ in partition_by:
            partitions = [
                f"{parent}/{child.getPath().getName()}"
                for parent in partitions
                for child in fs.listStatus(
                    resolve_hadoop_path(spark, f"{staging_dir}/{parent}")[1]
                )
                if child.isDirectory()
            ]
        fs.mkdirs(table_path)
        _swap_in_staged_paths(spark, staging_dir, folder, partitions)
    spark.catalog.refreshByPath(f"{folder}/{name}")


class RollingTableWriter:
    """Writer for tables that a streaming run overwrites on every micro-batch.

    Versions written by this instance are deleted when superseded, so backups do not accumulate
    across batches. Tables from a previous run are archived like any other replaced table.
    """

    def __init__(self):
        self._written: set[str] = set()

    def store(self, df: DataFrame, folder: str, name: str) -> DataFrame:
        """Write ``df`` as the Parquet table ``name`` and return the stored table."""
        spark, path = df.sparkSession, f"{folder}/{name}"

        def write_version(output_path: str) -> None:
            df.write.parquet(output_path)
            if output_path != path and path in self._written:
                fs, previous_path = resolve_hadoop_path(spark, path)
                fs.delete(previous_path, True)

        self._written.add(write_table(spark, write_version, folder, name))
        return spark.read.schema(df.schema).parquet(path)


def _swap_in_staged_paths(
    spark: SparkSession, staging_dir: str, folder: str, names: list[str]
) -> None:
    backup_id = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex[:8]}"
    for name in names:
        fs, target = resolve_hadoop_path(spark, f"{folder}/{name}")
        if fs.exists(target):
            _move(spark, f"{folder}/{name}", f"{folder}/{REPLACED}/{backup_id}/{name}")
        _move(spark, f"{staging_dir}/{name}", f"{folder}/{name}")


def _move(spark: SparkSession, source: str, target: str) -> None:
    fs, target_path = resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")
