"""Read and write Parquet tables and small JSON documents on any Spark-supported file system."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tonewheel.runtime import (
    run_concurrently,
    resolve_hadoop_path,
    create_local_dataframe,
    spread,
)
from tonewheel.sources.replacing import write_table


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and distribute its rows across all cores for CPU-heavy text processing."""
    return spread(read_table(spark, data_dir, name))


def read_or_empty(
    spark: SparkSession, path: str, schema: str, partition_glob: str = ""
) -> DataFrame:
    """Read a Parquet table with the given schema, or return an empty DataFrame if it is missing.

    Pass ``partition_glob`` to read only the matching partitions and avoid listing the others.
    """
    reader = spark.read.schema(schema).option("basePath", path)
    try:
        return reader.parquet(f"{path}/{partition_glob}").to(StructType.fromDDL(schema))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema).limit(0)


def store(
    df: DataFrame,
    folder: str,
    name: str,
    *partition_by: str,
    options: Mapping | None = None,
) -> DataFrame:
    """Write ``df`` as the table ``name`` under ``folder`` and return the stored table.

    A rerun overwrites the table and keeps the previous version under ``_replaced``. The rest of
    the folder is unaffected.
    """
    writer = df.write.partitionBy(*partition_by).options(**options or {})
    path = write_table(df.sparkSession, writer.parquet, folder, name)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored_df.to(df.schema.toNullable()) if partition_by else stored_df


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write independent tables concurrently and return the stored tables by name."""
    spark = next(iter(tables.values())).sparkSession
    write_tasks = (partial(store, df, folder, name) for name, df in tables.items())
    return dict(zip(tables, run_concurrently(spark, write_tasks)))


def write_rows(
    spark: SparkSession, arrow_table: pa.Table, folder: str, name: str
) -> DataFrame:
    """Write a small Arrow table as a single Parquet file."""
    return store(spark.createDataFrame(arrow_table).coalesce(1), folder, name)


def write_records(
    spark: SparkSession, rows: Iterable[Sequence], schema: str, folder: str, name: str
) -> DataFrame:
    """Write a small collection of tuples as a single Parquet file."""
    return store(create_local_dataframe(spark, rows, schema).coalesce(1), folder, name)


def copy_folder(spark: SparkSession, source: str, target: str) -> None:
    """Copy a small folder, such as a saved model, to a path that does not exist yet."""
    fs, target_path = resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    copy = spark._jvm.org.apache.hadoop.fs.FileUtil.copy
    copy(*resolve_hadoop_path(spark, source), fs, target_path, False, fs.getConf())


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, qualified_path = resolve_hadoop_path(spark, path)
    return fs.exists(qualified_path)


def has_document(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether :func:`write_document` has finished writing the named document."""
    path = f"{folder}/{name}"
    return exists(spark, path) and bool(spark.read.text(path).inputFiles())


def write_document(
    spark: SparkSession, content: Mapping[str, Any], folder: str, name: str
) -> None:
    """Write settings or metadata as one line of JSON."""
    json_df = spark.range(1, numPartitions=1).select(F.lit(json.dumps(content)))
    write_table(spark, json_df.write.text, folder, name)


def read_document(spark: SparkSession, folder: str, name: str) -> dict[str, Any]:
    """Read a JSON document written by :func:`write_document`."""
    return json.loads(spark.read.text(f"{folder}/{name}").first().value)
