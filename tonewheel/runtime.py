"""Spark session utilities: shared storage, checkpoints, bounded collects and concurrent jobs."""

import atexit
import math
import re
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
CANCEL_INTERVAL = 0.01
ROWS_PER_TASK = 400_000


def ensure_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, making it the checkpoint directory if unset.

    On a cluster it must be configured in ``spark.checkpoint.dir``. Only local mode falls back
    to a temporary folder, which is deleted when the process exits.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tonewheel-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def make_unique_path(
    spark: SparkSession, purpose: str, parent: str | None = None
) -> str:
    """Return a unique path under ``parent``, which defaults to the shared folder."""
    return f"{parent or ensure_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop file system that Spark uses for ``path``, and the fully qualified path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return fs, fs.makeQualified(hadoop_path)


@contextmanager
def scratch_folder(
    spark: SparkSession, purpose: str, parent: str | None = None
) -> Iterator[str]:
    """Create a uniquely named folder for intermediate tables, and delete it on exit."""
    folder = make_unique_path(spark, purpose, parent)
    fs, path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(path)
    try:
        yield folder
    finally:
        fs.delete(path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder, so that it survives executor loss."""
    ensure_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """:func:`materialize` ``df`` with shuffle file cleanup enabled.

    Otherwise shuffle files are only deleted after garbage collection on the driver, so files
    from consecutive steps accumulate on disk.
    """
    conf = df.sparkSession.conf
    previous = conf.get(SHUFFLE_CLEANUP_KEY)
    conf.set(SHUFFLE_CLEANUP_KEY, True)
    try:
        # A DataFrame captures this setting when it is created.
        df_with_cleanup = df.select("*")
    finally:
        conf.set(SHUFFLE_CLEANUP_KEY, previous)
    return materialize(df_with_cleanup)


def get_core_count(spark: SparkSession) -> int:
    """Return the number of tasks the cluster runs concurrently (its default parallelism)."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan to one partition per core if it has fewer partitions than cores.

    Text processing costs far more per byte than Spark's input split size assumes.
    """
    cores = get_core_count(df.sparkSession)
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def get_default_task_count(spark: SparkSession) -> int:
    """Return a task count that saturates the cluster and is independent of data size."""
    return max(2 * get_core_count(spark), get_shuffle_partitions(spark))


def get_task_count_for_rows(spark: SparkSession, row_count: int) -> int:
    """Return a task count that saturates the cluster and bounds the rows per task."""
    return max(get_default_task_count(spark), math.ceil(row_count / ROWS_PER_TASK))


def repartition_across_cores(
    df: DataFrame, *keys: str, row_count: int = 0
) -> DataFrame:
    """Repartition small but compute-heavy rows into partitions that AQE will not coalesce.

    Given an estimated ``row_count``, the partition count scales up to bound partition size.
    """
    return df.repartition(get_task_count_for_rows(df.sparkSession, row_count), *keys)


def coalesce_for_sketching(df: DataFrame) -> DataFrame:
    """Coalesce input partitions, since each task produces a large sketch that must be merged."""
    return df.coalesce(get_default_task_count(df.sparkSession))


def collect_if_within_limit(df: DataFrame, limit: int) -> pa.Table | None:
    """Collect ``df`` as an Arrow table, or return ``None`` if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).toArrow()
    return rows if len(rows) <= limit else None


def collect_bounded(df: DataFrame, limit: int, description: str) -> pa.Table:
    """Collect ``df`` as an Arrow table, or raise ``ValueError`` if it exceeds ``limit`` rows."""
    rows = collect_if_within_limit(df, limit)
    if rows is None:
        raise ValueError(f"more than {limit:,} {description}")
    return rows


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame in the JVM via Arrow, so that reading it needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]], at_once: int = 6
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def cancelled_after(spark: SparkSession, seconds: float) -> Iterator[None]:
    """Cancel the block's Spark jobs once ``seconds`` have passed, and raise ``TimeoutError``.

    This includes jobs started via :func:`run_concurrently`; the session's other jobs keep running.
    """
    sc = spark.sparkContext
    tag = f"deadline-{uuid.uuid4().hex}"
    stop_event = threading.Event()

    def cancel_on_timeout() -> None:
        wait_seconds = seconds
        # Cancel repeatedly: a fit is a series of short jobs, and only running ones can be cancelled.
        while not stop_event.wait(wait_seconds):
            sc.cancelJobsWithTag(tag)
            wait_seconds = CANCEL_INTERVAL

    watchdog = threading.Thread(target=cancel_on_timeout, daemon=True)
    sc.addJobTag(tag)
    watchdog.start()
    try:
        yield
    except Exception as error:
        if tag in str(error):
            raise TimeoutError(f"cancelled after {seconds:g} seconds") from error
        raise
    finally:
        stop_event.set()
        watchdog.join()
        sc.removeJobTag(tag)
