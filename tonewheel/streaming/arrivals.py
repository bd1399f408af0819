"""File stream sources and micro-batch sinks for Structured Streaming jobs."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

REQUEST_SCHEMA = "request_id bigint, submitted_at timestamp_ntz, model_name string, request_text string"
SCORE_SCHEMA = "score_id bigint, run_name string, comment_id bigint, label int, scores array<double>"


def read_parquet_stream(
    spark: SparkSession, input_dir: str, schema: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream the Parquet files that land in ``input_dir``."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(input_dir)


def replay_table(
    df: DataFrame, schema: str, output: str, batch_count: int = 3
) -> DataFrame:
    """Replay a stored table in micro-batches to backfill or test a streaming job."""
    input_dir = f"{output}/inbox"
    rows_per_file = max(1, math.ceil(df.count() / batch_count))
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(input_dir)
    file_count = len(
        df.sparkSession.read.schema(schema).parquet(input_dir).inputFiles()
    )
    return read_parquet_stream(
        df.sparkSession, input_dir, schema, max(1, file_count // batch_count)
    )


def for_each_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    output: str,
    interval: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a ``foreachBatch`` query that checkpoints to ``<output>/checkpoint``.

    The query triggers every ``interval``, such as ``"1 minute"``. Without an interval, it processes
    all available data and stops. The last batch is retried after a failure, so ``process_batch``
    must be idempotent.
    """
    return _start_query(
        stream_df.writeStream.outputMode(mode).foreachBatch(process_batch),
        output,
        interval,
    )


def append_to_table(
    stream_df: DataFrame, output: str, name: str, interval: str | None
) -> StreamingQuery:
    """Start a query that appends to a Parquet table with exactly-once semantics.

    Triggers and checkpoints work as in :func:`for_each_batch`. The sink's commit log makes each
    batch visible to Spark readers atomically.
    """
    writer = stream_df.writeStream.format("parquet").option("path", f"{output}/{name}")
    return _start_query(writer, output, interval)


def _start_query(
    writer: DataStreamWriter, output: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.trigger(**trigger)
        .option("checkpointLocation", f"{output}/checkpoint")
        .start()
    )
