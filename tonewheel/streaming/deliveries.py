"""Preprocess CSV deliveries as they arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tonewheel.jobs.explore import CAR_COLUMNS
from tonewheel.operators.preprocessing import Preprocessor
from tonewheel.runtime import run_concurrently, spread
from tonewheel.sources import deliveries
from tonewheel.sources.replacing import replace_partitions
from tonewheel.sources.tables import read_or_empty
from tonewheel.streaming.arrivals import for_each_batch

DEFAULT_COLUMNS = ("label", *CAR_COLUMNS, "like_count")


def preprocess_delivery_stream(
    files_df: DataFrame,
    preprocessor: Preprocessor,
    output: str,
    columns: Sequence[str] = DEFAULT_COLUMNS,
    interval: str | None = None,
) -> StreamingQuery:
    """Append new records to ``processed``, partitioned by split, and rejections to ``rejected``.

    CSV headers are not known in advance, so any not listed in ``columns`` pass through in the
    ``other_columns`` map. Text that is empty after preprocessing becomes null, as in CSV output.
    """

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        records_df = deliveries.accepted_records(
            batch_df, ["comment", *columns], keep_others=True
        )
        non_null_map = F.map_filter(
            deliveries.OTHER_COLUMNS, lambda _, value: value.isNotNull()
        )
        records_df = records_df.withColumn(deliveries.OTHER_COLUMNS, non_null_map)
        processed_df = preprocessor.transform(spread(records_df), "comment").replace(
            "", None, "comment"
        )

        def write_batch(df: DataFrame, name: str) -> None:
            output_df = df.withColumn("batch_no", F.lit(batch_no))
            replace_partitions(output_df, output, name, "split", "batch_no")

        write_tasks = [
            lambda: write_batch(processed_df, "processed"),
            lambda: write_batch(deliveries.get_rejections(batch_df), "rejected"),
        ]
        run_concurrently(batch_df.sparkSession, write_tasks)

    return for_each_batch(files_df, process_batch, output, interval)


def read_processed_records(
    spark: SparkSession, output: str, columns: Sequence[str] = DEFAULT_COLUMNS
) -> DataFrame:
    """Read the records written so far by :func:`preprocess_delivery_stream`."""
    string_fields = ", ".join(
        f"`{name}` string" for name in ("split", "comment", *columns)
    )
    map_field = f"{deliveries.OTHER_COLUMNS} map<string, string>"
    schema = f"file_id bigint, record_no int, {string_fields}, {map_field}"
    return read_or_empty(spark, f"{output}/processed", schema)
