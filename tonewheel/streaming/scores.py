"""Update per-run metrics from a stream of labelled scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tonewheel.operators import metrics, score_logs
from tonewheel.sources.replacing import RollingTableWriter
from tonewheel.sources.tables import read_or_empty
from tonewheel.streaming.arrivals import for_each_batch

METRICS_SCHEMA = (
    "run_name string, row_count bigint, accuracy double, macro_precision double, "
    "macro_recall double, macro_f1 double"
)


def track_metrics(
    log: DataFrame, class_count: int, output: str, interval: str | None = None
) -> StreamingQuery:
    """Refresh the ``metrics`` table with cumulative metrics after each batch.

    The only streaming state is each run's confusion matrix counts.
    """
    table_writer = RollingTableWriter()

    def process_batch(counts_df: DataFrame, _: int) -> None:
        table_writer.store(
            metrics.macro_metrics(counts_df, ["run_name"]), output, "metrics"
        )

    counts_df = metrics.confusion_counts(
        score_logs.derive_predictions(log, class_count), ["run_name"]
    )
    return for_each_batch(counts_df, process_batch, output, interval, mode="complete")


def read_current_metrics(spark: SparkSession, output: str) -> DataFrame:
    """Read the ``metrics`` table maintained by :func:`track_metrics`."""
    return read_or_empty(spark, f"{output}/metrics", METRICS_SCHEMA)
