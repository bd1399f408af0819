"""Queries that replay a stored table through a streaming job and return its final output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tonewheel.functions.scores import SENTIMENTS
from tonewheel.operators.classify import REQUEST_RESULT_COLUMNS
from tonewheel.plans import inputs
from tonewheel.runtime import make_unique_path
from tonewheel.sources.deliveries import DELIVERY_SCHEMA, ORIGIN_COLUMNS
from tonewheel.sources.tables import read_table
from tonewheel.streaming import deliveries, scores
from tonewheel.streaming.arrivals import REQUEST_SCHEMA, SCORE_SCHEMA, replay_table
from tonewheel.streaming.requests import RequestScorer


def score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the request stream, appending one row per delivery."""
    scorer = _replay_requests(spark, data_dir, RequestScorer.append)
    return scorer.results(spark).select(*REQUEST_RESULT_COLUMNS)


def score_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the request stream, upserting one row per request to deduplicate redeliveries."""
    scorer = _replay_requests(spark, data_dir, RequestScorer.upsert)
    return scorer.results(spark).select(*REQUEST_RESULT_COLUMNS)


def stream_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predicted labels per day and model over a stream with late and duplicate requests."""
    return _replay_requests(spark, data_dir, RequestScorer.count_daily).daily_counts(
        spark
    )


def preprocess_file_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and preprocess the delivered CSV files as they arrive."""
    output = make_unique_path(spark, "delivery-stream")
    files = replay_table(
        read_table(spark, data_dir, "comment_files"), DELIVERY_SCHEMA, output
    )
    preprocessor = inputs.preprocessor(spark, data_dir)
    deliveries.preprocess_delivery_stream(
        files, preprocessor, output
    ).awaitTermination()
    return deliveries.read_processed_records(spark, output).select(
        *ORIGIN_COLUMNS, "comment", "label"
    )


def stream_macro_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each run's accuracy and macro metrics as its scores arrive."""
    output = make_unique_path(spark, "score-stream")
    score_log = replay_table(
        read_table(spark, data_dir, "class_scores"), SCORE_SCHEMA, output
    )
    scores.track_metrics(score_log, len(SENTIMENTS), output).awaitTermination()
    return scores.read_current_metrics(spark, output)


def _replay_requests(
    spark: SparkSession,
    data_dir: str,
    start: Callable[[RequestScorer, DataFrame], StreamingQuery],
) -> RequestScorer:
    output = make_unique_path(spark, "request-stream")
    scorer = RequestScorer(*inputs.load_scoring_artifacts(spark, data_dir), output)
    requests = replay_table(
        read_table(spark, data_dir, "score_requests"), REQUEST_SCHEMA, output
    )
    start(scorer, requests).awaitTermination()
    return scorer
