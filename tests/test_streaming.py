"""Tests that streaming matches batch output regardless of micro-batching, restarts and replays."""

from collections import Counter
from contextlib import suppress
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tests.helpers import assert_same_rows, setting
from tonewheel.operators.classify import REQUEST_RESULT_COLUMNS
from tonewheel.operators.preprocessing import StopwordRemover
from tonewheel.plans import files, inputs, score_logs, streams
from tonewheel.sources.deliveries import DELIVERY_SCHEMA, read_deliveries
from tonewheel.sources.tables import read_table
from tonewheel.streaming import deliveries, requests, scores
from tonewheel.streaming.arrivals import (
    REQUEST_SCHEMA,
    SCORE_SCHEMA,
    read_parquet_stream,
)
from tonewheel.streaming.requests import RequestScorer


@pytest.fixture(scope="module")
def answers(tables, word_lists, release):
    return [release.answer(request, word_lists) for request in tables["score_requests"]]


@pytest.fixture(scope="module")
def daily_counts(tables, answers):
    dates_by_id = {
        row["request_id"]: row["submitted_at"].date()
        for row in tables["score_requests"]
    }
    counts = Counter(
        (dates_by_id[row[0]], row[1], row[3]) for row in set(answers) if row[2] == "ok"
    )
    return [(*key, count) for key, count in counts.items()]


@pytest.fixture
def run_with_a_crash(spark, data_dir, tmp_path, monkeypatch):
    """Stream a table in three random splits, failing once after a batch writes its output."""

    def run(table_name: str, schema: str, module, start_query) -> None:
        original_for_each_batch = module.for_each_batch

        def inject_failure(stream, handle, *args, **kwargs):
            def process_then_fail(batch_df, batch_no):
                handle(batch_df, batch_no)
                raise RuntimeError("planned crash")

            return original_for_each_batch(stream, process_then_fail, *args, **kwargs)

        input_dir = str(tmp_path / "inbox")
        splits = read_table(spark, data_dir, table_name).randomSplit([1.0] * 3, seed=5)
        for i, split_df in enumerate(splits):
            split_df.write.mode("append").parquet(input_dir)
            if i == 1:
                with monkeypatch.context() as patch:
                    patch.setattr(module, "for_each_batch", inject_failure)
                    with pytest.raises(StreamingQueryException, match="planned crash"):
                        start_query(
                            read_parquet_stream(spark, input_dir, schema)
                        ).awaitTermination()
            start_query(
                read_parquet_stream(spark, input_dir, schema)
            ).awaitTermination()

    return run


def test_append_keeps_duplicates_and_upsert_removes_them(
    spark, data_dir, answers, daily_counts
):
    assert len(set(answers)) < len(answers)
    assert_same_rows(streams.score_stream(spark, data_dir), answers)
    assert_same_rows(streams.score_stream_upsert(spark, data_dir), set(answers))


def test_daily_counts_use_utc_regardless_of_session_time_zone(
    spark, data_dir, daily_counts
):
    with setting(spark, "spark.sql.session.timeZone", "Asia/Ho_Chi_Minh"):
        assert_same_rows(streams.stream_daily_sentiment(spark, data_dir), daily_counts)
        with setting(spark, "spark.sql.parquet.inferTimestampNTZ.enabled", False):
            assert_same_rows(
                streams.stream_daily_sentiment(spark, data_dir), daily_counts
            )


def test_failed_append_hides_uncommitted_rows_and_recovers(
    spark, data_dir, tmp_path, answers
):
    scorer = RequestScorer(
        *inputs.load_scoring_artifacts(spark, data_dir), str(tmp_path)
    )
    assert scorer.results(spark).isEmpty()
    input_dir = str(tmp_path / "inbox")
    first_df, *later_dfs = read_table(spark, data_dir, "score_requests").randomSplit(
        [1.0] * 3, seed=5
    )

    def run_query() -> StreamingQuery:
        query = scorer.append(read_parquet_stream(spark, input_dir, REQUEST_SCHEMA))
        query.awaitTermination()
        return query

    def run_with_commit_failure(log_dir: Path) -> None:
        """Run a batch whose tasks replace the log directory with a file so the commit fails."""
        backup_dir = log_dir.with_name(".aside")

        def replace_log_dir_with_file(batches):
            yield from batches
            with suppress(OSError):
                log_dir.rename(backup_dir)
                log_dir.touch()

        stream_df = read_parquet_stream(spark, input_dir, REQUEST_SCHEMA).mapInArrow(
            replace_log_dir_with_file, REQUEST_SCHEMA
        )
        with pytest.raises(StreamingQueryException):
            scorer.append(stream_df).awaitTermination()
        log_dir.unlink()
        backup_dir.rename(log_dir)

    first_df.write.parquet(input_dir)
    assert "Exchange" not in run_query()._jsq.explainInternal(False)

    later_dfs[0].write.mode("append").parquet(input_dir)
    run_with_commit_failure(tmp_path / "results/_spark_metadata")
    written_df = spark.read.parquet(*map(str, tmp_path.glob("results/part-*")))
    assert written_df.count() > scorer.results(spark).count() == first_df.count()
    run_query()

    later_dfs[1].write.mode("append").parquet(input_dir)
    run_with_commit_failure(tmp_path / "checkpoint/commits")
    run_query()
    assert_same_rows(scorer.results(spark).select(*REQUEST_RESULT_COLUMNS), answers)


def test_append_with_joined_word_lists_recovers_from_failure(
    spark, data_dir, tmp_path, answers, run_with_a_crash
):
    preprocessor, models = inputs.load_scoring_artifacts(spark, data_dir)
    join_remover = StopwordRemover(
        read_table(spark, data_dir, "stopword_lines"), inline_limit=0
    )
    scorer = RequestScorer(
        replace(preprocessor, stopwords=join_remover), models, str(tmp_path)
    )
    run_with_a_crash("score_requests", REQUEST_SCHEMA, requests, scorer.append)
    assert_same_rows(scorer.results(spark).select(*REQUEST_RESULT_COLUMNS), answers)
    stream_df = read_parquet_stream(spark, str(tmp_path / "inbox"), REQUEST_SCHEMA)
    with pytest.raises(ValueError, match="another way"):
        replace(scorer, preprocessor=preprocessor).append(stream_df)


def test_merge_and_daily_counts_recover_from_failure(
    spark, data_dir, tmp_path, answers, daily_counts, run_with_a_crash
):
    scorer = RequestScorer(
        *inputs.load_scoring_artifacts(spark, data_dir), str(tmp_path)
    )
    run_with_a_crash("score_requests", REQUEST_SCHEMA, requests, scorer.count_daily)
    assert_same_rows(
        scorer.results(spark).select(*REQUEST_RESULT_COLUMNS), set(answers)
    )
    assert_same_rows(scorer.daily_counts(spark), daily_counts)


def test_merge_retry_completes_partially_written_batch(
    spark, data_dir, tmp_path, answers
):
    scorer = RequestScorer(
        *inputs.load_scoring_artifacts(spark, data_dir), str(tmp_path)
    )
    batch_df = read_table(spark, data_dir, "score_requests")
    for attempt_df in (
        batch_df.limit(0),
        batch_df.filter(F.col("request_id") % 2 == 0),
        batch_df,
    ):
        scorer.merge(attempt_df, batch_no=0)
    assert_same_rows(
        scorer.results(spark).select(*REQUEST_RESULT_COLUMNS), set(answers)
    )


def test_merge_deduplicates_across_batches_with_few_file_reads(
    spark, data_dir, tmp_path
):
    scorer = RequestScorer(inputs.preprocessor(spark, data_dir), {}, str(tmp_path))
    file_counts = []
    for batch_no in range(13):
        request_ids = {0, batch_no // 2, batch_no}
        rows = [(i, datetime(2025, 3, 1 + i), "svm", "xe") for i in request_ids]
        file_counts.append(len(scorer.stored_ids(spark, batch_no).inputFiles()))
        scorer.merge(spark.createDataFrame(rows, REQUEST_SCHEMA).coalesce(1), batch_no)
    assert file_counts == [batch_no.bit_count() for batch_no in range(13)]
    assert_same_rows(
        scorer.results(spark).select("request_id"), [(i,) for i in range(13)]
    )


def test_delivery_stream_matches_batch_job(spark, data_dir, tmp_path, run_with_a_crash):
    batch_df = files.preprocess_csv_splits(spark, data_dir).drop("label_index")
    assert_same_rows(streams.preprocess_file_stream(spark, data_dir), batch_df)

    preprocessor = inputs.preprocessor(spark, data_dir)
    output_dir = str(tmp_path)
    run_with_a_crash(
        "comment_files",
        DELIVERY_SCHEMA,
        deliveries,
        lambda df: deliveries.preprocess_delivery_stream(df, preprocessor, output_dir),
    )
    assert_same_rows(
        deliveries.read_processed_records(spark, output_dir).select(batch_df.columns),
        batch_df,
    )
    likes_df = files.union_splits(spark, data_dir).select(
        "file_id", "record_no", "like_count"
    )
    stored_df = deliveries.read_processed_records(spark, output_dir)
    assert_same_rows(stored_df.select(likes_df.columns), likes_df)
    assert {"split": "x", "": "y", "a.b`c": "z"} in [
        row.other_columns for row in stored_df.collect()
    ]
    rejected_df = files.rejected_deliveries(spark, data_dir)
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/rejected").select(rejected_df.columns),
        rejected_df,
    )
    assert len(list(Path(output_dir).glob("processed/split=*"))) == 3


def test_running_stream_ingests_new_csv_files(spark, data_dir, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "out")
    input_dir.mkdir()
    stream_df = read_deliveries(spark, str(input_dir), "train", stream=True)
    preprocessor = inputs.preprocessor(spark, data_dir)
    query = deliveries.preprocess_delivery_stream(
        stream_df, preprocessor, output_dir, interval="0 seconds"
    )
    try:
        for name, content in {
            "a.csv": "Text\nNội thất!!!\n123",
            "b.csv": "comment\nồn",
        }.items():
            (tmp_path / name).write_text(content, encoding="utf-8")
            # Use a hard link because input files must appear atomically.
            (input_dir / name).hardlink_to(tmp_path / name)
            # The first call may return based on a directory listing started before the link existed.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
    stored_df = deliveries.read_processed_records(spark, output_dir).select(
        "record_no", "comment"
    )
    assert_same_rows(stored_df, [(1, "nội_thất"), (2, None), (1, "ồn")])


def test_streaming_metrics_recover_from_failure(
    spark, data_dir, tmp_path, run_with_a_crash
):
    output_dir = str(tmp_path)
    run_with_a_crash(
        "class_scores",
        SCORE_SCHEMA,
        scores,
        lambda df: scores.track_metrics(df, 3, output_dir),
    )
    batch_df = score_logs.macro_metrics(spark, data_dir)
    assert_same_rows(scores.read_current_metrics(spark, output_dir), batch_df)
