"""Streaming inference for scoring requests.

The caller loads word lists and models once. Requests may be redelivered and may arrive arbitrarily
late, so they are deduplicated against stored ids rather than streaming state, which a watermark
would have to evict.

The ids are stored separately from the results, in sorted levels compacted like a binary counter:
every second batch merges level 0 into level 1, every fourth merges both into level 2, and so on.
The n-th batch therefore reads at most log2(n) + 1 partitions. A level is only overwritten once its
ids also exist in a higher level, so no ids are lost if the job crashes at any point.
"""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tonewheel.operators.classify import (
    REQUEST_RESULT_COLUMNS,
    Classifier,
    score_requests,
)
from tonewheel.operators.preprocessing import Preprocessor
from tonewheel.runtime import get_core_count, spread
from tonewheel.sources.replacing import RollingTableWriter, replace_partitions
from tonewheel.sources.tables import exists, read_or_empty
from tonewheel.streaming.arrivals import append_to_table, for_each_batch

RESULT_SCHEMA = (
    "request_id bigint, model_key string, status string, predicted_label string, preview string, "
    "submitted_on date"
)
DAILY_KEYS = ("submitted_on", "model_key", "predicted_label")
DAILY_SCHEMA = (
    "submitted_on date, model_key string, predicted_label string, request_count bigint"
)
# Maximum number of id ranges to look up per batch. Each submission date contributes one range.
ID_RANGES = 32


@dataclass(frozen=True)
class RequestScorer:
    """Scores streaming requests into tables under ``output``. Each stream needs its own folder.

    Bundles use their own preprocessor; all other classifiers use ``preprocessor``.
    """

    preprocessor: Preprocessor | None
    classifiers: Mapping[str, Classifier]
    output: str
    _tables: RollingTableWriter = field(
        default_factory=RollingTableWriter, init=False, compare=False
    )

    def append(
        self, requests_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Append a row to :meth:`results` for every request received, including duplicates.

        Scoring runs as one shuffle-free streaming plan written by Spark's file sink, so readers
        never see a partial batch. If word lists or vocabularies are large enough to need a join,
        it falls back to ``foreachBatch``. An existing table cannot switch between the two sinks.
        """
        is_projection = all(
            model.vectorizer.is_projection
            and model.own_steps(self.preprocessor).is_projection
            for model in self.classifiers.values()
        )
        spark = requests_df.sparkSession
        path = f"{self.output}/results"
        if (
            exists(spark, path)
            and exists(spark, f"{path}/_spark_metadata") != is_projection
        ):
            raise ValueError(
                f"{path} was begun in another way; give this stream a new folder"
            )
        if is_projection:
            return append_to_table(
                self._score(requests_df), self.output, "results", interval
            )

        def process_batch(batch: DataFrame, batch_no: int) -> None:
            scored_df = self._score(spread(batch)).withColumn(
                "batch_no", F.lit(batch_no)
            )
            replace_partitions(scored_df, self.output, "results", "batch_no")

        return for_each_batch(requests_df, process_batch, self.output, interval)

    def upsert(
        self, requests_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Keep exactly one row in :meth:`results` for each ``request_id``."""
        return for_each_batch(requests_df, self.merge, self.output, interval)

    def count_daily(
        self, requests_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Run :meth:`upsert` and incrementally update :meth:`daily_counts`.

        Each batch adds its counts to the previous batch's totals. The totals alternate between
        two partitions, so a retried batch reads the same previous totals.
        """

        def process_batch(batch: DataFrame, batch_no: int) -> None:
            counts_df = (
                self.merge(batch, batch_no)
                .filter("status = 'ok'")
                .groupBy(*DAILY_KEYS)
                .count()
            )
            previous_dir, current_dir = (
                f"totals/turn={n % 2}" for n in (batch_no - 1, batch_no)
            )
            previous_df = read_or_empty(
                batch.sparkSession, f"{self.output}/{previous_dir}", DAILY_SCHEMA
            )
            totals_df = (
                previous_df.union(counts_df).groupBy(*DAILY_KEYS).sum("request_count")
            )
            totals_df = self._tables.store(
                totals_df.toDF(*previous_df.columns), self.output, current_dir
            )
            self._tables.store(totals_df, self.output, "daily_counts")

        return for_each_batch(requests_df, process_batch, self.output, interval)

    def merge(self, batch: DataFrame, batch_no: int) -> DataFrame:
        """Score and write requests that are not already stored, and return the batch's results.

        Batches must be numbered sequentially from 0. Redelivered requests are identical to the
        originals, so the merge is insert-only. Each attempt writes to its own partition, and
        retrying a complete or partially written batch only inserts missing rows.
        """
        spark = batch.sparkSession
        results_path = f"{self.output}/results"

        def read_batch_results() -> DataFrame:
            return read_or_empty(
                spark, results_path, RESULT_SCHEMA, f"batch_no={batch_no}"
            )

        seen_ids_df = self.stored_ids(spark, batch_no).union(
            read_batch_results().select("request_id")
        )
        deduped_df = batch.dropDuplicates(["request_id"])
        new_df = deduped_df.join(
            seen_ids_df.filter(_build_id_range_filter(batch)), "request_id", "left_anti"
        )
        scored_df = self._score(new_df.repartition(get_core_count(spark)))
        partition_cols = {
            "batch_no": F.lit(batch_no),
            "attempt": F.lit(f"a{uuid.uuid4().hex}"),
        }
        replace_partitions(
            scored_df.withColumns(partition_cols),
            self.output,
            "results",
            *partition_cols,
        )

        level = (batch_no ^ (batch_no + 1)).bit_length() - 1
        results_df = read_batch_results()
        merged_ids_df = self.stored_ids(spark, 2**level - 1).union(
            results_df.select("request_id")
        )
        self._tables.store(
            merged_ids_df.orderBy("request_id"), self.output, f"ids/level={level}"
        )
        return results_df

    def stored_ids(self, spark: SparkSession, batch_count: int) -> DataFrame:
        """Return the request ids from the levels that are active after ``batch_count`` batches."""
        levels = [
            str(n) for n in range(batch_count.bit_length()) if batch_count >> n & 1
        ]
        partition_glob = "level={" + ",".join(levels) + "}"
        return read_or_empty(
            spark, f"{self.output}/ids", "request_id bigint", partition_glob
        )

    def results(self, spark: SparkSession) -> DataFrame:
        """Return the scoring results written so far."""
        return read_or_empty(spark, f"{self.output}/results", RESULT_SCHEMA)

    def daily_counts(self, spark: SparkSession) -> DataFrame:
        """Return counts of scored requests by submission date, model and predicted label."""
        return read_or_empty(spark, f"{self.output}/daily_counts", DAILY_SCHEMA)

    def _score(self, batch: DataFrame) -> DataFrame:
        scored_df = score_requests(batch, self.preprocessor, self.classifiers)
        submitted_on = F.col("submitted_at").cast("date").alias("submitted_on")
        return scored_df.select(*REQUEST_RESULT_COLUMNS, submitted_on)


def _build_id_range_filter(batch: DataFrame) -> Column:
    """Build a ``request_id`` range filter that supports Parquet predicate pushdown.

    Ranges are bucketed by submission date so a few late rows do not widen the scan.
    """
    request_id = F.col("request_id")
    epoch_day = F.unix_date(F.col("submitted_at").cast("date"))
    bounds_df = batch.groupBy(F.pmod(epoch_day, ID_RANGES)).agg(
        F.min(request_id), F.max(request_id)
    )
    predicates = (
        request_id.between(min_id, max_id) for _, min_id, max_id in bounds_df.collect()
    )
    return reduce(lambda acc, predicate: acc | predicate, predicates, F.lit(False))
