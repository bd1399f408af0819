"""Word segmentation with a statistical tagger: a weights table or a user-supplied Python callable.

The callable takes single-spaced syllables and returns either the same text with ``_`` joining the
syllables of each word, or a list of those words.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewheel.functions.characters import SPACE
from tonewheel.functions.expressions import let, evaluate_once, array_window
from tonewheel.functions.scores import ratio
from tonewheel.operators import viterbi
from tonewheel.operators.columns import require_columns
from tonewheel.operators.lookups import find_hot_keys, salted_join
from tonewheel.runtime import collect_bounded, collect_if_within_limit, materialize

Tagger = Callable[[str], str | Sequence[str]]

# B marks the first syllable of a word; I marks a syllable that continues one.
TAGS = "BI"
MAX_BROADCAST_WEIGHTS = 500_000
# Learned log odds are scaled to integers so that sums do not depend on evaluation order.
WEIGHT_SCALE = 1_000
# Smoothing pseudocounts for a syllable's joined and split neighbours, and for pair occurrences.
PRIOR_JOINS = 0.3
PRIOR_SPLITS = 0.4
PRIOR_PAIRS = 0.5


@dataclass(frozen=True)
class TaggerSegmenter:
    """Segments text with the tagger that ``load_tagger`` returns.

    Each task calls ``load_tagger`` once, so it may import a library or read a large model.
    """

    load_tagger: Callable[[], Tagger]
    is_projection = True

    def transform(self, df: DataFrame, column: str) -> DataFrame:
        """Segment ``column`` without a shuffle. Null and empty values bypass the tagger."""
        require_columns(df, column)

        @F.arrow_udf("string")
        def segment(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tagger = self.load_tagger()
            for texts in batches:
                tagged = [
                    text and _to_segmented_text(tagger(text))
                    for text in texts.to_pylist()
                ]
                yield pa.array(tagged, pa.string())

        return df.withColumn(column, segment(column))


@dataclass(frozen=True, eq=False)
class TableTagger:
    """A linear tagger backed by a weights table of any size.

    Each row of ``weights`` adds its integer ``weight`` to a syllable's score for tag I if the
    lowercase ``context`` starts ``start_offset`` syllables from it. ``transitions`` holds weights
    for adjacent tags, such as ``BI``. The highest-scoring sequence is chosen; ties resolve to B.
    """

    weights: DataFrame
    transitions: Mapping[str, int]

    @classmethod
    def from_tables(cls, features: DataFrame, transitions: DataFrame) -> "TableTagger":
        """Load a pretrained tagger from per-tag feature weights and transition weights."""
        weight = (F.col("inside_weight").cast("bigint") - F.col("begin_weight")).alias(
            "weight"
        )
        rows = collect_bounded(transitions, len(TAGS) ** 2, "transitions").to_pylist()
        transition_weights = {
            row["from_tag"] + row["to_tag"]: row["weight"] for row in rows
        }
        return cls(
            features.select("context", "start_offset", weight), transition_weights
        )

    @property
    def is_projection(self) -> bool:
        """Whether the weights table is small enough to broadcast."""
        return self._held is not None

    def weights_in_use(self) -> DataFrame:
        """Return the cached snapshot of the weights if broadcastable, else the source table."""
        spark = self.weights.sparkSession
        return spark.createDataFrame(self._held) if self.is_projection else self.weights

    def transform(self, df: DataFrame, column: str) -> DataFrame:
        """Segment single-spaced text in linear time, preserving nulls.

        Up to ``MAX_BROADCAST_WEIGHTS`` weights are broadcast, which avoids a shuffle and supports
        streaming. Larger tables are joined instead, with the same result.
        """
        require_columns(df, column)
        transitions = dict(self.transitions)
        if not self.is_projection:

            @F.arrow_udf("string")
            def decode(texts: pa.Array, scores: pa.Array) -> pa.Array:
                return viterbi.decode_segmentation(
                    texts, scores.flatten().to_numpy(), transitions
                )

            scored_df = self._with_joined_scores(df, column)
            return scored_df.withColumn(
                column, evaluate_once(decode(column, "_scores"))
            ).drop("_scores")

        broadcast_index = self._index

        @F.arrow_udf("string")
        def tag(batch: pa.Array) -> pa.Array:
            texts, lowercase_texts = batch.flatten()
            scores = viterbi.compute_emission_scores(
                lowercase_texts, broadcast_index.value
            )
            return viterbi.decode_segmentation(texts, scores, transitions)

        def with_lowercase(text: Column) -> Column:
            return F.struct(text.alias("text"), F.lower(text).alias("lowered"))

        return df.withColumn(
            column, evaluate_once(tag(let(F.col(column), with_lowercase)))
        )

    @cached_property
    def _held(self) -> pa.Table | None:
        return collect_if_within_limit(self.weights, MAX_BROADCAST_WEIGHTS)

    @cached_property
    def _index(self) -> Broadcast:
        # Use plain tuples so executors can unpickle the index without this package installed.
        index = list(map(tuple, viterbi.index_weights(self._held)))
        return self.weights.sparkSession.sparkContext.broadcast(index)

    def _with_joined_scores(self, df: DataFrame, column: str) -> DataFrame:
        """Add per-syllable ``_scores``, using a salted join to avoid skew from common words."""
        longest = (
            self.weights.agg(F.max(F.size(F.split("context", " ")))).first()[0] or 1
        )
        keyed_df = materialize(df.withColumn("_row", F.monotonically_increasing_id()))

        def build_ngrams(syllables: Column) -> Column:
            return F.transform(
                _build_syllable_ngrams(syllables, longest),
                lambda ngram: ngram.withField("size", F.size(syllables)),
            )

        syllables = F.split(F.lower(F.coalesce(column, F.lit(""))), " ")
        ngrams_df = keyed_df.select("_row", F.inline(let(syllables, build_ngrams)))
        # Every syllable needs a score, so each n-gram also contributes zero at its start position.
        contributions = F.array(
            F.struct(
                F.col("start").alias("place"), F.lit(0).cast("bigint").alias("score")
            ),
            F.expr("struct(start - start_offset AS place, weight AS score)"),
        )
        hot_keys = find_hot_keys(ngrams_df, "context")
        scores_df = (
            salted_join(
                ngrams_df,
                self.weights,
                "context",
                F.struct("_row", "start"),
                "left",
                hot_keys,
            )
            .repartition("_row")
            .select("_row", "size", F.inline(contributions))
            .filter("place >= 0 AND place < size")
            .groupBy("_row", "place")
            .agg(F.sum("score").alias("score"))
            .groupBy("_row")
            .agg(
                F.sort_array(F.collect_list(F.struct("place", "score")))["score"].alias(
                    "_scores"
                )
            )
        )
        return keyed_df.join(scores_df.hint("merge"), "_row").drop("_row")


def fit_tagger(segmented_df: DataFrame, column: str) -> TableTagger:
    """Fit a tagger on segmented text in a single counting pass.

    The odds of joining two syllables come from their observed join and split counts. Rare pairs
    back off to the number of distinct neighbours each syllable was joined with and split from,
    so even an unseen pair can be tagged as a word.
    """
    text = F.col(column)
    joins = F.col("joins")
    splits = F.col("splits")
    sides = (
        F.slice("all", n, F.size("joined")).alias(s)
        for n, s in ((1, "left"), (2, "right"))
    )
    pairs_df = materialize(
        segmented_df.select(
            _extract_syllables(F.lower(text)).alias("all"), _joins(text).alias("joined")
        )
        .select(F.inline(F.arrays_zip("joined", *sides)))
        .groupBy("left", "right")
        .agg(
            F.count_if("joined").alias("joins"),
            F.count_if(~F.col("joined")).alias("splits"),
        )
    )
    # Both syllables' odds include the prior odds of an unseen pair, which must count only once.
    singleton_joins, singleton_splits = pairs_df.agg(
        F.count_if(joins == 1), F.count_if(splits == 1)
    ).first()
    bias = math.log((singleton_splits + 1) / (singleton_joins + 1))
    syllable_odds = (F.count_if(joins > 0) + PRIOR_JOINS) / (
        F.count_if(splits > 0) + PRIOR_SPLITS
    )
    left_df, right_df = (
        materialize(
            pairs_df.groupBy(side).agg(F.log(syllable_odds).alias(f"{side}_odds"))
        )
        for side in ("left", "right")
    )
    backoff_log_odds = F.col("left_odds") + F.col("right_odds") + bias
    pseudo_joins, pseudo_splits = (
        PRIOR_PAIRS / (1 + F.exp(sign * backoff_log_odds)) for sign in (-1, 1)
    )
    smoothed_odds = (joins + pseudo_joins) / (splits + pseudo_splits)

    def select_weights(
        df: DataFrame, context: Column, offset: int, log_odds: Column
    ) -> DataFrame:
        columns = (
            context,
            F.lit(offset),
            F.round(log_odds * WEIGHT_SCALE).cast("bigint"),
        )
        return df.select(*columns).toDF("context", "start_offset", "weight")

    odds_df = pairs_df.join(left_df, "left").join(right_df, "right")
    weights_df = (
        select_weights(
            odds_df,
            F.concat_ws(" ", "left", "right"),
            -1,
            F.log(smoothed_odds) - backoff_log_odds,
        )
        .union(select_weights(left_df, F.col("left"), -1, F.col("left_odds")))
        .union(select_weights(right_df, F.col("right"), 0, F.col("right_odds")))
    )
    return TableTagger(
        materialize(weights_df), dict.fromkeys(("BI", "II"), round(bias * WEIGHT_SCALE))
    )


def resegment(segmented_df: DataFrame, column: str, segmenter) -> DataFrame:
    """Remove the segmentation of ``column`` and segment it again with ``segmenter``.

    Adds the counts ``true_joins``, ``predicted_joins``, ``correct_joins`` (true positives) and
    ``gap_count`` (adjacent syllable pairs). Null text is preserved and gets zero counts.
    """
    text = F.col(column)
    unsegmented_df = segmented_df.withColumns(
        {"_wanted": _joins(text), column: F.array_join(_extract_syllables(text), " ")}
    )

    def count_true(flags: Column) -> Column:
        return F.coalesce(F.array_size(F.array_remove(flags, False)), F.lit(0))

    counts = {
        "true_joins": count_true(F.col("_wanted")),
        "predicted_joins": count_true(_joins(text)),
        "correct_joins": count_true(
            F.zip_with("_wanted", _joins(text), lambda a, b: a & b)
        ),
        "gap_count": F.coalesce(F.array_size("_wanted"), F.lit(0)),
    }
    return (
        segmenter.transform(unsegmented_df, column).withColumns(counts).drop("_wanted")
    )


def compute_boundary_metrics(resegmented: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 per split from the counts added by :func:`resegment`."""
    actual, predicted, correct = (
        F.sum(f"{kind}_joins") for kind in ("true", "predicted", "correct")
    )
    return resegmented.groupBy("split").agg(
        F.sum("gap_count").alias("gap_count"),
        ratio(correct, predicted).alias("precision"),
        ratio(correct, actual).alias("recall"),
        ratio(2 * correct, actual + predicted).alias("f1"),
    )


def _to_segmented_text(tagged: str | Sequence[str]) -> str:
    return (
        tagged
        if isinstance(tagged, str)
        else " ".join(w.replace(" ", "_") for w in tagged)
    )


def _build_syllable_ngrams(syllables: Column, longest: int) -> Column:
    """Return every n-gram of up to ``longest`` syllables as a (start, context) struct."""

    def build_ngrams(tokens: Column, length: int) -> Column:
        start_tokens = F.slice(
            tokens, 1, F.greatest(F.size(tokens) - length + 1, F.lit(0))
        )
        return F.transform(
            start_tokens,
            lambda _, i: F.struct(
                i.alias("start"),
                F.concat_ws(" ", *array_window(tokens, i, length)).alias("context"),
            ),
        )

    return let(
        syllables,
        lambda tokens: F.concat(*(build_ngrams(tokens, n + 1) for n in range(longest))),
    )


def _extract_syllables(segmented: Column) -> Column:
    return F.regexp_extract_all(segmented, F.lit(f"[^_{SPACE}]+"), 0)


def _joins(segmented: Column) -> Column:
    """Return whether each pair of adjacent syllables is separated only by underscores."""
    pattern = f"[^_{SPACE}]++(?:([_{SPACE}]++)(?!\\z))?"
    separators = F.array_remove(F.regexp_extract_all(segmented, F.lit(pattern), 1), "")
    return F.transform(
        separators, lambda separator: F.btrim(separator, F.lit("_")) == ""
    )
