"""Detect and redact personal data (PII) by scoring candidate spans with gradient-boosted trees.

Email addresses, IP addresses, card numbers and international phone numbers are detected by reliable
patterns and validation rules. For other kinds, high-recall matchers generate candidate spans that
may overlap. The trees score each candidate on its format and context, and it is accepted if it
meets the threshold calibrated for its kind. The model is trained with MLlib. Inference runs in the
same pass as candidate generation, so no text is shuffled.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewheel.functions.expressions import draw, named
from tonewheel.llm.batches import byte_lengths, release_memory, slice_by_size
from tonewheel.llm.columns import text_or_empty, with_struct_fields
from tonewheel.llm.personal_examples import SPANS_TYPE, to_spans_array
from tonewheel.llm.personal_patterns import (
    BASE_MATCHERS,
    CANDIDATE_MATCHERS,
    KINDS,
    Span,
    extract_features,
    matches,
)
from tonewheel.runtime import materialize, scratch_folder

BATCH_BYTES = 4 * 2**20
# One in this many examples is held out for threshold calibration.
CALIBRATION_STRIDE = 4
TRAINING_PARTITIONS = 2


class Trees(NamedTuple):
    """A boosted ensemble stored as flat node arrays.

    Leaves point to themselves in ``children``, and ``values`` are scaled by the tree weights.
    """

    roots: np.ndarray
    features: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, spark: SparkSession, model: GBTClassificationModel) -> "Trees":
        """Extract the nodes of a fitted model from the Parquet data that MLlib saves."""
        with scratch_folder(spark, "trees") as folder:
            model.save(f"{folder}/model")
            nodes_df = spark.read.parquet(f"{folder}/model/data").select(
                "treeID", "nodeData.*"
            )
            nodes = sorted(nodes_df.collect(), key=lambda node: (node.treeID, node.id))
        roots = np.flatnonzero([node.id == 0 for node in nodes])
        children = [[max(n.leftChild, n.id), max(n.rightChild, n.id)] for n in nodes]
        tree_ids = np.array([node.treeID for node in nodes])
        return cls(
            roots,
            np.array([node.split.featureIndex for node in nodes]),
            np.array([sum(node.split.leftCategoriesOrThreshold) for node in nodes]),
            np.array(children) + roots[tree_ids, None],
            np.array([node.prediction for node in nodes])
            * np.array(model.treeWeights)[tree_ids],
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each feature row, matching the MLlib model."""
        rows = np.arange(len(features))[:, None]
        nodes = np.tile(self.roots, (len(features), 1))
        while (self.children[nodes, 0] != nodes).any():
            goes_right = features[rows, self.features[nodes]] > self.thresholds[nodes]
            nodes = self.children[nodes, goes_right.astype(int)]
        return 1 / (1 + np.exp(-2 * self.values[nodes].sum(axis=1)))


class Detector(NamedTuple):
    """A PII detector with boosted trees and a probability threshold for each kind of span."""

    trees: Trees | None
    thresholds: dict[str, float]

    def find(self, docs: DataFrame, column: str = "text") -> DataFrame:
        """Add ``personal_spans``: (kind, start, end) in code points, sorted by kind, then start.

        Rule-based spans of different kinds may overlap. A candidate is kept only if it is not
        contained in a rule-based span and does not overlap a retained, higher-scoring candidate.
        Ties are broken by matcher order, then by start offset.

        Null is treated as an empty string and has no spans. Each text is searched in full and
        independently, so duplicate rows get identical results. An existing ``personal_spans``
        column is overwritten and all others pass through. Empty input produces empty output.
        """

        @F.arrow_udf(SPANS_TYPE)
        def detect_spans(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    to_spans_array(spans_by_row)
                    for _, spans_by_row in self._search(texts)
                ]
            )

        return with_struct_fields(
            docs, F.struct(detect_spans(text_or_empty(column)).alias("personal_spans"))
        )

    def redacted(self, text: Column) -> Column:
        """Replace each span from :meth:`find` with a placeholder for its kind, such as ``[EMAIL]``.

        Overlapping spans share one placeholder. Nulls and texts without spans are unchanged.
        """

        @F.arrow_udf("string")
        def redact_or_null(texts: pa.Array) -> pa.Array:
            masked = (
                _mask(value.as_py(), spans) if spans else None
                for rows, spans_by_row in self._search(texts)
                for value, spans in zip(texts[rows], spans_by_row)
            )
            return pa.array(masked, pa.string())

        return F.coalesce(redact_or_null(F.coalesce(text, F.lit(""))), text)

    def _search(self, texts: pa.Array) -> Iterator[tuple[slice, list[list[Span]]]]:
        for rows in slice_by_size(byte_lengths(texts), BATCH_BYTES):
            spans_by_row = [[] for _ in range(rows.start, rows.stop)]
            for row, _, _, span in matches(texts[rows], BASE_MATCHERS):
                spans_by_row[row].append(span)
            for row, candidates in self._accepted(texts[rows]).items():
                spans = spans_by_row[row] + _drop_overlapping_spans(
                    candidates, spans_by_row[row]
                )
                spans_by_row[row] = sorted(
                    spans, key=lambda span: (KINDS.index(span.kind), span.start)
                )
            yield rows, spans_by_row
        release_memory()

    def _accepted(self, texts: pa.Array) -> dict[int, list[Span]]:
        """Return each row's candidates that meet their threshold, sorted by descending score."""
        candidates = list(matches(texts, CANDIDATE_MATCHERS))
        accepted = defaultdict(list)
        if candidates and self.thresholds:
            features = np.array(
                [extract_features(*candidate[1:]) for candidate in candidates], float
            )
            scores = self.trees.probabilities(features)
            for index in np.argsort(-scores, kind="stable"):
                row, _, _, span = candidates[index]
                if scores[index] >= self.thresholds.get(span.kind, np.inf):
                    accepted[row].append(span)
        return accepted


def fit(
    examples: DataFrame,
    column: str = "text",
    spans_column: str = "spans",
    min_precision: float = 0.98,
    max_candidates: int = 100_000,
    rounds: int = 20,
) -> Detector:
    """Train a detector on texts annotated with an array of (kind, start, end) PII spans.

    The trees are trained on a hash sample of at most ``max_candidates`` candidates, with a quarter
    of the texts held out. On the holdout set, each kind gets the lowest threshold of at least 0.5
    that achieves ``min_precision``. Kinds that are unseen or cannot achieve it are never accepted.

    Null text is treated as empty, and null spans as no annotations. If the training set lacks
    either class, or the holdout set is empty, the detector finds only the rule-based kinds.
    """
    spark = examples.sparkSession

    def generate_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            true_spans, sample_hashes = (
                batch["spans"].to_pylist(),
                batch["lot"].to_pylist(),
            )
            rows = [
                {
                    "lot": sample_hashes[row],
                    "kind": span.kind,
                    "values": list(
                        map(float, extract_features(text, matcher_index, span))
                    ),
                    "label": float(span._asdict() in (true_spans[row] or ())),
                }
                for row, text, matcher_index, span in matches(
                    batch["text"], CANDIDATE_MATCHERS
                )
            ]
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    text = text_or_empty(column)
    annotated = examples.select(text, named(spans_column), draw(0, text)).toDF(
        "text", "spans", "lot"
    )
    schema = "lot bigint, kind string, values array<double>, label double"
    candidates = (
        annotated.mapInArrow(generate_candidates, schema)
        .orderBy("lot", "values")
        .limit(max_candidates)
    )
    candidates = materialize(candidates)

    is_holdout = F.col("lot") % CALIBRATION_STRIDE == 0
    training = (
        candidates.filter(~is_holdout)
        .select(array_to_vector("values").alias("features"), "label")
        .repartition(TRAINING_PARTITIONS)
    )
    holdout = candidates.filter(is_holdout).toArrow()
    if (
        not len(holdout)
        or candidates.filter(~is_holdout).select("label").distinct().count() < 2
    ):
        return Detector(None, {})
    classifier = GBTClassifier(maxIter=rounds, maxDepth=6, stepSize=0.3, seed=42)
    trees = Trees.of(spark, classifier.fit(training))

    scores = trees.probabilities(np.array(holdout["values"].to_pylist()))
    kinds = holdout["kind"].to_numpy()
    labels = holdout["label"].to_numpy()
    thresholds = {
        kind: calibrate_threshold(
            scores[kinds == kind], labels[kinds == kind], min_precision
        )
        for kind in set(kinds)
    }
    return Detector(trees, thresholds)


def calibrate_threshold(
    scores: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    """Return the lowest threshold >= 0.5 that achieves ``min_precision``, or infinity if none."""
    order = np.argsort(scores)
    thresholds = np.unique(np.append(scores[scores > 0.5], 0.5))
    rejected_counts = np.searchsorted(scores[order], thresholds)
    true_positives = (
        labels.sum() - np.append(0, np.cumsum(labels[order]))[rejected_counts]
    )
    meets_precision = (true_positives > 0) & (
        true_positives >= min_precision * (len(scores) - rejected_counts)
    )
    return float(thresholds[meets_precision].min(initial=np.inf))


def _merge_spans(spans: list[Span]) -> list[Span]:
    """Merge overlapping spans, keeping the first span's kind, and return them sorted by start."""
    merged = []
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if merged and span.start < merged[-1].end:
            merged[-1] = merged[-1]._replace(end=max(merged[-1].end, span.end))
        else:
            merged.append(span)
    return merged


def _drop_overlapping_spans(
    candidates: list[Span], rule_spans: list[Span]
) -> list[Span]:
    """Greedily select non-overlapping candidates, skipping any contained in a rule-based span."""
    rule_spans = _merge_spans(rule_spans)
    selected = []
    for span in candidates:
        rule_index = bisect_left(
            rule_spans, span.start + 1, key=lambda other: other.start
        )
        insert_index = bisect_left(selected, span.end, key=lambda other: other.start)
        is_contained = rule_index > 0 and span.end <= rule_spans[rule_index - 1].end
        if not is_contained and not (
            insert_index and span.start < selected[insert_index - 1].end
        ):
            selected.insert(insert_index, span)
    return selected


def _mask(text: str, spans: list[Span]) -> str:
    parts, position = [], 0
    for span in _merge_spans(spans):
        parts += [text[position : span.start], f"[{span.kind.upper()}]"]
        position = span.end
    return "".join(parts) + text[position:]
