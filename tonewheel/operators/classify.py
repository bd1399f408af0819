"""Score preprocessed text with fitted classifiers.

Text is vectorized and scored in the same Arrow batch, so feature vectors never reach the JVM.
No shuffle is needed unless the vocabulary is large enough to require a join.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewheel.functions.characters import has_content
from tonewheel.functions.scores import SENTIMENTS, class_name
from tonewheel.learning.models import Model, class_pairs
from tonewheel.learning.parameters import Parameters
from tonewheel.operators.preprocessing import Preprocessor
from tonewheel.operators.tfidf import JoinedProjection
from tonewheel.operators.vectors import Featurizer

PREVIEW_LENGTH = 100
PREDICTION_TYPE = pa.struct({"index": pa.int32(), "scores": pa.list_(pa.float64())})
REQUEST_RESULT_COLUMNS = (
    "request_id",
    "model_key",
    "status",
    "predicted_label",
    "preview",
)


@dataclass(frozen=True, eq=False)
class Classifier:
    """A model with its vectorizer, class names and training metadata.

    A classifier that includes its training ``preprocessor`` is a bundle and can score raw text.
    """

    vectorizer: Featurizer | JoinedProjection
    model: Model | None = None
    classes: tuple[str, ...] = SENTIMENTS
    parameters: Parameters | None = None
    score: float | None = None
    config: Mapping[str, Any] = field(default_factory=dict)
    preprocessor: Preprocessor | None = None

    def __post_init__(self):
        if self.model and not self.model.fits(self.vectorizer.width, len(self.classes)):
            raise ValueError(
                "the model's shapes do not fit each other, its terms or its classes"
            )

    def fitted_model(self) -> Model:
        """Return the model, raising ``ValueError`` if the classifier is not fitted."""
        if self.model is None:
            raise ValueError("the classifier is not fitted")
        return self.model

    def own_steps(self, fallback: Preprocessor | None = None) -> Preprocessor:
        """Return the bundled preprocessor, or ``fallback`` if there is none."""
        if not (preprocessor := self.preprocessor or fallback):
            raise ValueError(
                "raw text needs word lists, and this model was saved without any"
            )
        return preprocessor

    def predict_raw(self, df: DataFrame, column: str) -> DataFrame:
        """Add ``processed_text`` using the bundled preprocessor, then run :meth:`predict` on it."""
        input_df = df.withColumn("processed_text", F.col(column))
        return self.predict(
            self.own_steps().transform(input_df, "processed_text"), "processed_text"
        )

    def predict(self, df: DataFrame, column: str) -> DataFrame:
        """Add ``predicted_label`` and the model's scores. Null text is scored as a zero vector.

        The score columns are ``p_<class>`` and ``confidence`` or, for a support vector model, one
        ``margin_<lower><higher>`` per pair of class indices.
        """
        prediction = _score_with_classifiers([self], F.col("_prepared"))[0]
        prepared_df = self.vectorizer.with_prepared(df, column, "_prepared")
        scored_df = prepared_df.withColumn("_outcome", prediction).drop("_prepared")
        return scored_df.withColumns(self._result_columns(F.col("_outcome"))).drop(
            "_outcome"
        )

    def predict_probabilities(self, df: DataFrame, column: str) -> DataFrame:
        """Run :meth:`predict`, refusing a model that has no probabilities."""
        self._require_probabilities()
        return self.predict(df, column)

    def _require_probabilities(self) -> None:
        if not self.fitted_model().has_probabilities:
            raise ValueError("a support vector model gives no probabilities")

    def _result_columns(self, prediction: Column) -> dict[str, Column]:
        scores = prediction["scores"]
        columns = {"predicted_label": class_name(prediction["index"], self.classes)}
        if not self.fitted_model().has_probabilities:
            pairs = enumerate(class_pairs(len(self.classes)))
            return columns | {
                f"margin_{low}{high}": scores[i] for i, (low, high) in pairs
            }
        columns |= {f"p_{name}": scores[i] for i, name in enumerate(self.classes)}
        return columns | {"confidence": F.array_max(scores)}


def predict_with_classifiers(
    df: DataFrame,
    column: str,
    classifiers: Mapping[str, Classifier],
    probabilities: bool = False,
) -> DataFrame:
    """Return one row per input row and classifier, with ``model_name`` and ``predicted_label``.

    Text is vectorized once per distinct vectorizer. If ``probabilities`` is set, all classifiers
    must output probabilities over the same classes.
    """
    scored_df, results = df, []
    for group_index, (vectorizer, group) in enumerate(
        _group_by_component("vectorizer", classifiers).items()
    ):
        temp_column = f"_outcomes_{group_index}"
        scored_df = vectorizer.with_prepared(scored_df, column, temp_column)
        scored_df = scored_df.withColumn(
            temp_column,
            _score_with_classifiers(list(group.values()), F.col(temp_column)),
        )
        for model_index, (name, classifier) in enumerate(group.items()):
            if probabilities:
                classifier._require_probabilities()
            columns = classifier._result_columns(F.col(temp_column)[model_index])
            output_columns = columns if probabilities else ["predicted_label"]
            fields = (columns[key].alias(key) for key in output_columns)
            results.append(F.struct(F.lit(name).alias("model_name"), *fields))
    return scored_df.select(*df.columns, F.inline(F.array(*results)))


def score_requests(
    requests: DataFrame,
    preprocessor: Preprocessor | None,
    classifiers: Mapping[str, Classifier],
) -> DataFrame:
    """Score each raw ``request_text`` with the classifier for ``model_name`` (case-insensitive).

    Adds ``model_key``, ``status``, ``predicted_label`` and a text ``preview``. Invalid requests get
    the status ``no_model``, ``blank_text`` or ``model_not_found`` and a null label.
    ``preprocessor`` is the fallback for classifiers without a bundled preprocessor.
    """
    classifiers_by_key = {
        name.lower(): classifier for name, classifier in classifiers.items()
    }
    key = F.col("model_key")
    text = F.col("request_text")
    status = (
        F.when(key.isNull() | (key == ""), "no_model")
        .when(~has_content(text), "blank_text")
        .when(~key.isin(list(classifiers_by_key)), "model_not_found")
        .otherwise("ok")
    )
    truncated = F.concat(F.substring(text, 1, PREVIEW_LENGTH), F.lit("..."))
    preview = F.when(F.length(text) > PREVIEW_LENGTH, truncated).otherwise(text)
    is_valid = F.col("status") == "ok"
    keyed_df = requests.withColumn("model_key", F.lower("model_name"))
    validated_df = keyed_df.withColumns({"status": status, "preview": preview})
    prepared_df, labels = validated_df, []
    for preprocessor_group in _group_by_component(
        "preprocessor", classifiers_by_key
    ).values():
        shared_preprocessor = next(iter(preprocessor_group.values())).own_steps(
            preprocessor
        )
        raw_text = F.when(is_valid & key.isin(list(preprocessor_group)), text)
        prepared_df = shared_preprocessor.transform(
            prepared_df.withColumn("_text", raw_text), "_text"
        )
        for vectorizer, vectorizer_group in _group_by_component(
            "vectorizer", preprocessor_group
        ).items():
            temp_column = f"_prepared_{len(labels)}"
            prepared_df = vectorizer.with_prepared(prepared_df, "_text", temp_column)
            for name, classifier in vectorizer_group.items():
                prediction = _score_with_classifiers(
                    [classifier], F.when(is_valid & (key == name), F.col(temp_column))
                )[0]
                labels.append(class_name(prediction["index"], classifier.classes))
    label = F.coalesce(*labels, F.lit(None).cast("string")).alias("predicted_label")
    return prepared_df.select(*validated_df.columns, label)


def summarize_sentiment(
    predictions: DataFrame, classes: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Aggregate total and per-predicted-class comment counts and mean confidence for each group."""
    return predictions.groupBy(*by).agg(
        F.count("*").alias("comment_count"),
        *(
            F.count_if(F.col("predicted_label") == name).alias(f"{name}_count")
            for name in classes
        ),
        F.avg("confidence").alias("mean_confidence"),
    )


def _group_by_component(
    component: str, classifiers: Mapping[str, Classifier]
) -> dict[Any, dict[str, Classifier]]:
    """Group classifiers by the value of the attribute named by ``component``."""
    groups = defaultdict(dict)
    for name, classifier in classifiers.items():
        groups[getattr(classifier, component)][name] = classifier
    return groups


def _score_with_classifiers(
    classifiers: Sequence[Classifier], prepared: Column
) -> Column:
    """Return an array with one struct of ``index`` and ``scores`` per classifier.

    The classifiers must share a vectorizer. Null inputs are skipped and produce null.
    """
    models = [classifier.fitted_model() for classifier in classifiers]
    build_matrices = classifiers[0].vectorizer.matrices

    @F.arrow_udf("array<struct<index: int, scores: array<double>>>")
    def classify(batch: pa.Array) -> pa.Array:
        if batch.null_count == len(batch):
            return pa.nulls(len(batch), pa.list_(PREDICTION_TYPE))
        chunks_by_model = [[] for _ in models]
        for matrix in build_matrices(batch.drop_null()):
            for model, chunks in zip(models, chunks_by_model):
                scores = model.scores(matrix).astype(float)
                offsets = np.arange(len(scores) + 1, dtype=np.int32) * scores.shape[1]
                class_indices = model.choose(scores).astype(np.int32)
                score_lists = pa.ListArray.from_arrays(offsets, scores.ravel())
                chunks.append(
                    pa.StructArray.from_arrays(
                        [class_indices, score_lists], PREDICTION_TYPE.names
                    )
                )
        by_model = pa.concat_arrays(
            [chunk for chunks in chunks_by_model for chunk in chunks]
        )
        by_row = by_model.take(
            np.arange(len(by_model)).reshape(len(models), -1).T.ravel()
        )
        end_offsets = len(models) * np.cumsum(
            batch.is_valid().to_numpy(zero_copy_only=False)
        )
        offsets = np.append(0, end_offsets).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, by_row, mask=batch.is_null())

    return classify(prepared)
