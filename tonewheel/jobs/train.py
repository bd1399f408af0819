"""Train, cross-validate and tune classifiers on preprocessed splits."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonewheel.jobs import features
from tonewheel.jobs.evaluate import write_reports
from tonewheel.jobs.preprocess import preprocess_table
from tonewheel.jobs.search import identity_of, run_trials
from tonewheel.learning.criteria import METRICS
from tonewheel.learning.examples import NEVER_HELD_OUT, NO_FOLD, VALIDATION, Examples
from tonewheel.learning.network import best_epoch
from tonewheel.learning.parameters import FeedForward, Parameters
from tonewheel.learning.selection import FitResult, fit_all
from tonewheel.learning.spaces import Search, apply_trial
from tonewheel.operators import labels, metrics
from tonewheel.operators.classify import Classifier
from tonewheel.operators.folds import assign_stratified_folds
from tonewheel.operators.neighbours import Points
from tonewheel.operators.preprocessing import Preprocessor
from tonewheel.operators.profile import add_overall_split
from tonewheel.operators.tfidf import AnyVectorizer, TfidfSettings
from tonewheel.operators.vectors import StoredVectors
from tonewheel.runtime import collect_bounded, run_concurrently
from tonewheel.sources import model_store
from tonewheel.sources.tables import store, write_records, write_rows
from tonewheel.sources.trial_store import TrialStore

HELD_OUT_SPLITS = ("val", "test")
MAX_FOLDS = 100
TRIAL_FOLDS_SCHEMA = "trial_no int, fold int, label string, support bigint, correct_count bigint, fold_score double"


class TrainingResult(NamedTuple):
    """A saved classifier and the tables written alongside it."""

    classifier: Classifier
    tables: dict[str, DataFrame]


@dataclass(frozen=True)
class Experiment:
    """A preprocessed corpus with ``split`` and ``label`` columns, plus its vectorizer and classes.

    Models are fitted only on labelled rows from the ``train`` split. If the corpus's
    ``preprocessor`` is provided, it is saved with each model as a bundle that can score raw text.
    """

    corpus: DataFrame
    vectorizer: AnyVectorizer
    classes: tuple[str, ...]
    column: str = "comment"
    id_column: str = "row_id"
    preprocessor: Preprocessor | None = None

    @classmethod
    def with_saved_features(
        cls, corpus: DataFrame, path: str, **kwargs: Any
    ) -> "Experiment":
        """Load the vectorizer and classes saved by :func:`~tonewheel.jobs.features.vectorize`."""
        spark = corpus.sparkSession
        loaders = [
            lambda: model_store.load_vectorizer(spark, path),
            lambda: labels.class_names(model_store.load_classes(spark, path)),
        ]
        return cls(corpus, *run_concurrently(spark, loaders), **kwargs)

    def labelled(self, *splits: str) -> DataFrame:
        """Return the rows in ``splits`` whose label is a known class."""
        return labels.labelled(
            self.corpus.filter(F.col("split").isin(*splits)), self.classes
        )

    def folds(self, folds: int | str, seed: int = 42) -> DataFrame:
        """Return the labelled training rows with a ``fold``, stratified or read from a column."""
        train_df = self.labelled("train")
        columns = (self.id_column, self.column, "label", "label_index")
        if isinstance(folds, int):
            return assign_stratified_folds(
                train_df.select(*columns), self.id_column, folds, seed
            )
        fold = F.col(folds).cast("int")
        return train_df.select(
            *columns, F.when(fold >= 0, fold).otherwise(NEVER_HELD_OUT).alias("fold")
        )

    def examples(
        self, folds_df: DataFrame | None = None, validate: bool = False
    ) -> Examples:
        """Vectorize the training rows or the output of :meth:`folds`, and optionally ``val``."""
        build_examples = partial(
            Examples.of,
            column=self.column,
            id_column=self.id_column,
            features=self.vectorizer,
            class_count=len(self.classes),
        )
        if folds_df is None:
            examples = build_examples(self.labelled("train"))
        else:
            examples = build_examples(folds_df, fold=F.col("fold"))
        validation = (
            build_examples(self.labelled("val"), fold=VALIDATION) if validate else None
        )
        return replace(examples, validation=validation)


def train(
    experiment: Experiment,
    parameters: Parameters,
    output: str,
    config: Mapping[str, Any] | None = None,
) -> TrainingResult:
    """Fit one model, evaluate it on the ``val`` split and save it with its validation macro F1."""
    return train_multiple(experiment, {output: parameters}, config)[0]


def train_multiple(
    experiment: Experiment,
    parameters_by_output: Mapping[str, Parameters],
    config: Mapping[str, Any] | None = None,
) -> list[TrainingResult]:
    """Run :func:`train` for each output directory, vectorizing the corpus only once."""
    candidates = list(parameters_by_output.values())
    with experiment.examples(validate=_uses_early_stopping(candidates)) as examples:
        fits = fit_all(examples, candidates)
    tasks = (
        partial(
            _evaluate_and_save,
            experiment,
            parameters,
            fit,
            output,
            ["val"],
            config=config,
        )
        for (output, parameters), (fit,) in zip(parameters_by_output.items(), fits)
    )
    return run_concurrently(experiment.corpus.sparkSession, tasks)


def train_on_balanced(
    experiment: Experiment,
    parameters: Parameters,
    output: str,
    config: Mapping[str, Any] | None = None,
) -> TrainingResult:
    """Fit on the oversampled training split and evaluate on the original val and test splits."""
    vectorizer = experiment.vectorizer
    classes = experiment.classes
    train_df = experiment.labelled("train")
    points = Points.of(train_df, experiment.column, experiment.id_column, vectorizer)
    tables = features.balance_classes(points, output)
    point_id = F.xxhash64("base_row_id", "neighbour_row_id", "gap")
    train_df = labels.labelled(tables["balanced"], classes).withColumn(
        "point_id", point_id
    )
    vectors = StoredVectors(vectorizer.width)
    balanced = Examples.of(
        train_df, "features", "point_id", vectors, len(classes), is_stored=True
    )
    with balanced as examples:
        ((fit,),) = fit_all(examples, [parameters])
    result = _evaluate_and_save(
        experiment, parameters, fit, output, HELD_OUT_SPLITS, config=config
    )
    return result._replace(tables=result.tables | tables)


def cross_validate(
    experiment: Experiment, parameters: Parameters, output: str, fold_count: int = 5
) -> dict[str, DataFrame]:
    """Cross-validate on the training rows and write out-of-fold ``predictions`` and ``fold_scores``."""
    folds_df = store(experiment.folds(fold_count), output, "folds", "fold")
    with experiment.examples(folds_df, _uses_early_stopping([parameters])) as examples:
        (fits,) = fit_all(examples, [parameters], range(fold_count))
    fold_predictions = (
        Classifier(experiment.vectorizer, fit.model, experiment.classes).predict(
            folds_df.filter(F.col("fold") == fold), experiment.column
        )
        for fold, fit in enumerate(fits)
    )
    columns = (experiment.id_column, "label", "fold", "predicted_label")
    predictions = store(
        reduce(DataFrame.union, fold_predictions).select(*columns),
        output,
        "predictions",
    )
    counts = metrics.confusion_counts(predictions, ["fold"])
    scores = metrics.macro_metrics(counts, ["fold"]).select(
        "fold",
        F.col("macro_f1").alias("fold_f1"),
        F.avg("macro_f1").over(Window.partitionBy()).alias("mean_f1"),
    )
    return {
        "predictions": predictions,
        "fold_scores": store(scores, output, "fold_scores"),
    }


def run_search_session(
    experiment: Experiment, search: Search, output: str
) -> DataFrame:
    """Start or resume the hyperparameter search in ``output`` and return all finished trials.

    Finished trials are not rerun. Resuming fails if the saved search used different data, features,
    search space, folds, seed or metric.
    """
    trial_store, dataset, folds = _open_search(experiment, search, output)
    with dataset as examples:
        run_trials(examples, search, folds, trial_store)
    return trial_store.table()


def tune(experiment: Experiment, search: Search, output: str) -> TrainingResult:
    """Search as in :func:`run_search_session`, then refit, evaluate and save the best trial.

    The best trial is chosen across all sessions, with ties going to the earliest. The ``trials``
    table lists every finished trial with its ``score``, the mean over non-empty folds.
    ``trial_folds`` breaks the results down by fold and true class.
    """
    spark = experiment.corpus.sparkSession
    metric = METRICS[search.metric]
    trial_store, dataset, folds = _open_search(experiment, search, output)
    with dataset as examples:
        run_trials(examples, search, folds, trial_store)
        if not (trials := [trial for _, trial in sorted(trial_store.finished.items())]):
            raise ValueError("the search's limits let no trial finish")
        best = max(trials, key=lambda trial: trial.score)
        best_parameters = apply_trial(search.base, best.settings)
        ((fit,),) = fit_all(examples, [best_parameters])
    metadata = (best.score, best.settings | {"metric": search.metric})
    result = _evaluate_and_save(
        experiment, best_parameters, fit, output, HELD_OUT_SPLITS, *metadata
    )

    trial_records = [
        {
            "trial_no": trial.trial_no,
            **trial.settings,
            "score": trial.score,
            "is_best": trial is best,
        }
        for trial in trials
    ]
    fold_records = [
        (trial.trial_no, fold, label, int(support), int(correct), metric(matrix))
        for trial in trials
        for fold, matrix in zip(folds, trial.confusions)
        for label, support, correct in zip(
            experiment.classes, matrix.sum(axis=1), np.diag(matrix)
        )
        if support
    ]
    tables = {
        "finished_trials": trial_store.table(),
        "trials": write_rows(spark, _trial_table(trial_records), output, "trials"),
        "trial_folds": write_records(
            spark, fold_records, TRIAL_FOLDS_SCHEMA, output, "trial_folds"
        ),
    }
    return result._replace(tables=result.tables | tables)


def train_on_raw(
    comments: DataFrame,
    preprocessor: Preprocessor,
    parameters: Parameters,
    output: str,
    id_column: str,
    column: str = "comment",
    settings: TfidfSettings = TfidfSettings(),
) -> Experiment:
    """Preprocess, fit the vectorizer and train, saving the model bundle to ``<output>/model``.

    Each stage reads only what the previous stage wrote under ``output``. A segmenter defined in
    code cannot be serialized, so its model must be given the same preprocessor at inference time.
    """
    bundled_preprocessor = (
        preprocessor if model_store.can_save_preprocessor(preprocessor) else None
    )
    processed_df = preprocess_table(comments, preprocessor, output, column)
    features.vectorize(processed_df, f"{output}/features", settings, column)
    experiment = Experiment.with_saved_features(
        processed_df,
        f"{output}/features",
        column=column,
        id_column=id_column,
        preprocessor=bundled_preprocessor,
    )
    train(experiment, parameters, f"{output}/model")
    return experiment


def train_and_evaluate_raw(
    comments: DataFrame,
    preprocessor: Preprocessor,
    parameters: Parameters,
    output: str,
    id_column: str,
    column: str = "comment",
    settings: TfidfSettings = TfidfSettings(),
) -> dict[str, DataFrame]:
    """Run :func:`train_on_raw`, then reload the model and evaluate it on val and test."""
    experiment = train_on_raw(
        comments, preprocessor, parameters, output, id_column, column, settings
    )
    classifier = model_store.load_classifier(comments.sparkSession, f"{output}/model")
    tables = _predict(experiment, classifier, f"{output}/evaluation", HELD_OUT_SPLITS)
    counts = tables["label_pairs"]
    return tables | write_reports(
        counts, classifier.classes, f"{output}/evaluation", ["split"]
    )


def _open_search(
    experiment: Experiment, search: Search, output: str
) -> tuple[TrialStore, Examples, list[int]]:
    needs_val = not search.folds or _uses_early_stopping([search.base])
    labelled_df = (
        experiment.labelled("train", "val")
        if needs_val
        else experiment.labelled("train")
    )
    fold_columns = [search.folds] if isinstance(search.folds, str) else []
    df = labelled_df.select(
        experiment.id_column, experiment.column, "label", "split", *fold_columns
    )
    fingerprint = identity_of(search, df, experiment.vectorizer, experiment.classes)
    trial_store = TrialStore(df.sparkSession, output, fingerprint)
    folds_df = experiment.folds(search.folds, search.seed) if search.folds else None
    return (
        trial_store,
        experiment.examples(folds_df, needs_val),
        _fold_numbers(search.folds, folds_df),
    )


def _uses_early_stopping(candidates: Sequence[Parameters]) -> bool:
    return any(isinstance(candidate, FeedForward) for candidate in candidates)


def _fold_numbers(folds: int | str | None, folds_df: DataFrame | None) -> list[int]:
    if not isinstance(folds, str):
        return list(range(folds)) if folds else [NO_FOLD]
    fold_ids = collect_bounded(
        folds_df.select("fold").filter("fold >= 0").distinct(), MAX_FOLDS, "folds"
    )
    if not len(fold_ids):
        raise ValueError(f"the column {folds!r} holds out no labelled training row")
    return sorted(fold_ids["fold"].to_pylist())


def _trial_table(records: list[dict]) -> pa.Table:
    """Build an Arrow table of trials, casting mixed-type settings such as ``gamma`` to strings."""

    def to_array(values: list) -> pa.Array:
        if any(isinstance(value, str) for value in values):
            return pa.array([None if value is None else str(value) for value in values])
        return pa.array(
            values, pa.float64() if values.count(None) == len(values) else None
        )

    return pa.table(
        {name: to_array([row[name] for row in records]) for name in records[0]}
    )


def _predict(
    experiment: Experiment, classifier: Classifier, output: str, splits: Sequence[str]
) -> dict[str, DataFrame]:
    """Write ``predictions`` and per-split ``label_pairs`` counts, with totals for multiple splits."""
    input_df = experiment.corpus.filter(F.col("split").isin(*splits))
    predictions = store(
        classifier.predict(input_df, experiment.column), output, "predictions"
    )
    labelled_df = labels.labelled(predictions, classifier.classes)
    if len(splits) > 1:
        labelled_df = add_overall_split(labelled_df)
    counts = store(
        metrics.confusion_counts(labelled_df, ["split"]), output, "label_pairs"
    )
    return {"predictions": predictions, "label_pairs": counts}


def _evaluate_and_save(
    experiment: Experiment,
    parameters: Parameters,
    fit: FitResult,
    output: str,
    splits: Sequence[str],
    score: float | None = None,
    config: Mapping[str, Any] | None = None,
) -> TrainingResult:
    """Evaluate on ``splits`` and save the model. ``score`` defaults to the validation macro F1."""
    spark = experiment.corpus.sparkSession
    metadata = (parameters, score, config or {}, experiment.preprocessor)
    classifier = Classifier(
        experiment.vectorizer, fit.model, experiment.classes, *metadata
    )
    tables = _predict(experiment, classifier, output, splits)
    counts = tables["label_pairs"]

    def save_model() -> Classifier:
        scored_classifier = classifier
        if score is None:
            summary = metrics.macro_metrics(
                counts.filter("split = 'val'").coalesce(1)
            ).first()
            scored_classifier = replace(classifier, score=summary and summary.macro_f1)
        model_store.save_classifier(spark, scored_classifier, output)
        return scored_classifier

    tasks = [
        save_model,
        lambda: write_reports(counts, classifier.classes, output, ["split"]),
    ]
    saved_classifier, reports = run_concurrently(spark, tasks)
    if fit.history:
        best = best_epoch(fit.history)
        epochs = [
            {**epoch._asdict(), "is_best": epoch.epoch == best} for epoch in fit.history
        ]
        reports["history"] = write_rows(
            spark, pa.Table.from_pylist(epochs), output, "history"
        )
    return TrainingResult(saved_classifier, tables | reports)
