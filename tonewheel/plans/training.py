"""Queries that train, validate, tune and save models."""

from dataclasses import replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewheel import stages
from tonewheel.functions.scores import SENTIMENTS
from tonewheel.jobs import features, train
from tonewheel.jobs.preprocess import preprocess_table
from tonewheel.learning.models import KERNELS
from tonewheel.learning.parameters import (
    PENALTIES,
    Boosted,
    FeedForward,
    Logistic,
    Parameters,
    Svm,
)
from tonewheel.learning.selection import fit_all
from tonewheel.learning.spaces import SEARCHES, Search, Uniform, evenly_spaced
from tonewheel.operators import labels, metrics, tfidf
from tonewheel.operators.lookups import lookup_join
from tonewheel.operators.preprocessing import Preprocessor
from tonewheel.operators.profile import ALL_SPLITS
from tonewheel.operators.tfidf import TfidfSettings
from tonewheel.plans import inputs
from tonewheel.runtime import run_concurrently, make_unique_path
from tonewheel.sources.model_store import load_classifier
from tonewheel.sources.tables import copy_folder

PROBABILITY_COLUMNS = [f"p_{name}" for name in SENTIMENTS]
CLASS_METRIC_COLUMNS = ["support", "predicted_count", "correct_count", "f1"]
GRID_COLUMN_RENAMES = {
    "trial_no": "candidate_no",
    "c": "c_value",
    "gamma": "gamma_rule",
    "score": "mean_f1",
}
# One fold per listed car segment, plus a final fold for all remaining rows.
SEGMENT_FOLDS = ["suv", "sedan", "mpv", "crossover"]
RAW_PREDICTION_COLUMNS = [
    "comment_id",
    "label",
    "processed_text",
    "predicted_label",
    *PROBABILITY_COLUMNS,
]
LOGISTIC_RANDOM_SEARCH = Search(
    Logistic(),
    {"c": Uniform(5, 10), "penalty": PENALTIES, "max_iterations": (500, 1_000, 1_500)},
    trial_count=20,
)


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a logistic regression model, and return its validation predictions."""
    return _get_validation_predictions(
        _train(spark, data_dir, Logistic()), *PROBABILITY_COLUMNS
    )


def train_linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a linear SVM, and return its validation predictions."""
    return _get_validation_predictions(
        _train(spark, data_dir, Svm()), "margin_01", "margin_02", "margin_12"
    )


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save gradient-boosted trees, and return their validation predictions."""
    return _get_validation_predictions(
        _train(spark, data_dir, Boosted()), *PROBABILITY_COLUMNS
    )


def train_feedforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the feed-forward network, and return its validation predictions."""
    return _get_validation_predictions(
        _train(spark, data_dir, FeedForward()), *PROBABILITY_COLUMNS
    )


def train_early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the FNN, and return its loss, accuracy and learning rate per epoch."""
    history = _train(spark, data_dir, FeedForward()).tables["history"]
    return _cast_to_int(history, "epoch")


def train_kernel_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save one SVM per kernel, and return their validation predictions."""
    output = make_unique_path(spark, "kernel-svm")
    parameters_by_path = {
        f"{output}/{kernel}": Svm(kernel=kernel) for kernel in KERNELS
    }

    def get_predictions(result: train.TrainingResult) -> DataFrame:
        mapping = result.classifier.model.mapping
        return _get_validation_predictions(result).select(
            F.lit(mapping.kernel).alias("kernel"),
            "row_id",
            "label",
            F.lit(mapping.gamma).alias("gamma"),
            "predicted_label",
        )

    results = train.train_multiple(
        inputs.prepare_experiment(spark, data_dir), parameters_by_path
    )
    return reduce(DataFrame.union, map(get_predictions, results))


def logistic_penalties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each class's intercept and non-zero n-gram coefficients for all three penalties."""
    experiment = inputs.prepare_experiment(spark, data_dir)
    with experiment.examples() as examples:
        fits = fit_all(examples, [Logistic(penalty=penalty) for penalty in PENALTIES])
    terms = pa.array(
        ["(intercept)", *experiment.vectorizer.vocabulary["term"].to_pylist()]
    )
    tables = []
    for penalty, (fit,) in zip(PENALTIES, fits):
        weights_by_class = np.vstack([*fit.model.biases, *fit.model.weights]).T.astype(
            float
        )
        for label, weights in zip(experiment.classes, weights_by_class):
            term_indices = np.union1d([0], np.flatnonzero(weights))
            columns = {
                "penalty": pa.repeat(penalty, len(term_indices)),
                "label": pa.repeat(label, len(term_indices)),
                "term": terms.take(term_indices),
                "weight": weights[term_indices],
            }
            tables.append(pa.table(columns))
    return spark.createDataFrame(pa.concat_tables(tables))


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test split with a logistic model before saving it and after reloading it."""
    experiment = inputs.prepare_experiment(spark, data_dir)
    output = make_unique_path(spark, "model")
    fitted = train.train(
        experiment, Logistic(), output, {"data_dir": data_dir}
    ).classifier
    test_df = experiment.corpus.filter("split = 'test'")
    for suffix, classifier in {
        "before": fitted,
        "after": load_classifier(spark, output),
    }.items():
        test_df = classifier.predict_probabilities(
            test_df, "comment"
        ).withColumnsRenamed(
            {
                "predicted_label": f"predicted_{suffix}",
                "confidence": f"confidence_{suffix}",
            }
        )
    comparison_columns = [
        "predicted_before",
        "predicted_after",
        "confidence_before",
        "confidence_after",
    ]
    return test_df.select("row_id", "label", *comparison_columns)


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training row's out-of-fold logistic prediction and the five-fold macro F1."""
    experiment = inputs.prepare_experiment(spark, data_dir)
    tables = train.cross_validate(
        experiment, Logistic(), make_unique_path(spark, "folds")
    )
    scored = lookup_join(tables["predictions"], tables["fold_scores"], "fold")
    return scored.select(
        "row_id", "label", "fold", "predicted_label", "fold_f1", "mean_f1"
    )


def train_on_oversampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a logistic model on oversampled data, and return per-class metrics on val and test."""
    experiment = inputs.prepare_experiment(spark, data_dir, tfidf.OVERSAMPLING_SETTINGS)
    tables = train.train_on_balanced(
        experiment, Logistic(), make_unique_path(spark, "model")
    ).tables
    class_metrics = _compute_class_metrics(tables["label_pairs"], [ALL_SPLITS])
    metrics_with_counts = class_metrics.join(
        tables["class_counts"], "label", "left"
    ).fillna(0)
    return metrics_with_counts.select(
        "label", "rows_before", "rows_after", *CLASS_METRIC_COLUMNS
    )


def raw_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a logistic model on raw comments; return per-class val and test metrics."""
    tables = train.train_and_evaluate_raw(
        inputs.read_raw_comments(spark, data_dir),
        inputs.preprocessor(spark, data_dir),
        Logistic(),
        make_unique_path(spark, "end-to-end"),
        "comment_id",
    )
    class_metrics = _compute_class_metrics(
        tables["label_pairs"], list(train.HELD_OUT_SPLITS)
    )
    return class_metrics.select("split", "label", *CLASS_METRIC_COLUMNS)


def score_with_saved_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a model bundle per segmenter (dictionary, tagger), and score raw text from copies."""
    comments, base_preprocessor = inputs.read_raw_comments(
        spark, data_dir
    ), inputs.preprocessor(spark, data_dir)
    comments = comments.select("comment_id", "split", "label", "comment")
    held_out = comments.filter(F.col("split").isin(*train.HELD_OUT_SPLITS))

    def train_and_score(name: str, preprocessor: Preprocessor) -> DataFrame:
        output = make_unique_path(spark, "bundle")
        train_df = comments.filter("split = 'train'")
        train.train_on_raw(train_df, preprocessor, Logistic(), output, "comment_id")
        copy_folder(spark, f"{output}/model", f"{output}/published")
        predictions = load_classifier(spark, f"{output}/published").predict_raw(
            held_out, "comment"
        )
        return predictions.select(
            F.lit(name).alias("segmenter"), *RAW_PREDICTION_COLUMNS
        )

    preprocessors = {
        "dictionary": base_preprocessor,
        "tagger": replace(base_preprocessor, segmenter=inputs.tagger(spark, data_dir)),
    }
    runs = (partial(train_and_score, *item) for item in preprocessors.items())
    return reduce(DataFrame.union, run_concurrently(spark, runs))


def score_with_saved_pipeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save an MLlib pipeline on raw comments, then reload it and score val and test."""
    comments = inputs.read_raw_comments(spark, data_dir)
    folder = make_unique_path(spark, "pipeline")
    pipeline = stages.build_text_pipeline(
        inputs.preprocessor(spark, data_dir), id_column="comment_id"
    )
    pipeline.fit(comments.filter("split = 'train'")).save(folder)
    held_out = comments.filter(F.col("split").isin(*train.HELD_OUT_SPLITS))
    return PipelineModel.load(folder).transform(held_out).select(RAW_PREDICTION_COLUMNS)


def tune_svm_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate a grid of C values, gamma rules and kernels, and save the best model."""
    return _tune(spark, data_dir, SEARCHES["svm"]).withColumnsRenamed(
        GRID_COLUMN_RENAMES
    )


def tune_logistic_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate a grid of C values and penalties, and save the best model."""
    return _tune(spark, data_dir, SEARCHES["logistic"]).withColumnsRenamed(
        GRID_COLUMN_RENAMES
    )


def tune_on_given_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the logistic model's C by balanced accuracy, with folds grouped by car segment."""
    output = make_unique_path(spark, "search")
    preprocessor = inputs.preprocessor(spark, data_dir)
    segment_position = F.nullifzero(
        F.array_position(F.lit(SEGMENT_FOLDS), F.lower("segment"))
    )
    fold = F.coalesce(segment_position - 1, F.lit(len(SEGMENT_FOLDS)))
    comments = inputs.read_raw_comments(spark, data_dir).withColumn(
        "segment_fold", fold
    )
    corpus = preprocess_table(comments, preprocessor, output)
    features.vectorize(corpus, output)
    experiment = train.Experiment.with_saved_features(
        corpus, output, id_column="comment_id"
    )
    param_grid = {"c": evenly_spaced(5, 10, 10)}
    search = Search(
        Logistic(), param_grid, folds="segment_fold", metric="balanced_accuracy"
    )
    tables = train.tune(experiment, search, f"{output}/model").tables
    return (
        tables["trial_folds"]
        .join(tables["trials"], "trial_no")
        .select(
            F.col("trial_no").alias("candidate_no"),
            F.col("c").alias("c_value"),
            *("fold", "label", "support", "correct_count", "fold_score"),
            F.col("score").alias("mean_score"),
            "is_best",
        )
    )


def tune_boosted_search(
    spark: SparkSession, data_dir: str, time_budget: float | None = None
) -> DataFrame:
    """Cross-validate 20 random boosted-tree configurations, and save the best model.

    This requires 100 fits, each with hundreds of boosting rounds. If ``time_budget`` (in seconds)
    is set, no new trial starts after it has elapsed.
    """
    trials = _tune(
        spark, data_dir, replace(SEARCHES["boosted"], time_budget=time_budget)
    )
    return _cast_to_int(trials, "max_depth", "rounds").withColumnRenamed(
        "score", "mean_f1"
    )


def tune_feedforward_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate 20 random architectures and learning rates on val, and save the best model."""
    trials = _tune(spark, data_dir, SEARCHES["fnn"], tfidf.NETWORK_SEARCH_SETTINGS)
    int_columns = (
        "trial_no",
        "layer_count",
        "width_1",
        "width_2",
        "width_3",
        "width_4",
    )
    return _cast_to_int(trials, *int_columns).withColumnRenamed("score", "val_f1")


def tune_resumable_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one logistic hyperparameter search across three sessions, and save the best model.

    The first session's time budget expires during its first trial, and the second stops halfway.
    """
    experiment = inputs.prepare_experiment(spark, data_dir, tfidf.RAW_TF_SETTINGS)
    search = LOGISTIC_RANDOM_SEARCH
    output = make_unique_path(spark, "search")
    train.run_search_session(experiment, replace(search, time_budget=0.001), output)
    train.run_search_session(
        experiment, replace(search, stop_at=search.trial_count // 2), output
    )
    tables = train.tune(
        experiment, replace(search, stop_at=search.trial_count), output
    ).tables
    sessions = tables["finished_trials"].select("trial_no", "session_no")
    return sessions.join(tables["trials"], "trial_no").select(
        *sessions.columns,
        F.col("c").alias("c_value"),
        "penalty",
        F.col("max_iterations").cast("int").alias("max_iter"),
        F.col("score").alias("mean_f1"),
        "is_best",
    )


def _train(
    spark: SparkSession, data_dir: str, parameters: Parameters
) -> train.TrainingResult:
    return train.train(
        inputs.prepare_experiment(spark, data_dir),
        parameters,
        make_unique_path(spark, "model"),
    )


def _tune(
    spark: SparkSession,
    data_dir: str,
    search: Search,
    settings: TfidfSettings = tfidf.RAW_TF_SETTINGS,
) -> DataFrame:
    experiment = inputs.prepare_experiment(spark, data_dir, settings)
    result = train.tune(experiment, search, make_unique_path(spark, "search"))
    return _cast_to_int(result.tables["trials"], "trial_no")


def _get_validation_predictions(
    result: train.TrainingResult, *score_columns: str
) -> DataFrame:
    labelled = labels.labelled(result.tables["predictions"], SENTIMENTS)
    return labelled.select("row_id", "label", "predicted_label", *score_columns)


def _compute_class_metrics(label_pairs: DataFrame, splits: list[str]) -> DataFrame:
    """Compute per-class metrics for each of ``splits``, including classes with no rows."""
    zero_count_rows = [
        {"split": split, "label": name, "predicted_label": name, "row_count": 0}
        for split in splits
        for name in SENTIMENTS
    ]
    padding = label_pairs.sparkSession.createDataFrame(
        pa.Table.from_pylist(zero_count_rows)
    )
    padded = label_pairs.filter(F.col("split").isin(splits)).unionByName(padding)
    return metrics.class_metrics(padded, ["split"])


def _cast_to_int(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns({name: F.col(name).cast("int") for name in columns})
