"""Batch inference and evaluation queries for the published models."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewheel.functions.scores import SENTIMENTS
from tonewheel.jobs.evaluate import evaluate
from tonewheel.operators import classify, columns, labels, metrics
from tonewheel.plans import inputs
from tonewheel.runtime import run_concurrently, materialize, make_unique_path
from tonewheel.sources.tables import read_text_table, store


def predict_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SVM's margins and predicted label for each segmented comment."""
    svm = inputs.release(spark, data_dir, ["svm"])["svm"]
    predictions = svm.predict(inputs.segmented_comments(spark, data_dir), "comment")
    return predictions.select(
        "row_id", "margin_01", "margin_02", "margin_12", "predicted_label"
    )


def predict_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each segmented comment's class probabilities with the logistic and FNN models."""
    predictions = classify.predict_with_classifiers(
        inputs.segmented_comments(spark, data_dir),
        "comment",
        inputs.release(spark, data_dir, ["logistic", "fnn"]),
        probabilities=True,
    )
    probability_columns = (f"p_{name}" for name in SENTIMENTS)
    return predictions.select(
        "row_id", "model_name", *probability_columns, "predicted_label"
    )


def score_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each request's text with the requested model, and write the results."""
    requests = read_text_table(spark, data_dir, "score_requests")
    scored = classify.score_requests(
        requests, *inputs.load_scoring_artifacts(spark, data_dir)
    )
    results = scored.select(*classify.REQUEST_RESULT_COLUMNS)
    return store(results, make_unique_path(spark, "requests"), "results")


def sentiment_by_car(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the logistic model's predictions for non-blank comments by brand and car model."""
    preprocessor, models = inputs.load_scoring_artifacts(spark, data_dir, ["logistic"])
    comments = inputs.read_raw_comments(spark, data_dir).select(
        "brand", "model", "comment"
    )
    processed = preprocessor.transform(
        columns.drop_blank(comments, "comment"), "comment"
    )
    predictions = models["logistic"].predict_probabilities(processed, "comment")
    return classify.summarize_sentiment(predictions, SENTIMENTS, ["brand", "model"])


def evaluate_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the SVM's classification report on the raw validation comments."""
    preprocessor, models = inputs.load_scoring_artifacts(spark, data_dir, ["svm"])
    comments = inputs.read_raw_comments(spark, data_dir).filter("split = 'val'")
    output = make_unique_path(spark, "evaluation")
    return evaluate(comments, models["svm"], output, preprocessor)["report"]


def evaluate_processed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the logistic model's confusion matrix on the segmented validation comments."""
    logistic = inputs.release(spark, data_dir, ["logistic"])["logistic"]
    comments = inputs.segmented_comments(spark, data_dir).filter("split = 'val'")
    reports = evaluate(comments, logistic, make_unique_path(spark, "evaluation"))
    return reports["confusion_matrix"].select("label", "predicted_label", "row_count")


def evaluate_model_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probabilistic models' evaluation curves and areas on raw validation comments."""
    preprocessor, models = inputs.load_scoring_artifacts(
        spark, data_dir, ["logistic", "fnn"]
    )
    comments = inputs.read_raw_comments(spark, data_dir).filter("split = 'val'")
    processed = materialize(
        preprocessor.transform(comments.select("label", "comment"), "comment")
    )
    output = make_unique_path(spark, "evaluation")

    def compute_curves(name: str) -> DataFrame:
        reports = evaluate(
            processed, models[name], f"{output}/{name}", with_curves=True
        )
        return reports["curves"].select(F.lit(name).alias("model_name"), "*")

    return reduce(
        DataFrame.union,
        run_concurrently(spark, (partial(compute_curves, n) for n in models)),
    )


def compare_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all published models on the same raw test comments."""
    preprocessor, models = inputs.load_scoring_artifacts(spark, data_dir)
    test_df = labels.labelled(
        inputs.read_raw_comments(spark, data_dir).filter("split = 'test'"), SENTIMENTS
    )
    processed = preprocessor.transform(test_df.select("label", "comment"), "comment")
    predictions = classify.predict_with_classifiers(processed, "comment", models)
    return metrics.leaderboard(
        metrics.confusion_counts(predictions, ["model_name"]), "model_name"
    )
