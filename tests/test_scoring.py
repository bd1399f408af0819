"""Tests for scoring and evaluation with the published models."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.brute_force import CLASSES, per_class_metrics, macro_metrics
from tests.helpers import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    make_text_df,
)
from tonewheel.jobs.evaluate import evaluate
from tonewheel.operators import classify
from tonewheel.plans import inputs, scoring
from tonewheel.sources.release import import_release, import_vectorizer
from tonewheel.sources.tables import read_table


def reference_label_pairs(tables, word_lists, release, split, model_name):
    return [
        (row["label"], release.label(model_name, word_lists.process(row["comment"])))
        for row in tables["car_comments"]
        if row["split"] == split and row["label"] in CLASSES
    ]


def test_probabilities_match_reference(spark, data_dir, tables, release):
    expected = [
        (row["row_id"], name, *release.scores(name, text), release.label(name, text))
        for row in tables["segmented_comments"]
        for name, text in (("logistic", row["comment"]), ("fnn", row["comment"]))
    ]
    assert_same_rows(scoring.predict_probabilities(spark, data_dir), expected)


def test_duplicate_texts_get_identical_scores(spark, data_dir):
    duplicates_df = make_text_df(spark, ["nội_thất đẹp nhưng hơi ồn"] * 75)
    for classifier in inputs.release(spark, data_dir).values():
        assert (
            classifier.predict(duplicates_df, "text").drop("id").distinct().count() == 1
        )


def test_requests_get_label_or_error_status(
    spark, data_dir, tables, word_lists, release
):
    expected = [
        release.answer(request, word_lists) for request in tables["score_requests"]
    ]
    assert {row[2] for row in expected} == {
        "ok",
        "no_model",
        "blank_text",
        "model_not_found",
    }
    assert_same_rows(scoring.score_texts(spark, data_dir), expected)


def test_all_invalid_batch_returns_error_statuses(spark, data_dir):
    requests_df = spark.createDataFrame(
        [("svm", " "), ("x", "xe")], ["model_name", "request_text"]
    )
    scored_df = classify.score_requests(
        requests_df, *inputs.load_scoring_artifacts(spark, data_dir)
    )
    expected = [("blank_text", None), ("model_not_found", None)]
    assert_same_rows(scored_df.select("status", "predicted_label"), expected)


def test_request_scoring_uses_one_python_eval_and_no_shuffle(spark, data_dir):
    requests_df = read_table(spark, data_dir, "score_requests")
    plan = get_physical_plan(
        classify.score_requests(
            requests_df, *inputs.load_scoring_artifacts(spark, data_dir)
        )
    )
    assert "Exchange" not in plan and plan.count("EvalPython") == 1


def test_large_release_join_fallback_matches_broadcast_results(
    spark, data_dir, monkeypatch
):
    queries = (
        scoring.predict_labels,
        scoring.predict_probabilities,
        scoring.score_texts,
    )
    broadcast_results = [collect_rows(query(spark, data_dir)) for query in queries]
    monkeypatch.setattr("tonewheel.sources.release.MAX_TERMS", 100)
    join_results = [query(spark, data_dir) for query in queries]
    assert "_salt" in get_physical_plan(join_results[0])
    for result_df, expected in zip(join_results, broadcast_results):
        assert_same_rows(result_df, expected)


def test_sentiment_by_car(spark, data_dir, tables, word_lists, release):
    scores_by_car = defaultdict(list)
    for row in tables["car_comments"]:
        if (row["comment"] or "").strip():
            probabilities = release.scores(
                "logistic", word_lists.process(row["comment"])
            )
            scores_by_car[row["brand"], row["model"]].append(probabilities)
    expected = [
        (
            *car,
            len(scores),
            *np.bincount(np.argmax(scores, 1), minlength=3),
            np.max(scores, 1).mean(),
        )
        for car, scores in scores_by_car.items()
    ]
    assert_same_rows(scoring.sentiment_by_car(spark, data_dir), expected)


def test_classification_report_on_raw_comments(
    spark, data_dir, tables, word_lists, release
):
    pairs = reference_label_pairs(tables, word_lists, release, "val", "svm")
    class_metrics, (count, accuracy, *macro) = per_class_metrics(pairs), macro_metrics(
        pairs
    )
    metric_matrix = np.array(list(class_metrics.values()))
    expected = [
        *((label, *metrics) for label, metrics in class_metrics.items()),
        ("accuracy", accuracy, accuracy, accuracy, count),
        ("macro avg", *macro, count),
        (
            "weighted avg",
            *np.average(metric_matrix[:, :3], 0, metric_matrix[:, 3]),
            count,
        ),
    ]
    assert_same_rows(scoring.evaluate_saved_model(spark, data_dir), expected)


def test_models_are_ranked_on_the_same_rows(
    spark, data_dir, tables, word_lists, release
):
    model_metrics = [
        (
            name,
            *macro_metrics(
                reference_label_pairs(tables, word_lists, release, "test", name)
            ),
        )
        for name in release.layers
    ]
    ranked = enumerate(
        sorted(model_metrics, key=lambda row: (-row[-1], row[0])), start=1
    )
    assert_same_rows(
        scoring.compare_saved_models(spark, data_dir),
        [(*row, rank) for rank, row in ranked],
    )


def test_evaluation_counts_scored_and_dropped_rows(spark, data_dir, tmp_path):
    rows = [
        ("xe đẹp", "positive"),
        (None, "neutral"),
        ("xe", None),
        ("xe", "Positive"),
        ("", "x"),
    ]
    comments_df = spark.createDataFrame(rows, "text string, label string")
    reports = evaluate(
        comments_df, inputs.release(spark, data_dir)["fnn"], str(tmp_path)
    )
    assert_same_rows(reports["set_aside"], [("missing", 1), ("unseen", 2)])
    assert collect_rows(reports["summary"].select("row_count")) == [(2,)]


def test_svm_does_not_support_probabilities(spark, data_dir):
    df = read_table(spark, data_dir, "car_comments")
    models = inputs.release(spark, data_dir)
    with pytest.raises(ValueError, match="no probabilities"):
        models["svm"].predict_probabilities(df, "comment")
    with pytest.raises(ValueError, match="no probabilities"):
        classify.predict_with_classifiers(df, "comment", models, probabilities=True)


@pytest.mark.parametrize(
    "name, kept",
    [
        ("svm", "unit_no < 2"),
        ("logistic", "unit_no != 1"),
        ("fnn", "layer_no != 2"),
        ("fnn", "layer_no != 4"),
        ("fnn", "layer_no != 2 OR unit_no < 60"),
    ],
)
def test_rejects_release_with_missing_units(spark, data_dir, name, kept):
    terms, units = (
        read_table(spark, data_dir, table) for table in ("saved_terms", "saved_units")
    )
    with pytest.raises(ValueError, match="shapes"):
        import_release(terms, units.filter(kept), [name])


def test_rejects_ragged_weights_unknown_model_and_empty_vocabulary(spark, data_dir):
    terms, units = (
        read_table(spark, data_dir, table) for table in ("saved_terms", "saved_units")
    )
    ragged_terms = terms.withColumn(
        "svm_weights", F.slice("svm_weights", 1, F.length("term") - 1)
    )
    with pytest.raises(ValueError, match="shapes"):
        import_release(ragged_terms, units)
    with pytest.raises(ValueError, match="no weights for"):
        import_release(terms, units, ["boosted"])
    with pytest.raises(ValueError, match="empty"):
        import_vectorizer(terms.limit(0))


def test_roc_curves_match_reference(spark, data_dir, tables, word_lists, release):
    val_rows = [row for row in tables["car_comments"] if row["split"] == "val"]
    labelled_rows = [row for row in val_rows if row["label"] in CLASSES]
    processed_texts = [word_lists.process(row["comment"]) for row in labelled_rows]
    expected = []
    for name in ("logistic", "fnn"):
        probabilities = np.round(
            [release.scores(name, text) for text in processed_texts], 9
        )
        for label, scores in zip(CLASSES, probabilities.T):
            y_true = np.array([row["label"] == label for row in labelled_rows])
            auc = (np.sign(scores[y_true, None] - scores[~y_true]).mean() + 1) / 2
            for y_pred in (scores >= threshold for threshold in set(scores)):
                counts = (int(y_pred.sum()), int(y_true[y_pred].sum()))
                expected.append((name, label, *counts, y_pred[~y_true].mean(), auc))
    columns = ("model_name", "label", "flagged", "true_positives", "fpr", "auc")
    assert_same_rows(
        scoring.evaluate_model_curves(spark, data_dir).select(*columns), expected
    )
