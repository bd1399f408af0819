"""Tests for metrics and curves against hand-computed values, and for area approximation error."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, get_physical_plan, collect_rows
from tonewheel.jobs.evaluate import probability_curves
from tonewheel.operators import curves, lookups, metrics, score_logs
from tonewheel.plans import score_logs as queries
from tonewheel.sources.tables import read_table


@pytest.fixture(scope="module")
def counts(spark):
    predictions_df = spark.createDataFrame(
        zip("aabccc", "acccca"), "label string, predicted_label string"
    )
    return metrics.confusion_counts(predictions_df)


@pytest.fixture(scope="module")
def two_classes(spark):
    rows = zip([1, 0, 1, 0, 0], [0.9, 0.7, 0.7, 0.4, 0.1])
    return spark.createDataFrame(rows, "label int, scores double")


def test_macro_metrics_match_expected_values(counts):
    assert_same_rows(metrics.macro_metrics(counts), [(6, 1 / 2, 1 / 3, 7 / 18, 5 / 14)])


def test_one_hot_labels_and_probabilities_map_to_class_indices(spark):
    rows = [([0, 1], [0.5, 0.5]), ([0, 1], [0.1, 0.9]), ([0, 1], [0.4, 0.6])]
    predictions_df = spark.createDataFrame(rows, ["label", "predicted_label"])
    assert_same_rows(metrics.confusion_counts(predictions_df), [(1, 0, 1), (1, 1, 2)])


def test_classification_report_matches_expected_values(counts):
    expected = [
        ("a", 1 / 2, 1 / 2, 1 / 2, 2),
        ("b", 0.0, 0.0, 0.0, 1),
        ("c", 1 / 2, 2 / 3, 4 / 7, 3),
        ("accuracy", 1 / 2, 1 / 2, 1 / 2, 6),
        ("macro avg", 1 / 3, 7 / 18, 5 / 14, 6),
        ("weighted avg", 5 / 12, 1 / 2, 19 / 42, 6),
    ]
    assert_same_rows(metrics.classification_report(counts), expected)


def test_confusion_matrix_matches_expected_values(counts):
    cells = sorted(collect_rows(metrics.confusion_matrix(counts, "abc")))
    assert [cell[2] for cell in cells] == [1, 0, 1, 0, 0, 1, 1, 0, 2]
    assert cells[-1][3:] == pytest.approx((2 / 3, 1 / 2, 1 / 3))


def test_empty_predictions_return_empty_report_and_zero_matrix(counts):
    empty_df = counts.filter("row_count < 0")
    assert metrics.macro_metrics(empty_df).isEmpty()
    assert metrics.classification_report(empty_df).isEmpty()
    assert [
        cell[2:] for cell in collect_rows(metrics.confusion_matrix(empty_df, "ab"))
    ] == [(0,) * 4] * 4


def test_curves_from_scalar_scores(two_classes):
    roc_df = curves.roc_curve(two_classes).select(
        "threshold", "true_positives", "false_positives"
    )
    assert_same_rows(roc_df, [(0.9, 1, 0), (0.7, 2, 1), (0.4, 2, 2), (0.1, 2, 3)])
    pr_df = curves.pr_curve(two_classes).select("threshold", "precision", "recall")
    assert_same_rows(
        pr_df, [(0.9, 1, 0.5), (0.7, 2 / 3, 1), (0.4, 0.5, 1), (0.1, 0.4, 1)]
    )
    for compute_areas in (curves.curve_areas, curves.approx_curve_areas):
        assert_same_rows(compute_areas(two_classes), [(1, 2, 3, 11 / 12, 5 / 6)])


def test_auc_is_invariant_to_increasing_transforms_and_keeps_null_group(two_classes):
    class_scores = F.array(-F.col("scores"), F.exp("scores"))
    transformed_df = two_classes.withColumns(
        {"scores": class_scores, "run": F.lit(None).cast("string")}
    )
    areas_df = curves.curve_areas(transformed_df, ["run"]).select(
        "run", "class_index", "auc"
    )
    assert_same_rows(areas_df, [(None, 0, 11 / 12), (None, 1, 11 / 12)])


def assert_close_areas(estimated, exact):
    estimated, exact = sorted(collect_rows(estimated)), sorted(collect_rows(exact))
    assert [row[:-2] for row in estimated] == [row[:-2] for row in exact]
    assert [row[-2] for row in estimated] == pytest.approx(
        [row[-2] for row in exact], abs=0.001
    )
    assert [row[-1] for row in estimated] == pytest.approx(
        [row[-1] for row in exact], abs=0.005
    )


def test_approx_areas_match_exact_areas_for_logged_runs(spark, data_dir):
    valid_df = score_logs.filter_valid_scores(
        read_table(spark, data_dir, "class_scores"), 3
    )
    exact_df = curves.curve_areas(valid_df, ["run_name"])
    assert_close_areas(queries.approx_curve_areas(spark, data_dir), exact_df)


def test_approx_areas_handle_class_imbalance_ties_and_narrow_score_range(spark):
    scores_df = spark.range(150_000).selectExpr(
        "id % 3 AS run",
        "int(rand(1) < if(id % 3 = 0, 0.002, 0.4)) AS label",
        "randn(2) AS noise",
    )
    signal = F.col("noise") + 2 * F.col("label")
    scores_by_run = F.array(
        signal, F.greatest(F.least(signal, F.lit(1)), F.lit(0)), 1 + signal / 1e9
    )
    scores_df = scores_df.withColumn("scores", scores_by_run[F.col("run").cast("int")])
    exact_df = curves.curve_areas(scores_df, ["run"])
    assert_close_areas(curves.approx_curve_areas(scores_df, ["run"]), exact_df)


@pytest.mark.parametrize("broadcast_rows", [0, lookups.MAX_BROADCAST_ROWS])
def test_approx_areas_handle_many_runs_without_exact_fallback(
    spark, monkeypatch, broadcast_rows
):
    scores_df = spark.range(240_000).selectExpr(
        "id % 40 AS run", "int(rand(1) * 2) AS label"
    )
    scores_df = scores_df.withColumn(
        "scores", F.array(*(F.randn(n) - F.col("label") for n in range(3)))
    )
    exact_df = spark.createDataFrame(curves.curve_areas(scores_df, ["run"]).toArrow())
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", broadcast_rows)
    monkeypatch.delattr(curves, "_exact_points")
    assert_close_areas(curves.approx_curve_areas(scores_df, ["run"]), exact_df)


def test_roc_and_pr_curves_from_probabilities(spark):
    samples = [(1, 0.9), (1, 0.7), (0, 0.7 + 1e-12), (0, 0.4), (0, 0.1)]
    rows = [(label, 1 - probability, probability) for label, probability in samples]
    predictions_df = spark.createDataFrame(
        rows, "label_index int, p_no double, p_yes double"
    )
    points = [
        (0.9, 1, 1, 0.5, 0, 1),
        (0.7, 3, 2, 1, 1 / 3, 2 / 3),
        (0.4, 4, 2, 1, 2 / 3, 0.5),
    ]
    expected = [
        ("yes", *point, 11 / 12, 5 / 6) for point in [*points, (0.1, 5, 2, 1, 1, 0.4)]
    ]
    assert_same_rows(
        probability_curves(predictions_df, ["no", "yes"]).filter("label = 'yes'"),
        expected,
    )


def test_integer_class_indices_pass_through(spark):
    scores_df = spark.createDataFrame(
        [("a", 2), ("a", None)], "run_name string, scores int"
    )
    labels_df = score_logs.convert_scores_to_labels(scores_df, 3).select(
        "status", "predicted_index"
    )
    assert_same_rows(labels_df, [("ok", 2), ("malformed", None)])


def test_uses_salted_join_when_failed_runs_exceed_broadcast_limit(
    spark, data_dir, monkeypatch
):
    broadcast_df = queries.scores_to_labels(spark, data_dir)
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", 1)
    salted_df = queries.scores_to_labels(spark, data_dir)
    assert "_salt" in get_physical_plan(
        salted_df
    ) and "hashpartitioning" not in get_physical_plan(broadcast_df)
    assert_same_rows(salted_df, broadcast_df)
