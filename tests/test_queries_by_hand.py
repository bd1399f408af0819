"""Tests for predefined queries on small tables with hand-computed expected results."""

import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.helpers import assert_same_rows
from tonewheel.plans import files, profiling, score_logs, text

COMMENT_COLUMNS = "comment_id split brand model version year segment comment label"
COMMENTS = [
    (6, "test", "Kia", "K3", "GT", "2020", "sedan", "", "positive"),
    (1, "train", "Kia", "K3", None, "2020", "sedan", "êm", "positive"),
    (2, "train", "Kia", "K3", None, "2020", "sedan", "\u00a0", "negative"),
    (3, "val", "Kia", "K3", None, "", "sedan", "NA", "Positive"),
    (4, "val", "kia", None, None, "2020", "sedan", " ồn ", "negative"),
    (5, "val", "Ford", None, None, None, "sedan", None, None),
]
# Comment 3 is scored twice, comment 4 has a tie and then an invalid row, and comment 99 is missing.
SCORES = [
    (1, "boosted", 3, 2, [0.6, 0.1, 0.3]),
    (2, "boosted", 3, 2, [0.2, 0.1, 0.7]),
    (3, "boosted", 4, 0, [0.4, 0.4, 0.2]),
    (4, "boosted", 4, 0, [math.nan, 0.0, 1.0]),
    (5, "boosted", 99, 0, [0.2, 0.1, 0.7]),
    (6, "svm", 3, 2, [0.0, 0.0, 1.0]),
    (7, "svm", 4, 0, [0.0, 1.0, 0.0]),
    (8, "svm", 99, -1, [1.0, 0.0, 0.0]),
]


def write(data_dir, table_name: str, columns: str, rows) -> str:
    table = pa.table(dict(zip(columns.split(), zip(*rows), strict=True)))
    pq.write_table(table, data_dir / f"{table_name}.parquet")
    return str(data_dir)


def corpus(data_dir, train, val=()) -> str:
    samples = [("train", comment) for comment in train] + [
        ("val", comment) for comment in val
    ]
    rows = [(row_id, *sample, "neutral") for row_id, sample in enumerate(samples)]
    return write(data_dir, "segmented_comments", "row_id split comment label", rows)


def filter_by_run(df, run_name: str):
    return df.filter(df["run_name"] == run_name).drop("run_name")


@pytest.fixture(scope="module")
def small(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("by-hand")
    write(data_dir, "car_comments", COMMENT_COLUMNS, COMMENTS)
    return write(
        data_dir, "class_scores", "score_id run_name comment_id label scores", SCORES
    )


def test_leaderboard_ranks_runs_by_latest_valid_scores_on_shared_comments(spark, small):
    expected = [
        ("boosted", 2, 1.0, 1.0, 1.0, 1.0, 1),
        ("svm", 2, 1 / 2, 1 / 3, 1 / 3, 1 / 3, 2),
    ]
    assert_same_rows(score_logs.model_leaderboard(spark, small), expected)


def test_metrics_by_car_include_duplicates_and_null_model(spark, small):
    expected = [
        ("boosted", "K3", 2, 1 / 2, 1 / 2, 1 / 4, 1 / 3),
        ("boosted", None, 1, 1.0, 1.0, 1.0, 1.0),
        ("svm", "K3", 1, 1.0, 1.0, 1.0, 1.0),
        ("svm", None, 1, 0.0, 0.0, 0.0, 0.0),
    ]
    assert_same_rows(score_logs.metrics_by_car(spark, small), expected)


def test_confidence_uses_first_maximum_of_latest_valid_scores(spark, small):
    expected = [
        (3, "NA", "Positive", "positive", 0.7),
        (4, " ồn ", "negative", "negative", 0.4),
        (5, None, None, None, None),
    ]
    assert_same_rows(score_logs.predict_confidence(spark, small), expected)


def test_report_includes_predicted_class_with_zero_support(spark, small):
    expected = [
        ("negative", 0.0, 0.0, 0.0, 1),
        ("neutral", 0.0, 0.0, 0.0, 0),
        ("positive", 1.0, 1.0, 1.0, 1),
        ("accuracy", 1 / 2, 1 / 2, 1 / 2, 2),
        ("macro avg", 1 / 3, 1 / 3, 1 / 3, 2),
        ("weighted avg", 1 / 2, 1 / 2, 1 / 2, 2),
    ]
    assert_same_rows(
        filter_by_run(score_logs.classification_report(spark, small), "svm"), expected
    )


def test_confusion_matrix_includes_all_class_pairs(spark, small):
    classes = ("negative", "neutral", "positive")
    nonzero_cell = (1, 1 / 2, 1 / 2, 1 / 4)
    pairs = [(label, predicted) for label in classes for predicted in classes]
    expected = [
        pair + ((0, 0.0, 0.0, 0.0) if "neutral" in pair else nonzero_cell)
        for pair in pairs
    ]
    assert_same_rows(
        filter_by_run(score_logs.confusion_matrix(spark, small), "boosted"), expected
    )


def test_tied_scores_produce_single_curve_point(spark, small):
    def get_curve_points(query):
        return (
            filter_by_run(query(spark, small), "boosted")
            .filter("class_index = 0")
            .drop("class_index")
        )

    expected_roc = [
        (0.6, 0, 1, 0.0, 1 / 2),
        (0.4, 1, 1, 1 / 2, 1 / 2),
        (0.2, 2, 2, 1.0, 1.0),
    ]
    assert_same_rows(get_curve_points(score_logs.roc_curve), expected_roc)
    expected_pr = [
        (0.6, 1, 0, 0.0, 0.0),
        (0.4, 2, 1, 1 / 2, 1 / 2),
        (0.2, 4, 2, 1 / 2, 1.0),
    ]
    assert_same_rows(get_curve_points(score_logs.pr_curve), expected_pr)


def test_areas_count_ties_as_half_and_are_null_without_positives(spark, small):
    expected_auc = [(0, 2, 2, 3 / 8), (1, 0, 4, None), (2, 2, 2, 5 / 8)]
    assert_same_rows(
        filter_by_run(score_logs.roc_auc(spark, small), "boosted"), expected_auc
    )
    expected_ap = [(0, 2, 1 / 2), (1, 0, None), (2, 2, 7 / 12)]
    assert_same_rows(
        filter_by_run(score_logs.average_precision(spark, small), "boosted"),
        expected_ap,
    )


def test_profile_treats_empty_strings_and_na_as_non_null(spark, small):
    non_null_counts = (6, 6, 6, 4, 1, 5, 6, 5, 5)
    distinct_counts = (6, 3, 3, 1, 1, 2, 1, 5, 3)
    column_stats = enumerate(
        zip(COMMENT_COLUMNS.split(), non_null_counts, distinct_counts), start=1
    )
    expected = [
        (name, position, 6, n, 6 - n, distinct)
        for position, (name, n, distinct) in column_stats
    ]
    assert_same_rows(profiling.explore_dataset(spark, small), expected)
    assert_same_rows(profiling.preview_rows(spark, small), COMMENTS[1:])


def test_categories_use_exact_match_and_break_ties_by_code_point(spark, small):
    predicate = "column_name IN ('brand', 'year')"
    expected_counts = [
        ("brand", "Kia", 4, 1),
        ("brand", "Ford", 1, 2),
        ("brand", "kia", 1, 3),
    ]
    expected_counts += [("year", "2020", 4, 1), ("year", "", 1, 2)]
    assert_same_rows(
        profiling.category_counts(spark, small).filter(predicate), expected_counts
    )
    first_occurrences = [("brand", "Kia", 1), ("brand", "kia", 4), ("brand", "Ford", 5)]
    first_occurrences += [("year", "2020", 1), ("year", "", 3), ("year", None, 5)]
    assert_same_rows(
        profiling.distinct_values(spark, small).filter(predicate), first_occurrences
    )


def test_label_distribution_distinguishes_null_label_from_subtotal(spark, small):
    label_counts = {"positive": 2, "negative": 2, "Positive": 1, None: 1}
    expected = [
        ("total", None, None, 6),
        *(
            ("split", split, None, n)
            for split, n in {"train": 2, "val": 3, "test": 1}.items()
        ),
        *(("label", None, label, n) for label, n in label_counts.items()),
        *(("split_label", row[1], row[-1], 1) for row in COMMENTS),
    ]
    assert_same_rows(profiling.label_distribution(spark, small), expected)


def test_select_drops_blank_texts_and_csv_sink_converts_empty_strings_to_null(
    spark, small
):
    expected = [(1, "êm", "positive"), (3, "NA", "Positive"), (4, " ồn ", "negative")]
    assert_same_rows(files.select_text_label(spark, small), expected)
    assert_same_rows(
        files.csv_sink(spark, small),
        ([value or None for value in row] for row in COMMENTS),
    )


def test_duplicate_slang_key_keeps_first_position_and_last_value(spark, tmp_path):
    lines = ["ko: không", "# dc: được", "j\tgì đó", "alone", "ko : a: b"]
    rows = [
        *((line_no, "main", line) for line_no, line in enumerate(lines)),
        (9, "extra", "j gì"),
    ]
    data_dir = write(tmp_path, "slang_lines", "line_no list_name line_text", rows)
    expected = [
        ("main", 1, "ko", "a: b"),
        ("main", 2, "j", "gì đó"),
        ("extra", 1, "j", "gì"),
    ]
    assert_same_rows(files.slang_lexicon_scan(spark, data_dir), expected)


def test_stopword_removal_matches_whole_tokens_only(spark, tmp_path):
    lines = [" Vì  vậy", "thì", "", "THÌ"]
    write(tmp_path, "stopword_lines", "line_no line_text", enumerate(lines))
    data_dir = corpus(tmp_path, ["Thì xe  vì_vậy vì thì, xe", "thì  thì", None])
    assert_same_rows(
        files.stopword_lexicon_scan(spark, data_dir), [("vì_vậy", True), ("thì", False)]
    )
    filtered_text = "xe vì thì, xe"
    expected = [
        (0, filtered_text, filtered_text, False),
        (1, "", "thì  thì", True),
        (2, None, None, False),
    ]
    assert_same_rows(text.remove_stopwords(spark, data_dir), expected)
