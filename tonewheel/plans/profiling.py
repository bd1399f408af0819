"""Data profiling and word frequency queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewheel.jobs import explore
from tonewheel.jobs.explore import CAR_COLUMNS
from tonewheel.operators import date_columns, profile, word_counts
from tonewheel.plans import inputs
from tonewheel.runtime import make_unique_path
from tonewheel.sources.tables import read_table


def explore_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a full profile of the raw comments and return the per-column counts."""
    comments = read_table(spark, data_dir, "car_comments")
    reports = explore.explore(
        comments, make_unique_path(spark, "profile"), "comment_id"
    )
    return reports["columns"].select(
        "column_name",
        "column_no",
        "row_count",
        "filled_count",
        F.col("missing_count").alias("null_count"),
        "distinct_count",
    )


def column_type_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the video table's columns by type, with missing and distinct counts."""
    return profile.profile_columns(read_table(spark, data_dir, "review_videos")).select(
        "column_name",
        "kind",
        "kind_size",
        "filled_count",
        "missing_count",
        "distinct_count",
    )


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each car column's distinct values with the comment in which each first appears."""
    comments = read_table(spark, data_dir, "car_comments")
    return profile.get_distinct_values(comments, CAR_COLUMNS, "comment_id")


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the comments per value of each car column, most frequent first."""
    return profile.count_categories(
        read_table(spark, data_dir, "car_comments"), CAR_COLUMNS
    )


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the comments per label and split, with all subtotals."""
    return profile.compute_label_distribution(
        read_table(spark, data_dir, "car_comments")
    )


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five comments."""
    return profile.get_preview_rows(
        read_table(spark, data_dir, "car_comments"), "comment_id"
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's distinct count and the vocabulary size, by split and overall."""
    comments = inputs.read_raw_comments(spark, data_dir)
    return profile.estimate_distinct_counts(
        comments, [*CAR_COLUMNS, "comment", "label"], "comment"
    )


def detect_date_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the video table's date columns from a sample of each column."""
    videos = read_table(spark, data_dir, "review_videos")
    return date_columns.detect_date_columns(videos, "video_id")


def date_match_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the video table's date columns by checking every value."""
    return date_columns.date_match_rates(read_table(spark, data_dir, "review_videos"))


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 most frequent words in the segmented comments."""
    return word_counts.top_words(
        inputs.segmented_comments(spark, data_dir), "comment", "row_id"
    )


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 30 most frequent words in the segmented comments using sketches."""
    return word_counts.estimate_top_words(
        inputs.segmented_comments(spark, data_dir), "comment"
    )


def top_words_by_car(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 most frequent words per car model after preprocessing."""
    comments = inputs.read_raw_comments(spark, data_dir).select("model", "comment")
    processed = inputs.preprocessor(spark, data_dir).transform(comments, "comment")
    return word_counts.get_top_words_per_group(processed, "comment", ["model"])


def preprocessing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, emptied rows and words after preprocessing, by split and overall."""
    reports = explore.report_preprocessing(
        inputs.read_raw_comments(spark, data_dir),
        inputs.preprocessor(spark, data_dir),
        make_unique_path(spark, "preprocessing-report"),
    )
    return reports["sizes"]
