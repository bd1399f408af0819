"""Queries that read and write CSV files and word lists."""

from pyspark.sql import DataFrame, SparkSession

from tonewheel.jobs import preprocess
from tonewheel.jobs.explore import CAR_COLUMNS
from tonewheel.operators import columns
from tonewheel.plans import inputs
from tonewheel.runtime import make_unique_path
from tonewheel.sources import deliveries, word_lists
from tonewheel.sources.csv_files import store_csv
from tonewheel.sources.tables import read_table, read_text_table


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw value of every field in every delivered record."""
    return deliveries.scan_fields(read_text_table(spark, data_dir, "comment_files"))


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the column names of all delivered files and flag collisions."""
    return deliveries.scan_headers(read_table(spark, data_dir, "comment_files"))


def validate_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered file and count its malformed records."""
    return deliveries.validate_deliveries(read_table(spark, data_dir, "comment_files"))


def union_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the delivered files of all splits by column name, quarantining invalid data."""
    files_df = read_text_table(spark, data_dir, "comment_files")
    selected_columns = [*CAR_COLUMNS, "comment", "label", "like_count"]
    return preprocess.union_deliveries(
        files_df, selected_columns, make_unique_path(spark, "stacked")
    )


def rejected_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rejected files and records with reasons, so they can be returned to the sender."""
    return deliveries.get_rejections(read_table(spark, data_dir, "comment_files"))


def preprocess_csv_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess the delivered files into CSV splits and classes, and read them back."""
    processed_df = preprocess.preprocess_deliveries(
        read_table(spark, data_dir, "comment_files"),
        inputs.preprocessor(spark, data_dir),
        make_unique_path(spark, "csv-splits"),
    )
    return processed_df.select(
        *deliveries.ORIGIN_COLUMNS, "comment", "label", "label_index"
    )


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the comments as CSV partitioned by split, and read them back."""
    comments_df = read_table(spark, data_dir, "car_comments")
    return store_csv(comments_df, make_unique_path(spark, "csv"), "comments", "split")


def select_text_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the text and label of non-blank comments."""
    comments_df = read_table(spark, data_dir, "car_comments")
    return columns.drop_blank(
        columns.select_text_and_label(comments_df, "comment_id"), "text"
    )


def slang_lexicon_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ordered rules of every slang list."""
    return word_lists.parse_numbered_slang_rules(
        read_table(spark, data_dir, "slang_lines")
    )


def stopword_lexicon_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stopwords as normalised single words and phrases."""
    return word_lists.stopwords(read_table(spark, data_dir, "stopword_lines"))
