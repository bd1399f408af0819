"""Profile raw comments and their preprocessed text."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewheel.operators import profile, word_counts
from tonewheel.operators.preprocessing import EMPTIED_COLUMN, Preprocessor
from tonewheel.runtime import run_concurrently
from tonewheel.sources.tables import store, write_tables

CAR_COLUMNS = ("brand", "model", "version", "year", "segment")


def explore(
    comments: DataFrame,
    output: str,
    id_column: str,
    category_columns: Sequence[str] = CAR_COLUMNS,
) -> dict[str, DataFrame]:
    """Write the ``columns``, ``categories``, ``labels`` and ``first_rows`` profiling tables."""
    builders = {
        "columns": lambda: profile.profile_columns(comments),
        "categories": lambda: profile.count_categories(comments, category_columns),
        "labels": lambda: profile.compute_label_distribution(comments),
        "first_rows": lambda: profile.get_preview_rows(comments, id_column),
    }
    tasks = (
        lambda name=name: store(builders[name](), output, name) for name in builders
    )
    return dict(zip(builders, run_concurrently(comments.sparkSession, tasks)))


def report_preprocessing(
    comments: DataFrame,
    preprocessor: Preprocessor,
    output: str,
    column: str = "comment",
) -> dict[str, DataFrame]:
    """Preprocess the comments once, then write per-split ``sizes`` and the 30 ``top_words``."""
    processed_df = preprocessor.annotate(comments.select("split", column), column)
    counts = word_counts.count_words_by_split(
        processed_df, column, F.col(EMPTIED_COLUMN)
    )
    counts = store(counts, output, "word_counts")
    total_counts = (
        counts.dropna().groupBy("word").agg(F.sum("word_count").alias("word_count"))
    )
    reports = {
        "sizes": word_counts.compute_corpus_sizes(counts),
        "top_words": word_counts.rank_top_rows(
            total_counts, 30, F.desc("word_count"), "word"
        ),
    }
    return write_tables(reports, output)
