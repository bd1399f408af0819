"""Loaders for the standard tables in a data directory, prepared as query inputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tonewheel.jobs import features
from tonewheel.jobs.train import Experiment
from tonewheel.operators.classify import Classifier
from tonewheel.operators.preprocessing import (
    Cleaner,
    DictionarySegmenter,
    Preprocessor,
    StopwordRemover,
)
from tonewheel.operators.tagging import TableTagger
from tonewheel.operators.tfidf import TfidfSettings
from tonewheel.runtime import run_concurrently, make_unique_path
from tonewheel.sources.release import import_release
from tonewheel.sources.tables import read_table, read_text_table


def read_raw_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw labelled comments for text processing."""
    return read_text_table(spark, data_dir, "car_comments")


def segmented_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the already cleaned and segmented comments for text processing."""
    return read_text_table(spark, data_dir, "segmented_comments")


def cleaner(spark: SparkSession, data_dir: str) -> Cleaner:
    """Build a text cleaner from the main slang list."""
    return Cleaner(read_table(spark, data_dir, "slang_lines"))


def preprocessor(spark: SparkSession, data_dir: str) -> Preprocessor:
    """Build a preprocessor from the slang, compound and stopword lists."""
    loaders = [
        lambda: cleaner(spark, data_dir),
        lambda: DictionarySegmenter(read_table(spark, data_dir, "compound_lines")),
        lambda: StopwordRemover(read_table(spark, data_dir, "stopword_lines")),
    ]
    return Preprocessor(*run_concurrently(spark, loaders))


def tagger(spark: SparkSession, data_dir: str) -> TableTagger:
    """Load the published word segmentation tagger."""
    table_names = ("tagger_features", "tagger_transitions")
    return TableTagger.from_tables(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


def release(
    spark: SparkSession, data_dir: str, model_names: Sequence[str] | None = None
) -> dict[str, Classifier]:
    """Load the published models."""
    terms, units = (
        read_table(spark, data_dir, name) for name in ("saved_terms", "saved_units")
    )
    return import_release(terms, units, model_names)


def load_scoring_artifacts(
    spark: SparkSession, data_dir: str, model_names: Sequence[str] | None = None
) -> tuple[Preprocessor, dict[str, Classifier]]:
    """Load the preprocessor and published models needed to score raw text."""
    loaders = [
        lambda: preprocessor(spark, data_dir),
        lambda: release(spark, data_dir, model_names),
    ]
    return tuple(run_concurrently(spark, loaders))


def prepare_experiment(
    spark: SparkSession, data_dir: str, settings: TfidfSettings = TfidfSettings()
) -> Experiment:
    """Fit and save TF-IDF features on the segmented comments, and load them as an experiment."""
    corpus = segmented_comments(spark, data_dir)
    folder = make_unique_path(spark, "features")
    features.vectorize(corpus, folder, settings)
    return Experiment.with_saved_features(corpus, folder)
