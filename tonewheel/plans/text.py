"""Queries for text cleaning, word segmentation and compound mining on comments."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewheel.functions import cleaning
from tonewheel.functions.tokens import tokenize
from tonewheel.jobs import preprocess, segment
from tonewheel.operators import compounds, tagging
from tonewheel.operators.preprocessing import (
    EMPTIED_COLUMN,
    FILTERED_TEXT_COLUMN,
    DictionarySegmenter,
    StopwordRemover,
)
from tonewheel.plans import inputs
from tonewheel.runtime import make_unique_path
from tonewheel.sources.tables import read_table, store
from tonewheel.sources.word_lists import write_compounds


def text_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the comments to composed Unicode form, lowercase and standard line breaks."""
    return _apply_text_step(spark, data_dir, cleaning.normalize)


def text_strip_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove email addresses and URLs from the comments."""
    return _apply_text_step(spark, data_dir, cleaning.strip_contacts)


def text_squeeze_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse repeated punctuation and letters, and remove runs of separators."""
    return _apply_text_step(spark, data_dir, cleaning.squeeze_noise)


def text_strip_numbers_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove standalone numbers, punctuation and emoji, and normalise whitespace."""
    return _apply_text_step(spark, data_dir, cleaning.strip_numbers_and_symbols)


def text_expand_slang(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand slang in the comments using the main slang list, with no other cleaning."""
    return inputs.cleaner(spark, data_dir).expand_slang(
        _read_comment_texts(spark, data_dir), "text"
    )


def text_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all cleaning steps to the comments in their fixed order."""
    return inputs.cleaner(spark, data_dir).transform(
        _read_comment_texts(spark, data_dir), "text"
    )


def segment_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment the raw comments with the compound dictionary, and count the words."""
    segmenter = DictionarySegmenter(read_table(spark, data_dir, "compound_lines"))
    segmented = segmenter.transform(
        _apply_text_step(spark, data_dir, cleaning.squeeze_spaces), "text"
    )
    return segmented.withColumn("word_count", F.array_size(tokenize(F.col("text"))))


def segment_words_learned(
    spark: SparkSession,
    data_dir: str,
    load_tagger: Callable[[], tagging.Tagger] | None = None,
) -> DataFrame:
    """Segment the cleaned comments with a custom tagger, or by default the published one."""
    if load_tagger is None:
        segmenter = inputs.tagger(spark, data_dir)
    else:
        segmenter = tagging.TaggerSegmenter(load_tagger)
    segmented = segmenter.transform(text_clean(spark, data_dir), "text")
    return segmented.withColumn("word_count", F.array_size(tokenize(F.col("text"))))


def train_segmenter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a tagger, then reload it and resegment the held-out comments."""
    corpus = inputs.segmented_comments(spark, data_dir).withColumnRenamed(
        "comment", "text"
    )
    tables = segment.train_segmenter(
        corpus, make_unique_path(spark, "segmenter"), "text"
    )
    metric_columns = ("true_joins", "predicted_joins", "correct_joins")
    return tables["resegmented"].select("row_id", "split", "text", *metric_columns)


def compare_segmenters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the dictionary segmenter and a trained tagger on held-out word boundaries."""
    corpus = inputs.segmented_comments(spark, data_dir).select("split", "comment")

    def evaluate_segmenter(name: str, segmenter) -> DataFrame:
        resegmented = tagging.resegment(
            corpus.filter("split != 'train'"), "comment", segmenter
        )
        return tagging.compute_boundary_metrics(resegmented).select(
            F.lit(name).alias("segmenter"), "*"
        )

    dictionary = DictionarySegmenter(read_table(spark, data_dir, "compound_lines"))
    tagger = tagging.fit_tagger(corpus.filter("split = 'train'"), "comment")
    return evaluate_segmenter("dictionary", dictionary).union(
        evaluate_segmenter("tagger", tagger)
    )


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove stopwords from the segmented comments, keeping the input if the result is empty."""
    remover = StopwordRemover(read_table(spark, data_dir, "stopword_lines"))
    annotated = remover.annotate(inputs.segmented_comments(spark, data_dir), "comment")
    filtered = annotated.select(
        "row_id", FILTERED_TEXT_COLUMN, "comment", EMPTIED_COLUMN
    )
    return filtered.toDF("row_id", "kept_text", "text", "emptied")


def preprocess_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, segment and remove stopwords from every comment, and write the splits."""
    return preprocess.preprocess_table(
        inputs.read_raw_comments(spark, data_dir),
        inputs.preprocessor(spark, data_dir),
        make_unique_path(spark, "corpus"),
    )


def mine_compounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine two-syllable compounds from the training comments, and write them as a dictionary."""
    return _mine_compounds(spark, data_dir, compounds.associated_pairs)


def mine_long_compounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine compounds of up to four syllables, and write them as a dictionary."""
    return _mine_compounds(spark, data_dir, compounds.long_compounds)


def _read_comment_texts(spark: SparkSession, data_dir: str, *carried: str) -> DataFrame:
    comments = inputs.read_raw_comments(spark, data_dir)
    return comments.select("comment_id", *carried, F.col("comment").alias("text"))


def _apply_text_step(
    spark: SparkSession, data_dir: str, step: Callable[[Column], Column]
) -> DataFrame:
    return _read_comment_texts(spark, data_dir).withColumn("text", step(F.col("text")))


def _mine_compounds(
    spark: SparkSession, data_dir: str, miner: Callable[[DataFrame, str], DataFrame]
) -> DataFrame:
    train_df = (
        _read_comment_texts(spark, data_dir, "split")
        .filter("split = 'train'")
        .select("text")
    )
    cleaned = inputs.cleaner(spark, data_dir).transform(train_df, "text")
    output = make_unique_path(spark, "compounds")
    mined_compounds = store(miner(cleaned, "text"), output, "compounds")
    write_compounds(mined_compounds, output)
    return mined_compounds
