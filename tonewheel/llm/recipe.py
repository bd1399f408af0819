"""Production settings shared by the reports and the corpus pipeline."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewheel.llm import mixing, personal_data, topics
from tonewheel.llm.byte_pairs import Vocabulary
from tonewheel.llm.columns import text_or_empty
from tonewheel.llm.personal_examples import generate_synthetic_examples
from tonewheel.runtime import materialize

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 * 2**20
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
# Temperature smoothing is strongest for sources, then languages, then topics within a language.
SOURCE_TARGETS = mixing.TemperedTargets(0.5)
LANGUAGE_TARGETS = mixing.TemperedTargets(0.8)
TOPIC_EXPONENT = 0.95
TOKEN_SHARE = 0.6


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size for the session, unless one is already configured.

    Each task holds its batch off-heap, once in the JVM and again in Python, and Spark's default
    is sized for short rows rather than whole documents. The setting does not affect results.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


@contextmanager
def limited_batches(spark: SparkSession) -> Iterator[None]:
    """Apply :func:`limit_arrow_batch_size` within a block, then restore the session config."""
    already_configured = spark.conf.get(BATCH_SETTING, None) is not None
    limit_arrow_batch_size(spark)
    try:
        yield
    finally:
        if not already_configured:
            spark.conf.unset(BATCH_SETTING)


def vocabulary() -> Vocabulary:
    """Load the multilingual byte-level vocabulary from ``TOKENIZER_DIR``."""
    return Vocabulary.load(VOCABULARY_FILE)


def fit_personal_data_detector(spark: SparkSession) -> personal_data.Detector:
    """Fit the PII detector on synthetic examples, so no annotated documents are required."""
    return personal_data.fit(generate_synthetic_examples(spark))


def summarize_documents(docs: DataFrame) -> DataFrame:
    """Materialize the features :func:`fit_mixture` needs, a few hundred bytes per document."""
    text = text_or_empty("text")
    features = mixing.estimate_token_count(text).alias(
        "n_tokens"
    ), topics.compute_profile(text).alias("profile")
    return materialize(docs.select("doc_id", "source", "lang", *features))


def fit_mixture(summary_df: DataFrame) -> tuple[topics.Topics, mixing.Mixture]:
    """Fit a topic model and calibrate sampling rates by topic, language and source.

    ``summary_df`` is the output of :func:`summarize_documents`.
    """
    topic_model = topics.fit(summary_df)
    grouped = summary_df.withColumn("topic", topic_model.of(F.col("profile"))).groupBy(
        "topic", "lang", "source"
    )
    strata_df = materialize(grouped.agg(F.sum("n_tokens").alias("n_tokens")))
    targets = {
        "topic": mixing.compute_nested_targets(
            strata_df, "topic", TOPIC_EXPONENT, "lang", LANGUAGE_TARGETS
        ),
        "lang": LANGUAGE_TARGETS,
        "source": SOURCE_TARGETS,
    }
    return topic_model, mixing.calibrate(strata_df, targets, TOKEN_SHARE)
