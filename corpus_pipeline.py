"""Corpus pipeline: filter, deduplicate, redact, sample and tokenize raw documents.

Each stage takes (spark, docs, data_dir) and consumes the full output of the previous stage. All
stages except the last preserve their input columns, regardless of column names. Every stage
processes texts without truncation and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewheel.llm import byte_pairs, jaccard, quality, recipe, topics
from tonewheel.llm.columns import repartition_small_scan
from tonewheel.runtime import make_unique_path, spread
from tonewheel.sources.tables import read_table, store


def drop_junk(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule.

    Null and blank texts are dropped. Only the text is evaluated, so duplicate rows are either all
    kept or all dropped.
    """
    return quality.filter_by_quality(repartition_small_scan(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents with a Jaccard similarity of at least 0.8 on five-word shingles.

    Keeps exactly one row per group, the one with the smallest id, even if that id is duplicated or
    all ids are null. Null and blank texts are not grouped and are always kept.
    """
    recipe.limit_arrow_batch_size(spark)
    return jaccard.deduplicate_documents(spread(docs), width=5, min_similarity=0.8)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` if the column exists.

    All rows are preserved, including duplicates. Null text stays null and gets a null ``n_chars``.
    """
    recipe.limit_arrow_batch_size(spark)
    redacted = recipe.fit_personal_data_detector(spark).redacted(F.col("text"))
    docs = spread(docs).withColumn("text", redacted)
    length = F.length("text").cast("bigint")
    return docs.withColumn("n_chars", length) if "n_chars" in docs.columns else docs


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample documents to match the target source, language and topic proportions.

    Topics come from clustering the texts. A null source or language is a separate category, and a
    null or blank text has no tokens and no topic. Rows with the same id, including null, are
    sampled using the same random value.
    """
    recipe.limit_arrow_batch_size(spark)
    docs = spread(docs)
    topic_model, mixture = recipe.fit_mixture(recipe.summarize_documents(docs))
    topic = topic_model.of(topics.compute_profile(F.col("text"))).alias("topic")
    candidates_df = docs.select(
        F.struct("*").alias("row"), "doc_id", "source", "lang", topic
    )
    return mixture.draw(candidates_df).filter("selected").select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and ``n_tokens`` for every document.

    Null text is treated as empty and yields no tokens. Each input row produces one output row,
    including rows with duplicate or null ids.
    """
    recipe.limit_arrow_batch_size(spark)
    encoded_df = byte_pairs.encode(spread(docs), recipe.vocabulary())
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("bigint"))


STAGES = [
    ("quality_rules", drop_junk),
    ("jaccard_join", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mixing", mix_sources),
    ("byte_pair_encoding", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output to the shared directory."""
    docs = read_table(spark, data_dir, "documents")
    output_dir = make_unique_path(spark, "corpus")
    with recipe.limited_batches(spark):
        for name, stage in STAGES:
            docs = store(stage(spark, docs, data_dir), output_dir, name)
    return docs
