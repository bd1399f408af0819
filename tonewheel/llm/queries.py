"""Reports that run each operator with production settings on a directory of the standard tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewheel.llm import (
    byte_pairs,
    embeddings,
    jaccard,
    licenses,
    quality,
    recipe,
    repeats,
    toxicity,
    vector_index,
    warc,
)
from tonewheel.llm.columns import repartition_small_scan, text_or_empty
from tonewheel.llm.license_notices import BASE_NOTICES
from tonewheel.llm.personal_patterns import BASE_MATCHERS
from tonewheel.runtime import make_unique_path
from tonewheel.sources.tables import read_table, read_text_table


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of both forms."""
    recipe.limit_arrow_batch_size(spark)
    docs = read_text_table(spark, data_dir, "documents")
    token_ids = F.col("token_ids")
    return byte_pairs.encode(docs, recipe.vocabulary(), with_decoded=True).select(
        "doc_id",
        F.size(token_ids).cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", token_ids.cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings at cosine similarity >= 0.9 and mark the first of each cluster as kept."""
    return embeddings.find_near_duplicates(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.9
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model with 20% of the labels held out, then score every document."""
    docs = read_text_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
        F.size("toxic_terms").alias("n_terms"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic measures and whether it passes the quality rules.

    ``base_failed`` flags documents that are too short or too repetitive.
    """
    report = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    measures = {name: F.col(name) for name in report}
    base_failed = quality.TOO_SHORT.rejects(measures) | quality.REPETITIVE.rejects(
        measures
    )
    evaluated_df = quality.evaluate_quality(
        repartition_small_scan(read_table(spark, data_dir, "documents")), report=report
    )
    return evaluated_df.select(
        "doc_id", *report, base_failed.alias("base_failed"), "kept"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicated 400-byte substrings and summarize the removals per document.

    A duplicate passage of over 50 words can be too short to be removed. ``n_passage_words`` counts
    the words in all such passages, removed or not, and ``has_repeats`` flags either kind of
    duplicate.
    """
    docs = read_text_table(spark, data_dir, "documents")
    n_bytes = F.octet_length(text_or_empty("text")).cast("bigint")
    n_words = F.aggregate(
        "passages",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span.end - span.start,
    )
    return repeats.remove_repeats(docs, 400, min_words=51).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        (F.size("removed") + F.size("passages") > 0).alias("has_repeats"),
        n_words.alias("n_passage_words"),
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingle sets have Jaccard similarity >= 0.9."""
    docs = read_text_table(spark, data_dir, "documents")
    return jaccard.link_documents(docs, width=3, min_similarity=0.9)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability under the standard mixture and whether it is sampled."""
    summary_df = recipe.summarize_documents(
        read_text_table(spark, data_dir, "documents")
    )
    topic_model, mixture = recipe.fit_mixture(summary_df)
    topic = topic_model.of(F.col("profile")).alias("topic")
    return mixture.draw(
        summary_df.select("doc_id", "source", "lang", topic, "n_tokens")
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive in the shared directory and read the records back."""
    archive_dir = make_unique_path(spark, "archive")
    warc.write_archive(read_text_table(spark, data_dir, "pages"), archive_dir)
    return warc.read_archive(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "file"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the base matchers' kinds."""
    base_kinds = [matcher.kind for matcher in BASE_MATCHERS]
    spans = F.col("personal_spans")

    def filter_spans(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    def format_spans(span_array: Column) -> Column:
        parts = F.transform(
            span_array, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    detected_df = recipe.fit_personal_data_detector(spark).find(
        read_text_table(spark, data_dir, "documents")
    )
    return detected_df.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and match positions for the three base notices."""
    base_matches = F.filter(
        "notices", lambda match: match["notice"] < len(BASE_NOTICES)
    )
    return licenses.detect_licenses(
        repartition_small_scan(read_table(spark, data_dir, "documents"))
    ).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("bigint").alias("n_base"),
        F.array_min(base_matches["start"]).cast("bigint").alias("first_word"),
        F.array_max(base_matches["start"]).cast("bigint").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(base_matches["label"])), ",").alias(
            "base_labels"
        ),
        F.array_join("licenses", ",").alias("labels"),
        F.col("license_score").alias("score"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the top 20 neighbors by inner product for every 20th ID."""
    vectors = read_table(spark, data_dir, "embeddings")
    return vector_index.build_index(vectors).search(
        vectors.filter("vec_id % 20 = 0"), count=20
    )
