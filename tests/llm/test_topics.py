import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.helpers import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    add_conflicting_columns,
)
from tonewheel.llm import topics

NUM_TOPICS = 4


def themed(number: int) -> str:
    """Generate a text with equal numbers of topic-specific words and words shared by all topics."""
    topic_words = [
        f"{word}_{number % NUM_TOPICS}"
        for word in generate_words(number, 60, vocabulary=150)
    ]
    return " ".join(topic_words + generate_words(number + 1000, 60, vocabulary=150))


def make_profiles_df(spark, texts):
    return (
        make_documents_df(spark, texts)
        .withColumn("profile", topics.compute_profile(F.col("text")))
        .cache()
    )


def collect_topics(df, model: topics.Topics) -> list:
    assignments = collect_rows(df.select("doc_id", model.of(F.col("profile"))))
    return [topic for _, topic in sorted(assignments)]


def reference_profile(text: str | None) -> list[int]:
    counts = [0] * topics.BINS
    for word in set((text or "").encode().lower().split()):
        word_hash = xxhash.xxh3_64_intdigest(word) * 0x9E3779B97F4A7C15 % 2**64
        counts[(word_hash ^ word_hash >> 32) % topics.BINS] += (
            -1 if word_hash >> 63 else 1
        )
    norm = sum(count**2 for count in counts) ** 0.5 or 1
    return [round(count / norm * topics.PROFILE_LENGTH) for count in counts]


@pytest.fixture(scope="module")
def corpus(spark):
    return make_profiles_df(spark, map(themed, range(600)))


def test_profiles_match_python_reference(spark, small_batches):
    texts = [*EDGE_CASE_TEXTS, *map(themed, range(20)), "a " * 1_500_000 + "last"]
    for text, packed in collect_rows(
        make_profiles_df(spark, texts).select("text", "profile")
    ):
        assert np.frombuffer(packed, np.int8).tolist() == reference_profile(text)


def test_fit_recovers_synthetic_topics_regardless_of_partitioning(corpus):
    model = topics.fit(corpus, count=NUM_TOPICS)
    topic_ids = collect_topics(corpus, model)
    assert len(set(topic_ids)) == NUM_TOPICS and topic_ids == topic_ids[:NUM_TOPICS] * (
        600 // NUM_TOPICS
    )
    refitted = topics.fit(
        add_conflicting_columns(corpus).repartition(7), count=NUM_TOPICS
    )
    np.testing.assert_array_equal(refitted.centres, model.centres)


def test_iteration_moves_each_centroid_to_its_cluster_mean(corpus):
    before, after = (
        topics.fit(corpus, count=3, sweeps=iterations).centres for iterations in (0, 1)
    )
    profiles = np.array([reference_profile(themed(doc_id)) for doc_id in range(600)])
    assignments = (profiles @ before.astype(int).T).argmax(axis=1)
    for topic_id, centroid in enumerate(after):
        mean = profiles[assignments == topic_id].mean(axis=0)
        assert centroid == pytest.approx(
            mean / np.linalg.norm(mean) * topics.CENTRE_LENGTH, abs=0.51
        )


@pytest.mark.parametrize(
    "texts, wanted",
    [
        ([], []),
        (EDGE_CASE_TEXTS[:3], [None] * 3),
        ([None, "one", "ONE one", ""], [None, 0, 0, None]),
    ],
)
def test_fit_handles_fewer_distinct_texts_than_topics(spark, texts, wanted):
    df = make_profiles_df(spark, texts)
    assert collect_topics(df, topics.fit(df, sweeps=1)) == wanted
