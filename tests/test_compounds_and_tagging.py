"""Tests for compound mining and word segmentation with statistical taggers."""

import math
import random
import re
import time
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    collect_sorted_by_id,
    get_physical_plan,
    collect_rows,
    setting,
    make_text_df,
)
from tonewheel.operators import compounds, tagging
from tonewheel.operators.preprocessing import DictionarySegmenter
from tonewheel.plans import inputs, text
from tonewheel.sources.word_lists import write_compounds


def qualifying_pairs(comments):
    unigram_counts = Counter(token for comment in comments for token in comment)
    bigram_counts = Counter(
        pair for comment in comments for pair in zip(comment, comment[1:])
    )
    total = unigram_counts.total()
    return {
        (left, right): (count, unigram_counts[left], unigram_counts[right], total)
        for (left, right), count in bigram_counts.items()
        if count >= 5
        and count * total >= 32 * unigram_counts[left] * unigram_counts[right]
        if len(f"{left} {right}".split()) <= 4
    }


def long_compounds(comments):
    rows_by_compound = {}
    for round_no in (1, 2, 3):
        pairs = qualifying_pairs(comments)
        compound_counts = Counter()
        for pair, (count, *_) in pairs.items():
            compound_counts[" ".join(pair)] += count
        for compound, count in compound_counts.items():
            rows_by_compound.setdefault(
                compound, (compound, len(compound.split()), round_no, count)
            )
        comments = [list(comment) for comment in comments]
        for comment in comments:
            for i, _ in enumerate(comment):
                if tuple(comment[i : i + 2]) in pairs:
                    comment[i : i + 2] = [" ".join(comment[i : i + 2])]
    return list(rows_by_compound.values())


@pytest.fixture(scope="module")
def training_syllables(tables, word_lists):
    train_comments = [
        row["comment"] or ""
        for row in tables["car_comments"]
        if row["split"] == "train"
    ]
    return [
        brute_force.clean(comment, word_lists.rules).split()
        for comment in train_comments
    ]


def test_mined_pairs_match_reference(spark, data_dir, training_syllables):
    expected = [
        (
            " ".join(pair),
            count,
            left_count,
            right_count,
            math.log2(count * total / (left_count * right_count)),
        )
        for pair, (count, left_count, right_count, total) in qualifying_pairs(
            training_syllables
        ).items()
    ]
    assert expected
    assert_same_rows(text.mine_compounds(spark, data_dir), expected)


def test_long_compounds_match_reference(spark, data_dir, training_syllables):
    expected = long_compounds(training_syllables)
    assert max(row[1] for row in expected) == 4
    assert_same_rows(text.mine_long_compounds(spark, data_dir), expected)


def test_long_compounds_join_path_handles_underscores(spark, training_syllables):
    comments = [*training_syllables, *[["x_y", "z"], ["x", "y", "z"], ["q"] * 5] * 6]
    mined_df = compounds.long_compounds(
        make_text_df(spark, map(" ".join, comments)), "text", inline_limit=0
    )
    assert_same_rows(mined_df, long_compounds(comments))


def test_segmenter_uses_mined_dictionary(spark, tmp_path):
    corpus_df = make_text_df(
        spark, ["động cơ"] * 5 + [f"w{i}" for i in range(150)] + [None, ""]
    )
    dictionary = write_compounds(
        compounds.associated_pairs(corpus_df, "text"), str(tmp_path)
    )
    segmented_df = DictionarySegmenter(dictionary).transform(
        make_text_df(spark, ["động cơ êm"]), "text"
    )
    assert collect_sorted_by_id(segmented_df) == ["động_cơ êm"]


def test_custom_tagger_is_loaded_once_per_task(spark):
    load_count = spark.sparkContext.accumulator(0)

    def load_tagger():
        load_count.add(1)
        return lambda syllables: [syllables]

    input_df = make_text_df(spark, ["ô tô", None, ""] * 100)
    segmented_df = tagging.TaggerSegmenter(load_tagger).transform(input_df, "text")
    assert collect_sorted_by_id(segmented_df) == ["ô_tô", None, ""] * 100
    assert load_count.value == 2
    assert "Exchange" not in get_physical_plan(segmented_df)


def test_fitted_tagger_uses_context_and_segments_unseen_words(spark):
    examples = ["học_sinh đi", "môn sinh_học"] * 20
    examples += [f"xe a{i}_hóa b{i} c{i}" for i in range(30)]
    tagger = tagging.fit_tagger(make_text_df(spark, [*examples, None, "", "_"]), "text")
    input_df = make_text_df(
        spark, ["học sinh đi", "môn SINH học", "xe điện hóa", "xe", "", None]
    )
    segmented_df = tagger.transform(input_df, "text")
    assert collect_sorted_by_id(segmented_df) == [
        "học_sinh đi",
        "môn SINH_học",
        "xe điện_hóa",
        "xe",
        "",
        None,
    ]


def test_tagging_runs_in_linear_time_without_shuffle_or_checkpoint(spark, data_dir):
    tagger = inputs.tagger(spark, data_dir)
    phrase = "nội thất đẹp quá"
    long_text_df = spark.range(1).select(
        F.trim(F.repeat(F.lit(f"{phrase} "), 100_000)).alias("text")
    )
    segmented_df = tagger.transform(long_text_df, "text")
    start_time = time.monotonic()
    assert segmented_df.first().text.count("nội_thất ") == 100_000
    assert time.monotonic() - start_time < 30
    assert not re.search(
        "Exchange|Join|ExistingRDD|BatchEvalPython", get_physical_plan(segmented_df)
    )


@pytest.mark.parametrize("broadcast_limit", [0, 1_000])
@pytest.mark.parametrize("seed", range(3))
def test_tagger_breaks_ties_by_latest_word_start(
    spark, monkeypatch, broadcast_limit, seed
):
    monkeypatch.setattr(tagging, "MAX_BROADCAST_WEIGHTS", broadcast_limit)
    rng = random.Random(seed)
    rows = [
        (context, offset, rng.randint(-1, 1))
        for context in ("a", "b", "a b")
        for offset in (-1, 0, 1)
    ]
    transitions = {a + b: rng.randint(-1, 1) for a in "BI" for b in "BI"}
    sentences = [
        None,
        "",
        *(" ".join(rng.choices(["a", "B", "c_d"], k=n)) for n in range(1, 40)),
    ]
    weights_df = spark.createDataFrame(
        rows, "context string, start_offset int, weight bigint"
    )
    segmented_df = tagging.TableTagger(weights_df, transitions).transform(
        make_text_df(spark, sentences), "text"
    )
    features = {(context, offset): (0, weight) for context, offset, weight in rows}
    assert collect_sorted_by_id(segmented_df) == [
        s and brute_force.segment_with_tagger(s, features, transitions)
        for s in sentences
    ]


@pytest.mark.parametrize("broadcast_limit", [0, tagging.MAX_BROADCAST_WEIGHTS])
def test_published_tagger_matches_reference_decoder(
    spark, data_dir, tables, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(tagging, "MAX_BROADCAST_WEIGHTS", broadcast_limit)
    reference = brute_force.TaggerPreprocessor(tables)
    expected = [
        (row["comment_id"], words, None if words is None else len(words.split()))
        for row in tables["car_comments"]
        for words in [
            brute_force.apply_if_not_null(reference.segmented, row["comment"])
        ]
    ]
    assert_same_rows(text.segment_words_learned(spark, data_dir), expected)


@pytest.mark.parametrize("broadcast_limit", [0, 1_000])
def test_table_tagger_matches_exhaustive_search(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(tagging, "MAX_BROADCAST_WEIGHTS", broadcast_limit)
    rng = random.Random(0)
    contexts = [
        context for length in (1, 2, 3) for context in product("abc", repeat=length)
    ]
    weights = {
        (context, offset): rng.randint(-(10**6), 10**6)
        for context in contexts[1:]
        for offset in range(-2, 3)
    }
    transitions = {a + b: rng.randint(-(10**6), 10**6) for a in "BI" for b in "BI"}
    sentences = [tuple(rng.choices("abcd", k=1 + n % 8)) for n in range(40)]

    def segment_exhaustively(syllables):
        def score_tags(tags):
            inside_positions = (i for i, tag in enumerate(tags) if tag == "I")
            matched_weights = (
                weight
                for i, ((context, offset), weight) in product(
                    inside_positions, weights.items()
                )
                if i + offset >= 0
                and syllables[i + offset :][: len(context)] == context
            )
            return sum(matched_weights) + sum(
                transitions[a + b] for a, b in zip(tags, tags[1:])
            )

        best_tags = max(product("B", *["BI"] * (len(syllables) - 1)), key=score_tags)
        return "".join(
            " _"[tag == "I"] + syllable for tag, syllable in zip(best_tags, syllables)
        )[1:]

    rows = [
        (" ".join(context), offset, weight)
        for (context, offset), weight in weights.items()
    ]
    weights_df = spark.createDataFrame(
        rows, "context string, start_offset int, weight bigint"
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        tagger = tagging.TableTagger(weights_df, transitions)
        segmented_df = tagger.transform(
            make_text_df(spark, map(" ".join, sentences)), "text"
        )
        assert ("Join" in get_physical_plan(segmented_df)) != bool(broadcast_limit)
        assert "Broadcast" not in get_physical_plan(segmented_df)
        assert collect_sorted_by_id(segmented_df) == list(
            map(segment_exhaustively, sentences)
        )


def test_reloaded_tagger_preserves_syllables_counts_joins_and_has_high_f1(
    spark, medium_dir
):
    def parse_segmentation(comment):
        words = [
            [part for part in word.split("_") if part]
            for word in (comment or "").split()
        ]
        return sum(words, []), [i > 0 for word in words for i in range(len(word))]

    corpus_df = spark.read.parquet(f"{medium_dir}/segmented_comments.parquet")
    held_out_df = corpus_df.filter("split != 'train'")
    result_df = text.train_segmenter(spark, medium_dir)
    tagger = tagging.fit_tagger(corpus_df.filter("split = 'train'"), "comment")
    resegmented_df = tagging.resegment(held_out_df, "comment", tagger)
    assert_same_rows(
        result_df.select("row_id", "text"), resegmented_df.select("row_id", "comment")
    )

    rows = result_df.join(held_out_df.select("row_id", "comment"), "row_id").collect()
    for row in rows:
        (true_syllables, true_joins), (pred_syllables, pred_joins) = parse_segmentation(
            row.comment
        ), parse_segmentation(row.text)
        assert pred_syllables == true_syllables and (row.text is None) == (
            row.comment is None
        )
        assert row[3:6] == (
            sum(true_joins),
            sum(pred_joins),
            sum(map(min, true_joins, pred_joins)),
        )
    assert 2 * sum(row[5] for row in rows) / sum(row[3] + row[4] for row in rows) > 0.96


def test_learned_segmentation_only_joins_syllables(spark, data_dir):
    segmented_df = text.segment_words_learned(spark, data_dir)
    assert segmented_df.filter(F.col("text").contains("nội_thất")).count() > 0
    unsegmented_col = F.translate("text", "_", " ")
    cleaned_df = text.text_clean(spark, data_dir)
    assert_same_rows(
        segmented_df.select("comment_id", unsegmented_col),
        cleaned_df.select("comment_id", unsegmented_col),
    )


def test_learned_segmentation_accepts_custom_tagger(spark, data_dir):
    segmented_df = text.segment_words_learned(
        spark, data_dir, lambda: lambda syllables: [syllables]
    )
    assert set(collect_rows(segmented_df.select("word_count"))) == {(None,), (0,), (1,)}


def test_both_segmenters_have_high_f1_on_held_out_data(spark, medium_dir):
    scores = collect_rows(text.compare_segmenters(spark, medium_dir).select("f1"))
    assert len(scores) == 4 and min(scores) > (0.9,)
