"""Tests for cleaning, slang, segmentation and stopwords. Email addresses and URLs are synthetic."""

import random
import unicodedata
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import brute_force
from tests.brute_force import apply_if_not_null
from tests.helpers import (
    assert_same_rows,
    collect_sorted_by_id,
    lines,
    get_physical_plan,
    make_text_df,
)
from tonewheel.functions import cleaning
from tonewheel.functions.characters import SPACE, WHITE_SPACE
from tonewheel.functions.slang import SlangRule, expand_slang
from tonewheel.jobs.explore import report_preprocessing
from tonewheel.jobs.preprocess import preprocess_table
from tonewheel.operators.preprocessing import (
    FILTERED_TEXT_COLUMN,
    Cleaner,
    DictionarySegmenter,
    Preprocessor,
    StopwordRemover,
)
from tonewheel.plans import inputs, profiling, text
from tonewheel.sources.tables import read_table

STEPS = {
    text.text_normalize: (cleaning.normalize, brute_force.normalize),
    text.text_strip_contacts: (cleaning.strip_contacts, brute_force.strip_contacts),
    text.text_squeeze_noise: (cleaning.squeeze_noise, brute_force.squeeze_noise),
    text.text_strip_numbers_symbols: (
        cleaning.strip_numbers_and_symbols,
        brute_force.strip_numbers_and_symbols,
    ),
}
FRAGMENTS = [
    *"aaĐệ1٣²_--~*..,!?@ \t\r\n\n×İ𝐀𝟏👍",
    "\u0301",
    "\xa0",
    "\x1c",
    "\u1680",
    "\ufe0f",
]
FRAGMENTS += ["www.", "http://", "https://", ".vn", "b@c.de"]


@pytest.mark.parametrize("query", STEPS, ids=lambda query: query.__name__)
def test_cleaning_step_matches_reference_on_comments(spark, data_dir, tables, query):
    reference_fn = STEPS[query][1]
    expected = [
        (r["comment_id"], apply_if_not_null(reference_fn, r["comment"]))
        for r in tables["car_comments"]
    ]
    assert_same_rows(query(spark, data_dir), expected)


@pytest.mark.parametrize("step, model", STEPS.values(), ids=lambda step: step.__name__)
def test_cleaning_step_matches_reference_on_random_text(spark, step, model):
    rng = random.Random(1)
    samples = [
        "".join(
            fragment * rng.choice([1, 1, 1, 2, 3])
            for fragment in rng.choices(FRAGMENTS, k=9)
        )
        for _ in range(20_000)
    ]
    result_df = make_text_df(spark, samples).withColumn("text", step(F.col("text")))
    mismatches = [
        (raw, actual)
        for raw, actual in zip(samples, collect_sorted_by_id(result_df))
        if actual != model(raw)
    ]
    assert not mismatches[:5]


def test_whitespace_pattern_matches_python_isspace(spark):
    characters = [chr(code) for code in range(0x3100)] + ["\ufeff"]
    matched = collect_sorted_by_id(
        make_text_df(spark, characters).filter(F.col("text").rlike(SPACE))
    )
    assert matched == list(WHITE_SPACE) == [c for c in characters if c.isspace()]


def test_cleaning_edge_cases(spark):
    cases = {
        "e\u0302m": "êm",
        "ĐẸP quáááá!!!": "đẹp quá",
        "nội-\r\n thất": "nội thất",
        "gửi an.le@example.com nhé": "gửi nhé",
        "gửi @example.com nhé": "gửi example com nhé",
        "xem https://example.com/a?b=1.": "xem",
        "x_y x__y": "x_y x y",
        "đi 5000km giá 1.200,5": "đi 50km giá",
        "máy 1.5l": "máy 5l",
        "êm ❤\ufe0f": "êm",
        "4×4": "×",
        "xe\xa0 mới": "xe mới",
        "123 !!!": "",
        None: None,
    }
    cleaned_df = Cleaner(lines(spark, "# no rules")).transform(
        make_text_df(spark, cases), "text"
    )
    assert collect_sorted_by_id(cleaned_df) == list(cases.values())


@pytest.mark.parametrize("page_size", [2, 100])
def test_slang_rules_apply_sequentially(spark, page_size):
    rule_lines = [
        "# note",
        "gr8: great",
        "u: yew",
        "great: good",
        "u: you",
        "thx\t$1\\",
        "orphan",
    ]
    cleaner = Cleaner(lines(spark, *rule_lines), page_size=page_size)
    expanded_df = cleaner.expand_slang(
        make_text_df(spark, ["gr8 thx", "u u,u", "ưu U", None]), "text"
    )
    assert collect_sorted_by_id(expanded_df) == [
        "good $1\\",
        "you you,you",
        "ưu U",
        None,
    ]


@settings(max_examples=25, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.tuples(*2 * [st.text("ab𝐀 +$", min_size=1, max_size=3)]), max_size=12)
)
def test_slang_rule_skipping_matches_reference(spark, rules):
    rng = random.Random(2)
    samples = ["".join(rng.choices("aabb𝐀  +$", k=8)) for _ in range(500)]
    expanded_col = expand_slang(F.col("text"), [SlangRule(*rule) for rule in rules])
    result = collect_sorted_by_id(
        make_text_df(spark, samples).withColumn("text", expanded_col)
    )
    assert result == [brute_force.expand_slang(raw, rules) for raw in samples]


@pytest.mark.parametrize(
    "query, model",
    [
        (text.text_expand_slang, brute_force.expand_slang),
        (text.text_clean, brute_force.clean),
    ],
)
def test_slang_and_cleaning_match_reference(
    spark, data_dir, tables, word_lists, query, model
):
    expected = [
        (row["comment_id"], apply_if_not_null(model, row["comment"], word_lists.rules))
        for row in tables["car_comments"]
    ]
    assert_same_rows(query(spark, data_dir), expected)


@pytest.mark.parametrize("inline_limit", [0, 100])
def test_segmentation_uses_leftmost_longest_match(spark, inline_limit):
    entries = ["nội thất", "Ô  tô", "ô tô điện", "điện có", "xe", "a b c d e", "(a ."]
    dictionary_df = lines(spark, *entries)
    cases = {
        "ô tô điện có nội thất đẹp": "ô_tô_điện có nội_thất đẹp",
        "Ô TÔ điện, điện có": "Ô_TÔ điện, điện_có",
        "a b c d e (a . (a x": "a b c d e (a_. (a x",
        "": "",
        None: None,
    }
    segmenter = DictionarySegmenter(dictionary_df, inline_limit)
    assert collect_sorted_by_id(
        segmenter.transform(make_text_df(spark, cases), "text")
    ) == list(cases.values())


def test_segmentation_matches_reference(spark, data_dir, tables, word_lists):
    def make_expected_row(row):
        segmented = apply_if_not_null(
            brute_force.segment, row["comment"], word_lists.compounds
        )
        return (
            row["comment_id"],
            segmented,
            None if segmented is None else len(segmented.split()),
        )

    assert_same_rows(
        text.segment_words(spark, data_dir),
        map(make_expected_row, tables["car_comments"]),
    )


@pytest.mark.parametrize("inline_limit", [0, 100])
def test_stopword_removal_edge_cases(spark, inline_limit):
    remover = StopwordRemover(lines(spark, "rất", "vì vậy"), inline_limit)
    raw = ["Vì_vậy xe rất êm êm", "vì vậy xe êm", " rất", "rất\n", None]
    result_df = remover.annotate(make_text_df(spark, raw), "text")
    assert collect_sorted_by_id(result_df, FILTERED_TEXT_COLUMN) == [
        "xe êm êm",
        "vì vậy xe êm",
        "",
        "rất",
        None,
    ]
    assert collect_sorted_by_id(result_df) == [
        "xe êm êm",
        "vì vậy xe êm",
        " rất",
        "rất",
        None,
    ]


def test_preprocessing_preserves_other_columns(spark, data_dir, tables, word_lists):
    expected = [
        {**row, "comment": word_lists.process(row["comment"])}.values()
        for row in tables["car_comments"]
    ]
    assert_same_rows(text.preprocess_corpus(spark, data_dir), expected)


def test_large_word_list_fallback_matches_inline_results(spark, data_dir):
    df = read_table(spark, data_dir, "car_comments")
    fallback = Preprocessor(
        Cleaner(read_table(spark, data_dir, "slang_lines"), page_size=150),
        DictionarySegmenter(
            read_table(spark, data_dir, "compound_lines"), inline_limit=10
        ),
        StopwordRemover(read_table(spark, data_dir, "stopword_lines"), inline_limit=10),
    )
    inlined = inputs.preprocessor(spark, data_dir)
    assert_same_rows(
        fallback.transform(df, "comment"), inlined.transform(df, "comment")
    )


def test_preprocessing_normalizes_unicode_and_case(spark, data_dir):
    raw = "nội thất của ô tô điện này rất đẹp"
    variants_df = make_text_df(
        spark, [raw, raw.upper(), unicodedata.normalize("NFD", raw)]
    )
    assert (
        len(
            set(
                collect_sorted_by_id(
                    inputs.preprocessor(spark, data_dir).transform(variants_df, "text")
                )
            )
        )
        == 1
    )


def test_million_character_text_is_not_truncated(spark, data_dir, word_lists):
    raw = "Nội thất depz, 1.5l " * 40_000 + "a" * 100_000 + " " * 100_000 + "-\n hết"
    processed_df = inputs.preprocessor(spark, data_dir).transform(
        make_text_df(spark, [raw]), "text"
    )
    assert collect_sorted_by_id(processed_df) == [word_lists.process(raw)]


def test_preprocessing_avoids_shuffles_and_python_udfs(spark, data_dir):
    comments_df = read_table(spark, data_dir, "car_comments")
    processed_df = inputs.preprocessor(spark, data_dir).transform(
        comments_df, "comment"
    )
    plan = get_physical_plan(processed_df.select("comment"))
    assert "Exchange" not in plan and "Python" not in plan
    assert "ReadSchema: struct<comment:string>" in plan


def test_missing_inputs_raise_value_error(spark, data_dir):
    with pytest.raises(ValueError, match="missing columns"):
        inputs.preprocessor(spark, data_dir).transform(
            make_text_df(spark, ["xe"]), "comment"
        )
    with pytest.raises(ValueError, match="missing columns"):
        StopwordRemover(lines(spark, "rất")).annotate(
            make_text_df(spark, ["xe"]), "comment"
        )
    with pytest.raises(ValueError, match="slang list 'other' is missing"):
        Cleaner(lines(spark, "a: b"), "other")


def test_rerun_overwrites_only_processed_table(spark, data_dir, tmp_path):
    comments_df = read_table(spark, data_dir, "car_comments")
    preprocessor = inputs.preprocessor(spark, data_dir)
    (tmp_path / "notes.txt").write_text("keep me")
    preprocess_table(comments_df, preprocessor, str(tmp_path))
    rerun_df = preprocess_table(
        comments_df.filter("split = 'val'"), preprocessor, str(tmp_path)
    )
    assert rerun_df.count() == comments_df.filter("split = 'val'").count()
    assert [path.name for path in tmp_path.glob("processed/split=*")] == ["split=val"]
    assert (tmp_path / "notes.txt").exists()


def test_preprocessing_report(spark, data_dir, tables, word_lists, tmp_path):
    expected = []
    for split in ("train", "val", "test", "(all)"):
        raw = [
            r["comment"]
            for r in tables["car_comments"]
            if split in (r["split"], "(all)")
        ]
        segmented = [
            word_lists.segmented(comment) for comment in raw if comment is not None
        ]
        filtered = [
            brute_force.drop_stopwords(words, word_lists.stopwords)
            for words in segmented
        ]
        counts = Counter(
            w
            for after, before in zip(filtered, segmented)
            for w in (after or before).split()
        )
        expected.append(
            (split, len(raw), filtered.count(""), counts.total(), len(counts))
        )
    assert_same_rows(profiling.preprocessing_report(spark, data_dir), expected)

    comments_df = inputs.read_raw_comments(spark, data_dir)
    reports = report_preprocessing(
        comments_df, inputs.preprocessor(spark, data_dir), str(tmp_path)
    )
    top_words = sorted(counts.items(), key=lambda entry: (-entry[1], entry[0]))[:30]
    assert_same_rows(reports["top_words"].select("word", "word_count"), top_words)


def test_top_words_by_car(spark, data_dir, tables, word_lists):
    counts_by_model = {row["model"]: Counter() for row in tables["car_comments"]}
    for row in tables["car_comments"]:
        counts_by_model[row["model"]].update(
            (word_lists.process(row["comment"]) or "").split()
        )
    expected = [
        (model, rank, word, counts[word])
        for model, counts in counts_by_model.items()
        for rank, word in enumerate(
            sorted(counts, key=lambda w: (-counts[w], w))[:30], start=1
        )
    ]
    assert_same_rows(profiling.top_words_by_car(spark, data_dir), expected)
