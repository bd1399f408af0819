import random
import sys
import unicodedata

from pyspark.sql import functions as F

from tests.helpers import collect_rows
from tonewheel.functions.characters import character_class
from tonewheel.functions.composition import (
    CODE_POINTS,
    normalize_nfc,
    may_need_normalization,
)
from tonewheel.functions.expressions import lookup
from tonewheel.plans import inputs
from tonewheel.runtime import create_local_dataframe

CHARS = [
    chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code <= 0xDFFF
]
COMBINING_MARKS = list(filter(unicodedata.combining, CHARS))
DECOMPOSABLE = [char for char in CHARS if not unicodedata.is_normalized("NFD", char)]


def make_text_df(spark, texts):
    return create_local_dataframe(
        spark, [(text,) for text in texts], "text string"
    ).repartition(8)


def assert_composed(spark, texts):
    actual = dict(
        collect_rows(
            make_text_df(spark, texts).select("text", normalize_nfc(F.col("text")))
        )
    )
    expected = {text: text and unicodedata.normalize("NFC", text) for text in texts}
    assert [ascii(text) for text in expected if actual[text] != expected[text]][
        :5
    ] == []


def test_normalizes_all_characters_and_decompositions(spark):
    assert max(map(ord, COMBINING_MARKS + DECOMPOSABLE)) in CODE_POINTS
    chunks = [
        "".join(CHARS[start : start + 500]) for start in range(0, len(CHARS), 500)
    ]
    decompositions = [unicodedata.normalize("NFD", char) for char in DECOMPOSABLE]
    assert_composed(spark, chunks + COMBINING_MARKS + DECOMPOSABLE + decompositions)


def test_normalizes_random_combining_sequences(spark):
    # Synthetic corrupted text.
    rng, texts = random.Random(0), []
    letters = [char for char in DECOMPOSABLE if "HANGUL" not in unicodedata.name(char)]
    for _ in range(20_000):
        sample = rng.choices(letters, k=2) + [rng.choice(DECOMPOSABLE)]
        pool = [
            *sample,
            *unicodedata.normalize("NFD", "".join(sample)),
            *rng.choices(COMBINING_MARKS, k=2),
        ]
        texts.append("".join(rng.choices(pool + list("ae\n\u0302\u0323\u0301"), k=10)))
    assert_composed(spark, texts)


def test_normalizes_edge_cases(spark):
    blocked = "a\u0305\u0301"
    reordered = "\u00ea\u0323"
    leading_marks = "\u0301\u0323a"
    hangul = ["\u1100\u1161\u11a8\u11a8", "\uac00\u11a7", "\u1100\u0301\u1161"]
    long_texts = [
        "xe to\u0302\u0301t " * 50_000,
        "xe " * 300_000 + "a\u0301",
        "a" + "\u0301\u0323" * 5_000,
    ]
    texts = [
        None,
        "",
        "\ufeff\u0301",
        "\r\u0301",
        "\x00\u0301",
        "\U0001f600\u0301",
        "\u212b",
    ]
    assert_composed(
        spark, [*texts, blocked, reordered, leading_marks, *hangul, *long_texts]
    )


def test_flags_only_texts_that_may_need_normalization(spark):
    expected = {
        "xe tốt \U0001f600": False,
        "": False,
        "to\u0302t": True,
        "\u2126": True,
    }
    flagged_df = make_text_df(spark, expected).select(
        "text", may_need_normalization(F.col("text"))
    )
    assert dict(collect_rows(flagged_df)) == expected


def test_nested_character_class_matches_only_its_members(spark):
    members = set(random.Random(1).sample(CHARS[:400], 150)) | set("]^\\-&\U0001f600")
    matches = F.regexp_extract_all("text", F.lit(character_class(members)), 0)
    text = "".join(CHARS[:500]) + "\U0001f600\U0001f601"
    assert make_text_df(spark, [text]).select(matches).first()[0] == sorted(members)


def test_lookup_returns_null_for_unknown_keys(spark):
    mapping = {f"khóa {i}": i for i in range(100)}
    keys = [*mapping, "other", "", None]
    key_col = F.col("text")
    result_df = make_text_df(spark, keys).select(
        key_col, lookup(mapping, key_col, "int"), lookup({}, key_col, "int")
    )
    assert set(collect_rows(result_df)) == {
        (key, mapping.get(key), None) for key in keys
    }


def test_filter_after_preprocessing_is_pushed_down(spark, data_dir, capsys):
    comments_df = inputs.read_raw_comments(spark, data_dir)
    processed_df = inputs.preprocessor(spark, data_dir).transform(
        comments_df, "comment"
    )
    processed_df.filter("split = 'val'").explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "PushedFilters: [IsNotNull(split), EqualTo(split,val)]" in plan
        and "Python" not in plan
    )


def test_normalized_text_can_be_passed_to_arrow_udf(spark):
    udf_col = F.arrow_udf(lambda texts: texts, "string")(normalize_nfc(F.col("text")))
    assert collect_rows(make_text_df(spark, ["e\u0302\u0323"]).select(udf_col)) == [
        ("\u1ec7",)
    ]
