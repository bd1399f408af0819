"""Test word splitting against ``regex.findall`` with the same pattern."""

import sys
from itertools import product

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from tonewheel.llm.word_splitting import SPLIT_PATTERN, make_splitter

split_words = make_splitter(SPLIT_PATTERN)


def assert_split_matches_regex(pattern, splitter, texts):
    words, counts = splitter(pa.array(["left out", *texts], pa.string())[1:])
    expected = [regex.findall(pattern, text) for text in texts]
    assert counts.tolist() == [len(matches) for matches in expected]
    assert words.to_pylist() == [
        word.encode() for matches in expected for word in matches
    ]


def test_split_matches_regex_on_all_short_strings_of_edge_case_characters():
    texts = [
        "".join(chars)
        for size in range(6)
        for chars in product("'lres \n1.", repeat=size)
    ]
    assert_split_matches_regex(SPLIT_PATTERN, split_words, texts)


def test_character_classes_match_regex_for_all_code_points():
    code_points = [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]
    assert_split_matches_regex(
        SPLIT_PATTERN, split_words, ["".join(map(chr, code_points))]
    )


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text("'stremvldS \t\r\n\x00\x1c\x85\xa0　é́字😀9²-"), min_size=1))
def test_words_do_not_cross_text_boundaries(texts):
    assert_split_matches_regex(SPLIT_PATTERN, split_words, texts)


@pytest.mark.parametrize("pattern", [SPLIT_PATTERN, r"\p{N}{1,3}|\P{N}+"])
@pytest.mark.parametrize("texts", [[""], ["", "", "it'", "s 12345 ", "", "we'l", "l"]])
def test_splitter_handles_empty_texts_and_custom_patterns(pattern, texts):
    assert_split_matches_regex(pattern, make_splitter(pattern), texts)
