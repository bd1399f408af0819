"""Pre-tokenization: split texts into the words that byte-level BPE encodes independently.

Arbitrary patterns are matched one text at a time. The standard pattern only depends on whether a
character is a letter, a number or whitespace, so its word boundaries are computed for a whole batch
by comparing adjacent characters. The words are then zero-copy views of the batch's bytes.
"""

import sys
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import regex

from tonewheel.llm.batches import lengths_to_offsets, byte_lengths, concat_binary

# The GPT-2 pre-tokenization pattern, and the contraction suffixes that it matches first.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
OTHER, LETTER, NUMBER, WHITE = range(4)

# Takes non-null texts; returns their words as a flat binary array and the word count per text.
Splitter = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]


def make_splitter(pattern: str) -> Splitter:
    """Return a function that finds all matches of ``pattern`` in a batch of texts."""
    if pattern == SPLIT_PATTERN:
        return partial(_split_by_character_class, _build_character_classes())
    return partial(_split_by_regex, pattern)


def _split_by_regex(pattern: str, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    matches = pa.array(
        map(regex.compile(pattern).findall, texts.to_pylist()), pa.list_(pa.binary())
    )
    return matches.flatten(), matches.value_lengths().to_numpy()


def _build_character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    characters = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    char_classes = np.full(len(code_points), OTHER, np.uint8)
    for char_class, pattern in {
        LETTER: r"\p{L}+",
        NUMBER: r"\p{N}+",
        WHITE: r"\s+",
    }.items():
        for match in regex.finditer(pattern, characters):
            char_classes[match.start() : match.end()] = char_class
    return char_classes


def _split_by_character_class(
    kind_of: np.ndarray, texts: pa.Array
) -> tuple[pa.Array, np.ndarray]:
    data = concat_binary(texts)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    # Every UTF-8 byte starts a character, except continuation bytes (high bits 10).
    byte_offsets = np.flatnonzero(np.append(data >> 6 != 0b10, True))
    text_bounds = np.searchsorted(byte_offsets, lengths_to_offsets(byte_lengths(texts)))
    word_bounds = _word_bounds(code_points, kind_of[code_points], text_bounds)
    buffers = [
        None,
        pa.py_buffer(byte_offsets[word_bounds].astype(np.int32)),
        pa.py_buffer(data),
    ]
    words = pa.Array.from_buffers(pa.binary(), len(word_bounds) - 1, buffers)
    return words, np.diff(np.searchsorted(word_bounds, text_bounds))


def _word_bounds(
    code_points: np.ndarray, char_classes: np.ndarray, text_bounds: np.ndarray
) -> np.ndarray:
    """Return the character offset of each word's start, followed by the end of the last word."""
    is_text_start = np.zeros(len(code_points) + 1, bool)
    is_text_start[text_bounds] = True
    is_word_start = is_text_start.copy()
    is_word_start[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last whitespace character before a word; if it is a space, it joins that word.
    leading_whitespace = np.flatnonzero(
        (char_classes[:-1] == WHITE)
        & (char_classes[1:] != WHITE)
        & ~is_text_start[1:-1]
    )
    is_word_start[leading_whitespace] = True
    is_word_start[leading_whitespace + 1] = code_points[leading_whitespace] != ord(" ")

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_word_start[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )
    return np.flatnonzero(is_word_start)
