"""Measures of a text that tell prose from junk, as expressions that need no shuffle or Python."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tonewheel.functions.expressions import let, array_window
from tonewheel.llm.columns import WHITE_SPACE

WINDOW_WORDS = 3
POSITION_MASK = 2**32 - 1

# Takes a text and its words, neither of them null.
Measure = Callable[[Column, Column], Column]


def split_words(text: Column) -> Column:
    """Return the words between ASCII white space.

    The JVM splits at one literal character without its regex engine, so all become spaces first.
    """
    spaced = reduce(
        lambda own, sign: F.replace(own, F.lit(sign), F.lit(" ")), "\t\n\v\f\r", text
    )
    return F.array_remove(F.split(spaced, " "), "")


def word_count(text: Column, words: Column) -> Column:
    """Count the words."""
    return F.size(words)


def word_characters(text: Column, words: Column) -> Column:
    """Count the code points in words."""
    return F.length(F.concat_ws("", words))


def symbol_count(text: Column, words: Column) -> Column:
    """Count the characters that markup, menus and spam are made of."""
    return F.regexp_count(text, F.lit("[#*$%&|<>]"))


def capital_count(text: Column, words: Column) -> Column:
    """Count the upper-case letters."""
    return F.regexp_count(text, F.lit(r"\p{Lu}"))


def letterless_words(text: Column, words: Column) -> Column:
    """Count the words without any letter."""
    return F.size(F.filter(words, lambda word: ~word.rlike(r"\p{L}")))


def line_count(text: Column, words: Column) -> Column:
    """Count the lines that hold a word."""
    return F.size(_non_blank_lines(text))


def duplicate_lines(text: Column, words: Column) -> Column:
    """Count the lines that hold a word and equal an earlier line."""
    return let(
        _non_blank_lines(text),
        lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
    )


def repeated_words(text: Column, words: Column) -> Column:
    """Count the words in three-word windows that occur more than once, first occurrences included.

    Most texts have no two windows of one hash, which a hash set shows without sorting. In the
    others, sorting numbers that hold a window's hash above its position narrows the search. The few
    windows left are then compared by their words.
    """

    def hashed(_: Column, start: Column) -> Column:
        return F.xxhash64(*array_window(words, start, WINDOW_WORDS))

    def with_words(key: Column) -> Column:
        start = key.bitwiseAND(POSITION_MASK).cast("int")
        spaced = F.concat_ws(" ", *array_window(words, start, WINDOW_WORDS))
        return F.struct(spaced.alias("words"), start.alias("start"))

    def covered(starts: Column) -> Column:
        gaps = F.transform(starts, lambda start, n: start - F.get(starts, n - 1))
        return F.aggregate(
            gaps, F.lit(0), lambda n, gap: n + F.least(gap, F.lit(WINDOW_WORDS))
        )

    def counted(hashes: Column) -> Column:
        keys = F.transform(
            hashes, lambda own, start: F.shiftleft(own, 32).bitwiseOR(start)
        )
        suspects = F.transform(
            _filter_duplicate_keys(keys, lambda key: F.shiftright(key, 32)), with_words
        )
        starts = F.sort_array(
            _filter_duplicate_keys(suspects, lambda found: found["words"])["start"]
        )
        all_differ = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(all_differ, 0).otherwise(let(starts, covered))

    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - WINDOW_WORDS + 1, F.lit(0))
    )
    return let(F.transform(first_words, hashed), counted)


def _non_blank_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]"))


def _filter_duplicate_keys(values: Column, lead: Callable[[Column], Column]) -> Column:
    """Sort ``values`` and keep those whose leading part equals a neighbour's."""

    def in_runs(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda value, n: (lead(value) == lead(F.get(ordered, n - 1)))
            | (lead(value) == lead(F.get(ordered, n + 1))),
        )

    return let(F.sort_array(values), in_runs)


MEASURES: dict[str, Measure] = {
    "n_words": word_count,
    "word_chars": word_characters,
    "n_symbols": symbol_count,
    "n_capitals": capital_count,
    "n_letterless_words": letterless_words,
    "n_lines": line_count,
    "n_dup_lines": duplicate_lines,
    "n_repeat_words": repeated_words,
}
