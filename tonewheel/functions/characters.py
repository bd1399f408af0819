"""Word and whitespace character classes, with related string and regex helpers."""

import re
from collections.abc import Iterable
from itertools import groupby
from os.path import commonprefix

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace plus the information separators U+001C to U+001F.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"
NON_SPACE = r"[^\p{IsWhite_Space}\x1c-\x1f]"

# Letters, numbers and the underscore, but no combining marks. U+10000 is already a letter, but
# Java lookbehind only steps by code point if the pattern contains a literal above U+FFFF.
WORD = "[\\p{L}\\p{N}_\U00010000]"
BOUNDARY = f"(?:(?<={WORD})(?!{WORD})|(?<!{WORD})(?={WORD}))"
NEVER_MATCH = "(?!)"


def trim(text: Column) -> Column:
    """Remove leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def has_content(text: Column) -> Column:
    """Return whether the text is non-null and contains a non-whitespace character."""
    return text.isNotNull() & text.rlike(NON_SPACE)


def words(text: Column) -> Column:
    """Split the text on whitespace into non-empty tokens."""
    return F.regexp_extract_all(text, F.lit(f"{NON_SPACE}+"), 0)


def character_class(chars: Iterable[str]) -> str:
    """Build a regex character class from non-empty ``chars``, nested to match by binary search.

    Java scans the ranges of a flat character class linearly.
    """
    runs = groupby(
        enumerate(sorted(set(map(ord, chars)))), key=lambda pair: pair[1] - pair[0]
    )

    def nest_ranges(ranges: list[list[int]]) -> str:
        span = rf"[\x{{{ranges[0][0]:x}}}-\x{{{ranges[-1][-1]:x}}}]"
        mid = len(ranges) // 2
        return (
            f"[{span}&&[{nest_ranges(ranges[:mid])}{nest_ranges(ranges[mid:])}]]"
            if mid
            else span
        )

    return nest_ranges([[code for _, code in run] for _, run in runs])


def build_alternation(literals: Iterable[str]) -> str:
    """Build a regex that matches any of the ``literals``, trying longer ones first.

    Common prefixes are factored out, so matching time hardly depends on the number of literals.
    """
    literals = sorted(set(literals))
    if len(literals) <= 1:
        return re.escape(literals[0]) if literals else NEVER_MATCH
    prefix = commonprefix(literals)
    suffixes = (literal[len(prefix) :] for literal in literals)
    branches = [
        build_alternation(group)
        for _, group in groupby(suffixes, key=lambda suffix: suffix[:1])
    ]
    return f"{re.escape(prefix)}(?:{'|'.join(reversed(branches))})"


def build_alternation_from_array(literals: Column) -> Column:
    """Build a regex like :func:`build_alternation` from each row's non-empty array of literals."""
    escaped = F.transform(
        F.sort_array(literals, asc=False),
        lambda literal: F.regexp_replace(literal, r"\p{Punct}", r"\\$0"),
    )
    return F.concat(F.lit("(?:"), F.array_join(escaped, "|"), F.lit(")"))
