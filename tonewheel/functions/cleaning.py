"""Text cleaning expressions for raw comments. All of them preserve nulls."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tonewheel.functions.characters import BOUNDARY, NON_SPACE, SPACE, WORD
from tonewheel.functions.composition import normalize_nfc
from tonewheel.functions.expressions import let

# Patterns for each cleaning step. U+00C0 to U+1EF9 covers the accented letters of Vietnamese.
HYPHENATED_BREAK = rf"-(?<={WORD}-)[{SPACE}&&[^\n]]*+\n{SPACE}*+(?={WORD})"
EMAIL = rf"{BOUNDARY}[A-Za-z0-9._%+-]*+@[A-Za-z0-9.-]+\.[A-Za-z]{{2,}}{BOUNDARY}"
LINK = rf"{BOUNDARY}(?:https?://|www\.){NON_SPACE}+{BOUNDARY}"
REPEATED_PUNCTUATION = r"([!?.])\1++"
SEPARATOR_RUN = r"[-~_*]{2,}+"
REPEATED_CHARACTER = r"([^\n])\1{2,}+"
NUMBER = rf"\p{{Nd}}(?<!{WORD}\p{{Nd}})[\p{{Nd}}.,]*{BOUNDARY}"
SYMBOL = rf"[^{WORD}{SPACE}À-ỹ]"
# Pre-check for ``squeeze_noise``: its three steps are no-ops on text that does not match.
NOISE = r"([^\n])\1(?:\1|(?<=[!?.]))|[-~_*][-~_*]"


def normalize_line_breaks(text: Column) -> Column:
    """Convert CRLF and CR to LF, and replace hyphenated line breaks within words with a space."""
    lf_text = F.replace(
        F.replace(text, F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n")
    )
    return _replace_with_space(lf_text, HYPHENATED_BREAK, "\n")


def normalize(text: Column) -> Column:
    """Convert text to NFC, lowercase it and normalise line breaks."""
    return normalize_line_breaks(F.lower(normalize_nfc(text)))


def strip_emails(text: Column) -> Column:
    """Replace each e-mail address with a space. The part before ``@`` is optional."""
    return _replace_with_space(text, EMAIL, "@")


def strip_links(text: Column) -> Column:
    """Replace each URL with a space, preserving trailing punctuation."""
    return _replace_with_space(text, LINK, "://", "www.")


def strip_contacts(text: Column) -> Column:
    """Remove e-mail addresses and then URLs."""
    return strip_links(strip_emails(text))


def collapse_repeated_punctuation(text: Column) -> Column:
    """Collapse each run of ``!``, of ``?`` or of ``.`` to one character."""
    return F.regexp_replace(text, REPEATED_PUNCTUATION, "$1")


def strip_separators(text: Column) -> Column:
    """Replace any mix of two or more of ``-``, ``~``, ``_`` and ``*`` with a space."""
    return F.regexp_replace(text, SEPARATOR_RUN, " ")


def squeeze_repeats(text: Column) -> Column:
    """Collapse runs of three or more identical characters to one, including digits but not LF."""
    return F.regexp_replace(text, REPEATED_CHARACTER, "$1")


def squeeze_noise(text: Column) -> Column:
    """Collapse repeated punctuation, remove separator runs and collapse repeated characters."""

    def squeeze_if_noisy(value: Column) -> Column:
        collapsed = squeeze_repeats(
            strip_separators(collapse_repeated_punctuation(value))
        )
        return F.when(value.rlike(NOISE), collapsed).otherwise(value)

    return let(text, squeeze_if_noisy)


def strip_numbers(text: Column) -> Column:
    """Replace each standalone number with a space, preserving tokens such as ``650tr``."""
    return F.regexp_replace(text, NUMBER, " ")


def strip_symbols(text: Column) -> Column:
    """Replace each punctuation mark, symbol and emoji with a space."""
    return F.regexp_replace(text, SYMBOL, " ")


def squeeze_spaces(text: Column) -> Column:
    """Collapse each run of whitespace to one space and trim both ends."""
    return F.trim(F.regexp_replace(text, f"{SPACE}+", " "))


def strip_numbers_and_symbols(text: Column) -> Column:
    """Remove standalone numbers and symbols, leaving words separated by single spaces."""
    return squeeze_spaces(strip_symbols(strip_numbers(text)))


def _replace_with_space(text: Column, pattern: str, *markers: str) -> Column:
    """Replace matches with a space, running the regex only on text containing a marker."""

    def replace_matches(value: Column) -> Column:
        has_marker = value.contains(markers[0])
        for marker in markers[1:]:
            has_marker |= value.contains(marker)
        return F.when(has_marker, F.regexp_replace(value, pattern, " ")).otherwise(
            value
        )

    return let(text, replace_matches)
