"""Column expressions for tokenization, word segmentation and stopword removal.

Word lists are passed as regexes built by :func:`tonewheel.functions.characters.build_alternation`.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tonewheel.functions.characters import trim
from tonewheel.functions.expressions import let


def tokenize(text: Column) -> Column:
    """Split text on ASCII spaces and drop empty tokens."""
    return F.array_remove(F.split(text, " "), "")


def token_ngrams(text: Column, max_n: int) -> Column:
    """Return all n-grams of 2 to ``max_n`` tokens from single-spaced text."""
    patterns = (
        f"(?=([^ ]++(?: [^ ]++){{{repeats}}}))[^ ]++" for repeats in range(1, max_n)
    )
    return F.concat(
        *(F.regexp_extract_all(text, F.lit(pattern), 1) for pattern in patterns)
    )


def join_longest_matches(
    text: Column, pattern: Column, separator: str = "_", fold_case: bool = True
) -> Column:
    """Join the tokens of single-spaced text by forward maximum matching against ``pattern``.

    With ``fold_case``, the words in ``pattern`` must be lowercase. The text's case is preserved.
    """
    next_word = F.concat(F.lit("("), pattern, F.lit("|[^ ]*+) "))

    def mark_word_ends(value: Column) -> Column:
        return F.regexp_replace(F.concat(value, F.lit(" ")), next_word, F.lit("$1\n"))

    def mark_word_ends_ignore_case(value: Column) -> Column:
        delimiters = F.regexp_extract_all(
            mark_word_ends(F.lower(value)), F.lit("[ \n]"), 0
        )
        tokens = F.zip_with(
            F.split(value, " "), delimiters, lambda token, delim: F.concat(token, delim)
        )
        is_lower = value == F.lower(value)
        return F.when(is_lower, mark_word_ends(value)).otherwise(
            F.array_join(tokens, "")
        )

    marked = (
        let(text, mark_word_ends_ignore_case) if fold_case else mark_word_ends(text)
    )
    joined = F.replace(marked, F.lit(" "), F.lit(separator))
    return F.rtrim(F.replace(joined, F.lit("\n"), F.lit(" ")))


def drop_tokens(text: Column, pattern: Column) -> Column:
    """Drop tokens whose lowercase form matches ``pattern``, keeping order, case and duplicates."""
    stopword_pattern = F.concat(F.lit(" "), pattern, F.lit("(?![^ ])"))
    stopword_or_empty_pattern = F.concat(F.lit(" (?:"), pattern, F.lit("|)(?![^ ])"))

    def remove_stopwords(padded: Column) -> Column:
        masks = F.split(
            F.regexp_replace(F.lower(padded), stopword_pattern, F.lit(" ")), " "
        )
        tokens = F.zip_with(
            F.split(padded, " "), masks, lambda token, mask: F.when(mask != "", token)
        )
        # Fast path: text that is already lowercase can be filtered without tokenizing it.
        filtered = F.regexp_replace(padded, stopword_or_empty_pattern, F.lit(""))
        return F.when(padded == F.lower(padded), filtered).otherwise(
            F.array_join(tokens, " ")
        )

    return trim(let(F.concat(F.lit(" "), text), remove_stopwords))
