"""Group rare spelling variants in a corpus under frequent words at edit distance 1.

Neighbors (words one edit apart) are found by scanning a sorted list. Consecutive words reuse the
Levenshtein matrix rows of their common prefix, and a prefix that is already two edits away prunes
the whole range of words that start with it.

The vocabulary is never collected in one place. A single edit leaves either the first or the second
half of the shorter word intact, so words are bucketed using each half as a blocking key. Oversized
buckets are split recursively in the same way.
"""

import sys
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import reduce
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewheel.llm.batches import rebatch_by_group
from tonewheel.llm.columns import ascii_lower, aggregate_by_key, text_or_empty
from tonewheel.runtime import materialize, repartition_across_cores

# ASCII letters, plus the Latin-1 range U+00C0 to U+00FF.
LETTERS = r"A-Za-zÀ-ÿ"
BUCKET_WORDS = 4_096
# Represents any edit distance greater than 1.
EDIT_DISTANCE_CAP = 2
MAX_CHARACTER = chr(sys.maxunicode)

Band = tuple[int, int, int]


def count_words(
    docs: DataFrame,
    min_length: int = 6,
    min_count: int = 5,
    letters: str = LETTERS,
    text: str = "text",
) -> DataFrame:
    """Return each ``word`` that meets the length and frequency thresholds, with its count ``n``.

    Words are maximal runs of ``letters``, the body of a regex character class, with A to Z
    lowercased. Texts are read in full, null text has no words, and duplicate rows each count.
    """
    tokens = F.regexp_extract_all(
        text_or_empty(text), F.lit(f"[{letters}]{{{min_length},}}+"), 0
    )
    token_counts_df = docs.select(F.explode(tokens).alias("run")).groupBy("run").count()
    grouped = token_counts_df.groupBy(ascii_lower(F.col("run")).alias("word"))
    return grouped.agg(F.sum("count").alias("n")).filter(F.col("n") >= min_count)


def group_variants(
    vocabulary: DataFrame, dominance: float = 5, list_words: int = BUCKET_WORDS
) -> DataFrame:
    """Return ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` from word counts.

    Two words are neighbors if they differ by one inserted, deleted or substituted code point. A
    word's ``form`` is its most frequent neighbor, with ties broken by code-point order, provided
    that neighbor is at least ``dominance`` times as frequent; otherwise ``form`` and ``form_n`` are
    null. Following forms transitively gives the ``root``. A word with no form is its own root.

    Counts for the same word are summed. Rows with a null word or without a positive count are
    dropped, other columns are ignored, and empty input produces empty output. ``list_words`` limits
    the bucket size a task holds in memory and does not affect the result.
    """
    if dominance <= 1:
        raise ValueError("dominance must exceed 1, or forms could lead in circles")
    grouped = vocabulary.filter("word IS NOT NULL AND n > 0").groupBy("word")
    words = materialize(grouped.agg(F.sum("n").alias("n")))

    def build_edge(src: str, dst: str) -> Column:
        rank = F.struct(
            (-F.col(dst)["n"]).alias("rarity"), F.col(dst)["word"].alias("word")
        )
        return F.struct(F.col(src)["word"].alias("word"), rank.alias("near"))

    edges = F.inline(F.array(build_edge("left", "right"), build_edge("right", "left")))
    neighbors_df = (
        _find_similar_pairs(words, list_words)
        .select(edges)
        .groupBy("word")
        .agg(F.count("*").alias("n_near"), F.min("near").alias("best"))
    )
    best_count = -F.col("best.rarity")
    is_variant = best_count >= dominance * F.col("n")
    forms_df = materialize(
        words.join(neighbors_df, "word", "left").select(
            "word",
            F.when(is_variant, F.col("best.word")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_variant, best_count).alias("form_n"),
        )
    )
    root = F.coalesce("root", "word").alias("root")
    resolved_df = forms_df.join(_resolve_roots(forms_df), "word", "left")
    return resolved_df.select("word", "form", root, "n", "n_near", "form_n")


class SortedWords:
    """Distinct words in code-point order, with their longest common prefix (LCP) array."""

    def __init__(self, words: Iterable[str]):
        self.words = sorted(words)
        self.shared = [
            len(commonprefix(pair)) for pair in zip(["", *self.words], self.words)
        ]

    def near(self, seeker: str, only_earlier: bool = False) -> Iterator[str]:
        """Yield the words at edit distance exactly 1 from the query word ``seeker``.

        If ``only_earlier`` is set, yield only words that sort before the query.
        """
        words = self.words
        bands = [(EDIT_DISTANCE_CAP, 0, 1)]
        index = 0
        end = bisect_left(words, seeker) if only_earlier else len(words)
        while index < end:
            word, depth = words[index], self.shared[index]
            del bands[depth + 1 :]
            for letter in word[depth:]:
                band = _next_band(bands[depth], seeker, depth, letter)
                if min(band) >= EDIT_DISTANCE_CAP:
                    # No edits remain, so only a query character in the band can extend the prefix.
                    next_chars = (
                        c for c in seeker[max(depth - 1, 0) : depth + 2] if c > letter
                    )
                    index = bisect_left(
                        words,
                        word[:depth] + min(next_chars, default=MAX_CHARACTER),
                        index + 1,
                    )
                    break
                bands.append(band)
                depth += 1
            else:
                length_diff = len(seeker) - depth
                if abs(length_diff) <= 1 and bands[depth][1 + length_diff] == 1:
                    yield word
                index += 1


def _next_band(above: Band, seeker: str, depth: int, letter: str) -> Band:
    """Return the Levenshtein band after appending ``letter`` to a prefix of length ``depth``.

    For a prefix of length n, a band holds the edit distances to the prefixes of ``seeker`` with
    lengths n - 1, n and n + 1.
    """
    lower = min(above[0] + (seeker[depth - 1 : depth] != letter), above[1] + 1)
    diagonal = min(
        above[1] + (seeker[depth : depth + 1] != letter), above[2] + 1, lower + 1
    )
    return (
        lower,
        diagonal,
        min(above[2] + (seeker[depth + 1 : depth + 2] != letter), diagonal + 1),
    )


def _find_similar_pairs(words: DataFrame, list_words: int) -> DataFrame:
    """Return each pair of ``words`` rows one edit apart once, as ``left`` and ``right`` structs."""

    def scan_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in rebatch_by_group(batches, "list", "length"):
            batch_words, lengths = (
                table["word"].to_pylist(),
                table["length"].to_pylist(),
            )
            left, right = [], []
            for rows in map(range, bounds, bounds[1:]):
                row_by_word = {
                    batch_words[row]: row
                    for row in rows
                    if len(batch_words[row]) == lengths[row]
                }
                if not row_by_word or len(rows) == 1:
                    continue
                sorted_words = SortedWords(row_by_word)
                for row in rows:
                    for word in sorted_words.near(
                        batch_words[row], only_earlier=batch_words[row] in row_by_word
                    ):
                        left.append(row_by_word[word])
                        right.append(row)
            if left:
                entries = table.select(["word", "n"]).to_struct_array().combine_chunks()
                yield pa.record_batch(
                    {"left": entries.take(left), "right": entries.take(right)}
                )

    entry_type = words.schema.simpleString()
    length = (F.length("word") - F.length("rest") + F.col("width")).alias("length")
    bucketed_df = _assign_buckets(words, list_words).select("list", length, "word", "n")
    sorted_df = repartition_across_cores(bucketed_df, "list").sortWithinPartitions(
        "list", "length"
    )
    return sorted_df.mapInArrow(
        scan_buckets, f"left {entry_type}, right {entry_type}"
    ).distinct()


def _assign_buckets(words: DataFrame, list_words: int) -> DataFrame:
    """Assign words to buckets so that every pair of neighbors shares at least one bucket.

    Words in the same bucket (``list``) differ only in ``rest``. It has ``width`` characters, or one
    more if the word is in the bucket only to probe for shorter neighbors.
    """
    widths = F.explode(F.array(F.length("word"), F.length("word") - 1))
    exploded_df = words.withColumn("width", widths).filter("width >= 0")
    pending_df = exploded_df.withColumns(
        {"rest": F.col("word"), "list": F.col("width").cast("bigint")}
    )
    completed_dfs = []
    while True:
        bucketed_df = _split_buckets(pending_df)
        sizes_df = aggregate_by_key(
            bucketed_df.filter("width > 1"), "list", F.count("*").alias("size")
        )
        oversized_df = materialize(sizes_df.filter(F.col("size") > list_words))
        if oversized_df.isEmpty():
            return reduce(DataFrame.union, completed_dfs, bucketed_df)
        completed_dfs.append(
            bucketed_df.join(oversized_df, "list", "anti").select(bucketed_df.columns)
        )
        pending_df = materialize(bucketed_df.join(oversized_df, "list", "semi"))


def _split_buckets(bucketed_df: DataFrame) -> DataFrame:
    """Assign each word to two sub-buckets, keyed by the first and second halves of ``rest``."""
    rest = F.col("rest")
    prefix_len = F.shiftright("width", 1)
    suffix_len = F.col("width") - prefix_len

    def build_bucket(
        side: int, blocking_key: Column, remainder: Column, width: Column
    ) -> Column:
        bucket_id = F.xxhash64("list", F.lit(side), blocking_key)
        return F.struct(
            bucket_id.alias("list"), remainder.alias("rest"), width.alias("width")
        )

    prefix_bucket = build_bucket(
        0, F.left(rest, prefix_len), F.substr(rest, prefix_len + 1), suffix_len
    )
    suffix_bucket = build_bucket(
        1,
        F.right(rest, suffix_len),
        F.left(rest, F.length(rest) - suffix_len),
        prefix_len,
    )
    return bucketed_df.select(
        "word", "n", F.inline(F.array(prefix_bucket, suffix_bucket))
    )


def _resolve_roots(forms_df: DataFrame) -> DataFrame:
    """Return (word, root) for the words that have a form.

    Roots are propagated one level at a time to avoid skew: the join key is always a form, which has
    few neighbors, and never a root, which may have any number of descendants. Counts decrease
    geometrically with each level, so few iterations are needed.
    """
    variants_df = forms_df.filter("form IS NOT NULL").select("word", "form")
    level_df = forms_df.filter("form IS NULL").select(
        "word", F.col("word").alias("root")
    )
    level_dfs = []
    n_unresolved = variants_df.count()
    while not level_dfs or n_unresolved:
        level_df = materialize(
            variants_df.join(level_df.toDF("form", "root"), "form").drop("form")
        )
        level_dfs.append(level_df)
        n_unresolved -= level_df.count()
    return reduce(DataFrame.union, level_dfs)
