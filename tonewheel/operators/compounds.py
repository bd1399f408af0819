"""Learn multi-syllable compound words from cleaned text using pointwise mutual information (PMI).

See Church and Hanks (1990), "Word association norms, mutual information, and lexicography".
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewheel.functions.tokens import join_longest_matches, token_ngrams, tokenize
from tonewheel.operators.preprocessing import MAX_INLINE_ENTRIES, WordList
from tonewheel.runtime import materialize
from tonewheel.sources.word_lists import MAX_SYLLABLES

# Separates syllables within a merged token. Cleaned text may contain underscores, but never tabs.
COMPOUND_SEPARATOR = "\t"


def associated_pairs(
    df: DataFrame, column: str, min_count: int = 5, min_lift: int = 32
) -> DataFrame:
    """Find bigrams that occur at least ``min_lift`` times as often as expected by chance.

    The input is scanned once. Each token is paired with the next, or with null at the end of a
    text, so token counts can be derived from the much smaller table of pair counts.
    """
    tokens = F.col("tokens")
    next_tokens = F.slice(tokens, 2, F.size(tokens)).alias("right")
    pairs = materialize(
        df.select(tokenize(F.col(column)).alias("tokens"))
        .select(F.inline(F.arrays_zip(tokens.alias("left"), next_tokens)))
        .groupBy("left", "right")
        .agg(F.count("*").alias("pair_count"))
    )
    total_tokens = pairs.agg(F.sum("pair_count")).scalar()
    # Materialize before the joins so that AQE can split partitions skewed by frequent tokens.
    token_counts = materialize(pairs.groupBy("left").agg(F.sum("pair_count")))
    frequent_pairs = (
        pairs.filter(F.col("pair_count") >= min_count)
        .join(token_counts.toDF("left", "left_count"), "left")
        .join(token_counts.toDF("right", "right_count"), "right")
    )
    observed = _widen_count(F.col("pair_count")) * _widen_count(total_tokens)
    expected = _widen_count(F.col("left_count")) * _widen_count(F.col("right_count"))
    return frequent_pairs.filter(observed >= expected * min_lift).select(
        F.concat_ws(" ", "left", "right").alias("compound"),
        "pair_count",
        "left_count",
        "right_count",
        F.log2(observed.cast("double") / expected.cast("double")).alias("pmi"),
    )


def long_compounds(
    df: DataFrame,
    column: str,
    max_rounds: int = 3,
    min_count: int = 5,
    min_lift: int = 32,
    inline_limit: int = MAX_INLINE_ENTRIES,
) -> DataFrame:
    """Learn compounds of up to four syllables by iteratively merging associated pairs.

    Pairs are recounted each round. A compound is reported with the first ``round_no`` in which it
    qualified and the total count of the pairs that formed it in that round.
    """
    text = F.col(column)
    texts = materialize(df.select(column))
    pairs_by_round = []
    for round_no in range(1, max_rounds + 1):
        pairs = materialize(
            associated_pairs(texts, column, min_count, min_lift)
            .withColumn(
                "syllable_count",
                F.size(F.split("compound", f"[ {COMPOUND_SEPARATOR}]")),
            )
            .filter(F.col("syllable_count") <= MAX_SYLLABLES)
            .select(
                "compound",
                "syllable_count",
                "pair_count",
                F.lit(round_no).alias("round_no"),
            )
        )
        pairs_by_round.append(pairs)
        if round_no == max_rounds or pairs.isEmpty():
            break
        texts = WordList(pairs.select("compound"), inline_limit).add_column(
            texts,
            column,
            token_ngrams(text, 2),
            lambda lookup: join_longest_matches(
                text, lookup, COMPOUND_SEPARATOR, fold_case=False
            ),
        )
    normalized_compound = F.replace(
        "compound", F.lit(COMPOUND_SEPARATOR), F.lit(" ")
    ).alias("compound")
    return (
        reduce(DataFrame.unionByName, pairs_by_round)
        .groupBy(normalized_compound, "syllable_count", "round_no")
        .agg(F.sum("pair_count").alias("pair_count"))
        .groupBy("compound", "syllable_count")
        .agg(
            F.min("round_no").alias("round_no"),
            F.min_by("pair_count", "round_no").alias("pair_count"),
        )
    )


def _widen_count(count: Column) -> Column:
    """Cast a count to decimal so that multiplying two counts cannot overflow or lose precision."""
    return count.cast("decimal(17, 0)")
