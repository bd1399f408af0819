"""Toxicity scoring with fuzzy lexicon matching and context-weighted hits.

Terms are learned from labelled documents. A hit's weight decreases with edit distance, drops
sharply in quotes, reported speech or negations, and increases when it addresses the reader. A
logistic regression maps a text's evidence (its total hit weight) and length to a probability.
Scoring takes a single pass with no shuffle.
"""

import math
import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewheel.functions.expressions import draw, let, named, array_window
from tonewheel.llm.batches import (
    lengths_to_offsets,
    byte_lengths,
    to_list_array,
    slice_by_size,
)
from tonewheel.llm.columns import text_or_empty, with_struct_fields, split_on_separators
from tonewheel.llm.lexicon import LexiconAutomaton, Term
from tonewheel.runtime import get_core_count, materialize

BATCH_BYTES = 2**18
EDIT_FACTOR = 0.6
CONTEXT_CHARACTERS = 60
QUOTED_FACTOR = 0.15
# Cue words that closely precede a hit in the same sentence, with each group's weight multiplier.
CUES = (
    (
        r"says?|said|wrote|called|calls|quoted?|words?|terms?|slur|sagte|nannte|dijo|traité",
        0.3,
    ),
    (r"not|never|nobody|\w+n't|nicht|kein|keine|jamais|nunca", 0.5),
    (r"you|your|you're|bist|eres|êtes", 1.5),
)
CUE_PATTERNS = [
    (
        re.compile(
            rf"\b(?:{words})\b(?:[^\w.!?\n]+\w+){{0,3}}[^\w.!?\n]*\Z", re.IGNORECASE
        ),
        factor,
    )
    for words, factor in CUES
]
OPEN_QUOTE = re.compile(r"""(?:[“„«‘]|(?<![^\s(:])["'](?!\s))[^"“”«»\n]*\Z""")
CLOSE_QUOTE = re.compile(r"""[^"“”«»\n]*?(?:[”»]|["“'’](?!\w))""")

NON_LETTERS = r"^\p{L}\p{M}\p{N}"
STEM_LENGTHS = (4, 5, 6)
MIN_STEM_WORDS = 3
# Minimum log-likelihood ratio of a term's counts under its own toxic rate versus the corpus rate.
MIN_LOG_RATIO = math.log(100_000)
# Pseudocount of clean occurrences added to every term, to down-weight rare terms.
PRIOR_USES = 3
HITS_TYPE = "array<struct<start: bigint, end: bigint, term: string, edits: int, weight: double>>"


class ToxicityModel(NamedTuple):
    """A lexicon plus logistic regression weights for a text's log evidence and log length.

    With the default weights, one exact match of a weight-1 term in a neutral context flags a text
    of any length.
    """

    terms: Sequence[Term]
    weights: tuple[float, float] = (6.0, 0.0)
    bias: float = -2.5

    def score(self, docs: DataFrame, column: str = "text") -> DataFrame:
        """Add ``toxic_terms`` (hits with their offsets and weights) and ``toxicity`` (0 to 1).

        Null is treated as empty text, which has no hits. A text without hits scores below 0.5
        unless most training texts were toxic. Each text is scored in full and independently, so
        duplicate rows get the same score. Existing columns with these names are overwritten, all
        others pass through, and empty input yields empty output.
        """
        text = text_or_empty(column)
        hits = find_terms(docs.sparkSession, text, self.terms)
        products = (
            weight * value
            for weight, value in zip(self.weights, _build_features(text, hits))
        )
        probability = 1 / (1 + F.exp(-sum(products, F.lit(self.bias))))
        return with_struct_fields(
            docs, F.struct(hits.alias("toxic_terms"), probability.alias("toxicity"))
        )


def fit(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    column: str = "text",
    label_column: str = "toxic",
    known_terms: Sequence[Term] = (),
    max_rows: int = 30_000,
    min_precision: float = 0.8,
) -> ToxicityModel:
    """Learn and calibrate a lexicon from a hash-based sample of at most ``max_rows`` labels.

    The lexicon contains ``known_terms``, the sampled words and stems with a toxic rate of at least
    ``min_precision``, and the sampled benign words that would otherwise match them. Exact and most
    near-duplicate texts count once. Null labels and ids are ignored. If either class is missing,
    the model uses ``known_terms`` with the default calibration.
    """
    spark = docs.sparkSession
    labels = labels.select(
        named(id_column).alias("id"), (named(label_column) == 1).alias("toxic")
    )
    sample = labels.dropna().orderBy(draw(0, "id"), "toxic").limit(max_rows)
    texts = docs.select(
        named(id_column).alias("id"), text_or_empty(column).alias("text")
    )
    words = split_on_separators(F.lower("text"), NON_LETTERS)
    examples = materialize(
        texts.join(F.broadcast(sample), "id")
        .groupBy("toxic", let(words, _min_shingle_hash).alias("family"))
        .agg(F.min("text").alias("text"))
    )
    if examples.select("toxic").distinct().count() < 2:
        return ToxicityModel(known_terms)

    word_counts = materialize(
        examples.select("toxic", F.explode(F.array_distinct(words)).alias("word"))
        .groupBy("word")
        .agg(
            F.count_if("toxic").alias("toxic"),
            F.count_if(~F.col("toxic")).alias("clean"),
        )
    )
    terms = [*known_terms, *_mine_terms(word_counts, min_precision)]
    terms += _mine_benign_words(word_counts, terms)

    hits = find_terms(spark, F.col("text"), terms)
    features = array_to_vector(F.array(*_build_features(F.col("text"), hits))).alias(
        "features"
    )
    train_df = examples.select(features, F.col("toxic").cast("double").alias("label"))
    train_df = materialize(train_df).coalesce(get_core_count(spark))
    lr_model = LogisticRegression(regParam=1e-4, maxIter=50, tol=1e-4).fit(train_df)
    return ToxicityModel(
        terms, tuple(lr_model.coefficients.toArray().tolist()), lr_model.intercept
    )


def find_terms(spark: SparkSession, text: Column, terms: Sequence[Term]) -> Column:
    """Return a text's hits as (start, end, term, edits, weight), with offsets in code points."""
    # Workers reuse broadcast values across tasks, preserving the automaton's cached transitions.
    cache = spark.sparkContext.broadcast({})

    @F.arrow_udf(HITS_TYPE)
    def find_hits(texts: pa.Array) -> pa.Array:
        if not cache.value:
            cache.value["automaton"] = LexiconAutomaton(terms)
        chunks = (
            texts[rows].to_pylist()
            for rows in slice_by_size(byte_lengths(texts), BATCH_BYTES)
        )
        return pa.concat_arrays(
            [_find_weighted_hits(cache.value["automaton"], chunk) for chunk in chunks]
        )

    return find_hits(text)


def compute_context_factor(text: str, start: int, end: int) -> float:
    """Return the context multiplier for ``text[start:end]``: high for abuse, low for a mention."""
    prefix = text[max(start - CONTEXT_CHARACTERS, 0) : start]
    factor = math.prod(
        factor for pattern, factor in CUE_PATTERNS if pattern.search(prefix)
    )
    is_quoted = OPEN_QUOTE.search(prefix) and CLOSE_QUOTE.match(
        text, end, end + CONTEXT_CHARACTERS
    )
    return factor * QUOTED_FACTOR if is_quoted else factor


def _find_weighted_hits(automaton: LexiconAutomaton, texts: list[str]) -> pa.Array:
    offsets = lengths_to_offsets([len(text) + 1 for text in texts])
    matches = automaton.find("\n".join(texts))
    rows = np.searchsorted(offsets, matches.starts, "right") - 1
    columns = (
        rows,
        matches.starts - offsets[rows],
        matches.ends - offsets[rows],
        *matches[2:],
    )
    hits, counts = [], np.zeros(len(texts), int)
    for row, start, end, term_id, edits in zip(
        *(values.tolist() for values in columns)
    ):
        if (term := automaton.terms[term_id]).weight:
            weight = (
                term.weight
                * EDIT_FACTOR**edits
                * compute_context_factor(texts[row], start, end)
            )
            hits.append((start, end, term.text, edits, weight))
            counts[row] += 1
    columns = {"start": pa.int64(), "end": pa.int64()}
    fields = columns | {
        "term": pa.string(),
        "edits": pa.int32(),
        "weight": pa.float64(),
    }
    return to_list_array(pa.array(hits, pa.struct(fields)), lengths_to_offsets(counts))


def _build_features(text: Column, hits: Column) -> list[Column]:
    """Return log evidence and log length, scaling the latter by the evidence capped at 1."""
    evidence = F.aggregate(hits["weight"], F.lit(0.0), lambda acc, weight: acc + weight)
    return [
        F.log1p(evidence),
        F.least(evidence, F.lit(1.0)) * F.log1p(F.length(text) / 1000),
    ]


def _min_shingle_hash(words: Column) -> Column:
    """Return the MinHash of the word trigrams, which near-duplicates are likely to share."""
    return F.array_min(
        F.transform(words, lambda _, i: F.xxhash64(*array_window(words, i, 3)))
    )


def _mine_terms(word_counts: DataFrame, min_precision: float) -> list[Term]:
    """Select words and stems that occur in toxic texts significantly more often than by chance."""
    toxic, clean = F.col("toxic"), F.col("clean")
    toxic_total, clean_total = word_counts.agg(F.sum(toxic), F.sum(clean)).first()
    if not toxic_total or not clean_total:
        return []
    base_rate = toxic_total / (toxic_total + clean_total)
    stems = (
        word_counts.withColumn("length", F.explode(F.lit(list(STEM_LENGTHS))))
        .filter(F.length("word") >= F.col("length"))
        .groupBy(F.left("word", "length").alias("word"))
        .agg(F.sum(toxic), F.sum(clean), F.count_if(toxic > 0).alias("variety"))
        .filter(F.col("variety") >= MIN_STEM_WORDS)
        .drop("variety")
    )
    candidates = word_counts.withColumn("stem", F.lit(False)).union(
        stems.withColumn("stem", F.lit(True))
    )
    precision = toxic / (toxic + clean)
    log_ratio = toxic * F.log(precision / base_rate) + F.coalesce(
        clean * F.log((1 - precision) / (1 - base_rate)), F.lit(0.0)
    )
    selected = (
        candidates.filter(
            (precision >= max(min_precision, base_rate)) & (log_ratio >= MIN_LOG_RATIO)
        )
        .orderBy(log_ratio.desc(), "word", "stem")
        .select("word", toxic / (toxic + clean + PRIOR_USES), "stem")
    )
    return [Term(*row) for row in selected.collect()]


def _mine_benign_words(word_counts: DataFrame, terms: Sequence[Term]) -> list[Term]:
    """Select false positives: words that match a term but occur mostly in clean texts (2+)."""
    benign_words = (
        word_counts.filter("clean > 1 AND clean > toxic")
        .filter(F.size(find_terms(word_counts.sparkSession, F.col("word"), terms)) > 0)
        .orderBy(F.desc("clean"), "word")
    )
    return [Term(row.word, 0.0) for row in benign_words.collect()]
