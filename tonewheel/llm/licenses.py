"""Licence detection using a positional inverted index of each notice's rarest words.

The first pass computes the document frequency of every word in the notices. Each notice's
highest-IDF words (its anchors) are then indexed with their offsets in the notice. In the second
pass, each anchor found in a document votes for a notice start at its position minus its offset.
Where two votes agree, the surrounding words are checked for the notice's key phrases and scored by
the fraction of its IDF weight they cover. The index is a literal in the query plan, so no text is
shuffled and no Python UDFs are needed.
"""

import math
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewheel.functions.expressions import collection_literal, let
from tonewheel.llm.columns import (
    ascii_lower,
    text_or_empty,
    with_struct_fields,
    split_on_separators,
)
from tonewheel.llm.license_notices import NOTICES, Notice

# All ASCII characters except digits and lowercase letters.
SEPARATORS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
# Each notice gets two anchors, plus one for each multiple of this many words.
WORDS_PER_ANCHOR = 4
POSTINGS_TYPE = "map<string, array<struct<notice: int, offset: int>>>"
TEMPLATES_TYPE = (
    "array<struct<label: string, length: int, slack: int, votes: int, phrases: array<string>, "
    "unless: array<string>, weights: array<struct<word: string, idf: double>>, total: double>>"
)


def detect_licenses(
    docs_df: DataFrame,
    notices: Sequence[Notice] = NOTICES,
    column: str = "text",
    min_score: float = 0.6,
) -> DataFrame:
    """Add ``n_words``, ``notices``, ``licenses`` and ``license_score`` to every row.

    ``notices`` lists the matches as (notice, start, label, score), where the notice index and start
    word position are zero-based. ``licenses`` holds the sorted distinct labels, and
    ``license_score`` the highest score, or 0 if nothing matches.

    Null is treated as empty text and matches nothing. Texts are searched in full, duplicate rows
    get identical results, and empty input produces empty output. Existing columns with the output
    names are overwritten, and all others pass through.
    """
    words = split_on_separators(ascii_lower(text_or_empty(column)), SEPARATORS)
    idf = compute_idf(
        docs_df, words, {w for n in notices for w in _tokenize(n.wording)}
    )
    postings, templates = _build_index(notices, idf)

    def match_notices(words: Column) -> Column:
        scored = F.transform(
            _find_candidate_matches(words, postings, templates),
            lambda candidate: _verify_match(
                words, candidate, templates[candidate["notice"]]
            ),
        )
        accepted = F.filter(scored, lambda match: match["score"] >= min_score)
        matches = let(
            accepted, lambda matches: _deduplicate_matches(matches, templates)
        )
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"), matches.alias("notices")
        )

    return with_struct_fields(docs_df, let(words, match_notices)).withColumns(
        {
            "licenses": F.sort_array(F.array_distinct("notices.label")),
            "license_score": F.coalesce(F.array_max("notices.score"), F.lit(0.0)),
        }
    )


def compute_idf(
    docs_df: DataFrame, words: Column, vocabulary: set[str]
) -> dict[str, float]:
    """Return the smoothed IDF of each word in ``vocabulary`` over all documents."""
    doc_terms = F.array_distinct(
        F.filter(words, lambda word: word.isin(sorted(vocabulary)))
    )
    doc_freqs = dict(
        docs_df.select(F.explode(doc_terms).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    doc_count = docs_df.count()
    return {
        word: 1 + math.log((1 + doc_count) / (1 + doc_freqs.get(word, 0)))
        for word in vocabulary
    }


def _tokenize(text: str) -> list[str]:
    return re.findall(f"[^{SEPARATORS}]+", text.encode().lower().decode())


def _build_index(
    notices: Sequence[Notice], idf: Mapping[str, float]
) -> tuple[dict, Column]:
    """Return the postings for the anchor words and a verification template for each notice."""
    postings, templates = defaultdict(list), []
    for notice_id, notice in enumerate(notices):
        words = _tokenize(notice.wording)
        ranked_words = sorted(enumerate(words), key=lambda entry: -idf[entry[1]])
        anchors = ranked_words[: 2 + len(words) // WORDS_PER_ANCHOR]
        for offset, word in anchors:
            postings[word].append({"notice": notice_id, "offset": offset})
        weights = [{"word": word, "idf": idf[word]} for word in dict.fromkeys(words)]
        exclusions = [_tokenize(phrase) for phrase in notice.unless]
        slack = 1 + len(words) // WORDS_PER_ANCHOR if notice.phrases else 0
        templates.append(
            {
                "label": notice.label,
                "length": len(words),
                "slack": max(
                    [slack, *(len(phrase) - len(words) for phrase in exclusions)]
                ),
                "votes": min(2, len(anchors)),
                "phrases": [
                    f" {' '.join(_tokenize(p))} "
                    for p in notice.phrases or [notice.wording]
                ],
                "unless": [f" {' '.join(phrase)} " for phrase in exclusions],
                "weights": weights,
                "total": sum(weight["idf"] for weight in weights),
            }
        )
    return postings, collection_literal(templates, TEMPLATES_TYPE)


def _find_candidate_matches(
    words: Column, postings: Mapping[str, list], templates: Column
) -> Column:
    """Return the sorted, distinct (notice, start) pairs that receive enough anchor votes."""
    index = collection_literal(postings, POSTINGS_TYPE)

    def get_votes(position: Column) -> Column:
        return F.transform(
            index[words[position]],
            lambda posting: F.struct(
                posting["notice"].alias("notice"),
                (position - posting["offset"]).alias("start"),
            ),
        )

    def filter_by_vote_count(votes: Column) -> Column:
        return F.filter(
            votes,
            lambda vote, i: (
                vote == F.get(votes, i + templates[vote["notice"]]["votes"] - 1)
            )
            & ~vote.eqNullSafe(F.get(votes, i - 1)),
        )

    anchor_positions = F.transform(
        words, lambda word, position: F.when(word.isin(sorted(postings)), position)
    )
    return let(
        F.sort_array(
            F.flatten(F.transform(F.array_compact(anchor_positions), get_votes))
        ),
        filter_by_vote_count,
    )


def _verify_match(words: Column, candidate: Column, template: Column) -> Column:
    """Score a candidate against its notice template. The score is null if a phrase check fails."""
    start = F.greatest(candidate["start"] - template["slack"], F.lit(0))
    end = candidate["start"] + template["length"] + template["slack"]

    def score_window(window: Column) -> Column:
        padded_text = F.concat_ws(" ", F.lit(""), window, F.lit(""))
        matched_weights = F.filter(
            template["weights"], lambda w: F.array_contains(window, w["word"])
        )
        matched_idf = F.aggregate(
            matched_weights, F.lit(0.0), lambda acc, w: acc + w["idf"]
        )
        has_required = F.forall(
            template["phrases"], lambda phrase: F.contains(padded_text, phrase)
        )
        has_excluded = F.exists(
            template["unless"], lambda phrase: F.contains(padded_text, phrase)
        )
        return F.when(
            has_required & ~has_excluded, F.round(matched_idf / template["total"], 9)
        )

    window_words = F.transform(
        F.sequence(start, end - 1), lambda position: F.get(words, position)
    )
    return F.struct(
        candidate["notice"].alias("notice"),
        F.greatest(candidate["start"], F.lit(0)).alias("start"),
        template["label"].alias("label"),
        let(window_words, score_window).alias("score"),
    )


def _deduplicate_matches(matches: Column, templates: Column) -> Column:
    """Drop duplicate matches caused by inserted words shifting the later part of a notice."""

    def is_distinct(match: Column, i: Column) -> Column:
        previous = F.get(matches, i - 1)
        exceeds_slack = (
            match["start"] - previous["start"] > templates[match["notice"]]["slack"]
        )
        return ~previous["notice"].eqNullSafe(match["notice"]) | exceeds_slack

    return F.filter(matches, is_distinct)
