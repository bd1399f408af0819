"""Test toxicity scoring. All insults and misspellings are synthetic test data."""

import math
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    write_tables,
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_words,
    add_conflicting_columns,
)
from tonewheel.llm import queries, toxicity
from tonewheel.llm.lexicon import EDIT_LENGTH_THRESHOLDS, LexiconAutomaton, Term
from tonewheel.llm.toxicity import ToxicityModel

TERMS = [Term("idiot"), Term("worthless"), Term("scum", stem=True), Term("idiom", 0.0)]


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for n, a in enumerate(left, 1):
        previous, row = row, [n]
        for m, b in enumerate(right):
            row.append(min(row[m] + 1, previous[m + 1] + 1, previous[m] + (a != b)))
    return row[-1]


@settings(max_examples=150, deadline=None)
@given(*[st.lists(st.text("ab", min_size=1, max_size=12), min_size=1, max_size=12)] * 2)
def test_automaton_finds_min_edit_distance_within_per_term_limit(terms, words):
    automaton = LexiconAutomaton([Term(term) for term in terms])
    for word in words:
        distances = ((edit_distance(word, term), term) for term in terms)
        allowed = [
            d
            for d, term in distances
            if d <= sum(len(term) >= n for n in EDIT_LENGTH_THRESHOLDS)
        ]
        assert automaton.find(word).edits.tolist() == sorted(allowed)[:1]


def test_matches_obfuscated_terms_but_not_similar_benign_words(spark):
    text = "🙂 IDIOT*** 1d10t id!ot id*ot idiiot wrthlss scumbags, idiom scam idi ot"
    (hits,) = collect_rows(
        ToxicityModel(TERMS)
        .score(make_documents_df(spark, [text]))
        .select("toxic_terms")
    )[0]
    assert [(text[hit["start"] : hit["end"]], hit["edits"]) for hit in hits] == [
        *(("IDIOT", 0), ("1d10t", 0), ("id!ot", 0), ("id*ot", 1), ("idiiot", 1)),
        *(("wrthlss", 2), ("scumbags", 0)),
    ]


@pytest.mark.parametrize(
    "text, is_abuse",
    [
        ("you are an idiot", True),
        ("what an idiot", True),
        ('"Fine" and "good", idiot', True),
        ("That is what was said. An idiot wrote it", True),
        ('The sign read "idiot" in red', False),
        ("The post (“you idiot”) was removed", False),
        ("She was called an idiot", False),
        ("He is not an idiot", False),
    ],
)
def test_context_factor_distinguishes_abuse_from_mention(text, is_abuse):
    start = text.index("idiot")
    assert (toxicity.compute_context_factor(text, start, start + 5) >= 1) == is_abuse


def test_score_handles_edge_case_rows_and_tables(spark):
    long_text = " ".join(generate_words(0, 200_000)) + " idiot"
    texts = [*EDGE_CASE_TEXTS, 'the "idiot" slur', long_text, "idiot", "idiot"]
    ids = [None, *range(len(texts) - 3), 50, 50]
    scored = ToxicityModel(TERMS).score(
        add_conflicting_columns(make_documents_df(spark, texts, ids))
    )
    expected_flags = [False] * (len(texts) - 3) + [True] * 3
    assert_same_rows(
        scored.select("doc_id", F.col("toxicity") >= 0.5), zip(ids, expected_flags)
    )
    assert_conflicting_columns_preserved(scored, "toxicity")
    assert ToxicityModel([]).score(make_documents_df(spark, [])).count() == 0


def test_fit_falls_back_to_known_terms_with_one_class_or_no_labels(spark):
    labels = spark.createDataFrame(
        [(0, 0), (1, None), (None, 1)], "doc_id bigint, toxic int"
    )
    for train_labels in (labels, labels.limit(0)):
        model = toxicity.fit(
            make_documents_df(spark, ["fine", "idiot"]), train_labels, known_terms=TERMS
        )
        assert model == ToxicityModel(TERMS)


def test_fit_learns_all_predictive_terms_regardless_of_count_or_length(spark):
    toxic_terms = [
        chr(0x4E00 + n // 80) + chr(0x4E00 + n % 80) for n in range(5_200)
    ] + ["zq" * 40]
    texts = [
        " ".join(random.Random(n).sample(toxic_terms, len(toxic_terms)))
        for n in range(25)
    ]
    texts += [" ".join(generate_words(n, 9_000, 50_000)) for n in range(25)]
    docs = make_documents_df(spark, texts)
    model = toxicity.fit(docs, docs.selectExpr("doc_id", "int(doc_id < 25) AS toxic"))
    assert {term.text for term in model.terms if term.weight} == set(toxic_terms)


def test_scores_match_brute_force(spark):
    model = ToxicityModel(
        [Term("idiot", 0.9), Term("worthless", 0.5)], (4.0, -1.0), -2.0
    )
    rng = random.Random(0)
    words = [
        "idiot",
        "idot",
        "idioot",
        "idt",
        "wrthlss",
        "wrthls",
        "you",
        "not",
        "said",
        "a",
        "b",
    ]
    texts = [" ".join(rng.choices(words, k=n % 12)) for n in range(200)]

    def reference_score(text):
        evidence = sum(
            term.weight
            * toxicity.EDIT_FACTOR**edits
            * toxicity.compute_context_factor(text, *word.span())
            for word in re.finditer(r"\w+", text)
            for term in model.terms
            for edits in [edit_distance(word[0], term.text)]
            if edits
            <= sum(len(term.text) >= length for length in EDIT_LENGTH_THRESHOLDS)
        )
        margin = (
            4 * math.log1p(evidence)
            - min(evidence, 1) * math.log1p(len(text) / 1000)
            - 2
        )
        return 1 / (1 + math.exp(-margin))

    scored = model.score(make_documents_df(spark, texts)).select("doc_id", "toxicity")
    assert_same_rows(scored, enumerate(map(reference_score, texts)))


def test_held_out_f1_meets_target_without_label_leakage(spark, data_root, tmp_path):
    input_dir = f"{data_root}/sf0.1"
    docs, labels = (
        spark.read.parquet(f"{input_dir}/{t}.parquet") for t in ("documents", "labels")
    )
    scores = queries.toxicity_scores(spark, input_dir).cache()
    counts = (
        scores.filter("held_out")
        .join(labels, "doc_id")
        .groupBy("toxic", "predicted")
        .count()
    )
    confusion = {
        (actual, predicted): count for actual, predicted, count in collect_rows(counts)
    }
    assert (
        2
        * confusion[1, 1]
        / (2 * confusion[1, 1] + confusion.get((0, 1), 0) + confusion.get((1, 0), 0))
        > 0.95
    )

    flipped_labels = labels.join(scores, "doc_id").select(
        "doc_id", F.abs(F.col("toxic") - F.col("held_out").cast("int")).alias("toxic")
    )
    rescored = queries.toxicity_scores(
        spark, write_tables(tmp_path, documents=docs, labels=flipped_labels)
    )
    assert_same_rows(rescored.drop("score"), scores.drop("score"))
