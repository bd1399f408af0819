import math
import random
import re
from collections import Counter

from tests.helpers import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    write_tables,
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_words,
    add_conflicting_columns,
)
from tonewheel.llm import licenses, queries
from tonewheel.llm.license_notices import BASE_NOTICES, NOTICES


def plain_words(text: str) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
    )


def reference_matches(words: list[str], notice, idf) -> list[tuple[int, float]]:
    """Match a notice at every word offset by brute force, without an index."""
    template = plain_words(notice.wording)
    exclusions = list(map(plain_words, notice.unless))
    phrases = list(map(plain_words, notice.phrases or [notice.wording]))
    anchors = sorted(range(len(template)), key=lambda n: -idf(template[n]))[
        : 2 + len(template) // 4
    ]
    padding = max(
        [
            1 + len(template) // 4 if notice.phrases else 0,
            *(len(e) - len(template) for e in exclusions),
        ]
    )
    word_by_pos, matches = dict(enumerate(words)), []
    for start in range(-len(template), len(words)):
        if sum(word_by_pos.get(start + n) == template[n] for n in anchors) >= min(
            2, len(anchors)
        ):
            window = words[max(start - padding, 0) : start + len(template) + padding]
            ngrams = [window[a:b] for b in range(len(window) + 1) for a in range(b)]
            score = sum(map(idf, set(template) & set(window))) / sum(
                map(idf, set(template))
            )
            allowed = all(p in ngrams for p in phrases) and not any(
                e in ngrams for e in exclusions
            )
            matches += [(max(start, 0), score)] if allowed and score >= 0.6 else []
    return [
        hit
        for n, hit in enumerate(matches)
        if not n or hit[0] - matches[n - 1][0] > padding
    ]


def reference_match_summary(text: str) -> tuple:
    words = plain_words(text)
    phrases = {notice.label: notice.wording.split() for notice in BASE_NOTICES}
    matches = [
        (start, label)
        for label, phrase in phrases.items()
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    first = min(starts, default=None)
    last = max(starts, default=None)
    return len(words), len(matches), first, last, ",".join(labels)


def test_base_phrases_match_reference(spark, medium_dir, tmp_path):
    corpus_rows = collect_rows(
        spark.read.parquet(f"{medium_dir}/documents.parquet").select("text")
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "CC-BY",
            "cc cc by cc_by by",
            "by cc",
            "rights reserved all",
            "public license",
        ),
        *("ALL\nrights...Reserved", "all rights reserved", "general publİc license"),
        " ".join(generate_words(0, 200_000))
        + " General Public License; all rights reserved",
        "cc by " * 100_000,
        *(text for (text,) in corpus_rows),
    ]
    report_df = queries.license_labels(
        spark, write_tables(tmp_path, documents=make_documents_df(spark, texts))
    )
    rows = collect_rows(report_df)
    expected = [
        (n, *reference_match_summary(text or "")) for n, text in enumerate(texts)
    ]
    assert_same_rows((row[:6] for row in rows), expected)
    for *_, base_labels, labels, score in rows:
        assert set(base_labels.split(",")) - {""} <= set(labels.split(","))
        assert 0.6 <= score <= 1 if labels else score == 0


def test_matches_and_scores_agree_with_brute_force(spark):
    # Generate synthetic notices with random word edits.
    rng, texts = random.Random(0), []
    for seed, notice in enumerate(list(NOTICES) * 3):
        words = notice.wording.split()
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = generate_words(seed, rng.randrange(2))
        texts.append(
            " ".join(generate_words(seed, seed % 3) + words + generate_words(seed, 2))
        )
    tokenized = list(map(plain_words, texts))
    doc_freq = Counter(word for words in tokenized for word in set(words))

    def idf(word: str) -> float:
        return 1 + math.log((1 + len(texts)) / (1 + doc_freq[word]))

    expected = [
        (doc_id, notice_id, start, notice.label, score)
        for doc_id, words in enumerate(tokenized)
        for notice_id, notice in enumerate(NOTICES)
        for start, score in reference_matches(words, notice, idf)
    ]
    assert any(score < 0.99 for *_, score in expected)
    result_df = licenses.detect_licenses(make_documents_df(spark, texts)).selectExpr(
        "doc_id", "inline(notices)"
    )
    assert_same_rows(result_df, expected)


def test_detects_every_notice_at_correct_offset(spark):
    result_df = licenses.detect_licenses(
        make_documents_df(spark, [f"one two three {n.wording} end" for n in NOTICES])
    )
    for notice_id, matches in collect_rows(result_df.select("doc_id", "notices")):
        label = NOTICES[notice_id].label
        assert {
            "notice": notice_id,
            "start": 3,
            "label": label,
            "score": 1.0,
        } in matches


def test_tolerates_edits_but_requires_key_phrases(spark):
    texts = [
        "Permission is hereby granted, free of charge, to any lucky person getting a copy of this "
        "software and associated documentation files",
        "Permission is hereby granted, for a charge, to any person obtaining a copy of this "
        "software and associated documentation files",
        "Er kam mit dem Zug, the license was lost",
        "This work is licensed under the GNU General Public License, version 3.",
    ]
    rows = (
        licenses.detect_licenses(make_documents_df(spark, texts))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.licenses for row in rows] == [["mit"], [], [], ["gpl", "gpl-3.0"]]
    assert len(rows[0].notices) == 1 and 0.6 < rows[0].license_score < 1


def test_distinguishes_licenses_with_overlapping_names(spark):
    expected = {
        "under the GNU Lesser General Public License, version 2.1": [
            "gpl",
            "lgpl",
            "lgpl-2.1",
        ],
        "under the GNU Affero General Public License version 3": [
            "agpl",
            "agpl-3.0",
            "gpl",
        ],
        "Creative Commons Attribution-NonCommercial 4.0": ["cc-by-nc"],
        "a Creative Commons Attribution Share Alike licence": ["cc-by-sa"],
        "Creative Commons Attribution 4.0 International": ["cc-by"],
        "SPDX-License-Identifier: GPL-2.0-only": ["gpl-2.0"],
        "SPDX-License-Identifier: BSD-3-Clause": ["bsd-3-clause"],
        "MIT License\n\nCopyright": ["mit"],
    }
    result_df = licenses.detect_licenses(make_documents_df(spark, expected)).select(
        "text", "licenses"
    )
    assert dict(collect_rows(result_df)) == expected


def test_rarer_words_have_higher_idf(spark):
    docs = make_documents_df(spark, ["the the licence", "the", None])
    words = licenses.split_on_separators(licenses.text_or_empty("text"))
    idf = licenses.compute_idf(docs, words, {"the", "licence", "absent"})
    assert 1 <= idf["the"] < idf["licence"] < idf["absent"]


def test_handles_edge_case_inputs_and_avoids_python_udfs_and_shuffles(
    spark, medium_dir
):
    docs = add_conflicting_columns(
        make_documents_df(spark, ["cc by"] * 3, [1, 1, None])
    )
    result_df = licenses.detect_licenses(docs)
    assert collect_rows(result_df.select("licenses")) == [(["cc-by"],)] * 3
    assert_conflicting_columns_preserved(result_df, "n_words", "notices")
    assert licenses.detect_licenses(docs.limit(0)).count() == 0
    plan = get_physical_plan(
        licenses.detect_licenses(spark.read.parquet(f"{medium_dir}/documents.parquet"))
    )
    assert not re.search("Python|Arrow|Exchange", plan)
