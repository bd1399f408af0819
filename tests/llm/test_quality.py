import re
from collections import Counter

from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    write_tables,
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_words,
    add_conflicting_columns,
)
from tonewheel.llm import quality, queries
from tonewheel.llm.quality import Rule


def reference_quality_metrics(text: str) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, t in enumerate(trigrams)
        if counts[t] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 2 * len(repeated) > len(words),
    )


def test_metrics_match_reference(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "a a a",
            "a a a a",
            "a b c x a b c",
            "x\n\nx\n \n \nx\r\nx",
            "a b c\na b c d\nb c d",
        ),
        *(
            " ".join(generate_words(seed, 49 + seed, vocabulary=3 + seed))
            for seed in range(12)
        ),
        " ".join(generate_words(0, 300_000)),
        "same " * 300_000,
    ]
    report_df = queries.quality_verdicts(
        spark, write_tables(tmp_path, documents=make_documents_df(spark, texts))
    )
    expected = [
        (n, *reference_quality_metrics(text or "")) for n, text in enumerate(texts)
    ]
    assert_same_rows(report_df.drop("kept"), expected)
    assert report_df.filter("base_failed AND kept").count() == 0


def test_each_rule_rejects_matching_low_quality_text(spark):
    words = generate_words(0, 120)
    text_by_rule = {
        None: " ".join(words),
        "too_short": " ".join(words[:49]),
        "repetitive": " ".join(words[:40] * 3),
        "symbols": "## ".join(words),
        "shouting": " ".join(words).upper(),
        "duplicate_lines": "\n".join(generate_words(0, 120, vocabulary=40)),
        "few_letters": " ".join(f"{word} {1000 + n}" for n, word in enumerate(words)),
        "word_length": " ".join(word * 4 for word in words),
    }
    result_df = quality.evaluate_quality(
        make_documents_df(spark, text_by_rule.values())
    ).select("doc_id", "rejected_by", "kept")
    assert_same_rows(
        result_df, [(n, name, name is None) for n, name in enumerate(text_by_rule)]
    )


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    cheap, redundant, expensive, noop = (
        Rule(name, None) for name in ("cheap", "twin", "dear", "idle")
    )
    costs = {expensive: 10.0, noop: 0.5, redundant: 1.1, cheap: 1.0}
    rejected = {
        cheap: {1, 2, 3},
        redundant: {1, 2, 3},
        expensive: {1, 2, 3, 4, 5},
        noop: set(),
    }
    assert quality.order_by_rejections_per_cost(costs, rejected) == [
        cheap,
        expensive,
        noop,
        redundant,
    ]


def test_rule_that_rejects_sampled_rows_is_ordered_first(spark):
    noop = Rule("never", lambda m: m["n_repeat_words"] < 0)
    texts_df = make_documents_df(spark, ["short"] * 20).select("text")
    assert quality.order_rules(texts_df, [noop, quality.TOO_SHORT], 100) == [
        quality.TOO_SHORT,
        noop,
    ]


def test_evaluation_short_circuits_after_first_rejection(spark, monkeypatch):
    monkeypatch.setattr(quality, "order_rules", lambda texts, rules, size: rules)
    raising_rule = Rule("trap", lambda m: 1 / (m["n_words"] - 1) > 0)
    result_df = quality.evaluate_quality(
        make_documents_df(spark, ["one"]), [quality.TOO_SHORT, raising_rule]
    )
    assert collect_rows(result_df.select("rejected_by")) == [("too_short",)]


def test_preserves_duplicate_rows_and_extra_columns(spark):
    valid_text = " ".join(generate_words(0, 80))
    docs = add_conflicting_columns(
        make_documents_df(
            spark, [valid_text, valid_text, valid_text, None], [1, 1, None, 2]
        )
    )
    assert_same_rows(quality.filter_by_quality(docs), docs.filter("text IS NOT NULL"))
    assert_conflicting_columns_preserved(
        quality.evaluate_quality(docs, report=["n_words"]), "kept", "n_words"
    )
    assert quality.filter_by_quality(docs.limit(0)).count() == 0


def test_results_match_labels_without_python_udfs_or_shuffles(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    result_df = quality.evaluate_quality(docs, report=["n_words"])
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result_df))
    labeled_df = result_df.join(
        spark.read.parquet(f"{medium_dir}/labels.parquet"), "doc_id"
    )
    pass_rates_df = (
        labeled_df.filter("n_words >= 50")
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
    )
    pass_rates = dict(collect_rows(pass_rates_df))
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.02


def test_duplicate_line_rule_ignores_blank_lines(spark):
    lines = [
        line
        for n in range(30)
        for line in (" ".join(generate_words(n, 12)), "Home", "Next", "Top")
    ]
    result_df = quality.evaluate_quality(
        make_documents_df(spark, ["\n".join(lines), "\n\n".join(lines)])
    )
    assert collect_rows(result_df.select("rejected_by")) == [("duplicate_lines",)] * 2
