"""Tests for sample- and sketch-based profiling, and the ranking operators used in exact profiles."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_same_rows,
    collect_sorted_by_id,
    collect_rows,
    make_text_df,
)
from tonewheel.functions.dates import is_date_text
from tonewheel.functions.expressions import bin_index
from tonewheel.operators import date_columns, profile, ranking, word_counts
from tonewheel.plans import profiling


def test_is_date_text_accepts_only_valid_date_strings(spark):
    valid_dates = [
        "1/2/2024",
        "2024-01-05",
        "12/31/2024",
        "11/2024",
        "2024/3",
        "\xa029/2/2000\t",
    ]
    invalid_dates = [
        "31/02/2024",
        "20/11/24",
        "2024",
        "2024-01-05 10:00",
        "29/2/1900",
        "1/1/0000",
        "",
    ]
    matched_df = make_text_df(spark, [*valid_dates, *invalid_dates, None]).filter(
        is_date_text(F.col("text"))
    )
    assert collect_sorted_by_id(matched_df) == valid_dates


def test_sampled_date_detection_matches_full_scan(spark, medium_dir):
    exact_stats = {
        row[0]: row for row in profiling.date_match_rates(spark, medium_dir).collect()
    }
    sampled_stats = profiling.detect_date_columns(spark, medium_dir).collect()
    assert {row.column_name for row in sampled_stats} == set(exact_stats)
    for row in sampled_stats:
        count = exact_stats[row.column_name].value_count
        match_rate = exact_stats[row.column_name].match_share
        if row.column_name in ("listed_on", "fetched_at"):
            assert row[1:] == (None, None, True)
        elif not count:
            assert row[1:] == (0, None, False)
        else:
            assert row.sample_size == min(count, max(10, count // 20))
            assert abs(row.match_share - match_rate) <= 2 / math.sqrt(row.sample_size)
            assert row.is_date == (row.match_share >= 0.5)


def test_date_sample_size_is_exact_regardless_of_partitioning(spark):
    df = spark.range(5_000).select(
        "id",
        F.lit("1/2/2024").alias("always"),
        F.when(F.col("id") < 2_000, "2024/3").otherwise("soon").alias("early"),
        F.when(F.col("id") < 2, "11/2024").when(F.col("id") < 4, "x").alias("half"),
    )
    result_df = date_columns.detect_date_columns(df, "id")
    stats_by_column = {row[0]: row[1:] for row in collect_rows(result_df)}
    assert stats_by_column["always"] == (250, 1.0, True)
    assert stats_by_column["half"] == (4, 0.5, True)
    assert stats_by_column["early"][1] == pytest.approx(0.4, abs=0.12)
    assert_same_rows(
        date_columns.detect_date_columns(df.repartition(3), "id"), result_df
    )


def test_no_dates_detected_without_string_columns(spark):
    assert collect_rows(date_columns.date_match_rates(spark.range(3))) == [
        ("id", 3, 0, 0.0, False)
    ]
    result_df = date_columns.detect_date_columns(spark.range(3), "id")
    assert collect_rows(result_df) == [("id", 3, 0.0, False)]


def test_columns_are_grouped_by_declared_type(spark):
    df = spark.createDataFrame(
        [], "`a.b` decimal(5, 2), b boolean, c date, d string, e float"
    )
    expected = {"numeric": ["a.b", "e"], "datetime": ["c"], "categorical": ["b", "d"]}
    assert profile.group_columns_by_kind(df) == expected
    assert (
        collect_rows(profile.profile_columns(df).select("distinct_count")) == [(0,)] * 5
    )


def test_empty_table_returns_zero_totals(spark):
    empty_df = spark.createDataFrame([], "split string, label string, text string")
    assert collect_rows(profile.compute_label_distribution(empty_df)) == [
        ("total", None, None, 0)
    ]
    estimates_df = profile.estimate_distinct_counts(empty_df, ["label"], "text")
    assert_same_rows(estimates_df, [("(all)", "label", 0), ("(all)", "words", 0)])
    sizes_df = word_counts.compute_corpus_sizes(
        word_counts.count_words_by_split(empty_df, "text", F.lit(False))
    )
    assert collect_rows(sizes_df) == [("(all)", 0, 0, 0, 0)]


def test_distinct_estimates_are_within_five_percent(spark, data_dir, tables):
    estimates = collect_rows(profiling.approx_distinct_counts(spark, data_dir))
    assert len(estimates) == 4 * 8
    for split, measure, estimate in estimates:
        rows = [
            row for row in tables["car_comments"] if split in (row["split"], "(all)")
        ]
        if measure == "words":
            values = {word for row in rows for word in (row["comment"] or "").split()}
        else:
            values = {row[measure] for row in rows} - {None}
        assert abs(estimate - len(values)) <= 0.05 * len(values)


def test_distinct_estimates_for_high_cardinality_and_all_null_columns(spark):
    df = spark.range(300_000).selectExpr(
        "'train' AS split", "id", "string(null) AS text"
    )
    estimates_df = profile.estimate_distinct_counts(df, ["id", "text"], "text")
    counts_by_measure = dict(
        collect_rows(estimates_df.filter("split = '(all)'").drop("split"))
    )
    assert counts_by_measure == {
        "id": pytest.approx(300_000, rel=0.05),
        "text": 0,
        "words": 0,
    }


def test_approx_top_words_are_within_error_bound(spark):
    rng = random.Random(3)
    words = [f"w{int(math.exp(rng.uniform(0, 16)))}" for _ in range(400_000)]
    corpus_df = make_text_df(
        spark, (" ".join(words[i : i + 20]) for i in range(0, len(words), 20))
    )
    counts = Counter(words)
    max_error = 0.0005 * len(words)
    cutoff = counts.most_common(30)[-1][1]
    top_words = collect_rows(word_counts.estimate_top_words(corpus_df, "text"))
    assert [rank for rank, *_ in sorted(top_words, key=lambda r: (-r[2], r[1]))] == [
        *range(1, 31)
    ]
    assert all(
        abs(estimate - counts[word]) <= max_error for _, word, estimate in top_words
    )
    assert {w for w in counts if counts[w] > cutoff + 2 * max_error} <= {
        row[1] for row in top_words
    }


@pytest.mark.parametrize("distinct, expected", [(0, 0), (7, 7), (5_000, 30)])
def test_approx_top_words_with_uniform_frequencies(spark, distinct, expected):
    corpus_df = make_text_df(spark, [None, *map(str, range(distinct))])
    assert (
        word_counts.estimate_top_words(corpus_df, "text", tracked=32).count()
        == expected
    )


def test_approx_top_words_match_exact_counts_for_comments(spark, data_dir):
    exact_df = profiling.top_words(spark, data_dir).select("place", "word_count")
    assert_same_rows(profiling.approx_top_words(spark, data_dir).drop("word"), exact_df)


def test_rows_are_numbered_across_partitions(spark, uncoalesced):
    df = spark.range(3_000).select("id", (F.col("id") % 10 == 0).alias("rare"))
    numbered_df = ranking.add_row_positions(df, [F.desc("id")], by=["rare"])
    for is_rare in (True, False):
        group_rows = sorted(
            collect_rows(
                numbered_df.filter(F.col("rare") == is_rare).select("position", "id")
            )
        )
        assert group_rows == list(
            enumerate(n for n in reversed(range(3_000)) if (n % 10 == 0) == is_rare)
        )


def test_two_stage_top_k_returns_top_rows(spark, uncoalesced, monkeypatch):
    monkeypatch.setattr(ranking, "MAX_MERGED_ROWS", 100)
    counts_df = spark.range(5_000).groupBy("id").count()
    top_df = ranking.get_top_rows(counts_df, 40, F.desc("id")).select("id")
    assert_same_rows(top_df, [(n,) for n in range(4_960, 5_000)])


@pytest.mark.parametrize("edge_count", [0, 1, 7, 8])
def test_bin_index_matches_linear_search(spark, edge_count):
    edges = [2.0 * i for i in range(edge_count)]
    bins_df = spark.range(-1, 17).select("id", bin_index(F.col("id"), edges))
    assert_same_rows(
        bins_df, [(n, sum(edge <= n for edge in edges)) for n in range(-1, 17)]
    )
