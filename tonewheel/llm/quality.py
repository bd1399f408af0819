"""Quality rules run as a short-circuit cascade.

A text is rejected by the first rule that it breaks, and the later rules are never computed for it.
The order decides only what the cascade costs: rules are timed on a sample, and the one that
rejects most of the remaining sample per second goes next. Everything runs inside the JVM.
"""

import timeit
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewheel.functions.expressions import let
from tonewheel.llm.columns import text_or_empty, with_struct_fields
from tonewheel.llm.measures import MEASURES, split_words

# A rule that cannot be told from the cost of running a job at all is taken to cost this much.
MIN_SECONDS = 0.005
# A rule's first run also plans and compiles it, so the fastest of this many later ones counts.
TIMED_RUNS = 2


class Rule(NamedTuple):
    """A named test on a text's measures, true for the texts to reject."""

    name: str
    rejects: Callable[[Mapping[str, Column]], Column]


TOO_SHORT = Rule("too_short", lambda m: m["n_words"] < 50)
REPETITIVE = Rule("repetitive", lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"])
RULES = (
    TOO_SHORT,
    REPETITIVE,
    Rule("symbols", lambda m: 100 * m["n_symbols"] > 20 * m["n_words"]),
    Rule("shouting", lambda m: m["n_capitals"] > 2 * m["n_words"]),
    Rule("duplicate_lines", lambda m: 100 * m["n_dup_lines"] > 50 * m["n_lines"]),
    Rule("few_letters", lambda m: 100 * m["n_letterless_words"] > 30 * m["n_words"]),
    Rule(
        "word_length",
        lambda m: let(
            F.try_divide(m["word_chars"], m["n_words"]), lambda n: ~n.between(2.5, 12)
        ),
    ),
)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    column: str = "text",
    report: Sequence[str] = (),
    sample_size: int = 500,
) -> DataFrame:
    """Add ``kept``, ``rejected_by`` and the measures named in ``report`` to every row.

    ``rejected_by`` names the first broken rule in the cascade's order, which is estimated from
    about ``sample_size`` texts; ``kept`` does not depend on that order. Reported measures are
    computed for all rows and shared with the rules, others only where a rule is reached.

    Null counts as the empty text, and a rule that gives null does not reject. Each row is judged
    alone and on its whole text, so repeated rows get equal results. Columns of the added names are
    replaced, all others pass through, and an empty table stays empty.
    """
    text = text_or_empty(column)
    cascade = order_rules(docs.select(text.alias("text")), rules, sample_size)

    def verdict(words: Column, reported: Column) -> Column:
        known = {name: reported[number] for number, name in enumerate(report)}
        measures = _build_measure_columns(text, words) | known
        broken = [F.when(rule.rejects(measures), rule.name) for rule in cascade]
        first = F.coalesce(*broken, F.lit(None).cast("string")).alias("rejected_by")
        return F.struct(*(value.alias(name) for name, value in known.items()), first)

    def judged(words: Column) -> Column:
        measures = _build_measure_columns(text, words)
        return let(
            F.array(*map(measures.get, report)), lambda values: verdict(words, values)
        )

    verdicts = with_struct_fields(docs, let(split_words(text), judged))
    return verdicts.withColumn("kept", F.isnull("rejected_by"))


def filter_by_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, column: str = "text"
) -> DataFrame:
    """Return, unchanged, the rows that :func:`judge` keeps."""
    rows = docs.select(F.struct("*").alias("row"), text_or_empty(column).alias("text"))
    return evaluate_quality(rows, rules).filter("kept").select("row.*")


def order_rules(
    texts: DataFrame, rules: Sequence[Rule], sample_size: int
) -> list[Rule]:
    """Estimate the rules' costs and rejections on a sample of a ``text`` column, and order them."""
    share = min(1.0, sample_size / max(texts.count(), 1))
    sample = (
        texts.sample(share, seed=0)
        .limit(2 * sample_size)
        .withColumns(
            {
                "row": F.monotonically_increasing_id(),
                "words": split_words(F.col("text")),
            }
        )
        .persist()
    )
    measures = _build_measure_columns(F.col("text"), F.col("words"))

    def timed(rejects: Column) -> tuple[float, set[int]]:
        trial = sample.filter(rejects).select("row")
        rejected = {row for (row,) in trial.collect()}
        return min(timeit.repeat(trial.collect, number=1, repeat=TIMED_RUNS)), rejected

    try:
        sample.count()
        trials = {rule: timed(rule.rejects(measures)) for rule in rules}
        idle, _ = timed(F.size("words") > F.octet_length("text"))
    finally:
        sample.unpersist()
    costs = {
        rule: max(seconds - idle, MIN_SECONDS) for rule, (seconds, _) in trials.items()
    }
    return order_by_rejections_per_cost(
        costs, {rule: rows for rule, (_, rows) in trials.items()}
    )


def order_by_rejections_per_cost(
    costs: Mapping[Rule, float], rejected: Mapping[Rule, set[int]]
) -> list[Rule]:
    """Order rules greedily, counting only the rows that earlier rules let through."""
    order, gone = [], set()
    waiting = sorted(costs, key=costs.get)
    while waiting:
        best = max(waiting, key=lambda rule: len(rejected[rule] - gone) / costs[rule])
        waiting.remove(best)
        order.append(best)
        gone |= rejected[best]
    return order


def _build_measure_columns(text: Column, words: Column) -> dict[str, Column]:
    return {
        name: measure(text, words).cast("bigint") for name, measure in MEASURES.items()
    }
