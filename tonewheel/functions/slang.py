"""Slang expansion using an ordered list of replacement rules."""

import re
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tonewheel.functions.characters import WORD, build_alternation
from tonewheel.functions.expressions import collection_literal, let, lookup

ANY_TEXT = ""


class SlangRule(NamedTuple):
    """A rule that replaces ``key`` with ``expansion`` wherever it occurs between word boundaries."""

    key: str
    expansion: str


def expand_slang(text: Column, rules: Sequence[SlangRule]) -> Column:
    """Apply each rule once, in order, so that later rules see the output of earlier ones.

    Keys and expansions are literal and case-sensitive. A single scan extracts the trigger words,
    and only the rules reachable from those words are then evaluated against the text.
    """
    trigger_index = _rules_by_trigger(rules)
    unconditional_indices = collection_literal(
        trigger_index.pop(ANY_TEXT, []), "array<int>"
    )
    trigger_pattern = F.lit(f"(?<!{WORD}){build_alternation(trigger_index)}(?!{WORD})")
    steps = collection_literal([_step(rule) for rule in rules], "array<array<string>>")

    def apply_rule(acc: Column, step: Column) -> Column:
        replaced = F.regexp_replace(acc, step[1], step[2])
        return F.when(acc.contains(step[0]), replaced).otherwise(acc)

    def expand(value: Column) -> Column:
        triggers = F.array_distinct(F.regexp_extract_all(value, trigger_pattern, 0))
        reachable = F.flatten(
            F.transform(
                triggers, lambda word: lookup(trigger_index, word, "array<int>")
            )
        )
        rule_indices = F.sort_array(F.array_union(reachable, unconditional_indices))
        return F.aggregate(
            F.transform(rule_indices, lambda index: steps[index]), value, apply_rule
        )

    return let(text, expand)


def _step(rule: SlangRule) -> list[str]:
    """Return a rule's key, word-boundary regex and escaped replacement string."""
    lookbehind = "<!" if re.match(r"\w", rule.key[0]) else "<="
    lookahead = "!" if re.match(r"\w", rule.key[-1]) else "="
    # Start the pattern with the literal key so the lookarounds only run where it matches.
    key = re.escape(rule.key)
    pattern = f"{key}(?{lookbehind}{WORD}{key})(?{lookahead}{WORD})"
    return [rule.key, pattern, re.sub(r"[\\$]", r"\\\g<0>", rule.expansion)]


def _rules_by_trigger(rules: Sequence[SlangRule]) -> dict[str, list[int]]:
    """Map each trigger word to the indices of the rules that may apply to text containing it.

    A rule is triggered by the longest word in its key, and its expansion can trigger later rules.
    If a key starts or ends with punctuation, its expansion is concatenated with an adjacent word
    and could form any word, so all later rules are treated as reachable.
    """
    by_trigger: dict[str, set[int]] = defaultdict(set)
    for index, (key, expansion) in reversed(list(enumerate(rules))):
        if re.search(r"\A\W|\W\Z", key):
            reachable = set(range(index, len(rules)))
        else:
            reachable = {index}.union(
                *(by_trigger.get(w, ()) for w in re.findall(r"\w+", expansion))
            )
        by_trigger[max(re.findall(r"\w+", key), key=len, default=ANY_TEXT)] |= reachable
    return {word: sorted(indices) for word, indices in by_trigger.items()}
