"""Unicode NFC normalisation (Unicode Standard Annex 15) as a deterministic expression.

Spark has no built-in equivalent, and a Java reflection call blocks predicate pushdown. A
single-scan quick check skips text that cannot change, which covers most input. Otherwise only
clusters are rewritten: a run of unstable characters plus the preceding character. Common clusters
take one lookup; the rest are decomposed, canonically ordered and recomposed. All lookup tables
come from ``unicodedata``.
"""

import unicodedata
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tonewheel.functions.characters import character_class
from tonewheel.functions.expressions import let, lookup

# No character beyond the first three planes decomposes or combines.
CODE_POINTS = range(0x30000)
# Hangul syllable code points are computed from their jamo. ``HANGUL_FINALS[0]`` means no final.
HANGUL_INITIALS = range(0x1100, 0x1113)
HANGUL_VOWELS = range(0x1161, 0x1176)
HANGUL_FINALS = range(0x11A7, 0x11C3)
HANGUL_SYLLABLES = range(0xAC00, 0xD7A4)


class _UnicodeTables(NamedTuple):
    classes: dict[str, int]
    decompositions: dict[str, str]
    composites: dict[str, str]
    mark: str
    unstable: str


def may_need_normalization(text: Column) -> Column:
    """Return whether the text contains a character that NFC could replace, reorder or combine."""
    return text.rlike(_tables().unstable)


def normalize_nfc(text: Column) -> Column:
    """Normalise the text to NFC, preserving nulls."""
    unstable = _tables().unstable
    # Avoid ``split``, which would recompile its pattern for every row.
    segment_pattern = F.lit(f"(?s).?{unstable}++|(?:.(?!{unstable}))++")

    def normalize_if_needed(value: Column) -> Column:
        segments = F.transform(
            F.regexp_extract_all(value, segment_pattern, 0), _compose_segment
        )
        return F.when(
            may_need_normalization(value), F.array_join(segments, "")
        ).otherwise(value)

    return let(text, normalize_if_needed)


def _compose_segment(piece: Column) -> Column:
    initial_state = F.expr(
        "named_struct('done', '', 'base', '', 'marks', '', 'last_class', -1)"
    )
    composed = F.aggregate(
        _decompose_cluster(piece), initial_state, _compose_part, _state_to_text
    )
    return F.coalesce(
        _lookup_composite(piece), F.when(may_need_normalization(piece), composed), piece
    )


def _decompose_cluster(cluster: Column) -> Column:
    """Decompose into (class, place, char) structs, sorting each base's marks by combining class."""
    tables = _tables()

    def decompose_char(char: Column) -> Column:
        return F.coalesce(lookup(tables.decompositions, char, "string"), char)

    def to_sort_key(char: Column, position: Column) -> Column:
        combining_class = F.coalesce(lookup(tables.classes, char, "int"), F.lit(0))
        return F.struct(
            combining_class.alias("class"), position.alias("place"), char.alias("char")
        )

    decomposed = F.array_join(F.transform(F.split(cluster, ""), decompose_char), "")
    sequences = F.regexp_extract_all(decomposed, F.lit(f"(?s).{tables.mark}*+"), 0)
    ordered = F.transform(
        sequences, lambda seq: F.sort_array(F.transform(F.split(seq, ""), to_sort_key))
    )
    return F.flatten(ordered)


def _compose_part(state: Column, part: Column) -> Column:
    """Compose a character with the last base, unless blocked by a mark of equal or higher class."""
    base, char = state["base"], part["char"]
    composite = F.coalesce(
        _lookup_composite(F.concat(base, char)),
        _compose_hangul_syllable(F.ascii(base), F.ascii(char)),
    )
    merged = F.when(state["last_class"] < part["class"], composite).alias("merged")
    # Spark cannot run a Python UDF on an expression whose inner lambda captures an outer lambda's
    # variables, so pass all inputs to ``_next_state`` in one struct.
    return let(F.struct(state.alias("state"), part.alias("part"), merged), _next_state)


def _next_state(step: Column) -> Column:
    state, merged = step["state"], step["merged"]
    char = step["part"]["char"]
    combining_class = step["part"]["class"]
    prefix, base, marks, last_class = (
        state[name] for name in ("done", "base", "marks", "last_class")
    )
    return (
        F.when(merged.isNotNull(), _make_state(prefix, merged, marks, last_class))
        .when(
            combining_class == 0,
            _make_state(_state_to_text(state), char, F.lit(""), F.lit(-1)),
        )
        .otherwise(_make_state(prefix, base, F.concat(marks, char), combining_class))
    )


def _make_state(
    prefix: Column, base: Column, marks: Column, last_class: Column
) -> Column:
    return F.struct(
        prefix.alias("done"),
        base.alias("base"),
        marks.alias("marks"),
        last_class.alias("last_class"),
    )


def _state_to_text(state: Column) -> Column:
    return F.concat(state["done"], state["base"], state["marks"])


def _lookup_composite(sequence: Column) -> Column:
    return lookup(_tables().composites, sequence, "string")


def _compose_hangul_syllable(first: Column, second: Column) -> Column:
    """Compose the code points of an initial and a vowel, or of an open syllable and a final."""

    def in_range(code: Column, code_range: range) -> Column:
        return code.between(code_range[0], code_range[-1])

    num_finals = len(HANGUL_FINALS)
    pair_index = (
        (first - HANGUL_INITIALS[0]) * len(HANGUL_VOWELS) + second - HANGUL_VOWELS[0]
    )
    is_open = in_range(first, HANGUL_SYLLABLES) & (
        (first - HANGUL_SYLLABLES[0]) % num_finals == 0
    )
    code = F.when(
        in_range(first, HANGUL_INITIALS) & in_range(second, HANGUL_VOWELS),
        pair_index * num_finals + HANGUL_SYLLABLES[0],
    ).when(
        is_open & in_range(second, HANGUL_FINALS[1:]), first + second - HANGUL_FINALS[0]
    )
    return F.decode(F.unhex(F.hex(code)), "UTF-16BE")


@cache
def _tables() -> _UnicodeTables:
    chars = [chr(code) for code in CODE_POINTS if code not in HANGUL_SYLLABLES]
    classes = {
        char: unicodedata.combining(char)
        for char in filter(unicodedata.combining, chars)
    }
    decompositions, composites = {}, {}
    unstable = {*classes, *map(chr, HANGUL_VOWELS), *map(chr, HANGUL_FINALS[1:])}
    for char in filter(unicodedata.decomposition, chars):
        if (decomposed := unicodedata.normalize("NFD", char)) == char:
            continue
        decompositions[char] = decomposed
        if unicodedata.is_normalized("NFC", char):
            base, mark = (
                chr(int(code, 16)) for code in unicodedata.decomposition(char).split()
            )
            composites[base + mark] = composites[decomposed] = char
            unstable.add(mark)
        else:
            unstable.add(char)
    unstable |= {
        char for char, decomposed in decompositions.items() if decomposed[0] in unstable
    }
    mark_pattern = character_class(classes)
    return _UnicodeTables(
        classes, decompositions, composites, mark_pattern, character_class(unstable)
    )
