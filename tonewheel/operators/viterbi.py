"""Batched emission scoring and Viterbi decoding for word segmentation."""

from collections.abc import Mapping
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tonewheel.learning.sparse import spans


class ContextWeights(NamedTuple):
    """Weights for all contexts of one ``length``. The rows for context n start at ``firsts[n]``."""

    length: int
    contexts: pa.Array
    firsts: np.ndarray
    offsets: np.ndarray
    weights: np.ndarray


def index_weights(table: pa.Table) -> list[ContextWeights]:
    """Build a lookup index from rows of ``context``, ``start_offset`` and ``weight``."""
    table = table.drop_null().sort_by("context")
    index = []
    lengths = pc.count_substring(table["context"], " ").to_numpy() + 1
    for length in np.unique(lengths).tolist():
        rows = table.filter(lengths == length)
        runs = pc.run_end_encode(rows["context"].combine_chunks().cast(pa.string()))
        arrays = (rows[name].to_numpy() for name in ("start_offset", "weight"))
        index.append(
            ContextWeights(length, runs.values, np.append(0, runs.run_ends), *arrays)
        )
    return index


def compute_emission_scores(
    lowercase_texts: pa.Array, index: list[ContextWeights]
) -> np.ndarray:
    """Return each syllable's emission score for tag I, flattened across all texts."""
    syllables, text_ids = _split_syllables(lowercase_texts)
    scores = np.zeros(len(text_ids), np.int64)
    for length, contexts, indptr, offsets, weights in index:
        ngram_count = max(len(text_ids) - length + 1, 0)
        ngrams = pc.binary_join_element_wise(
            *(syllables[n : n + ngram_count] for n in range(length)), " "
        )
        context_ids = pc.index_in(ngrams, contexts).fill_null(-1).to_numpy()
        starts = np.flatnonzero(
            (context_ids >= 0) & (text_ids[:ngram_count] == text_ids[length - 1 :])
        )
        weight_counts = indptr[context_ids[starts] + 1] - indptr[context_ids[starts]]
        weight_rows = spans(indptr[context_ids[starts]], weight_counts)
        starts = starts.repeat(weight_counts)
        positions = starts - offsets[weight_rows]
        clipped = positions.clip(0, len(text_ids) - 1)
        in_bounds = (positions == clipped) & (text_ids[clipped] == text_ids[starts])
        np.add.at(scores, positions[in_bounds], weights[weight_rows[in_bounds]])
    return scores


def decode_segmentation(
    texts: pa.Array, scores: np.ndarray, transitions: Mapping[str, int]
) -> pa.Array:
    """Put ``_`` before each syllable tagged I on the Viterbi path, preserving nulls."""
    syllables, text_ids = _split_syllables(texts)
    is_first = np.diff(text_ids, prepend=-1) > 0
    is_inside = _decode_tags(
        np.where(is_first, -np.inf, scores), np.roll(is_first, -1), transitions
    )
    separators = pa.array([" ", "_", ""]).take(is_inside + 2 * is_first)
    offsets = np.append(np.flatnonzero(is_first), len(text_ids)).astype(np.int32)
    prefixed = pc.binary_join_element_wise(separators, syllables, "")
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, prefixed, mask=texts.is_null()), ""
    )


def _decode_tags(
    scores: np.ndarray, is_last: np.ndarray, transitions: Mapping[str, int]
) -> np.ndarray:
    """Run the Viterbi forward pass, then follow the backpointers from the end of each text.

    With two tags, only the score margin of the best path to I over the best path to B is needed.
    """
    bb, bi, ib, ii = (transitions.get(pair, 0) for pair in ("BB", "BI", "IB", "II"))

    def update_margin(margin: float, score: float) -> float:
        return score + max(bi, margin + ii) - max(bb, margin + ib)

    margins = np.fromiter(
        accumulate(memoryview(scores), update_margin), float, len(scores)
    )
    # Bit t of a backpointer is set if this syllable is tagged I given that the next has tag t.
    backpointers = np.where(
        is_last, 3 * (margins > 0), (margins + ib > bb) + 2 * (margins + ii > bi)
    )
    tags = accumulate(
        memoryview(backpointers)[::-1], lambda tag, bits: bits >> tag & 1, initial=0
    )
    return np.fromiter(tags, bool)[:0:-1]


def _split_syllables(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all syllables and their row indices. Null or empty text yields one empty syllable."""
    syllable_lists = pc.split_pattern(texts.cast(pa.string()).fill_null(""), " ")
    return syllable_lists.flatten(), pc.list_parent_indices(syllable_lists).to_numpy()
