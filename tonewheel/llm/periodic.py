"""Detect and collapse periodic runs (tandem repeats) of words in text.

When a text is compared with itself, a repetition with period q forms a diagonal of matches at lag
q. Words are scanned left to right, and each earlier occurrence of a word extends the diagonal at
that lag. A diagonal ends when a word fails to extend it, and is reported as a run if long enough.

Checking every earlier occurrence would be quadratic on highly repetitive texts. Since a diagonal
must reach a minimum length, an occurrence is checked only if the match ending there exceeds half
that length. This leaves at most one candidate per word per power of two, without missing any run.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewheel.llm.batches import (
    lengths_to_offsets,
    byte_lengths,
    to_list_array,
    release_memory,
    slice_by_size,
)
from tonewheel.llm.columns import text_or_empty, with_struct_fields

RUNS_TYPE = "array<struct<start: bigint, length: bigint, period: bigint>>"
BATCH_BYTES = 2**20
UNIQUE = -1


@dataclass(frozen=True)
class RunThreshold:
    """Minimum run size: at least ``min_length`` words and ``min_repeats`` full periods."""

    min_length: int = 24
    min_repeats: int = 3

    def __post_init__(self):
        if self.min_repeats < 3:
            raise ValueError("a run must repeat its period at least three times")

    def matches(self, lag):
        """Return the minimum diagonal length for ``lag``, which may be a scalar or an array."""
        return np.maximum(self.min_length, self.min_repeats * lag) - lag


def find_runs(
    docs: DataFrame, threshold: RunThreshold = RunThreshold(), text_column: str = "text"
) -> DataFrame:
    """Add each text's ``runs`` and its ``collapsed`` form, without a shuffle.

    A run is a periodic word sequence that meets ``threshold`` at its smallest ``period`` and cannot
    be extended in either direction. Runs may overlap or nest, and are sorted by ``start`` (a
    zero-based word index), then by period. ``collapsed`` drops every word that falls after the
    first period of any run and joins the rest with single spaces.

    Words are split on ASCII whitespace and compared exactly. Null or blank text has no runs and
    collapses to an empty string. Texts are never truncated, and worst-case time is O(n log^2 n).
    All rows are preserved, including duplicates. Existing ``runs`` and ``collapsed`` columns are
    overwritten and all others pass through.
    """

    @F.arrow_udf(f"runs {RUNS_TYPE}, collapsed string")
    def detect_runs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            slices = slice_by_size(byte_lengths(texts), BATCH_BYTES)
            yield pa.concat_arrays(
                [_find_runs_in_batch(texts[rows], threshold) for rows in slices]
            )
            release_memory()

    return with_struct_fields(docs, detect_runs(text_or_empty(text_column)))


def _find_runs_in_batch(texts: pa.Array, threshold: RunThreshold) -> pa.StructArray:
    """Find and collapse runs in a batch of texts, processed as a single word sequence.

    Word codes include the row index, so words never match across texts.
    """
    tokens = pc.ascii_split_whitespace(texts.cast(pa.string()))
    is_word = byte_lengths(tokens.flatten()) > 0
    words = tokens.flatten().filter(is_word)
    row_indices = pc.list_parent_indices(tokens).to_numpy()[is_word]
    row_offsets = lengths_to_offsets(np.bincount(row_indices, minlength=len(texts)))
    codes = row_indices << 32 | words.dictionary_encode().indices.to_numpy()

    runs = sorted(
        _scan_diagonals(_iter_candidate_occurrences(codes, threshold), threshold)
    )
    keep_mask = np.ones(len(words), bool)
    for start, period, length in runs:
        keep_mask[start + period : start + length] = False
    collapsed = pc.binary_join(
        to_list_array(
            words.filter(keep_mask), lengths_to_offsets(keep_mask)[row_offsets]
        ),
        " ",
    )

    starts, periods, lengths = np.array(runs, np.int64).reshape(-1, 3).T
    fields = [starts - row_offsets[row_indices[starts]], lengths, periods]
    run_structs = pa.StructArray.from_arrays(fields, ["start", "length", "period"])
    runs_by_text = to_list_array(run_structs, np.searchsorted(starts, row_offsets))
    return pa.StructArray.from_arrays([runs_by_text, collapsed], ["runs", "collapsed"])


def _scan_diagonals(
    occurrences: Iterable[tuple[int, int, int]], threshold: RunThreshold
) -> Iterator[tuple[int, int, int]]:
    """Yield (start, period, length) for each diagonal that meets the threshold, as it ends."""
    active: dict[int, int] = {}
    prev_position = -1
    for position, candidates in chain(groupby(occurrences, itemgetter(0)), [(-1, ())]):
        extendable = active if position == prev_position + 1 else {}
        extended = {}
        for _, lag, context_size in candidates:
            extended[lag] = extendable.pop(lag, context_size - 1) + 1
        for lag, match_length in active.items():
            if match_length >= threshold.matches(lag):
                yield prev_position + 1 - match_length - lag, lag, match_length + lag
        active, prev_position = extended, position


def _iter_candidate_occurrences(
    codes: np.ndarray, threshold: RunThreshold
) -> Iterator[tuple[int, int, int]]:
    """Iterate over candidate occurrences as (position, lag, context_size), sorted by position.

    The ``context_size`` words ending at ``position`` are known to match. This size is the largest
    power of two not exceeding the lag's minimum diagonal length, so it is greater than the lag.
    Within a run, an n-gram of that size recurs at the run's smallest period and no sooner, so only
    its most recent occurrence needs checking.
    """
    positions = np.arange(len(codes))
    keys = codes
    context_size = 1
    candidate_chunks = [np.empty((3, 0), np.int64)]
    while len(positions):
        order = np.argsort(keys, kind="stable")
        positions = positions[order]
        matches_previous = np.diff(keys[order]) == 0
        lags = np.diff(positions)[matches_previous]
        candidates = np.stack(
            [positions[1:][matches_previous], lags, np.full_like(lags, context_size)]
        )
        candidate_chunks.append(
            candidates[:, threshold.matches(lags) // context_size == 1]
        )

        # Prefix doubling: key each doubled n-gram by the ranks of its two halves. It can only
        # repeat if both halves do.
        ranks = np.full(len(codes), UNIQUE)
        is_duplicate = np.append(matches_previous, False) | np.append(
            False, matches_previous
        )
        ranks[positions[is_duplicate]] = lengths_to_offsets(~matches_previous)[
            is_duplicate
        ]
        half_ranks = ranks[:-context_size], ranks[context_size:]
        pair_indices = np.flatnonzero(np.minimum(*half_ranks) != UNIQUE)
        positions = pair_indices + context_size
        keys = half_ranks[0][pair_indices] << 32 | half_ranks[1][pair_indices]
        context_size *= 2
    candidates = np.concatenate(candidate_chunks, axis=1)
    return zip(
        *map(
            memoryview,
            candidates.take(np.argsort(candidates[0], kind="stable"), axis=1),
        )
    )
