"""Character and word n-gram counts per document.

Spark expressions lowercase and split the text. The n-grams, about three per character, are then
extracted and counted per Arrow batch, so they never become JVM rows and are never shuffled.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewheel.functions.characters import SPACE, WORD, words
from tonewheel.learning.sparse import SparseRows, spans

ANALYZERS = ("char", "char_wb", "word")
TEXT_BYTES_AT_ONCE = 512 * 1024
# An n-gram's integer code and its position in the text are packed into one signed 64-bit key.
KEY_BITS = 63


@dataclass(frozen=True)
class NgramConfig:
    """Settings for extracting overlapping n-grams from lowercased text.

    ``char`` n-grams are code point sequences from the whole text, ``char_wb`` n-grams stay inside
    one space-padded word, and ``word`` n-grams use tokens with at least two word characters.
    """

    analyzer: str = "char"
    shortest: int = 3
    longest: int = 5

    def __post_init__(self):
        if self.analyzer not in ANALYZERS:
            raise ValueError(
                f"analyzer must be one of {ANALYZERS}, not {self.analyzer!r}"
            )
        if not 1 <= self.shortest <= self.longest:
            raise ValueError("gram lengths must satisfy 1 <= shortest <= longest")

    def pieces(self, text: Column) -> Column:
        """Convert text to an array of segments for :meth:`count`, treating null as empty."""
        lowered = F.lower(F.coalesce(text, F.lit("")))
        if self.analyzer == "word":
            return F.regexp_extract_all(lowered, F.lit(f"{WORD}{{2,}}+"), 0)
        if self.analyzer == "char_wb":
            return F.transform(
                words(lowered), lambda word: F.concat(F.lit(" "), word, F.lit(" "))
            )
        return F.array(F.regexp_replace(lowered, f"{SPACE}{{2,}}+", " "))

    def count(
        self, segments: pa.ListArray
    ) -> Iterator[tuple[SparseRows, pa.StringArray]]:
        """Yield a sparse count matrix and its n-gram vocabulary for each chunk of rows."""
        for chunk in _split_batch(segments):
            ngrams, counts, rows = self._cut(chunk)
            columns = np.arange(len(ngrams)).repeat(counts)
            yield _build_count_matrix(rows, columns, len(chunk), len(ngrams)), ngrams

    def count_terms(
        self, segments: pa.ListArray, terms: pa.StringArray
    ) -> Iterator[SparseRows]:
        """Yield a sparse count matrix over the vocabulary ``terms`` for each chunk of rows."""
        for chunk in _split_batch(segments):
            ngrams, counts, rows = self._cut(chunk)
            columns = pc.index_in(ngrams, terms).fill_null(-1).to_numpy().repeat(counts)
            in_vocab = columns >= 0
            yield _build_count_matrix(
                rows[in_vocab], columns[in_vocab], len(chunk), len(terms)
            )

    def frequencies(
        self, segments: pa.ListArray
    ) -> Iterator[tuple[pa.StringArray, np.ndarray, np.ndarray]]:
        """Yield the n-grams, their document frequencies and total counts for each chunk of rows."""
        for chunk in _split_batch(segments):
            ngrams, counts, rows = self._cut(chunk)
            group_starts = counts.cumsum() - counts
            is_new_doc = _changes(rows)
            is_new_doc[group_starts] = True
            yield ngrams, np.add.reduceat(
                is_new_doc, group_starts, dtype=np.int64
            ), counts

    def prefixes(self, terms: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each term's longest proper prefix in ``terms`` and its number of such prefixes.

        ``terms`` must be sorted. The prefix is returned as an index into ``terms``, or -1 if none.
        """
        parents, depths, stack = [], [], []
        for index, term in enumerate(terms):
            units = term.split(" ") if self.analyzer == "word" else term
            while stack and units[: len(stack[-1][1])] != stack[-1][1]:
                stack.pop()
            parents.append(stack[-1][0] if stack else -1)
            depths.append(len(stack))
            if len(units) >= self.shortest:
                stack.append((index, units))
        return np.array(parents), np.array(depths, np.int16)

    def suffixes(self, terms: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each term's longest proper suffix and suffix count, as in :meth:`prefixes`."""
        if self.analyzer == "word":
            reversed_terms = [" ".join(reversed(term.split(" "))) for term in terms]
        else:
            reversed_terms = [term[::-1] for term in terms]
        order = sorted(range(len(terms)), key=reversed_terms.__getitem__)
        parents, depths = self.prefixes([reversed_terms[index] for index in order])
        inverse_order = np.argsort(order)
        return np.append(order, -1)[parents[inverse_order]], depths[inverse_order]

    def _cut(
        self, segments: pa.ListArray
    ) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
        """Return distinct n-grams, their counts and each occurrence's row index, grouped by n-gram.

        Occurrences are encoded and sorted as integers with one digit per token or code point, so
        each distinct n-gram is decoded to a string only once. N-grams that cross a sequence
        boundary (see :meth:`_units`) are excluded.
        """
        data, offsets, sequence_ids, rows = self._units(segments)
        results = [(pa.array([], pa.string()), rows[:0], rows[:0])]
        if not len(sequence_ids):
            return results[0]
        units = _to_string_array(data, offsets).dictionary_encode()
        digits = units.indices.to_numpy()
        base = len(units.dictionary)
        bits = len(rows).bit_length()
        codes = np.zeros(len(rows) + 1, np.int64)
        bound = 1
        text = np.frombuffer(data, np.uint8)
        for length in range(1, min(self.longest, len(rows)) + 1):
            codes = codes[:-1] * base + digits[length - 1 :]
            bound = bound * base
            if bound.bit_length() + bits > KEY_BITS:
                unique_codes, codes = np.unique(codes, return_inverse=True)
                bound = len(unique_codes)
            if length < self.shortest:
                continue
            positions = np.flatnonzero(
                sequence_ids[: len(codes)] == sequence_ids[length - 1 :]
            )
            keys = codes.take(positions) << bits | positions
            keys.sort()
            positions = keys & (1 << bits) - 1
            group_starts = np.flatnonzero(_changes(keys >> bits))
            starts = offsets[positions[group_starts]]
            sizes = (
                offsets[positions[group_starts] + length]
                - starts
                - (self.analyzer == "word")
            )
            ngrams = _to_string_array(
                text.take(spans(starts, sizes)), np.append(0, sizes.cumsum())
            )
            results.append(
                (ngrams, np.diff(group_starts, append=len(keys)), rows.take(positions))
            )
        ngrams, *counts_and_rows = zip(*results)
        return pa.concat_arrays(ngrams), *map(np.concatenate, counts_and_rows)

    def _units(
        self, segments: pa.ListArray
    ) -> tuple[pa.Buffer, np.ndarray, np.ndarray, np.ndarray]:
        """Return the text buffer and each token or code point's byte offset, sequence id and row.

        A sequence is a row for the ``word`` analyzer and a segment otherwise.
        """
        rows = np.repeat(
            np.arange(len(segments)), pc.list_value_length(segments).to_numpy()
        )
        suffix = " " if self.analyzer == "word" else ""
        strings = pc.binary_join_element_wise(
            segments.flatten().cast(pa.string()), "", suffix
        )
        ends = np.cumsum(pc.binary_length(strings).to_numpy())
        data = strings.buffers()[2]
        if self.analyzer == "word" or not len(strings):
            return data, np.append(0, ends), rows, rows
        is_lead_byte = np.frombuffer(data, np.uint8, ends[-1]) & 0xC0 != 0x80
        sequence_ids = np.repeat(
            np.arange(len(strings)), pc.utf8_length(strings).to_numpy()
        )
        return (
            data,
            np.append(np.flatnonzero(is_lead_byte), ends[-1]),
            sequence_ids,
            rows[sequence_ids],
        )


def count_ngrams(
    df: DataFrame, column: str, id_column: str, grams: NgramConfig = NgramConfig()
) -> DataFrame:
    """Return each row's distinct n-grams with their ``gram_count``."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch[id_column]
            for counts, vocabulary in grams.count(batch["pieces"]):
                yield pa.record_batch(
                    {
                        id_column: ids.take(counts.entry_rows),
                        "gram": vocabulary.take(counts.indices),
                        "gram_count": counts.values.astype(np.int32),
                    }
                )
                ids = ids[len(counts) :]

    id_type = df.schema[id_column].dataType.simpleString()
    segments_df = df.select(id_column, grams.pieces(F.col(column)).alias("pieces"))
    return segments_df.mapInArrow(
        count_batches, f"`{id_column}` {id_type}, gram string, gram_count int"
    )


def _split_batch(segments: pa.ListArray) -> Iterator[pa.ListArray]:
    """Limit memory use by halving a batch until each chunk fits the byte limit or has one row."""
    if len(segments) <= 1 or segments.flatten().nbytes <= TEXT_BYTES_AT_ONCE:
        yield segments
    else:
        yield from _split_batch(segments[: len(segments) // 2])
        yield from _split_batch(segments[len(segments) // 2 :])


def _to_string_array(
    data: pa.Buffer | np.ndarray, offsets: np.ndarray
) -> pa.StringArray:
    buffers = map(pa.py_buffer, (offsets.astype(np.int32), data))
    return pa.StringArray.from_buffers(len(offsets) - 1, *buffers)


def _changes(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def _build_count_matrix(
    rows: np.ndarray, columns: np.ndarray, height: int, width: int
) -> SparseRows:
    cell_keys, counts = np.unique(rows << 32 | columns, return_counts=True)
    return SparseRows.from_entries(
        cell_keys >> 32, cell_keys & 0xFFFFFFFF, counts, height, width
    )
