"""Byte- and word-level tokenization with a shared interface for duplicate span detection.

Both classes flatten an array of binary texts into one sequence of units, with ``bounds`` holding
the offsets of each text.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from tonewheel.llm.batches import (
    lengths_to_offsets,
    byte_lengths,
    concat_binary,
    to_list_array,
    concat_ranges,
)

HASH_MULTIPLIERS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)


class ByteUnits:
    """A batch of texts tokenized into bytes."""

    def __init__(self, texts: pa.Array):
        self.data = concat_binary(texts)
        self.bounds = lengths_to_offsets(byte_lengths(texts))

    def hashes(self) -> np.ndarray:
        """Return a hash for each unit that is stable across batches."""
        return self.data

    def codes(self) -> np.ndarray:
        """Return an integer code for each unit that is collision-free within this batch."""
        return self.data.astype(np.int16)

    def cut(self, start: int, end: int) -> bytes:
        """Return the text of the units in ``[start, end)``."""
        return self.data[start:end].tobytes()


class WordUnits:
    """A batch of texts tokenized into words on any ASCII whitespace."""

    def __init__(self, texts: pa.Array):
        tokens = pc.ascii_split_whitespace(texts.cast(pa.binary()).view(pa.string()))
        nonempty_indices = np.flatnonzero(byte_lengths(tokens.flatten()))
        self.words = tokens.flatten().cast(pa.binary()).take(nonempty_indices)
        self.bounds = np.searchsorted(nonempty_indices, tokens.offsets.to_numpy())

    def hashes(self) -> np.ndarray:
        """Return a hash for each unit that is stable across batches."""
        sizes = byte_lengths(self.words)
        counts = (sizes + 7) // 8
        # A word's hash is the sum of its 8-byte chunks, each mixed with its offset from the end.
        remaining = np.repeat(sizes, counts) - 8 * concat_ranges(
            np.zeros_like(counts), counts
        )
        chunks = sliding_window_view(np.pad(concat_binary(self.words), (0, 8)), 8).view(
            "<u8"
        )[:, 0]
        terms = chunks[np.repeat(lengths_to_offsets(sizes)[1:], counts) - remaining]
        terms <<= (8 * np.maximum(8 - remaining, 0)).view(np.uint64)
        for multiplier in HASH_MULTIPLIERS:
            terms ^= terms >> 31
            terms += remaining.view(np.uint64) * multiplier
            terms *= multiplier
        return np.add.reduceat(terms ^ terms >> 31, lengths_to_offsets(counts)[:-1])

    def codes(self) -> np.ndarray:
        """Return an integer code for each unit that is collision-free within this batch."""
        return self.words.dictionary_encode().indices.to_numpy()

    def cut(self, start: int, end: int) -> bytes:
        """Return the text of the units in ``[start, end)``, joined by single spaces."""
        text, offsets = self._spaced
        return text[offsets[start] : offsets[end] - 1]

    @cached_property
    def _spaced(self) -> tuple[bytes, np.ndarray]:
        text = pc.binary_join(
            to_list_array(self.words, np.array([0, len(self.words)])), b" "
        )
        return text[0].as_py(), lengths_to_offsets(byte_lengths(self.words) + 1)


Units = ByteUnits | WordUnits
