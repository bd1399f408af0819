"""Compute each text's set of word shingles as 64-bit hashes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tonewheel.llm.batches import (
    lengths_to_offsets,
    byte_lengths,
    release_memory,
    slice_by_size,
)

BATCH_BYTES = 2 * 2**20
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def iter_shingle_sets(
    texts: pa.Array, width: int
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield each batch's row slice, its sorted shingle sets concatenated, and the set sizes.

    Texts are split on ASCII whitespace, with A to Z lowercased. A text with fewer than ``width``
    words produces one shingle, and a text with no words produces none.
    """
    for row_slice in slice_by_size(byte_lengths(texts), BATCH_BYTES):
        word_hashes, offsets = _hash_words(texts[row_slice])
        window_hashes = _hash_windows(word_hashes, width)
        shingles = [
            (
                np.sort(window_hashes[start : end - width + 1])
                if end - start >= width
                else _hash_windows(word_hashes[start:end], max(end - start, 1))
            )
            for start, end in zip(offsets.tolist(), offsets[1:].tolist())
        ]
        values, offsets = np.concatenate(shingles), lengths_to_offsets(
            [len(hashes) for hashes in shingles]
        )
        is_first = np.ones(len(values) + 1, bool)
        is_first[1:-1] = values[1:] != values[:-1]
        is_first[offsets] = True
        unique_indices = np.flatnonzero(is_first[:-1])
        yield row_slice, values[unique_indices], np.diff(
            np.searchsorted(unique_indices, offsets)
        )
    release_memory()


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and each text's offset into it."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = tokens.flatten().cast(pa.binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    nonempty_indices = np.flatnonzero(byte_lengths(tokens.flatten()))
    offsets = np.searchsorted(nonempty_indices, tokens.offsets.to_numpy())
    return hashes[encoded.indices.to_numpy()[nonempty_indices]], offsets


def _hash_windows(word_hashes: np.ndarray, width: int) -> np.ndarray:
    n_windows = max(len(word_hashes) - width + 1, 0)
    hashes = np.zeros(n_windows, np.uint64)
    for offset in range(width):
        hashes += word_hashes[offset : offset + n_windows]
        hashes *= HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes.view(np.int64)
