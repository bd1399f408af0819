"""Array helpers for processing a task's rows in batches of bounded size."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices whose sizes sum to at most ``max_size``; an oversized item gets its own."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def byte_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte lengths of string or binary values, which must not be null."""
    return pc.binary_length(values).to_numpy()


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``max_bytes`` bytes of a text column."""
    for batch in batches:
        yield from (
            batch[rows]
            for rows in slice_by_size(byte_lengths(batch[column]), max_bytes)
        )
        release_memory()


def release_memory() -> None:
    """Release unused Arrow memory to the OS; a reused worker would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for every start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the final end offset."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def flatten_lists(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and list lengths of a numeric list column."""
    return pc.list_flatten(column).to_numpy(), pc.list_value_length(column).to_numpy()


def concat_binary(values: pa.Array) -> np.ndarray:
    """Return the concatenated bytes of binary values."""
    joined = pc.binary_join(
        to_list_array(values, np.array([0, len(values)])), pa.scalar(b"", values.type)
    )
    return np.frombuffer(joined[0].as_buffer(), np.uint8)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rebatch rows sorted by numeric ``keys`` into tables of complete groups, with group offsets.

    With many small groups, this is much cheaper than one ``applyInArrow`` call per group.
    """
    pending_group = None
    for batch in filter(len, batches):
        table = pa.Table.from_batches([batch])
        table = (
            table if pending_group is None else pa.concat_tables([pending_group, table])
        )
        offsets = run_bounds(*(table[key].to_numpy() for key in keys))
        if len(offsets) > 2:
            yield table[: offsets[-2]], offsets[:-1]
        pending_group = table[offsets[-2] :]
    if pending_group is not None:
        yield pending_group, np.array([0, len(pending_group)])
    release_memory()


def groups(batches: Iterable[pa.RecordBatch], *keys: str) -> Iterator[pa.Table]:
    """Yield each group from :func:`rebatch_by_group` as a separate table."""
    for table, offsets in rebatch_by_group(batches, *keys):
        yield from (table[start:stop] for start, stop in zip(offsets, offsets[1:]))
