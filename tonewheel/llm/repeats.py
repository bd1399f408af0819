"""Exact substring deduplication using a sparse suffix array partitioned by Spark.

1. Each minimum-length window selects a content-defined anchor, so identical windows select the
   same anchor at the same offset. Only anchor fingerprints are counted across the corpus.
2. Each anchor with a duplicate fingerprint is shuffled with its context: the windows that
   selected it.
3. For each fingerprint, the suffixes starting at the anchors are sorted, as are the reversed bytes
   before them. Two windows are equal if and only if their common prefixes are long enough in both
   directions.

Skewed fingerprints are salted into tiles. Each tile finds its own duplicates and emits one copy of
each distinct window, and those are searched again with every window as its own anchor. No task
holds more than a tile, and matches never rely on hash equality alone.

The same search runs on words instead of bytes to find duplicate passages of a given word count.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonewheel.functions.expressions import let, named
from tonewheel.llm.anchors import AnchorFinder, Anchors
from tonewheel.llm.batches import (
    lengths_to_offsets,
    split_batches_by_bytes,
    run_bounds,
    slice_by_size,
    rebatch_by_group,
)
from tonewheel.llm.columns import (
    hash_join_key,
    aggregate_by_key,
    get_unused_column_name,
    text_or_empty,
    with_struct_fields,
    join_lookup_row,
    split_on_separators,
)
from tonewheel.llm.suffix_sort import sort_suffixes
from tonewheel.llm.units import ByteUnits, Units, WordUnits
from tonewheel.runtime import materialize, materialize_with_shuffle_cleanup

CHUNK_BYTES = 2**17
CHUNK_WORDS = 2**14
CONTEXTS_PER_BATCH = 4096
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
CONTEXT_SCHEMA = (
    "fingerprint bigint, tiles bigint, lead bigint, data binary, "
    "places array<struct<key: binary, start: bigint>>"
)
# Rows with null data are duplicate spans. Rows with data are chunks to search in the next pass.
MATCH_SCHEMA = "key binary, start bigint, end bigint, data binary"


def remove_repeats(
    docs: DataFrame,
    min_length: int = 400,
    id_column: str = "doc_id",
    column: str = "text",
    tile_contexts: int = 8192,
    min_words: int | None = None,
) -> DataFrame:
    """Add ``removed``, the maximal duplicate byte spans, and ``kept``, the remaining bytes.

    A byte of UTF-8 text is a duplicate if it lies in a ``min_length``-byte substring that also
    occurs at another position, in the same text or another. All occurrences are removed, including
    overlapping ones, and are matched against the original input. Span ends are exclusive. Spans
    may split a character, so ``kept`` is binary. ``tile_contexts`` affects only performance.

    A duplicate passage of short words may not reach ``min_length`` bytes. If ``min_words`` is set,
    also add ``passages``: the maximal spans of zero-based word positions found by applying the same
    rule to sequences of that many words. Whitespace between words is ignored, and no additional
    text is removed.

    Null text is treated as empty, and long texts are searched in overlapping chunks. Duplicate rows
    match each other; IDs only distribute copies across tasks and may be null or non-unique.
    Existing columns with the output names are replaced, all others pass through, and empty input
    produces empty output.
    """
    if min_length < 1 or tile_contexts < 2:
        raise ValueError("min_length must be at least 1, and tile_contexts at least 2")
    if min_words is not None and min_words < 1:
        raise ValueError("min_words must be at least 1")
    text = text_or_empty(column)
    join_key = hash_join_key(F.concat_ws(":", F.xxhash64(named(id_column)), text))
    texts = docs.select(join_key.alias("key"), text.cast("binary").alias("data"))

    spans = _find_repeated_spans(
        _pieces(texts, min_length), ByteUnits, min_length, tile_contexts
    )
    merged_df = _merge_spans(spans, "removed")
    if min_words is not None:
        spans = _find_repeated_spans(
            _chunk_by_words(texts, min_words), WordUnits, min_words, tile_contexts
        )
        merged_df = merged_df.join(_merge_spans(spans, "passages"), "key", "full")

    merged_df, span_cols, empty_spans = (
        materialize(merged_df),
        merged_df.columns[1:],
        F.array().cast(SPANS_TYPE),
    )
    spans_per_row = sum(F.size(F.coalesce(name, empty_spans)) for name in span_cols)
    span_count = merged_df.agg(F.sum(spans_per_row)).first()[0] or 0
    lookup_col = get_unused_column_name(docs)
    removed, *passages = (
        F.coalesce(F.col(lookup_col)[name], empty_spans).alias(name)
        for name in span_cols
    )
    result = F.struct(removed, _remove_spans(text, removed).alias("kept"), *passages)
    return with_struct_fields(
        join_lookup_row(docs, lookup_col, join_key, merged_df, span_count), result
    ).drop(lookup_col)


def _find_repeated_spans(
    chunks: DataFrame, units_cls: type[Units], length: int, tile_contexts: int
) -> DataFrame:
    """Return (key, start, end) rows covering all duplicate windows of ``length`` units."""
    span_dfs, ngram_size = [], max(length // 4, 1)
    while True:
        matches_df = materialize_with_shuffle_cleanup(
            _search(chunks, units_cls, length, ngram_size, tile_contexts)
        )
        span_dfs.append(matches_df.filter(F.isnull("data")))
        chunks = matches_df.filter(F.isnotnull("data")).drop("end")
        ngram_size = length
        if not chunks.count():
            return reduce(DataFrame.union, span_dfs)


def _pieces(texts: DataFrame, length: int) -> DataFrame:
    """Split (key, data) rows into (key, start, data) chunks; each window lies in exactly one."""
    last_start = F.length("data") - length
    starts = F.when(
        last_start >= 0, F.sequence(F.lit(0), last_start, F.lit(CHUNK_BYTES))
    )
    data = F.substring("data", F.col("start") + 1, F.lit(CHUNK_BYTES + length - 1))
    exploded_df = texts.withColumn("start", F.explode(starts))
    return exploded_df.select("key", F.col("start").cast("bigint"), data.alias("data"))


def _chunk_by_words(texts: DataFrame, length: int) -> DataFrame:
    """Chunk texts like :func:`_pieces`, but by word count. Only long texts are split."""

    def build_chunks(words: Column) -> Column:
        def build_chunk(start: Column) -> Column:
            data = F.array_join(
                F.slice(words, start + 1, CHUNK_WORDS + length - 1), " "
            )
            return F.struct(start.alias("start"), data.cast("binary").alias("data"))

        last_start = F.greatest(F.size(words) - length, F.lit(0))
        return F.transform(
            F.sequence(F.lit(0), last_start, F.lit(CHUNK_WORDS)), build_chunk
        )

    single_chunk = F.array(F.struct(F.lit(0).alias("start"), "data"))
    split_chunks = let(split_on_separators(F.col("data").cast("string")), build_chunks)
    chunks = F.when(F.length("data") <= CHUNK_BYTES, single_chunk).otherwise(
        split_chunks
    )
    return texts.select("key", F.inline(chunks)).withColumn(
        "start", F.col("start").cast("bigint")
    )


def _search(
    chunks: DataFrame,
    units_cls: type[Units],
    length: int,
    ngram_size: int,
    tile_contexts: int,
) -> DataFrame:
    """Return the matches from one pass over the chunks, using anchors of ``ngram_size`` units."""
    capacity = CHUNK_BYTES + length

    def find_anchors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.RecordBatch, Units, Anchors]]:
        finder = AnchorFinder(length, ngram_size, capacity)
        for batch in split_batches_by_bytes(batches, "data", capacity):
            units = units_cls(batch["data"])
            yield batch, units, finder.find(units.hashes(), units.bounds)

    def count_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _count_fingerprints(batch, anchors)
            for batch, _, anchors in find_anchors(batches)
        )

    def extract_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _extract_contexts(*anchored, length) for anchored in find_anchors(batches)
        )

    def compare_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in rebatch_by_group(batches, "fingerprint", "tile"):
            for tile_slice in slice_by_size(np.diff(bounds), CONTEXTS_PER_BATCH):
                offsets = bounds[tile_slice.start : tile_slice.stop + 1]
                contexts = (
                    table[offsets[0] : offsets[-1]].combine_chunks().to_batches()[0]
                )
                yield from _compare_contexts(
                    contexts, units_cls(contexts["data"]), offsets - offsets[0], length
                )

    fingerprints_df = materialize(
        chunks.mapInArrow(
            count_fingerprints, "key binary, start bigint, fingerprint bigint, n bigint"
        )
    )
    duplicates_df = (
        aggregate_by_key(fingerprints_df, "fingerprint", F.sum("n").alias("n"))
        .filter("n > 1")
        .select("fingerprint", F.ceil(F.col("n") / tile_contexts).alias("tiles"))
    )
    candidates_df = (
        fingerprints_df.join(duplicates_df, "fingerprint")
        .groupBy("key", "start")
        .agg(F.collect_set(F.struct("fingerprint", "tiles")).alias("wanted"))
    )
    return (
        chunks.join(candidates_df.hint("merge"), ["key", "start"])
        .mapInArrow(extract_contexts, CONTEXT_SCHEMA)
        .withColumn("tile", F.pmod(F.xxhash64(F.col("places")[0]), "tiles"))
        .repartition("fingerprint", "tile")
        .sortWithinPartitions("fingerprint", "tile")
        .mapInArrow(compare_contexts, MATCH_SCHEMA)
    )


def _count_fingerprints(chunks: pa.RecordBatch, anchors: Anchors) -> pa.RecordBatch:
    order = np.lexsort((anchors.fingerprint, anchors.piece))
    bounds = run_bounds(anchors.piece[order], anchors.fingerprint[order])
    first_indices = order[bounds[:-1]]
    batch = chunks.select(["key", "start"]).take(anchors.piece[first_indices])
    batch = batch.append_column(
        "fingerprint", pa.array(anchors.fingerprint[first_indices])
    )
    return batch.append_column("n", pa.array(np.diff(bounds)))


def _extract_contexts(
    chunks: pa.RecordBatch, units: Units, anchors: Anchors, length: int
) -> pa.RecordBatch:
    """Return one row per distinct context of the candidate anchors, with all its locations."""
    candidates = chunks["wanted"].flatten()
    tile_counts = dict(
        zip(*(field.to_numpy().tolist() for field in candidates.flatten()))
    )
    keys = chunks["key"].to_pylist()
    offsets = (chunks["start"].to_numpy() - units.bounds[:-1]).tolist()
    locations = defaultdict(list)
    for chunk_idx, start, n_windows, position, fingerprint in zip(
        *(values.tolist() for values in anchors)
    ):
        if fingerprint in tile_counts:
            context = units.cut(start, start + n_windows + length - 1)
            location = (keys[chunk_idx], start + offsets[chunk_idx])
            locations[
                fingerprint, tile_counts[fingerprint], position - start, context
            ].append(location)
    locations_type = pa.list_(pa.struct({"key": pa.binary(), "start": pa.int64()}))
    columns = [
        *map(pa.array, zip(*locations)),
        pa.array(locations.values(), locations_type),
    ]
    return pa.record_batch(
        columns, names=["fingerprint", "tiles", "lead", "data", "places"]
    )


def _compare_contexts(
    contexts: pa.RecordBatch, units: Units, bounds: np.ndarray, length: int
) -> Iterator[pa.RecordBatch]:
    """Compare contexts within complete tiles, yielding duplicate spans and next-pass chunks.

    A window is identified by its offset in its context. Every window of a context contains the
    anchor, so the first and last duplicate windows delimit a single span.
    """
    sizes = np.diff(units.bounds)
    anchor_offsets = contexts["lead"].to_numpy()
    after, before = _split_at_anchors(units.codes(), sizes, anchor_offsets, length)
    forward = sort_suffixes(after, bounds)
    backward = sort_suffixes(before, bounds)

    last_offsets = sizes - length
    n_contexts = len(contexts)
    is_duplicate, is_first = np.zeros((2, n_contexts, last_offsets.max() + 1), bool)
    has_copies = contexts["places"].value_lengths().to_numpy() > 1
    for prefix_len in range(anchor_offsets.max() + 1):
        rows = np.flatnonzero(
            (prefix_len <= anchor_offsets)
            & (anchor_offsets - prefix_len <= last_offsets)
        )
        class_ids = forward.classes(length - prefix_len, rows) * (
            n_contexts + 1
        ) + backward.classes(prefix_len, rows)
        order = np.argsort(class_ids, kind="stable")
        rows = rows[order]
        class_bounds = run_bounds(class_ids[order])
        counts, first_rows = np.diff(class_bounds), rows[class_bounds[:-1]]
        is_duplicate[rows, anchor_offsets[rows] - prefix_len] = (
            np.repeat(counts > 1, counts) | has_copies[rows]
        )
        is_first[first_rows, anchor_offsets[first_rows] - prefix_len] = True

    rows, starts, ends = _bounding_spans(is_duplicate, length)
    locations = contexts["places"].take(rows)
    (keys, doc_offsets), counts = (
        locations.flatten().flatten(),
        locations.value_lengths().to_numpy(),
    )
    starts, ends = (
        doc_offsets.to_numpy() + np.repeat(bound, counts) for bound in (starts, ends)
    )
    yield _build_match_batch(keys, starts, ends, pa.nulls(len(keys), pa.binary()))

    rows, starts, ends = _bounding_spans(
        is_first & (contexts["tiles"].to_numpy() > 1)[:, None], length
    )
    locations = contexts["places"].take(rows)
    batch_offsets = units.bounds[rows]
    keys, doc_offsets = locations.values.take(locations.offsets[:-1]).flatten()
    data = pa.array(
        map(units.cut, batch_offsets + starts, batch_offsets + ends), pa.binary()
    )
    yield _build_match_batch(
        keys, doc_offsets.to_numpy() + starts, doc_offsets.to_numpy() + ends, data
    )


def _split_at_anchors(
    codes: np.ndarray, sizes: np.ndarray, anchor_offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split each context at its anchor into a suffix and a reversed prefix, padded with -1."""
    max_prefix_len = max(anchor_offsets.max(), 1)
    anchors = lengths_to_offsets(sizes)[:-1] + anchor_offsets
    padded = np.pad(codes, (max_prefix_len, length))
    after = sliding_window_view(padded, length)[anchors + max_prefix_len]
    before = sliding_window_view(padded, max_prefix_len)[anchors, ::-1]
    after[np.arange(length) >= (sizes - anchor_offsets)[:, None]] = -1
    before[np.arange(max_prefix_len) >= anchor_offsets[:, None]] = -1
    return after, before


def _bounding_spans(
    mask: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (rows, starts, ends) of the spans covering each context's flagged windows."""
    rows = np.flatnonzero(mask.any(axis=1))
    last_starts = mask.shape[1] - 1 - mask[rows, ::-1].argmax(axis=1)
    return rows, mask[rows].argmax(axis=1), last_starts + length


def _build_match_batch(*columns) -> pa.RecordBatch:
    return pa.record_batch(list(columns), names=["key", "start", "end", "data"])


def _merge_spans(spans: DataFrame, output_col: str) -> DataFrame:
    """Merge each text's overlapping or adjacent spans into a sorted array in ``output_col``."""
    window = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn(
            "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
        )
        .withColumn("run", F.count_if("opens").over(window))
        .groupBy("key", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias(output_col))
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Concatenate the bytes of ``text`` that fall outside ``spans``."""

    def concat_remaining(data: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), spans["end"]).cast("array<int>")
        ends = F.concat(spans["start"], F.array(F.length(data))).cast("array<int>")
        parts = F.zip_with(starts, ends, lambda a, b: F.substring(data, a + 1, b - a))
        return F.array_join(parts.cast("array<string>"), "").cast("binary")

    return let(text.cast("binary"), concat_remaining)
