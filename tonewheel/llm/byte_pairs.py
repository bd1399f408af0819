"""Byte-level BPE that encodes each distinct word of a corpus only once.

1. Texts are split into words, one block at a time. Each block is dictionary-encoded: it stores its
   distinct words and a dictionary index for every position.
2. The words of all blocks are hash-partitioned into buckets, and each distinct one is encoded once.
3. The token ids are joined back to the blocks and reassembled in their original order.

A word is shuffled once per block regardless of its frequency, so frequent words cause no skew. A
block's words for one bucket are packed into a single compressed row (an element of ``parcels``),
which takes a fifth of the space of one row per word.
"""

import base64
import heapq
import os
from collections.abc import Iterator
from itertools import groupby
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewheel.functions.expressions import named
from tonewheel.llm.batches import (
    lengths_to_offsets,
    split_batches_by_bytes,
    byte_lengths,
    concat_binary,
    to_list_array,
    release_memory,
    run_bounds,
    slice_by_size,
)
from tonewheel.llm.columns import text_or_empty
from tonewheel.llm.word_splitting import SPLIT_PATTERN, Splitter, make_splitter
from tonewheel.runtime import materialize, get_default_task_count

BLOCK_BYTES = 36 * 2**20
STEP_BYTES = 2**20
# A task caches one bucket's distinct words, so the bucket count scales with the corpus.
DOCUMENTS_PER_BUCKET = 20_000


class Vocabulary(NamedTuple):
    """Token ids, which are also the merge ranks, and the pattern that splits text into words."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> "Vocabulary":
        """Read a file of base64 tokens and ranks from ``folder``, by default ``TOKENIZER_DIR``."""
        fields = Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes().split()
        return cls(
            dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
        )


def encode(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    id_column: str = "doc_id",
    column: str = "text",
    with_decoded: bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``id_column`` and ``token_ids`` for every row, without special tokens.

    ``with_decoded`` adds a ``decoded`` column equal to the output of :func:`decode`, without
    sending the token ids to Python a second time.

    Null and empty texts produce no tokens. A long text is never split across blocks; it ends the
    current block. Document ids are passed through, so they may be null or duplicated. Other columns
    are dropped, and empty input produces an empty DataFrame.
    """
    spark = docs_df.sparkSession
    texts_df = docs_df.select(
        named(id_column).alias("id"), text_or_empty(column).alias("text")
    )
    id_type = texts_df.schema["id"].dataType.simpleString()
    bucket_count = max(
        get_default_task_count(spark), docs_df.count() // DOCUMENTS_PER_BUCKET
    )
    ranks = spark.sparkContext.broadcast(vocabulary.ranks)
    pattern = vocabulary.pattern

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_block_id = TaskContext.get().partitionId() << 32
        split_words = make_splitter(pattern)
        for block_index, block_batches in _iter_blocks(batches, block_bytes):
            yield _split_block(
                base_block_id + block_index, block_batches, split_words, bucket_count
            )

    blocks_df = materialize(
        texts_df.mapInArrow(
            build_blocks,
            f"block bigint, ids array<{id_type}>, word_counts array<bigint>, positions binary, "
            "places binary, parcels array<struct<bucket: bigint, words: binary>>",
        )
    )
    encoded_df = (
        blocks_df.select("block", F.inline("parcels"))
        .repartitionById(get_default_task_count(spark), F.col("bucket").cast("int"))
        .sortWithinPartitions("bucket")
        .mapInArrow(
            lambda batches: _encode_buckets(batches, ranks.value),
            "block bigint, bucket bigint, tokens binary",
        )
        .groupBy("block")
        .agg(
            F.sort_array(F.collect_list(F.struct("bucket", "tokens")))["tokens"].alias(
                "tokens"
            )
        )
    )

    def assemble_documents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        lookup = _token_table(ranks.value) if with_decoded else None
        for batch in _assemble_blocks(batches):
            if with_decoded:
                batch = batch.append_column(
                    "decoded", _decode_tokens(batch["token_ids"], lookup)
                )
            yield batch

    schema = f"id {id_type}, token_ids array<int>" + (
        ", decoded binary" if with_decoded else ""
    )
    return (
        blocks_df.drop("parcels")
        .join(encoded_df.hint("merge"), "block", "left")
        .mapInArrow(assemble_documents, schema)
        .withColumnRenamed("id", id_column)
    )


def decode(spark: SparkSession, token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode arrays of token ids to bytes; a null array, null id or unknown id yields null.

    The token lookup table is only as large as the vocabulary. It is broadcast and applied within
    each batch, so the tokens of a text stay together and in order without a shuffle.
    """
    lookup = spark.sparkContext.broadcast(_token_table(vocabulary.ranks))

    @F.arrow_udf("binary")
    def decoded(ids: pa.Array) -> pa.Array:
        return _decode_tokens(ids, lookup.value)

    return decoded(token_ids)


def merge_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode a word by repeatedly merging the lowest-ranked adjacent pair, leftmost first."""
    if word in ranks:
        return [ranks[word]]
    size, get_rank = len(word), ranks.get
    # Tokens form a linked list indexed by start offset; an end of 0 marks a removed token.
    ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    merge_heap = [
        (rank, start, start + 1, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(word[start : start + 2])) is not None
    ]
    heapq.heapify(merge_heap)
    while merge_heap:
        _, start, middle, end = heapq.heappop(merge_heap)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := get_rank(word[prev_starts[start] : end])) is not None:
            heapq.heappush(merge_heap, (rank, prev_starts[start], start, end))
        if end < size and (rank := get_rank(word[start : ends[end]])) is not None:
            heapq.heappush(merge_heap, (rank, start, end, ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(ends[:size]) if end]


def _token_table(ranks: dict[bytes, int]) -> pa.Array:
    tokens_by_id = {rank: token for token, rank in ranks.items()}
    return pa.array(map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.binary())


def _decode_tokens(ids: pa.ListArray, lookup: pa.Array) -> pa.Array:
    """Look up the bytes of each token id and concatenate them per row."""
    lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
    chunks = []
    for rows in slice_by_size(lengths, STEP_BYTES):
        flat_ids = ids[rows].flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(lookup))
        )
        tokens = lookup.take(pc.if_else(in_range, flat_ids, None))
        chunks.append(
            pc.binary_join(
                to_list_array(tokens, lengths_to_offsets(lengths[rows])), b""
            )
        )
    return pc.if_else(ids.is_valid(), pa.concat_arrays(chunks), None)


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Yield each block's index and its rows in small batches, regardless of input batch size."""
    bytes_read = 0

    def assign_block(batch: pa.RecordBatch) -> int:
        nonlocal bytes_read
        start, bytes_read = bytes_read, bytes_read + batch.nbytes
        return start // block_bytes

    return groupby(
        split_batches_by_bytes(batches, "text", min(block_bytes, STEP_BYTES)),
        assign_block,
    )


def _split_block(
    block_id: int,
    batches: Iterator[pa.RecordBatch],
    split_words: Splitter,
    bucket_count: int,
) -> pa.RecordBatch:
    """Dictionary-encode a block's words and group the distinct words by hash bucket.

    ``positions`` holds each occurrence's frequency rank, since small integers compress best.
    ``places`` holds the delta-encoded index of each word in ``parcels``, in rank order.
    """
    rows, words, word_indices = _dictionary_encode_words(batches, split_words)
    release_memory()
    hashes = np.fromiter(
        map(xxhash.xxh32_intdigest, words.to_pylist()), np.int64, len(words)
    )
    buckets = hashes % bucket_count
    bucket_order = pc.sort_indices(
        pa.table({"bucket": buckets, "word": words}),
        [("bucket", "ascending"), ("word", "ascending")],
    ).to_numpy()
    offsets = run_bounds(buckets[bucket_order])
    payloads = [
        (
            buckets[bucket_order[start]],
            _compress_strings(words.take(bucket_order[start:stop])),
        )
        for start, stop in zip(offsets, offsets[1:])
    ]
    frequencies = sum(
        np.bincount(chunk, minlength=len(words)) for chunk in word_indices
    )
    freq_order = np.argsort(-frequencies[bucket_order], kind="stable")
    freq_ranks = np.argsort(bucket_order[freq_order]).astype(np.uint32)
    payload_type = pa.struct({"bucket": pa.int64(), "words": pa.binary()})
    return pa.record_batch(
        {
            "block": [block_id],
            "ids": to_list_array(rows["id"], np.array([0, len(rows)])),
            "word_counts": to_list_array(rows["word_count"], np.array([0, len(rows)])),
            "positions": [
                _compress_varints(
                    np.concatenate([freq_ranks[chunk] for chunk in word_indices])
                )
            ],
            "places": [
                _compress_varints(np.diff(freq_order, prepend=0) % len(freq_order))
            ],
            "parcels": pa.array([payloads], pa.list_(payload_type)),
        }
    )


def _dictionary_encode_words(
    batches: Iterator[pa.RecordBatch], split_words: Splitter
) -> tuple[pa.RecordBatch, pa.Array, list[np.ndarray]]:
    """Return the (id, word_count) rows, the distinct words and each batch's dictionary indices."""
    rows, chunks = [], []
    for batch in batches:
        words, counts = split_words(batch["text"])
        # Copy the ids, since a slice would keep its whole batch of texts in memory.
        rows.append(
            pa.record_batch(
                {"id": pa.concat_arrays([batch["id"]]), "word_count": counts}
            )
        )
        chunks.append(words.dictionary_encode())
    chunks = pa.chunked_array(chunks).unify_dictionaries().chunks
    word_indices = [chunk.indices.to_numpy() for chunk in chunks]
    return pa.concat_batches(rows), chunks[0].dictionary, word_indices


def _encode_buckets(
    batches: Iterator[pa.RecordBatch], ranks: dict[bytes, int]
) -> Iterator[pa.RecordBatch]:
    """Encode each row's compressed words as int32 token ids. Rows must be sorted by bucket."""
    current_bucket, cache = None, {}
    for batch in split_batches_by_bytes(batches, "words", STEP_BYTES):
        tokens = []
        for bucket, payload in zip(
            batch["bucket"].to_pylist(), batch["words"].to_pylist()
        ):
            if bucket != current_bucket:
                current_bucket, cache = bucket, {}
            words = _decompress_strings(payload).to_pylist()
            for word in set(words).difference(cache):
                cache[word] = np.array(merge_word(word, ranks), "<i4").tobytes()
            tokens.append(
                _compress_strings(pa.array(map(cache.get, words), pa.binary()))
            )
        yield batch.select(["block", "bucket"]).append_column(
            "tokens", pa.array(tokens)
        )


def _assemble_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Restore each block's encoded words to text order and split the token ids by document."""
    for block in (row for batch in batches for row in batch.to_struct_array()):
        bucket_tokens = [
            _decompress_strings(payload) for payload in block["tokens"].as_py() or ()
        ]
        tokens = pa.chunked_array(bucket_tokens, pa.binary()).combine_chunks()
        tokens = tokens.take(
            np.cumsum(_decompress_varints(block["places"].as_py())) % len(tokens)
        )
        word_indices = _decompress_varints(block["positions"].as_py())
        word_counts = block["word_counts"].values.to_numpy()
        word_offsets = lengths_to_offsets(word_counts)
        release_memory()
        for rows in slice_by_size(word_counts, STEP_BYTES // 8):
            offsets = word_offsets[rows.start : rows.stop + 1]
            ordered_tokens = tokens.take(word_indices[offsets[0] : offsets[-1]])
            id_offsets = (
                lengths_to_offsets(byte_lengths(ordered_tokens))[offsets - offsets[0]]
                // 4
            )
            token_ids = to_list_array(
                concat_binary(ordered_tokens).view("<i4"), id_offsets
            )
            yield pa.record_batch(
                {"id": block["ids"].values[rows], "token_ids": token_ids}
            )


def _compress_varints(values: np.ndarray) -> bytes:
    """Compress integers as varints in 7-bit planes, lowest first; bit 8 is the continuation bit."""
    planes = [len(values).to_bytes(4, "little")]
    while len(values):
        has_more = values > 127
        planes.append(
            (values.astype(np.uint8) | has_more.view(np.uint8) << 7).tobytes()
        )
        values = values[has_more] >> 7
    return zstandard.compress(b"".join(planes), 1)


def _decompress_varints(compressed: bytes) -> np.ndarray:
    def decode_planes(planes: np.ndarray, count: int) -> np.ndarray:
        values = np.uint32(planes[:count] & 127)
        has_more = planes[:count] > 127
        if count:
            values[has_more] |= (
                decode_planes(planes[count:], np.count_nonzero(has_more)) << 7
            )
        return values

    data = zstandard.decompress(compressed)
    return decode_planes(
        np.frombuffer(data, np.uint8)[4:], int.from_bytes(data[:4], "little")
    )


def _compress_strings(values: pa.Array) -> bytes:
    lengths = _compress_varints(byte_lengths(values))
    return (
        len(lengths).to_bytes(4, "little")
        + lengths
        + zstandard.compress(concat_binary(values), 9)
    )


def _decompress_strings(compressed: bytes) -> pa.Array:
    data_start = 4 + int.from_bytes(compressed[:4], "little")
    offsets = lengths_to_offsets(_decompress_varints(compressed[4:data_start])).astype(
        np.int32
    )
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(zstandard.decompress(compressed[data_start:])),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
