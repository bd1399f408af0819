"""Deterministic sharded WARC writer and the corresponding archive reader.

Records are range-partitioned and sorted by URL and id. Spark's range partitioner samples
differently on every run, so shard boundaries come from a hash-based sample instead. Each record is
a gzip member, and a shard rolls over to a new file when the next would exceed the size limit.

Each task writes to a unique temporary file and renames it on completion. A retry writes the same
bytes to the same final path, so writes are idempotent. The manifest is written last and is the
source of truth for readers.
"""

import gzip
import hashlib
import math
import re
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from itertools import count, groupby

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tonewheel.functions.expressions import named, uniform
from tonewheel.llm.batches import split_batches_by_bytes
from tonewheel.llm.columns import text_or_empty, join_lookup_row
from tonewheel.llm.warc_records import (
    Page,
    build_info_record,
    build_page_record,
    read_pages,
)
from tonewheel.runtime import (
    collect_bounded,
    resolve_hadoop_path,
    materialize,
    repartition_across_cores,
)
from tonewheel.sources.tables import read_or_empty

MAX_SHARDS = 20_000
SAMPLES_PER_SHARD = 16
# Approximate header size per record, so that empty pages also count toward the shard size.
HEADER_BYTES = 500
BATCH_BYTES = 4 * 2**20
GZIP_WBITS = 31
# File system schemes that tasks can open through Arrow.
SCHEMES = ("abfs", "abfss", "file", "gs", "hdfs", "s3", "s3a", "s3n")
MANIFEST_SCHEMA = (
    "file string, shard bigint, records bigint, bytes bigint, sha256 string"
)
PAGE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
        "file": pa.string(),
    }
)


def write_archive(
    pages: DataFrame,
    folder: str,
    date: str = "1970-01-01T00:00:00Z",
    id_column: str = "page_id",
    url_column: str = "url",
    column: str = "html",
    min_revisit_bytes: int = 100,
    shard_bytes: int = 32 * 2**20,
    file_bytes: int = 2**30,
    compression_level: int = 4,
) -> DataFrame:
    """Write one WARC record per row to ``folder`` and return the file manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the smallest id is
    written as a response and the rest as revisits. Each shard holds about ``shard_bytes`` of pages,
    or more if the shard count would exceed ``MAX_SHARDS``. Files stay within ``file_bytes`` unless
    a single record is larger.

    ``folder`` is resolved as Spark resolves it, including the default file system and mount points.
    The call fails fast if it already contains an archive or its scheme is not in ``SCHEMES``.

    Null text is written as an empty payload, and a null URL or id reads back as null. Whitespace
    and control characters in URLs are percent-encoded. Rows that tie for the smallest id are all
    responses, and revisits never refer to a row with a null id. Other columns are dropped, and
    empty input produces an empty manifest.
    """
    spark = pages.sparkSession
    if read_or_empty(spark, f"{folder}/manifest", MANIFEST_SCHEMA).inputFiles():
        raise FileExistsError(f"{folder} already holds an archive")
    file_system, path = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    folder_uri = _resolve_folder_uri(spark, folder)
    payload = text_or_empty(column).cast("binary")
    rows = pages.select(
        named(id_column).cast("bigint").alias("page_id"),
        named(url_column).alias("url"),
        F.unhex(F.sha2(payload, 256)).alias("digest"),
        F.length(payload).alias("size"),
        payload.alias("payload"),
    )
    index = materialize(rows.drop("payload"))
    boundaries = spark.sparkContext.broadcast(
        _sample_shard_boundaries(index, shard_bytes)
    )

    def compress_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "payload", BATCH_BYTES):
            shards, members = [], []
            for row in batch.to_pylist():
                page = Page(row["page_id"], row["url"], row["digest"])
                original = row["original"] and Page(
                    **row["original"], digest=page.digest
                )
                record = build_page_record(
                    page, row["size"], row["payload"], original, date
                )
                shards.append(
                    bisect_right(boundaries.value, _sort_key(page.url, page.page_id))
                )
                members.append(zlib.compress(record, compression_level, GZIP_WBITS))
            keys = batch.select(["url", "page_id", "digest"]).append_column(
                "shard", shards
            )
            yield keys.append_column("member", pa.array(members))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            row for batch in batches for row in zip(batch["shard"], batch["member"])
        )
        for shard, shard_records in groupby(records, lambda row: row[0].as_py()):
            members = (member.as_py() for _, member in shard_records)
            manifest_rows = _write_shard(folder_uri, shard, members, file_bytes, date)
            yield pa.RecordBatch.from_pylist(list(manifest_rows))

    compressed_df = _deduplicate_payloads(rows, index, min_revisit_bytes).mapInArrow(
        compress_records,
        "url string, page_id bigint, digest binary, shard bigint, member binary",
    )
    manifest = (
        compressed_df.repartitionById(
            len(boundaries.value) + 1, F.col("shard").cast("int")
        )
        .sortWithinPartitions("shard", "url", "page_id", "digest")
        .select("shard", "member")
        .mapInArrow(write_partition, MANIFEST_SCHEMA)
    )
    materialize(manifest).coalesce(1).write.mode("append").parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive as one ``PAGE_SCHEMA`` row per page; revisits have a null ``payload``.

    Fails on a missing manifest or file, a digest mismatch or a record count mismatch.
    """
    manifest = spark.read.parquet(f"{folder}/manifest")
    folder_uri = _resolve_folder_uri(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (row for batch in batches for row in batch.to_pylist()):
            yield from _read_file(folder_uri, entry["file"], entry["records"])

    return repartition_across_cores(manifest).mapInArrow(
        read_partition, from_arrow_schema(PAGE_SCHEMA)
    )


def _sort_key(url: str | None, page_id: int | None) -> tuple:
    """Return a sort key that matches Spark's ordering: by code point, with nulls first."""
    return url is not None, url or "", page_id is not None, page_id or 0


def _sample_shard_boundaries(index: DataFrame, shard_bytes: int) -> list[tuple]:
    """Return shard start keys, estimated from a hash-based sample of pages weighted by size."""
    weight = F.col("size").cast("bigint") + HEADER_BYTES
    total_bytes = index.agg(F.sum(weight)).first()[0] or 0
    bytes_per_sample = (
        max(shard_bytes, math.ceil(total_bytes / MAX_SHARDS)) / SAMPLES_PER_SHARD
    )
    sampled_df = index.where(uniform(0, "url", "page_id") * bytes_per_sample < weight)
    limit = 2 * MAX_SHARDS * SAMPLES_PER_SHARD
    sample = collect_bounded(
        sampled_df.select("url", "page_id").distinct(), limit, "sampled pages"
    )
    keys = sorted(_sort_key(**row) for row in sample.to_pylist())
    return keys[SAMPLES_PER_SHARD::SAMPLES_PER_SHARD]


def _deduplicate_payloads(
    rows: DataFrame, index: DataFrame, min_bytes: int
) -> DataFrame:
    """Replace each duplicate payload with a reference to its ``original`` page."""
    first_page = F.min(F.when(F.isnotnull("page_id"), F.struct("page_id", "url")))
    duplicates = materialize(
        index.where(F.col("size") >= min_bytes)
        .groupBy(F.col("digest").alias("key"))
        .agg(first_page.alias("first"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    # Estimate the lookup size in rows, counting every 64 URL bytes as one extra row.
    size = duplicates.agg(
        F.count("*") + F.sum(F.octet_length("first.url")) / 64
    ).first()[0]
    joined_df = join_lookup_row(
        rows, "found", F.col("digest"), duplicates, size or duplicates.count()
    )
    is_revisit = F.expr(
        "found.first IS NOT NULL AND NOT page_id <=> found.first.page_id"
    )
    return joined_df.withColumns(
        {
            "original": F.when(is_revisit, F.col("found.first")),
            "payload": F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")),
        }
    ).drop("found")


def _resolve_folder_uri(spark: SparkSession, folder: str) -> str:
    """Resolve an existing folder through Hadoop to a URI that tasks can open."""
    file_system, path = resolve_hadoop_path(spark, folder)
    uri = file_system.resolvePath(path).toUri()
    if uri.getScheme() not in SCHEMES:
        raise ValueError(
            f"tasks cannot open {uri}: an archive must lie on one of {SCHEMES}"
        )
    return uri.toASCIIString()


def _get_file_system(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))


def _write_shard(
    folder: str, shard: int, members: Iterator[bytes], file_bytes: int, date: str
) -> Iterator[dict]:
    """Write a shard's records, rolling files by size, and yield one manifest row per file."""
    file_system, root = _get_file_system(folder)
    file_system.create_dir(root)
    member = next(members, None)
    for file_index in count():
        if member is None:
            return
        name = f"pages-{shard:05}-{file_index:05}.warc.gz"
        temp_path = f"{root}/.{name}.{uuid.uuid4().hex}.open"
        info_member = zlib.compress(build_info_record(name, date), wbits=GZIP_WBITS)
        checksum = hashlib.sha256(info_member)
        size = len(info_member)
        record_count = 0
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as stream:
            stream.write(info_member)
            while member is not None and (
                not record_count or size + len(member) <= file_bytes
            ):
                stream.write(member)
                checksum.update(member)
                size, record_count, member = (
                    size + len(member),
                    record_count + 1,
                    next(members, None),
                )
        file_system.move(temp_path, f"{root}/{name}")
        file_stats = {
            "records": record_count,
            "bytes": size,
            "sha256": checksum.hexdigest(),
        }
        yield {"file": name, "shard": shard, **file_stats}


def _read_file(folder: str, name: str, expected_count: int) -> Iterator[pa.RecordBatch]:
    file_system, root = _get_file_system(folder)
    buffer, buffered_bytes, page_count = [], 0, 0
    with file_system.open_input_stream(f"{root}/{name}", compression=None) as stream:
        for page_count, page in enumerate(read_pages(gzip.open(stream)), 1):
            buffer.append(page | {"file": name})
            buffered_bytes += HEADER_BYTES + page["payload_bytes"]
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, PAGE_SCHEMA)
                buffer, buffered_bytes = [], 0
    if page_count != expected_count:
        raise ValueError(
            f"{name} holds {page_count} pages, but the manifest lists {expected_count}"
        )
    yield pa.RecordBatch.from_pylist(buffer, PAGE_SCHEMA)
