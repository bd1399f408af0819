"""Reading and validating delivered CSV files, each with its own header.

A deliveries table has one whole file per row: ``file_id``, ``split``, ``file_name`` and
``csv_text``. Files are processed independently, so no shuffle is needed and an invalid file does
not block the others. Where supported, passing ``None`` as ``text_column`` makes the text column
optional.

Use :func:`scan_deliveries` for files that may be too large for a single row. Their headers are
validated by the same rules, and the results are joined to records distributed across tasks.
"""

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewheel.functions import csv_text
from tonewheel.functions.expressions import collection_literal
from tonewheel.operators.lookups import lookup_join
from tonewheel.runtime import run_concurrently
from tonewheel.sources.csv_records import scan_records
from tonewheel.sources.tables import store

DELIVERY_SCHEMA = "file_id bigint, split string, file_name string, csv_text string"
ORIGIN_COLUMNS = ("file_id", "record_no", "split")
FALLBACK_TEXT_COLUMN = "text"
OTHER_COLUMNS = "other_columns"
HEADER_BYTES_PER_ROW = 128


class ScannedDeliveries(NamedTuple):
    """Delivered files of any size, split into records.

    ``headers`` is a deliveries table whose ``csv_text`` contains only the header, and
    ``header_bytes`` is the size of the longest header. ``records`` contains every record, with the
    header as record 0. In both tables, ``source`` identifies the split and file.
    """

    headers: DataFrame
    records: DataFrame
    header_bytes: int

    def records_with(self, files: DataFrame, *columns: str) -> DataFrame:
        """Join the records to ``columns`` of a per-file table derived from the headers."""
        row_weight = 1 + self.header_bytes // HEADER_BYTES_PER_ROW
        return lookup_join(
            self.records, files.select("source", *columns), "source", row_weight
        )


Deliveries = DataFrame | ScannedDeliveries


def read_deliveries(
    spark: SparkSession, path: str, split: str, stream: bool = False
) -> DataFrame:
    """Read each UTF-8 file under ``path`` as one delivery for ``split``, as a batch or stream."""
    reader = spark.readStream if stream else spark.read
    return reader.text(path, wholetext=True).select(
        F.xxhash64("_metadata.file_path").alias("file_id"),
        F.lit(split).alias("split"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("value").alias("csv_text"),
    )


def scan_deliveries(
    spark: SparkSession, paths: Mapping[str, str], scratch: str
) -> ScannedDeliveries:
    """Read the UTF-8 files under each split's path, distributing large files across tasks.

    File IDs match those assigned by :func:`read_deliveries`. The result depends on intermediate
    tables in ``scratch``.
    """

    def scan_split(split_no: int, split: str) -> tuple[DataFrame, DataFrame]:
        scanned = scan_records(spark, paths[split], f"{scratch}/{split_no}")
        path = F.col("file_name")
        origin_cols = (
            F.struct(F.lit(split_no).alias("split_no"), path).alias("source"),
            F.xxhash64(path).alias("file_id"),
            F.lit(split).alias("split"),
            F.substring_index(path, "/", -1).alias("file_name"),
        )
        headers_df = scanned.headers.select(
            *origin_cols, F.col("record").alias("csv_text")
        )
        blank_df = scanned.blank_files.select(*origin_cols, F.lit(""))
        return headers_df.union(blank_df), scanned.rows.select(
            *origin_cols, "record_no", "record", "is_closed"
        )

    splits = run_concurrently(
        spark, (partial(scan_split, *args) for args in enumerate(paths))
    )
    headers, records = (reduce(DataFrame.union, dfs) for dfs in zip(*splits))
    headers = store(headers, scratch, "headers")
    (max_header_bytes,) = headers.agg(F.max(F.octet_length("csv_text"))).first()
    return ScannedDeliveries(headers, records, max_header_bytes or 0)


def scan_fields(files: DataFrame) -> DataFrame:
    """Return one row per field of each data record, with 1-based record and field numbers."""
    records = _explode_records(files, "file_id")
    fields = records.select(
        "file_id", "record_no", F.posexplode(csv_text.fields(F.col("record")))
    )
    return fields.select(
        "file_id",
        "record_no",
        (F.col("pos") + 1).alias("field_no"),
        F.col("col").alias("field_value"),
    )


def scan_headers(files: DataFrame) -> DataFrame:
    """Return one row per header field, with its normalised name and a duplicate-name flag."""
    fields = _with_headers(files).select(
        "file_id", "names", F.posexplode_outer("header")
    )
    name = F.col("names")[F.col("pos")]
    return fields.filter(F.col("pos").isNotNull()).select(
        "file_id",
        (F.col("pos") + 1).alias("field_no"),
        F.coalesce("col", F.lit("")).alias("raw_name"),
        name.alias("column_name"),
        (F.size("names") - F.size(F.array_remove("names", name)) > 1).alias("clashes"),
    )


def validate_deliveries(files: DataFrame, text_column: str = "comment") -> DataFrame:
    """Return each file's validation status, text column and record counts.

    ``status`` is ``empty``, ``header_clash``, ``no_text_column`` or ``ok``. ``short_count`` and
    ``long_count`` count the records with too few and too many fields.
    """
    field_count_diffs = F.transform(
        csv_text.body_records(F.col("csv_text")),
        lambda record: csv_text.field_count(record) - F.size("names"),
    )
    return (
        _with_status(files, text_column)
        .withColumn("surplus", field_count_diffs)
        .select(
            "file_id",
            "status",
            F.when(F.col("status") == "ok", F.col("text_source")).alias("text_column"),
            F.size("surplus").cast("bigint").alias("record_count"),
            F.size(F.filter("surplus", lambda n: n < 0))
            .cast("bigint")
            .alias("short_count"),
            F.size(F.filter("surplus", lambda n: n > 0))
            .cast("bigint")
            .alias("long_count"),
        )
    )


def accepted_records(
    files: Deliveries,
    columns: Sequence[str],
    text_column: str | None = "comment",
    keep_others: bool = False,
) -> DataFrame:
    """Union the records of valid files by column name, dropping records with too many fields.

    Columns missing from a file or a short record are null. A file without ``text_column`` falls
    back to its ``text`` column. With ``keep_others``, the ``other_columns`` map holds the file's
    remaining columns, sorted by name. A requested column is prefixed with ``delivered_`` if its
    name is empty or collides with that map or one of :data:`ORIGIN_COLUMNS`.
    """

    def find_position(name: Column) -> Column:
        source_name = F.when(name == text_column, F.col("text_source")).otherwise(name)
        return (F.array_position("names", source_name) - 1).cast("int")

    def resolve_output_name(name: str) -> str:
        if name and name not in (*ORIGIN_COLUMNS, OTHER_COLUMNS):
            return name
        while name in columns:
            name = f"delivered_{name}"
        return name

    is_scanned = isinstance(files, ScannedDeliveries)
    layout_df = _with_status(
        files.headers if is_scanned else files, text_column
    ).withColumns(
        {
            "positions": F.transform(
                collection_literal(list(columns), "array<string>"), find_position
            ),
            "width": F.size("names"),
            "csv_text": F.when(F.col("status") == "ok", F.col("csv_text")),
        }
    )
    indexed_names = F.transform(
        "names", lambda name, position: F.struct(name, position)
    )
    other_positions = F.map_filter(
        F.map_from_entries(
            F.when(F.col("status") == "ok", F.sort_array(indexed_names))
        ),
        lambda _, position: ~F.array_contains("positions", position),
    )
    layout_df = layout_df.withColumn("others", other_positions)
    layout_cols = ("positions", "width", "others")
    if is_scanned:
        records = files.records_with(layout_df, "status", *layout_cols)
        records = records.filter("status = 'ok' AND record_no > 0 AND is_closed")
    else:
        records = _explode_records(layout_df, "file_id", "split", *layout_cols)
    other_values = F.transform_values(
        "others", lambda _, position: F.get("values", position)
    )
    parsed = F.array(csv_text.fields(F.col("record")))
    well_formed = F.filter(parsed, lambda values: F.size(values) <= F.col("width"))
    return records.withColumn("values", F.explode(well_formed)).select(
        *ORIGIN_COLUMNS,
        *(
            F.get("values", F.col("positions")[index]).alias(resolve_output_name(name))
            for index, name in enumerate(columns)
        ),
        *([other_values.alias(OTHER_COLUMNS)] if keep_others else []),
    )


def get_rejections(files: Deliveries, text_column: str | None = "comment") -> DataFrame:
    """Return the data dropped by :func:`accepted_records`, with a ``reason`` and the raw text.

    An invalid file produces one row with a null ``record_no``. For :class:`ScannedDeliveries`,
    whose files may not fit in a row, it produces one row per record, and an unclosed quote rejects
    the rest of its file as ``unclosed_quote``.
    """
    if isinstance(files, ScannedDeliveries):
        return _get_rejected_records(files, text_column)

    def build_rejection(record_no: Column, reason: Column, content: Column) -> Column:
        return F.struct(
            record_no.cast("int").alias("record_no"),
            reason.alias("reason"),
            content.alias("content"),
        )

    records = F.transform(
        csv_text.body_records(F.col("csv_text")),
        lambda record, index: build_rejection(
            index + 1, F.lit("too_many_fields"), record
        ),
    )
    long_records = F.filter(
        records, lambda r: csv_text.field_count(r["content"]) > F.size("names")
    )
    file_rejection = F.array(
        build_rejection(F.lit(None), F.col("status"), F.col("csv_text"))
    )
    return _with_status(files, text_column).select(
        "file_id",
        "split",
        "file_name",
        F.inline(
            F.when(F.col("status") == "ok", long_records).otherwise(file_rejection)
        ),
    )


def _get_rejected_records(
    files: ScannedDeliveries, text_column: str | None
) -> DataFrame:
    validated = _with_status(files.headers, text_column).withColumn(
        "width", F.size("names")
    )
    reason = (
        F.when(~F.col("is_closed"), "unclosed_quote")
        .when(F.col("status") != "ok", F.col("status"))
        .when(csv_text.field_count(F.col("record")) > F.col("width"), "too_many_fields")
    )
    origin_cols = ("file_id", "split", "file_name")
    records = files.records_with(validated, "status", "width").select(
        *origin_cols,
        "record_no",
        reason.alias("reason"),
        F.col("record").alias("content"),
    )
    empty_files = validated.filter("status = 'empty'").select(
        *origin_cols, F.lit(None), "status", "csv_text"
    )
    return records.filter("reason IS NOT NULL").union(empty_files)


def _with_headers(files: DataFrame) -> DataFrame:
    """Add the ``header`` fields and their normalised ``names``; both are null for an empty file."""
    header = F.col("header")
    return (
        files.withColumn("header", csv_text.header_record(F.col("csv_text")))
        .withColumn("header", F.when(header != "", csv_text.fields(header)))
        .withColumn("names", F.transform("header", csv_text.column_name))
    )


def _with_status(files: DataFrame, text_column: str | None) -> DataFrame:
    """Add the resolved text column name (``text_source``) and the validation ``status``."""
    candidates = F.lit([text_column, FALLBACK_TEXT_COLUMN])
    status = (
        F.when(F.col("names").isNull(), "empty")
        .when(F.size(F.array_distinct("names")) < F.size("names"), "header_clash")
        .when(
            F.col("text_source").isNull() & (text_column is not None), "no_text_column"
        )
        .otherwise("ok")
    )
    return (
        _with_headers(files)
        .withColumn("text_source", F.get(F.array_intersect(candidates, "names"), 0))
        .withColumn("status", status)
    )


def _explode_records(files: DataFrame, *passthrough_cols: str) -> DataFrame:
    records = files.select(
        *passthrough_cols, F.posexplode(csv_text.body_records(F.col("csv_text")))
    )
    return records.select(
        *passthrough_cols,
        (F.col("pos") + 1).alias("record_no"),
        F.col("col").alias("record"),
    )
