"""Lossless CSV readers and writers."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from tonewheel.functions import csv_text
from tonewheel.functions.expressions import collection_literal
from tonewheel.operators.columns import normalized_name
from tonewheel.operators.lookups import lookup_join
from tonewheel.runtime import collect_bounded, make_unique_path
from tonewheel.sources.csv_records import scan_records
from tonewheel.sources.replacing import write_table
from tonewheel.sources.tables import store

HEADER_SET = "header_set"
POSITIONS_PER_ROW = 64
MAX_INFERRED_COLUMNS = 20_000
# Escape quotes by doubling them, treat backslashes as literals and preserve whitespace.
DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    set_aside_in: str | None = None,
    position: str | None = None,
    scratch: str | None = None,
) -> DataFrame:
    """Read CSV files, preserving commas, quotes and line breaks inside quoted fields.

    Files can be any size and are split across tasks. Columns are matched by name, ignoring order,
    case and surrounding whitespace, and are strings unless a schema is given. Empty and missing
    fields are null, ``NA`` stays a string, and ``key=value`` folders become partition columns. If
    ``position`` is set, it names an extra column with the 1-based record number within each file.

    A record with too many fields or an unclosed quote, or a file with duplicate column names,
    raises an error. If ``set_aside_in`` is set, such records are instead written to the
    ``rejected`` table in that folder, with the reason. The result depends on intermediate tables
    in ``scratch``, which defaults to a new folder inside the shared one.
    """
    scratch = scratch or make_unique_path(spark, "csv")
    records = scan_records(spark, path, scratch)
    header = csv_text.fields(F.col("record")).alias("header")
    headers = store(records.headers.select("file_name", header), scratch, "headers")
    schema = schema or _build_schema_from_headers(headers)
    fields = (StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields
    names = [normalized_name(field.name) for field in fields]
    if position and normalized_name(position) in names:
        raise ValueError(f"the files already have a column {position!r}")

    row_weight = 1 + len(names) // POSITIONS_PER_ROW
    rows = lookup_join(
        records.rows, _resolve_column_layouts(headers, names), "file_name", row_weight
    )
    if set_aside_in:
        store(_find_malformed_records(rows), set_aside_in, "rejected")
    elif malformed := _find_malformed_records(rows).drop("content").first():
        raise ValueError(
            f"{malformed.reason} in {malformed.file_name}, record {malformed.record_no}"
        )

    partition_exprs = {
        normalized_name(key): f"folders[{i}]"
        for i, key in enumerate(records.folder_names)
    }

    def extract_field(index: int, field: StructField) -> Column:
        position_expr = f"positions[{index}]"
        fallback = partition_exprs.pop(names[index], "NULL")
        value = F.expr(
            f"IF({position_expr} < 0, {fallback}, get(`values`, {position_expr}))"
        )
        return value.cast(field.dataType).alias(field.name)

    columns = [extract_field(*indexed_field) for indexed_field in enumerate(fields)]
    columns += [F.expr(expr).alias(name) for name, expr in partition_exprs.items()]
    columns += [F.col("record_no").alias(position)] if position else []
    parsed = F.array(csv_text.fields(F.col("record")))
    well_formed = F.filter(parsed, lambda values: F.size(values) <= F.col("width"))
    data_rows = rows.where("record_no > 0 AND is_closed AND NOT clashes")
    return data_rows.withColumn("values", F.explode(well_formed)).select(columns)


def store_csv(df: DataFrame, folder: str, name: str, *partition_by: str) -> DataFrame:
    """Write ``df`` as the CSV table ``name`` in ``folder`` and return the stored table.

    All values round-trip, except that empty strings are read back as null. A rerun replaces only
    this table and archives the previous version under ``_replaced``.
    """
    writer = df.write.partitionBy(*partition_by).options(lineSep="\n", **DIALECT)
    path = write_table(df.sparkSession, writer.csv, folder, name)
    reader = df.sparkSession.read.options(multiLine=True, lineSep="\n", **DIALECT)
    return reader.csv(path, schema=df.schema).to(df.schema.toNullable())


def write_csv_by_header(
    df: DataFrame, folder: str, name: str, *partition_by: str
) -> None:
    """Write per-row ``names`` and ``values`` arrays as CSV, without a shuffle.

    Each distinct header gets a ``header_set=<digest>`` subpartition, so rows are not padded with
    columns from other headers. Any of these folders can be read with :func:`read_csv`.
    """
    keys = [*partition_by, HEADER_SET]
    header, line = (
        csv_text.format_record(F.col(column)) for column in ("names", "values")
    )
    lines = df.select(*partition_by, header.alias("header"), line.alias("line"))
    digest = F.substring(F.sha2("header", 256), 1, 24)
    lines = lines.withColumn(HEADER_SET, F.concat(F.lit("h"), digest))
    schema = lines.select(
        *keys, "line", F.lit(True).alias("is_record")
    ).schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def add_record_flag(rows: pa.Table, is_record: bool) -> list[pa.RecordBatch]:
        columns = [*rows.columns, pa.repeat(is_record, len(rows))]
        return pa.table(columns, schema=arrow_schema).to_batches()

    def add_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add one header for each file that this task will write."""
        seen_keys = set()
        for rows in map(pa.table, batches):
            groups = rows.group_by([*keys, "header"], use_threads=False).aggregate([])
            file_keys = list(zip(*(groups[key].to_pylist() for key in keys)))
            yield from add_record_flag(
                groups.filter([key not in seen_keys for key in file_keys]), False
            )
            yield from add_record_flag(rows.select([*keys, "line"]), True)
            seen_keys.update(file_keys)

    sorted_df = lines.mapInArrow(add_headers, schema).sortWithinPartitions(
        *keys, "is_record"
    )
    writer = (
        sorted_df.drop("is_record")
        .write.partitionBy(*keys)
        .option("maxRecordsPerFile", 0)
    )
    write_table(df.sparkSession, writer.text, folder, name)


def _build_schema_from_headers(headers: DataFrame) -> StructType:
    """Build an all-string schema from the union of the headers, ordered by earliest position."""
    columns = headers.select(F.posexplode("header")).groupBy(
        csv_text.column_name(F.col("col"))
    )
    name = F.max(F.coalesce("col", F.lit(""))).alias("name")
    names_df = (
        columns.agg(F.min("pos").alias("place"), name)
        .orderBy("place", "name")
        .select("name")
    )
    collected = collect_bounded(
        names_df, MAX_INFERRED_COLUMNS, "columns without a schema"
    )
    return StructType(
        [StructField(name, StringType()) for name in collected["name"].to_pylist()]
    )


def _resolve_column_layouts(headers: DataFrame, names: list[str]) -> DataFrame:
    """Return each file's column count, the positions of ``names`` and a duplicate-column flag."""
    requested = collection_literal(names, "array<string>")
    positions = F.transform(
        requested, lambda name: (F.array_position("own", name) - 1).cast("int")
    )
    return headers.withColumn(
        "own", F.transform("header", csv_text.column_name)
    ).select(
        "file_name",
        F.size("own").alias("width"),
        positions.alias("positions"),
        (F.size(F.array_distinct("own")) < F.size("own")).alias("clashes"),
    )


def _find_malformed_records(df: DataFrame) -> DataFrame:
    reason = (
        F.when(~F.col("is_closed"), "unclosed_quote")
        .when(F.col("clashes"), "header_clash")
        .when(csv_text.field_count(F.col("record")) > F.col("width"), "too_many_fields")
    )
    validated = df.select("file_name", "record_no", reason, "record")
    return validated.toDF("file_name", "record_no", "reason", "content").where(
        "reason IS NOT NULL"
    )
