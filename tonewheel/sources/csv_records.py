"""Parallel splitting of CSV files of any size into numbered records.

Spark's text source splits a file into blocks of whole lines. A task cannot know whether its block
starts inside a quoted field, so it parses the block from both initial quote states, tracking for
each how many records start and whether a quote is open at the end. A prefix scan over these
summaries then resolves each block's actual initial state and record offset.

The files are read once, and only the few records that span multiple fragments are shuffled.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonewheel.functions import csv_text
from tonewheel.functions.expressions import named
from tonewheel.operators.lookups import lookup_join
from tonewheel.sources.tables import store

# Each block is parsed from both initial states: outside quotes and inside quotes.
PARSE_STATES = ("plain", "quoted")
PARSE_STATE_FIELDS = {
    "records": "bigint",
    "begins_open": "boolean",
    "ends_open": "boolean",
}
LINE_ENDS = ("\n", "\r\n", "\r")


class CsvRecords(NamedTuple):
    """Rows of ``file_name``, ``folders``, ``record_no``, ``record`` and ``is_closed``.

    Record 0 of each file is its header, and ``headers`` gives fast access to just those records.
    ``folders`` holds the values of the partition columns in ``folder_names``. An unclosed quote
    turns the rest of the file into one record that may not fit in memory, so it is returned in
    fragments with ``is_closed`` false. ``blank_files`` lists the ``file_name`` of each file that
    contains only empty lines.
    """

    rows: DataFrame
    headers: DataFrame
    folder_names: list[str]
    blank_files: DataFrame


def scan_records(spark: SparkSession, path: str, scratch: str) -> CsvRecords:
    """Read the UTF-8 files under ``path``. The result depends on tables written to ``scratch``.

    LF, CRLF or CR ends a record, and empty lines are skipped. Quoted line breaks are preserved.
    """
    text_df = spark.read.text(path, lineSep="\n")
    # Materialize the scan: block boundaries depend on the core count and could change on a rescan.
    fragments = store(_pieces(text_df), scratch, "pieces")
    parse_state = F.when(F.col("begins_quoted"), F.col("quoted")).otherwise(
        F.col("plain")
    )
    record_no = F.col("records_before") + parse_state["records"] - 1
    numbered = lookup_join(
        fragments, _resolve_block_starts(fragments), "block"
    ).withColumns(
        {
            "file_name": F.col("block.file_name"),
            "record_no": record_no,
            "is_closed": ~record_no.eqNullSafe(F.col("unclosed_record")),
        }
    )
    keys = ("file_name", "folders", "record_no", "is_closed")
    is_partial = parse_state["begins_open"] | parse_state["ends_open"]
    sorted_texts = F.sort_array(
        F.collect_list(F.struct("block.start", "line_no", "text"))
    )["text"]
    partials = numbered.filter(is_partial & F.col("is_closed")).groupBy(*keys)
    merged = store(
        partials.agg(F.array_join(sorted_texts, "").alias("text")), scratch, "mended"
    )
    unmerged = numbered.filter(
        ~F.col("is_closed") | ~(is_partial | F.col("text").isin(*LINE_ENDS))
    )

    def union_with_merged(df: DataFrame) -> DataFrame:
        record = F.when(F.col("is_closed"), F.btrim("text", F.lit("\r\n"))).otherwise(
            F.col("text")
        )
        return (
            df.select(merged.columns)
            .union(merged)
            .select(*keys, record.alias("record"))
        )

    headers = union_with_merged(unmerged.filter("plain.records = 1")).filter(
        "record_no = 0 AND is_closed"
    )
    files = fragments.groupBy("block.file_name").agg(
        F.max("plain.records").alias("records")
    )
    blank_files = files.filter("records = 0").select("file_name")
    return CsvRecords(
        union_with_merged(unmerged), headers, text_df.columns[1:], blank_files
    )


def _pieces(text_df: DataFrame) -> DataFrame:
    """Group lines into record fragments and attach the parse result for each initial quote state.

    Lines are concatenated only if they belong to the same record under both states.
    """
    block = F.expr(
        "struct(_metadata.file_path AS file_name, _metadata.file_block_start AS start)"
    )
    partition_values = F.array(
        *(named(name).cast("string") for name in text_df.columns[1:])
    )
    terminated = F.concat("value", F.lit("\n"))
    line = F.col("text")
    split_on_cr = F.when(
        F.col("value").rlike(r"\r(?!\z)"), F.split(terminated, r"(?<=\r)(?!\n)")
    )
    lines = text_df.select(
        block.alias("block"),
        partition_values.cast("array<string>").alias("folders"),
        F.explode(split_on_cr.otherwise(F.array(terminated))).alias("text"),
    )
    transitions = {
        name: csv_text.leaves_quote_open(line, name == "quoted")
        for name in PARSE_STATES
    }
    state_ddl = ", ".join(map(": ".join, PARSE_STATE_FIELDS.items()))
    return lines.withColumns(
        transitions | {"is_blank": line.isin(*LINE_ENDS)}
    ).mapInArrow(
        _scan_both_quote_states,
        "block struct<file_name: string, start: bigint>, folders array<string>, line_no bigint, "
        f"text string, plain struct<{state_ddl}>, quoted struct<{state_ddl}>",
    )


def _scan_both_quote_states(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    block = None
    for lines in _split_batches_by_block(batches):
        if lines["block"][0] != block:
            block, line_no = lines["block"][0], 0
            was_open = np.array([[False], [True]])
            prev_counts = np.zeros((2, 1), np.int64)
        opens_quote, stays_open, is_blank = (
            np.asarray(lines[name]) for name in (*PARSE_STATES, "is_blank")
        )
        # Each line preserves, toggles or resets the quote state, so the current state follows from
        # the parity of the toggles since the last reset.
        toggles = np.append(0, np.cumsum(opens_quote))
        last_reset = np.maximum.accumulate(
            np.where(opens_quote == stays_open, np.arange(len(lines)), -1)
        )
        ends_open = (
            toggles[1:] - np.where(last_reset < 0, was_open, toggles[last_reset])
        ) % 2 == 1
        begins_open = np.hstack([was_open, ends_open[:, :-1]])
        record_counts = prev_counts + np.cumsum(~begins_open & ~is_blank, axis=1)

        bounds = np.union1d(
            np.flatnonzero(~begins_open.all(axis=0)), [0, len(lines)]
        ).astype(np.int32)
        starts, ends = bounds[:-1], bounds[1:] - 1
        grouped = pa.ListArray.from_arrays(bounds, lines["text"].cast(pa.string()))
        columns = {name: lines[name].take(starts) for name in ("block", "folders")}
        columns |= {
            "line_no": np.int64(line_no) + starts,
            "text": pc.binary_join(grouped, ""),
        }
        for name, *fields in zip(
            PARSE_STATES,
            record_counts[:, ends],
            begins_open[:, starts],
            ends_open[:, ends],
        ):
            columns[name] = pa.StructArray.from_arrays(fields, list(PARSE_STATE_FIELDS))
        yield pa.record_batch(columns)
        was_open = ends_open[:, -1:]
        prev_counts = record_counts[:, -1:]
        line_no = line_no + len(lines)


def _split_batches_by_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        run_ends = (
            pc.run_end_encode(field).run_ends for field in batch["block"].flatten()
        )
        bounds = np.unique(np.concatenate([[0], *run_ends]))
        yield from (batch[start:stop] for start, stop in zip(bounds, bounds[1:]))


def _resolve_block_starts(fragments: DataFrame) -> DataFrame:
    """Resolve each block's initial quote state, record offset and its file's unclosed record."""
    blocks = fragments.groupBy("block").agg(
        *(F.max(f"{name}.records").alias(f"{name}_records") for name in PARSE_STATES),
        *(
            F.max_by(f"{name}.ends_open", "line_no").alias(f"{name}_open")
            for name in PARSE_STATES
        ),
    )
    file_window = Window.partitionBy("block.file_name").orderBy("block.start")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def aggregate_preceding(aggregate: Column) -> Column:
        return F.coalesce(aggregate.over(preceding_window), F.lit(0))

    def select_by_state(suffix: str) -> Column:
        plain, quoted = (F.col(f"{name}_{suffix}") for name in PARSE_STATES)
        return F.when(F.col("begins_quoted"), quoted).otherwise(plain)

    toggles_at_reset = F.when(
        F.col("plain_open") == F.col("quoted_open"), F.col("flips")
    )
    last_record = F.sum(select_by_state("records")).over(full_window) - 1
    return (
        blocks.withColumn(
            "flips", aggregate_preceding(F.sum(F.col("plain_open").cast("int")))
        )
        .withColumn(
            "begins_quoted",
            (F.col("flips") - aggregate_preceding(F.last(toggles_at_reset, True))) % 2
            == 1,
        )
        .select(
            "block",
            "begins_quoted",
            aggregate_preceding(F.sum(select_by_state("records"))).alias(
                "records_before"
            ),
            F.when(
                F.last(select_by_state("open")).over(full_window), last_record
            ).alias("unclosed_record"),
        )
    )
