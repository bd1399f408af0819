"""Ingest one CSV file or directory per split into a partitioned table."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tonewheel.functions.expressions import named
from tonewheel.operators import columns
from tonewheel.runtime import run_concurrently, scratch_folder
from tonewheel.sources.csv_files import read_csv
from tonewheel.sources.tables import store


def read_splits(
    spark: SparkSession,
    paths: Mapping[str, str],
    output: str,
    scratch: str,
    position: str | None = None,
) -> dict[str, DataFrame]:
    """Read each split, normalise its column names and quarantine bad input under ``unread``."""

    def read_split(split: str) -> DataFrame:
        quarantine_dir = f"{output}/unread/{split}"
        temp_dir = f"{scratch}/{split}"
        df = read_csv(
            spark,
            paths[split],
            set_aside_in=quarantine_dir,
            position=position,
            scratch=temp_dir,
        )
        return columns.normalize_column_names(df)

    return dict(
        zip(
            paths,
            run_concurrently(spark, (partial(read_split, split) for split in paths)),
        )
    )


def ingest_splits(
    spark: SparkSession,
    paths: Mapping[str, str],
    output: str,
    column_types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Ingest CSV files of any size into the ``comments`` table, partitioned by split.

    Every split must have a text column. ``record_no`` is a record's 1-based position in its file.
    Values are kept as unmodified strings unless their column is listed in ``column_types``.
    Rerunning the job overwrites the table.
    """
    with scratch_folder(spark, "csv") as scratch:
        splits = read_splits(spark, paths, output, scratch, position="record_no")
        for df in splits.values():
            columns.find_text_column(df)
        casts = {
            name: named(name).cast(dtype)
            for name, dtype in (column_types or {}).items()
        }
        return store(
            columns.union_splits(splits).withColumns(casts), output, "comments", "split"
        )
