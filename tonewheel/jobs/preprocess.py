"""Preprocess raw comments and write them partitioned by split."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewheel.functions.expressions import named
from tonewheel.operators import labels
from tonewheel.operators.preprocessing import Preprocessor
from tonewheel.runtime import run_concurrently, spread
from tonewheel.sources import deliveries
from tonewheel.sources.csv_files import HEADER_SET, read_csv, write_csv_by_header
from tonewheel.sources.model_store import save_classes
from tonewheel.sources.tables import store

RESERVED_NAMES = ("", *deliveries.ORIGIN_COLUMNS, HEADER_SET)


def preprocess_table(
    comments: DataFrame,
    preprocessor: Preprocessor,
    output: str,
    column: str = "comment",
) -> DataFrame:
    """Preprocess the comment text and write the ``processed`` table, partitioned by split."""
    return store(preprocessor.transform(comments, column), output, "processed", "split")


def union_deliveries(
    files: deliveries.Deliveries,
    columns: Sequence[str],
    output: str,
    column: str = "comment",
) -> DataFrame:
    """Return the valid records from the delivered files and write the rest to ``rejected``."""
    store(deliveries.get_rejections(files, column), output, "rejected")
    return deliveries.accepted_records(files, columns, column)


def preprocess_deliveries(
    files: deliveries.Deliveries,
    preprocessor: Preprocessor,
    output: str,
    column: str = "comment",
    scratch: str | None = None,
) -> DataFrame:
    """Preprocess delivered CSV files into ``processed`` CSV splits, ``classes`` and ``rejected``.

    Any number of source columns pass through under their normalised names. Each split has one
    directory per column set, so a wide file does not widen the schema of the others. Columns named
    in :data:`RESERVED_NAMES` are prefixed with ``delivered_``.

    Returns the lineage, text and label columns, read back from the output with ``scratch`` as the
    staging directory. Labels are encoded using the classes of the training split.
    """
    core_columns = list(dict.fromkeys([column, "label"]))
    records = spread(
        deliveries.accepted_records(files, core_columns, column, keep_others=True)
    )
    spark = records.sparkSession
    leading_columns = ["file_id", "record_no", *core_columns]
    extras = F.col(deliveries.OTHER_COLUMNS)
    leading_values = F.array(*(named(name).cast("string") for name in leading_columns))
    output_df = preprocessor.transform(records, column).select(
        "split",
        F.concat(
            F.lit(leading_columns),
            F.transform(F.map_keys(extras), _escape_reserved_name),
        ).alias("names"),
        F.concat(leading_values, F.map_values(extras)).alias("values"),
    )

    def write_and_reload() -> DataFrame:
        write_csv_by_header(output_df, output, "processed", "split")
        schema = records.drop(deliveries.OTHER_COLUMNS).schema
        return read_csv(spark, f"{output}/processed", schema, scratch=scratch)

    def fit_classes() -> DataFrame:
        train_df = deliveries.accepted_records(files, ["label"], column).filter(
            "split = 'train'"
        )
        return save_classes(spark, labels.fit_classes(train_df), output)

    tasks = [
        write_and_reload,
        fit_classes,
        lambda: store(deliveries.get_rejections(files, column), output, "rejected"),
    ]
    processed_df, classes, _ = run_concurrently(spark, tasks)
    return labels.encode(processed_df, classes)


def _escape_reserved_name(name: Column) -> Column:
    """Prefix reserved column names, including already prefixed forms to avoid collisions."""
    needs_prefix = name.rlike(rf"\A(?:delivered_)*(?:{'|'.join(RESERVED_NAMES)})\z")
    return F.when(needs_prefix, F.concat(F.lit("delivered_"), name)).otherwise(name)
