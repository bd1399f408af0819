"""Label indexing: fit, encode and decode class labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewheel.functions.scores import class_index
from tonewheel.operators.lookups import lookup_join
from tonewheel.operators.ranking import add_row_positions
from tonewheel.runtime import collect_bounded

MAX_CLASSES = 1_000


def fit_classes(train_df: DataFrame) -> DataFrame:
    """Assign a zero-based index to each distinct non-null label, in code-point order."""
    labels_df = train_df.select("label").filter(F.col("label").isNotNull()).distinct()
    indexed_df = add_row_positions(labels_df, ["label"])
    return indexed_df.select(
        "label", F.col("position").cast("int").alias("label_index")
    )


def class_names(classes_df: DataFrame) -> tuple[str, ...]:
    """Collect the class names, ordered by ``label_index``."""
    rows = collect_bounded(classes_df, MAX_CLASSES, "classes").sort_by("label_index")
    return tuple(rows["label"].to_pylist())


def encode(df: DataFrame, classes_df: DataFrame, strict: bool = False) -> DataFrame:
    """Add each label's ``label_index`` and a ``status``: ``ok``, ``missing`` or ``unseen``.

    In ``strict`` mode an unseen label fails the job instead.
    """
    is_unseen = F.col("label").isNotNull() & F.col("label_index").isNull()
    encoded_df = lookup_join(df, classes_df, "label")
    if strict:
        message = F.concat(F.lit("unseen label: "), "label")
        encoded_df = encoded_df.filter(F.assert_true(~is_unseen, message).isNull())
    status = (
        F.when(F.col("label").isNull(), "missing")
        .when(is_unseen, "unseen")
        .otherwise("ok")
    )
    return encoded_df.withColumn("status", status)


def decode(df: DataFrame, classes_df: DataFrame) -> DataFrame:
    """Look up the class name for each ``label_index`` and add it as ``decoded_label``."""
    return lookup_join(
        df, classes_df.withColumnRenamed("label", "decoded_label"), "label_index"
    )


def labelled(df: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Keep the rows whose label is exactly one of ``classes`` and add its ``label_index``."""
    valid_df = df.filter(F.col("label").isin(*classes))
    return valid_df.withColumn("label_index", class_index(F.col("label"), classes))


def set_aside(df: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Count the rows that :func:`labelled` drops, by ``reason``: ``missing`` or ``unseen``."""
    label = F.col("label")
    reason = F.when(label.isNull(), "missing").otherwise("unseen").alias("reason")
    dropped_df = df.filter(label.isNull() | ~label.isin(*classes))
    return dropped_df.groupBy(reason).agg(F.count("*").alias("row_count"))
