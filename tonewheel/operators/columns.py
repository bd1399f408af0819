"""Helpers to normalize, validate, select and union the columns of comment tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewheel.functions.characters import has_content

# Candidate text column names, in order of preference.
TEXT_COLUMNS = ("comment", "text")


def normalized_name(name: str) -> str:
    """Trim and lowercase a column name and replace spaces with underscores."""
    return name.strip().lower().replace(" ", "_")


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename every column with :func:`normalized_name`, raising ``ValueError`` on collisions."""
    names = list(map(normalized_name, df.columns))
    duplicates = sorted({name for name in names if names.count(name) > 1})
    if duplicates:
        raise ValueError(f"several columns would be named {duplicates}")
    return df.toDF(*names)


def require_columns(df: DataFrame, *names: str) -> None:
    """Raise ``ValueError`` if any of the named columns is missing."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(f"missing columns {missing}; the table has {df.columns}")


def find_text_column(df: DataFrame) -> str:
    """Return the first of :data:`TEXT_COLUMNS` present in the DataFrame."""
    for name in TEXT_COLUMNS:
        if name in df.columns:
            return name
    raise ValueError(
        f"no text column: expected one of {TEXT_COLUMNS}, found {df.columns}"
    )


def select_text_and_label(df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Select ``passthrough_columns``, followed by ``text`` and ``label`` cast to string."""
    text = F.col(find_text_column(df)).cast("string").alias("text")
    return df.select(*passthrough_columns, text, F.col("label").cast("string"))


def drop_blank(df: DataFrame, column: str) -> DataFrame:
    """Drop rows whose text is null, empty or only whitespace."""
    return df.filter(has_content(F.col(column)))


def union_splits(splits: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and tagging rows with their ``split``."""
    tagged_dfs = (df.withColumn("split", F.lit(name)) for name, df in splits.items())
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )
