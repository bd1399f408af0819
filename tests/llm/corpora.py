"""Synthetic documents for tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "no break space \x1cfile\x85next",
    "İstanbul ǅ ß K 🙂🙂 é 日本語 \x00 nul",
    "it's we'll THEY'RE   12345  \n\n tabs\t\tend  ",
    "<|endoftext|> a | b # c",
]
# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    *(
        "id",
        "key",
        "row",
        "node",
        "size",
        "block",
        "start",
        "data",
        "count",
        "found",
        "words",
    ),
    *(
        "kept",
        "n_words",
        "removed",
        "selected",
        "toxicity",
        "notices",
        "_spare_0",
        "a.b",
    ),
)


def generate_words(seed: int, length: int, vocabulary: int = 5000) -> list[str]:
    """Generate a reproducible list of random synthetic words."""
    rng = random.Random(seed)
    to_letters = str.maketrans("0123456789", "aeinorstul")
    return [
        "w" + str(rng.randrange(vocabulary)).translate(to_letters)
        for _ in range(length)
    ]


def make_near_duplicate(words: list[str], seed: int, num_edits: int) -> str:
    """Build a near-duplicate text by replacing words at random positions."""
    rng, edited = random.Random(seed), list(words)
    for i in range(num_edits):
        edited[rng.randrange(len(edited))] = f"edit{seed}x{i}"
    return " ".join(edited)


def make_documents_df(
    spark, texts: Iterable[str | None], ids: Iterable | None = None
) -> DataFrame:
    rows = list(enumerate(texts) if ids is None else zip(ids, texts))
    return spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(3)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def assert_conflicting_columns_preserved(
    result_df: DataFrame, *overwritten: str
) -> None:
    row = result_df.first().asDict()
    assert len(row) == len(result_df.columns)
    assert all(
        (row[name] == "extra") != (name in overwritten) for name in CONFLICTING_COLUMNS
    )


def write_tables(output_dir, **tables: DataFrame) -> str:
    """Write tables as Parquet and return the directory for the queries to read."""
    for name, df in tables.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


def reference_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    labels = list(range(num_nodes))
    for left, right in edges:
        low, high = sorted((labels[left], labels[right]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels
