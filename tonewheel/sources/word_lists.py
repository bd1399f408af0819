"""Parse slang rules, stopwords and compound dictionaries from numbered lines.

A lines table has the columns ``line_no`` and ``line_text``; slang tables also have a
``list_name`` column.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewheel.functions.characters import NON_SPACE, trim, words
from tonewheel.operators.ranking import add_row_positions
from tonewheel.sources.tables import store

MAX_SYLLABLES = 4


def read_lines(spark: SparkSession, path: str, list_name: str = "main") -> DataFrame:
    """Read lines from one UTF-8 ``.txt`` file or a Parquet table. Raise if the path is missing."""
    if not path.lower().endswith(".txt"):
        return spark.read.parquet(path)
    content = F.regexp_replace("value", r"\A\ufeff", "")
    lines_df = spark.read.text(path, wholetext=True).select(
        F.posexplode(F.split(content, r"\r\n|\r|\n"))
    )
    return lines_df.select(
        (F.col("pos") + 1).cast("bigint").alias("line_no"),
        F.lit(list_name).alias("list_name"),
        F.col("col").alias("line_text"),
    )


def parse_slang_rules(lines_df: DataFrame) -> DataFrame:
    """Parse ``key: value`` or ``key value`` lines into one rule per list and key.

    Blank, ``#`` and incomplete lines are skipped. Duplicate keys keep the first ``line_no``,
    which determines rule order, and the last ``expansion``.
    """
    line = F.col("line")
    key_end = F.when(line.contains(":"), F.instr(line, ":") - 1).otherwise(
        F.length(F.regexp_extract(line, rf"\A{NON_SPACE}*", 0))
    )
    return (
        lines_df.withColumn("line", trim(F.col("line_text")))
        .withColumns(
            {
                "slang_key": trim(F.left(line, key_end)),
                "expansion": trim(F.substr(line, key_end + 2)),
            }
        )
        .filter(
            ~line.startswith("#")
            & (F.col("slang_key") != "")
            & (F.col("expansion") != "")
        )
        .groupBy("list_name", "slang_key")
        .agg(
            F.min("line_no").alias("line_no"),
            F.max_by("expansion", "line_no").alias("expansion"),
        )
    )


def parse_numbered_slang_rules(lines_df: DataFrame) -> DataFrame:
    """Return the output of :func:`parse_slang_rules` with a 1-based ``rule_no`` per list."""
    rules_df = add_row_positions(
        parse_slang_rules(lines_df), ["line_no"], by=["list_name"]
    )
    rule_no = (F.col("position") + 1).cast("int").alias("rule_no")
    return rules_df.select("list_name", rule_no, "slang_key", "expansion")


def stopwords(lines_df: DataFrame) -> DataFrame:
    """Return distinct lowercase stopwords, with syllables joined by ``_``."""
    term = F.array_join(words(F.lower("line_text")), "_").alias("term")
    terms_df = lines_df.select(term).filter(F.col("term") != "").distinct()
    return terms_df.withColumn("is_phrase", F.col("term").contains("_"))


def compounds(lines_df: DataFrame) -> DataFrame:
    """Return distinct compounds of two to four syllables, lowercased and single-spaced."""
    syllables_df = lines_df.select(words(F.lower("line_text")).alias("syllables"))
    valid_df = syllables_df.filter(F.size("syllables").between(2, MAX_SYLLABLES))
    return valid_df.select(F.array_join("syllables", " ").alias("compound")).distinct()


def write_compounds(compounds_df: DataFrame, folder: str) -> DataFrame:
    """Write the ``compound`` column as the lines table ``compound_lines`` under ``folder``."""
    lines_df = compounds_df.select(
        (F.monotonically_increasing_id() + 1).alias("line_no"),
        F.col("compound").alias("line_text"),
    )
    return store(lines_df, folder, "compound_lines")
