"""Cleaning, word segmentation and stopword removal over a text column.

With word lists of typical size all three are projections inside the JVM, so they never shuffle and
support streaming. Larger lists are paginated or joined instead, with the same results.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewheel.functions import cleaning
from tonewheel.functions.characters import (
    NEVER_MATCH,
    build_alternation,
    build_alternation_from_array,
)
from tonewheel.functions.slang import SlangRule, expand_slang
from tonewheel.functions.tokens import (
    drop_tokens,
    join_longest_matches,
    token_ngrams,
    tokenize,
)
from tonewheel.operators.columns import require_columns
from tonewheel.runtime import (
    collect_if_within_limit,
    run_concurrently,
    create_local_dataframe,
    materialize,
)
from tonewheel.sources import word_lists

MAX_INLINE_ENTRIES = 50_000
RULES_PER_PAGE = 2_000
FILTERED_TEXT_COLUMN = "_kept_text"
EMPTIED_COLUMN = "_emptied"


class WordList:
    """A set of strings that texts are matched against."""

    def __init__(self, entries_df: DataFrame, inline_limit: int = MAX_INLINE_ENTRIES):
        self._table = entries_df.toDF("_entry")
        self._held = collect_if_within_limit(self._table, inline_limit)
        self.is_inline = self._held is not None
        self._pattern = (
            build_alternation(self._held["_entry"].to_pylist())
            if self.is_inline
            else None
        )

    def lines(self) -> DataFrame:
        """Return the entries as ``line_text``, using the collected snapshot for an inline list."""
        spark = self._table.sparkSession
        entries_df = (
            spark.createDataFrame(self._held) if self.is_inline else self._table
        )
        return entries_df.toDF("line_text")

    def add_column(
        self,
        df: DataFrame,
        name: str,
        candidates: Column,
        build_expr: Callable[[Column], Column],
    ) -> DataFrame:
        """Add the column ``build_expr(pattern)``, where ``pattern`` matches the list's entries.

        A list within the inline limit uses one literal regex. A larger list is joined to each
        row's array of ``candidates`` to build a per-row regex from only the matching entries.
        """
        if self.is_inline:
            return df.withColumn(name, build_expr(F.lit(self._pattern)))
        indexed_df = materialize(df.withColumn("_row", F.monotonically_increasing_id()))
        patterns_df = (
            indexed_df.select(
                "_row", F.explode(F.array_distinct(candidates)).alias("_entry")
            )
            .join(self._table, "_entry", "left_semi")
            .groupBy("_row")
            .agg(
                build_alternation_from_array(F.collect_list("_entry")).alias("_pattern")
            )
        )
        joined_df = indexed_df.join(patterns_df, "_row", "left")
        result = build_expr(F.coalesce("_pattern", F.lit(NEVER_MATCH)))
        return joined_df.withColumn(name, result).drop("_row", "_pattern")


class Cleaner:
    """Cleans raw comments using the rules from a named slang list."""

    def __init__(
        self,
        slang_lines: DataFrame,
        list_name: str = "main",
        page_size: int = RULES_PER_PAGE,
    ):
        lines_df = slang_lines.filter(F.col("list_name") == list_name)
        self._rules = word_lists.parse_slang_rules(lines_df)
        self._page_size = page_size
        self._first_page = self._rules.orderBy("line_no").take(page_size)
        if not self._first_page and lines_df.isEmpty():
            raise ValueError(f"the slang list {list_name!r} is missing")
        self.is_projection = len(self._first_page) < page_size

    def lines(self) -> DataFrame:
        """Return the active rules as a slang list named ``main``, with a format header line."""
        spark = self._rules.sparkSession
        rules_df = self._rules
        if self.is_projection:
            rules_df = create_local_dataframe(spark, self._first_page, rules_df.schema)
        header_df = create_local_dataframe(
            spark, [(None, "# key: value")], "line_no bigint, line_text string"
        )
        lines_df = rules_df.select(
            "line_no", F.concat_ws(": ", "slang_key", "expansion")
        )
        return header_df.union(lines_df).withColumn("list_name", F.lit("main"))

    def expand_slang(self, df: DataFrame, column: str) -> DataFrame:
        """Apply the slang rules in order, one page at a time."""
        require_columns(df, column)
        page = self._first_page
        while True:
            rules = [SlangRule(row.slang_key, row.expansion) for row in page]
            df = df.withColumn(column, expand_slang(F.col(column), rules))
            if len(page) < self._page_size:
                return df
            remaining_df = self._rules.filter(F.col("line_no") > page[-1].line_no)
            df, page = materialize(df), remaining_df.orderBy("line_no").take(
                self._page_size
            )

    def transform(self, df: DataFrame, column: str) -> DataFrame:
        """Normalise, remove contacts and noise, expand slang, then strip numbers and symbols."""
        require_columns(df, column)
        text = F.col(column)
        cleaned_text = cleaning.squeeze_noise(
            cleaning.strip_contacts(cleaning.normalize(text))
        )
        expanded_df = self.expand_slang(df.withColumn(column, cleaned_text), column)
        return expanded_df.withColumn(column, cleaning.strip_numbers_and_symbols(text))


class DictionarySegmenter:
    """Joins the syllables of each dictionary word with underscores, longest match first."""

    def __init__(
        self, compound_lines: DataFrame, inline_limit: int = MAX_INLINE_ENTRIES
    ):
        self._compounds = WordList(word_lists.compounds(compound_lines), inline_limit)
        self.is_projection = self._compounds.is_inline

    def lines(self) -> DataFrame:
        """Return the dictionary in use."""
        return self._compounds.lines()

    def transform(self, df: DataFrame, column: str) -> DataFrame:
        """Segment single-spaced text with case-insensitive matching, preserving the input case."""
        require_columns(df, column)
        text = F.col(column)
        ngrams = token_ngrams(F.lower(text), word_lists.MAX_SYLLABLES)
        return self._compounds.add_column(
            df, column, ngrams, lambda pattern: join_longest_matches(text, pattern)
        )


class StopwordRemover:
    """Drops stopwords from segmented text."""

    def __init__(
        self, stopword_lines: DataFrame, inline_limit: int = MAX_INLINE_ENTRIES
    ):
        self._terms = WordList(
            word_lists.stopwords(stopword_lines).select("term"), inline_limit
        )
        self.is_projection = self._terms.is_inline

    def lines(self) -> DataFrame:
        """Return the stopwords in use."""
        return self._terms.lines()

    def annotate(self, df: DataFrame, column: str) -> DataFrame:
        """Remove stopwords, falling back to the input text if the result is empty.

        Also adds ``_kept_text``, the result before that fallback, and the flag ``_emptied``.
        """
        require_columns(df, column)
        text = F.col(column)
        is_empty = F.col(FILTERED_TEXT_COLUMN).eqNullSafe("")
        filtered_df = self._terms.add_column(
            df,
            FILTERED_TEXT_COLUMN,
            tokenize(F.lower(text)),
            lambda pattern: drop_tokens(text, pattern),
        )
        output_text = F.when(is_empty, text).otherwise(F.col(FILTERED_TEXT_COLUMN))
        return filtered_df.withColumns({column: output_text, EMPTIED_COLUMN: is_empty})


@dataclass(frozen=True)
class Preprocessor:
    """Preprocessing pipeline that converts raw comments into vectorizer input.

    ``segmenter`` is any object that implements ``transform(df, column)``, such as a
    :class:`DictionarySegmenter` or a :class:`~tonewheel.operators.tagging.TableTagger`.

    If every step is a projection, downstream filters on other columns are pushed down to the scan.
    """

    cleaner: Cleaner
    segmenter: DictionarySegmenter
    stopwords: StopwordRemover

    @classmethod
    def from_lines(
        cls,
        slang_lines: DataFrame,
        compound_lines: DataFrame,
        stopword_lines: DataFrame,
    ) -> "Preprocessor":
        """Load the three word lists once for reuse across tables or batches."""
        loaders = [
            lambda: Cleaner(slang_lines),
            lambda: DictionarySegmenter(compound_lines),
            lambda: StopwordRemover(stopword_lines),
        ]
        return cls(*run_concurrently(slang_lines.sparkSession, loaders))

    @property
    def is_projection(self) -> bool:
        """Whether every step is a row-wise projection, so the pipeline supports streaming."""
        steps = (self.cleaner, self.segmenter, self.stopwords)
        return all(getattr(step, "is_projection", False) for step in steps)

    def annotate(self, df: DataFrame, column: str) -> DataFrame:
        """Process ``column`` and add the columns of :meth:`StopwordRemover.annotate`."""
        segmented_df = self.segmenter.transform(
            self.cleaner.transform(df, column), column
        )
        return self.stopwords.annotate(segmented_df, column)

    def transform(self, df: DataFrame, column: str) -> DataFrame:
        """Clean, segment and strip stopwords from ``column``; other columns pass through."""
        return self.annotate(df, column).drop(FILTERED_TEXT_COLUMN, EMPTIED_COLUMN)
