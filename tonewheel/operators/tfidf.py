"""TF-IDF vocabulary fitting and conversion of text to L2-normalised vectors."""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from fractions import Fraction
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tonewheel.learning.containment import Containment
from tonewheel.learning.factored import FeatureHierarchy
from tonewheel.learning.sparse import SparseRows
from tonewheel.operators.lookups import salted_join
from tonewheel.operators.ngrams import NgramConfig, count_ngrams
from tonewheel.operators.ranking import add_row_positions, get_top_rows
from tonewheel.operators.vectors import Featurizer
from tonewheel.runtime import (
    collect_if_within_limit,
    coalesce_for_sketching,
    materialize,
)

# A vectorizer is serialised to every task. Larger vocabularies stay distributed and are joined.
MAX_TERMS = 1_000_000
SUMMARY_NGRAMS_PER_TERM = 16
CANDIDATES_PER_TERM = 3
# A task pre-aggregates its n-gram counts once its buffer exceeds this many rows (about 15 MB).
HELD_TALLIES = 600_000
FREQUENCY_SCHEMA = "term string, doc_freq bigint, total_count bigint"


@dataclass(frozen=True)
class TfidfSettings:
    """Settings for term selection and weighting.

    ``min_df`` and ``max_df`` are inclusive document frequency bounds: an integer is a row count
    and a float is a fraction of rows. Within these bounds, the ``max_terms`` most frequent terms
    are kept, with ties broken by code-point order. ``sublinear`` scales counts as ``1 + ln count``.
    """

    grams: NgramConfig = NgramConfig()
    min_df: int | float = 2
    max_df: int | float = 0.95
    max_terms: int | None = 30_000
    sublinear: bool = True

    @classmethod
    def from_config(cls, config: Mapping[str, Any]) -> "TfidfSettings":
        """Build settings from a config mapping, with ``grams`` as a nested mapping."""
        return cls(**{**config, "grams": NgramConfig(**config.get("grams", {}))})


# Base settings for the hyperparameter searches, the network search and oversampling.
RAW_TF_SETTINGS = TfidfSettings(sublinear=False)
NETWORK_SEARCH_SETTINGS = TfidfSettings(sublinear=False, min_df=3)
OVERSAMPLING_SETTINGS = TfidfSettings(sublinear=False, max_terms=35_000)


@dataclass(frozen=True, eq=False)
class Vectorizer(Featurizer):
    """A vectorizer with an in-memory table of ``term`` and ``idf``, in code-point order by term."""

    vocabulary: pa.Table
    settings: TfidfSettings = TfidfSettings()
    training_rows: int | None = None

    def __post_init__(self):
        if not len(self.vocabulary):
            raise ValueError("the vocabulary is empty")

    @property
    def width(self) -> int:
        return len(self.vocabulary)

    @property
    def nesting(self) -> FeatureHierarchy | None:
        """Map terms to their prefixes, or return None if a zero IDF would hide a term in its rows."""
        terms = self.vocabulary["term"].to_pylist()
        idf = self.vocabulary["idf"].to_numpy()
        return (
            FeatureHierarchy(*self.settings.grams.prefixes(terms), idf)
            if idf.all()
            else None
        )

    @property
    def containment(self) -> Containment | None:
        """Map terms to their prefixes and suffixes, or return None if any IDF is zero."""
        terms = self.vocabulary["term"].to_pylist()
        idf = self.vocabulary["idf"].to_numpy()
        forests = self.settings.grams.prefixes(terms), self.settings.grams.suffixes(
            terms
        )
        return Containment.of(forests, idf) if idf.all() else None

    def numbered_terms(self, spark: SparkSession) -> DataFrame:
        """Return the vocabulary with each term's ``term_index``."""
        indices = pa.array(np.arange(self.width, dtype=np.int32))
        indexed_vocabulary = self.vocabulary.add_column(1, "term_index", indices)
        return spark.createDataFrame(indexed_vocabulary).coalesce(1)

    def matrices(self, prepared: pa.Array) -> Iterator[SparseRows]:
        terms = self.vocabulary["term"].combine_chunks().cast(pa.string())
        idf = self.vocabulary["idf"].to_numpy()
        for counts in self.settings.grams.count_terms(prepared, terms):
            tf = 1 + np.log(counts.values) if self.settings.sublinear else counts.values
            tfidf = counts.with_values(tf * idf[counts.indices])
            norms = np.sqrt(tfidf.squared_norms())
            yield tfidf.with_values(tfidf.values / np.repeat(norms, counts.lengths))

    def with_prepared(self, df: DataFrame, column: str, name: str) -> DataFrame:
        return df.withColumn(name, self.settings.grams.pieces(F.col(column)))

    def features(self, text: Column) -> Column:
        """Convert text to sparse MLlib vectors. Text with no vocabulary terms gets a zero vector."""
        return self.vectors(self.settings.grams.pieces(text))


@dataclass(frozen=True, eq=False)
class JoinedVectorizer(Featurizer):
    """A vectorizer whose table of ``term``, ``term_index`` and ``idf`` is too large to broadcast.

    Each row's n-grams are joined to the table and aggregated into a sparse vector in the JVM. The
    output matches that of a :class:`Vectorizer` with the same terms.
    """

    terms: DataFrame
    width: int
    settings: TfidfSettings = TfidfSettings()
    training_rows: int | None = None
    is_projection = False
    prepares_vectors = True

    def numbered_terms(self, spark: SparkSession) -> DataFrame:
        """Return the vocabulary with each term's ``term_index``."""
        return self.terms

    def with_prepared(self, df: DataFrame, column: str, name: str) -> DataFrame:
        keyed_df = materialize(df.withColumn("_row", F.monotonically_increasing_id()))
        tfidf_df = _compute_tfidf_by_join(
            keyed_df, column, "_row", self.terms, self.settings
        )
        entries = F.sort_array(F.collect_list(F.struct("term_index", "value"))).alias(
            "_entries"
        )
        indices, values = (
            F.coalesce(f"_entries.{n}", F.array()) for n in ("term_index", "value")
        )
        norm = F.sqrt(F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x * x))
        normalized = F.zip_with(
            values, F.array_repeat(norm, F.size(values)), lambda v, n: v / n
        )
        fields = (F.lit(0).cast("tinyint"), F.lit(self.width), indices, normalized)
        vector = F.struct(
            *(field.alias(n) for field, n in zip(fields, VectorUDT.sqlType().names))
        )
        joined_df = keyed_df.join(tfidf_df.groupBy("_row").agg(entries), "_row", "left")
        return joined_df.withColumn(name, vector).drop("_row", "_entries")

    def vectors(self, prepared: Column) -> Column:
        # Parsing is the only built-in way to convert a struct to an MLlib vector.
        vector_json = F.to_json(F.struct(prepared.alias("vector")))
        return F.from_json(vector_json, StructType().add("vector", VectorUDT()))[
            "vector"
        ]

    def nonzeros(self, prepared: Column) -> Column:
        return F.size(prepared["indices"]).cast("bigint")

    def matrices(self, prepared: pa.Array) -> Iterator[SparseRows]:
        yield SparseRows.from_vectors(prepared)

    def __getstate__(self) -> dict:
        """Exclude ``terms`` from pickling, since tasks only receive vectors after the join."""
        return vars(self) | {"terms": None}


AnyVectorizer = Vectorizer | JoinedVectorizer


@dataclass(frozen=True, eq=False)
class JoinedProjection:
    """Scores rows with a table of ``term``, ``idf`` and ``weights`` too large to broadcast.

    A row's ``width`` features are its TF-IDF vector times the weights, computed by a join and sum.
    """

    terms: DataFrame
    width: int
    settings: TfidfSettings = TfidfSettings()
    is_projection = False

    def with_prepared(self, df: DataFrame, column: str, name: str) -> DataFrame:
        """Add the column ``name`` as input for :meth:`matrices`."""
        keyed_df = materialize(df.withColumn("_row", F.monotonically_increasing_id()))
        value = F.col("value")
        norm = F.sqrt(F.sum(F.col("value") * F.col("value")))
        dot_products = (
            F.sum(value * F.col("weights")[i]) / norm for i in range(self.width)
        )
        tfidf_df = _compute_tfidf_by_join(
            keyed_df, column, "_row", self.terms, self.settings
        )
        projected_df = keyed_df.join(
            tfidf_df.groupBy("_row").agg(F.array(*dot_products).alias(name)),
            "_row",
            "left",
        )
        zeros = F.array_repeat(F.lit(0.0), self.width)
        return projected_df.withColumn(name, F.coalesce(name, zeros)).drop("_row")

    @staticmethod
    def matrices(prepared: pa.Array) -> Iterator[np.ndarray]:
        yield prepared.flatten().to_numpy().reshape(len(prepared), -1)


def build_vectorizer(
    terms: DataFrame, settings: TfidfSettings, training_rows: int | None = None
) -> AnyVectorizer:
    """Build a vectorizer from ``term`` and ``idf`` rows: in-memory if they fit, else join-based."""
    if (local_terms := collect_if_within_limit(terms, MAX_TERMS)) is not None:
        return Vectorizer(local_terms.sort_by("term"), settings, training_rows)
    term_index = F.col("position").cast("int").alias("term_index")
    indexed_df = add_row_positions(terms, ["term"]).select(
        "term", term_index, *terms.drop("term").columns
    )
    indexed_df = materialize(indexed_df)
    return JoinedVectorizer(indexed_df, indexed_df.count(), settings, training_rows)


def fit_vectorizer(
    train: DataFrame, column: str, settings: TfidfSettings = TfidfSettings()
) -> AnyVectorizer:
    """Fit a vectorizer on exact n-gram counts. Null text counts as an empty document."""
    row_count = train.count()
    terms = _select_vocabulary_terms(
        _count_term_frequencies(train, column, settings.grams), settings, row_count
    )
    return build_vectorizer(terms, settings, row_count)


def fit_approx_vectorizer(
    train: DataFrame, column: str, settings: TfidfSettings = TfidfSettings()
) -> AnyVectorizer:
    """Fit without shuffling the long tail of rare n-grams, at the cost of a second scan.

    Each task keeps a bounded Misra-Gries summary. The heavy hitters of the merged summaries are
    then counted exactly, so weights are exact and only terms near the cut-off can be missed.
    """
    if settings.max_terms is None:
        raise ValueError("an approximate vocabulary needs max_terms")
    row_count = train.count()
    train = coalesce_for_sketching(train)
    summary_df = _count_term_frequencies(
        train,
        column,
        settings.grams,
        capacity=SUMMARY_NGRAMS_PER_TERM * settings.max_terms,
    )
    meets_min_doc_freq = F.col("doc_freq") >= math.ceil(
        _resolve_doc_freq_threshold(settings.min_df, row_count)
    )
    max_candidates = CANDIDATES_PER_TERM * min(settings.max_terms, MAX_TERMS)
    top_terms_df = get_top_rows(
        summary_df,
        max_candidates,
        meets_min_doc_freq.desc(),
        F.desc("total_count"),
        "term",
    )
    candidates = (
        top_terms_df.select("term").toArrow()["term"].combine_chunks().cast(pa.string())
    )
    exact_counts_df = _count_term_frequencies(
        train, column, settings.grams, only=candidates
    )
    return build_vectorizer(
        _select_vocabulary_terms(exact_counts_df, settings, row_count),
        settings,
        row_count,
    )


def fit_vocabulary_table(
    train: DataFrame, column: str, settings: TfidfSettings
) -> DataFrame:
    """Fit a vocabulary of any size without collecting it to the driver."""
    frequencies_df = _count_term_frequencies(train, column, settings.grams)
    return materialize(
        _select_vocabulary_terms(frequencies_df, settings, train.count())
    )


def weights(
    df: DataFrame, column: str, id_column: str, vectorizer: AnyVectorizer
) -> DataFrame:
    """Return one row per non-zero weight. A zero vector yields one row with ``term_index`` -1."""
    if not vectorizer.prepares_vectors:
        return _compute_weights_in_chunks(df, column, id_column, vectorizer)
    vectors_df = vectorizer.with_vectors(df.select(id_column, column), column, "vector")
    vectors_df = vectors_df.withColumn("vector", F.unwrap_udt("vector"))
    entries = F.arrays_zip("vector.indices", "vector.values")
    weights_df = vectors_df.select(
        id_column, F.inline_outer(entries).alias("term_index", "weight")
    )
    return weights_df.fillna({"term_index": -1, "weight": 0.0})


def compute_weights_from_table(
    df: DataFrame,
    column: str,
    id_column: str,
    vocabulary: DataFrame,
    settings: TfidfSettings,
) -> DataFrame:
    """Compute :func:`weights` from a vocabulary table, joining it if too large to broadcast."""
    if local_terms := collect_if_within_limit(
        vocabulary.select("term", "idf"), MAX_TERMS
    ):
        return weights(
            df, column, id_column, Vectorizer(local_terms.sort_by("term"), settings)
        )
    term_index = F.col("position").cast("int").alias("term_index")
    value = F.col("value")
    norm = F.sqrt(F.sum(value * value).over(Window.partitionBy(id_column)))
    tfidf_df = _compute_tfidf_by_join(
        df, column, id_column, add_row_positions(vocabulary, ["term"]), settings
    )
    normalized_df = tfidf_df.select(
        id_column, term_index, (value / norm).alias("weight")
    )
    weights_df = df.select(id_column).join(normalized_df, id_column, "left")
    return weights_df.fillna({"term_index": -1, "weight": 0.0})


def compute_matrix_stats(
    df: DataFrame, column: str, vectorizer: AnyVectorizer
) -> DataFrame:
    """Compute the shape, non-zeros, zero rows and density of each split's feature matrix."""
    prepared_df = vectorizer.with_prepared(df.select("split", column), column, "known")
    nonzeros_df = prepared_df.select(
        "split", vectorizer.nonzeros(F.col("known")).alias("known")
    )
    return nonzeros_df.groupBy("split").agg(
        F.count("*").alias("row_count"),
        F.lit(vectorizer.width).cast("bigint").alias("term_count"),
        F.sum("known").alias("nonzeros"),
        F.count_if(F.col("known") == 0).alias("zero_rows"),
        (F.avg("known") / vectorizer.width).alias("density"),
    )


def _compute_weights_in_chunks(
    df: DataFrame, column: str, id_column: str, vectorizer: Vectorizer
) -> DataFrame:
    """Emit weights for one bounded chunk of text at a time, regardless of row length."""

    def explode_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, tokens = batch.columns
            for matrix in vectorizer.matrices(tokens):
                row_indices = np.arange(len(matrix)).repeat(
                    np.maximum(matrix.lengths, 1)
                )
                empty_row_offsets = matrix.offsets[:-1][matrix.lengths == 0]
                yield pa.record_batch(
                    {
                        id_column: ids.take(row_indices),
                        "term_index": np.insert(
                            np.int32(matrix.indices), empty_row_offsets, -1
                        ),
                        "weight": np.insert(matrix.values, empty_row_offsets, 0),
                    }
                )
                ids = ids[len(matrix) :]

    schema = StructType([df.schema[id_column]])
    schema.add("term_index", "integer", nullable=False).add(
        "weight", "double", nullable=False
    )
    tokens = vectorizer.settings.grams.pieces(F.col(column)).alias("_pieces")
    return df.select(id_column, tokens).mapInArrow(explode_weights, schema)


def _compute_tfidf_by_join(
    df: DataFrame,
    column: str,
    id_column: str,
    terms: DataFrame,
    settings: TfidfSettings,
) -> DataFrame:
    """Join each row's n-grams to ``terms`` and add their unnormalised TF-IDF ``value``."""
    count = F.col("gram_count")
    counts_df = count_ngrams(df, column, id_column, settings.grams).withColumnRenamed(
        "gram", "term"
    )
    tfidf = (1 + F.log(count) if settings.sublinear else count) * F.col("idf")
    return salted_join(counts_df, terms, "term", F.col(id_column)).withColumn(
        "value", tfidf
    )


def _count_term_frequencies(
    df: DataFrame,
    column: str,
    grams: NgramConfig,
    only: pa.StringArray | None = None,
    capacity: int | None = None,
) -> DataFrame:
    """Compute the document frequency and total count of each n-gram.

    ``only`` restricts the terms counted. ``capacity`` limits each task to that many heavy hitters.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for frequencies in grams.frequencies(batch[0]):
                counts = pa.record_batch(
                    list(frequencies), ["term", "doc_freq", "total_count"]
                )
                yield (
                    counts
                    if only is None
                    else counts.filter(pc.is_in(counts["term"], only))
                )

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for counts in count_batches(batches):
            buffer.append(counts)
            if sum(map(len, buffer)) > 4 * capacity:
                buffer = _thin(buffer, capacity)
        yield from _thin(buffer, capacity) if buffer else ()

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _combine_partial_counts(count_batches(batches))

    return (
        df.select(grams.pieces(F.col(column)).alias("pieces"))
        .mapInArrow(
            sketch_partition if capacity else aggregate_partition, FREQUENCY_SCHEMA
        )
        .groupBy("term")
        .agg(
            F.sum("doc_freq").alias("doc_freq"),
            F.sum("total_count").alias("total_count"),
        )
    )


def _combine_partial_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a task's n-gram counts in bounded memory to send fewer rows to the JVM."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) > HELD_TALLIES:
            buffer = _sum_term_counts(buffer).to_batches()
            if 2 * sum(map(len, buffer)) > HELD_TALLIES:
                yield from buffer
                buffer = []
    yield from _sum_term_counts(buffer).to_batches() if buffer else ()


def _sum_term_counts(batches: list[pa.RecordBatch]) -> pa.Table:
    aggs = [("doc_freq", "sum"), ("total_count", "sum")]
    merged = (
        pa.Table.from_batches(batches)
        .group_by("term", use_threads=False)
        .aggregate(aggs)
    )
    return merged.rename_columns(["term", "doc_freq", "total_count"])


def _thin(batches: list[pa.RecordBatch], capacity: int) -> list[pa.RecordBatch]:
    """Merge counts, keep the top ``capacity`` terms and subtract the largest evicted count."""
    merged = _sum_term_counts(batches)
    if len(merged) > capacity:
        ranked = merged.sort_by([("total_count", "descending"), ("term", "ascending")])
        decremented = pc.subtract(
            ranked["total_count"], ranked["total_count"][capacity]
        )
        merged = ranked.set_column(2, "total_count", decremented)[:capacity]
    return merged.to_batches()


def _resolve_doc_freq_threshold(limit: int | float, row_count: int) -> Fraction:
    return (
        Fraction(limit) if isinstance(limit, int) else Fraction(str(limit)) * row_count
    )


def _select_vocabulary_terms(
    frequencies_df: DataFrame, settings: TfidfSettings, row_count: int
) -> DataFrame:
    min_doc_freq = math.ceil(_resolve_doc_freq_threshold(settings.min_df, row_count))
    max_doc_freq = math.floor(_resolve_doc_freq_threshold(settings.max_df, row_count))
    terms = frequencies_df.filter(F.col("doc_freq").between(min_doc_freq, max_doc_freq))
    if settings.max_terms is not None:
        terms = get_top_rows(terms, settings.max_terms, F.desc("total_count"), "term")
    return terms.withColumn("idf", F.log((1 + row_count) / (1 + F.col("doc_freq"))) + 1)
