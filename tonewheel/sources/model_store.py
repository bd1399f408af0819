"""Saving and loading label classes, vectorizers and classifiers as Parquet tables and JSON.

A model folder contains ``terms`` and ``vectorizer`` (the features), plus ``weights`` and ``model``.
A bundle also contains ``steps``: the word lists and segmenter used to preprocess the training text.
A standalone tagger consists of ``tagger_weights`` and ``tagger``. Nothing is pickled and no paths
are stored, so a saved folder is safe to load, portable and can be inspected with SQL.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import asdict
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tonewheel.learning.models import BoostedTrees, KernelVoting, Network, PairVoting
from tonewheel.learning.parameters import parse_parameters
from tonewheel.operators.classify import Classifier
from tonewheel.operators.preprocessing import (
    Cleaner,
    DictionarySegmenter,
    Preprocessor,
    StopwordRemover,
)
from tonewheel.operators.tagging import TableTagger
from tonewheel.operators.tfidf import (
    AnyVectorizer,
    JoinedProjection,
    TfidfSettings,
    build_vectorizer,
)
from tonewheel.operators.vectors import StoredVectors
from tonewheel.runtime import collect_bounded, run_concurrently, materialize
from tonewheel.sources.tables import (
    has_document,
    read_document,
    store,
    write_rows,
    write_document,
)

MODEL_KINDS = {
    cls.__name__: cls for cls in (Network, PairVoting, KernelVoting, BoostedTrees)
}
CLASS_SCHEMA = "label string, label_index int"
VALUES_PER_ROW = 16_384
MAX_WEIGHT_ROWS = 8_192
PREPROCESSOR_SCHEMAS = {
    "slang_lines": "line_no bigint, list_name string, line_text string",
    "compound_lines": "line_text string",
    "tagger_weights": "context string, start_offset int, weight bigint",
    "stopword_lines": "line_text string",
}


def save_classes(
    spark: SparkSession, classes: DataFrame | Sequence[str], folder: str
) -> DataFrame:
    """Save label classes, given as a DataFrame or as names ordered by label index."""
    if isinstance(classes, DataFrame):
        return store(classes, folder, "classes")
    columns = {
        "label": list(classes),
        "label_index": np.arange(len(classes), dtype=np.int32),
    }
    return write_rows(spark, pa.table(columns), folder, "classes")


def load_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Load the label classes saved by :func:`save_classes`."""
    return spark.read.schema(CLASS_SCHEMA).parquet(f"{folder}/classes")


def save_vectorizer(
    spark: SparkSession, vectorizer: AnyVectorizer, folder: str
) -> DataFrame:
    """Save the terms, their weights and the settings; return the stored terms table."""
    metadata = {
        "settings": asdict(vectorizer.settings),
        "training_rows": vectorizer.training_rows,
        "term_count": vectorizer.width,
    }
    writes = [
        lambda: store(vectorizer.numbered_terms(spark), folder, "terms"),
        lambda: write_document(spark, metadata, folder, "vectorizer"),
    ]
    return run_concurrently(spark, writes)[0]


def load_vectorizer(spark: SparkSession, folder: str) -> AnyVectorizer:
    """Load the vectorizer from a features or model folder."""
    metadata = read_document(spark, folder, "vectorizer")
    settings = TfidfSettings.from_config(metadata["settings"])
    terms = spark.read.parquet(f"{folder}/terms").drop("term_index")
    return build_vectorizer(terms, settings, metadata["training_rows"])


def save_tagger(tagger: TableTagger, folder: str) -> None:
    """Save a tagger's full weights table and its transitions."""
    store(tagger.weights, folder, "tagger_weights")
    write_document(
        tagger.weights.sparkSession, dict(tagger.transitions), folder, "tagger"
    )


def load_tagger(spark: SparkSession, folder: str) -> TableTagger:
    """Load a tagger saved by :func:`save_tagger`, keeping its weights as a DataFrame."""
    weights = spark.read.parquet(f"{folder}/tagger_weights")
    return TableTagger(weights, read_document(spark, folder, "tagger"))


def can_save_preprocessor(steps: Preprocessor) -> bool:
    """Return whether the segmenter is table-backed rather than implemented in custom code."""
    return isinstance(steps.segmenter, DictionarySegmenter | TableTagger)


def save_preprocessor(spark: SparkSession, steps: Preprocessor, folder: str) -> None:
    """Save the word lists and segmenter data under ``<folder>/steps``."""
    if not can_save_preprocessor(steps):
        raise ValueError(
            "only a dictionary or a table of weights can be saved as a segmenter"
        )
    tables = {"slang_lines": steps.cleaner.lines()}
    manifest = {}
    if isinstance(steps.segmenter, TableTagger):
        tables["tagger_weights"] = steps.segmenter.weights_in_use()
        manifest["transitions"] = dict(steps.segmenter.transitions)
    else:
        tables["compound_lines"] = steps.segmenter.lines()
    tables["stopword_lines"] = steps.stopwords.lines()

    def save_table(name: str) -> int:
        # Materialize lists that are not in memory, as they may read from the table being replaced.
        df = (
            tables[name].coalesce(1)
            if steps.is_projection
            else materialize(tables[name])
        )
        return store(df, f"{folder}/steps", name).count()

    row_counts = run_concurrently(spark, (partial(save_table, name) for name in tables))
    write_document(
        spark,
        manifest | {"rows": dict(zip(tables, row_counts))},
        folder,
        "steps/manifest",
    )


def has_preprocessor(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains a preprocessor saved by :func:`save_preprocessor`."""
    return has_document(spark, folder, "steps/manifest")


def load_preprocessor(spark: SparkSession, folder: str) -> Preprocessor:
    """Load a preprocessor saved by :func:`save_preprocessor`, raising if it is incomplete."""
    manifest = read_document(spark, folder, "steps/manifest")
    builders = {
        "slang_lines": Cleaner,
        "compound_lines": DictionarySegmenter,
        "tagger_weights": lambda weights: TableTagger(weights, manifest["transitions"]),
        "stopword_lines": StopwordRemover,
    }

    def load_step(name: str, expected_count: int):
        df = spark.read.schema(PREPROCESSOR_SCHEMAS[name]).parquet(
            f"{folder}/steps/{name}"
        )
        if (actual_count := df.count()) != expected_count:
            raise ValueError(
                f"{name} of {folder} has {actual_count} of its {expected_count} rows"
            )
        return builders[name](df)

    loaders = (partial(load_step, *entry) for entry in manifest["rows"].items())
    return Preprocessor(*run_concurrently(spark, loaders))


def save_classifier(spark: SparkSession, classifier: Classifier, folder: str) -> None:
    """Save a classifier and its preprocessor, vectorizer, classes, parameters, score and config."""
    model = classifier.fitted_model()
    parameters = classifier.parameters
    vectorizer = classifier.vectorizer
    preprocessor = classifier.preprocessor
    if isinstance(vectorizer, JoinedProjection):
        raise ValueError(
            "a model whose terms are joined from a table cannot be saved again"
        )
    uses_stored_vectors = isinstance(vectorizer, StoredVectors)
    metadata = {
        "kind": type(model).__name__,
        "classes": classifier.classes,
        "family": parameters and parameters.family,
        "parameters": parameters and asdict(parameters),
        "score": classifier.score,
        "config": dict(classifier.config),
        "vector_width": vectorizer.width if uses_stored_vectors else None,
        "has_steps": preprocessor is not None,
    }
    writes = [
        lambda: write_rows(
            spark, _serialize_weights(model.arrays()), folder, "weights"
        ),
        lambda: write_document(spark, metadata, folder, "model"),
    ]
    if not uses_stored_vectors:
        writes.append(lambda: save_vectorizer(spark, vectorizer, folder))
    if preprocessor:
        writes.append(lambda: save_preprocessor(spark, preprocessor, folder))
    run_concurrently(spark, writes)


def load_classifier(spark: SparkSession, folder: str) -> Classifier:
    """Load a classifier saved by :func:`save_classifier`.

    Missing artifacts or mismatched shapes raise an error.
    """
    metadata = read_document(spark, folder, "model")
    vector_width = metadata["vector_width"]
    reads = [
        lambda: (
            StoredVectors(vector_width)
            if vector_width
            else load_vectorizer(spark, folder)
        ),
        lambda: _deserialize_weights(spark.read.parquet(f"{folder}/weights")),
        lambda: load_preprocessor(spark, folder) if metadata["has_steps"] else None,
    ]
    vectorizer, arrays, preprocessor = run_concurrently(spark, reads)
    return Classifier(
        vectorizer,
        MODEL_KINDS[metadata["kind"]].from_arrays(arrays),
        tuple(metadata["classes"]),
        metadata["family"]
        and parse_parameters(metadata["family"], metadata["parameters"]),
        metadata["score"],
        metadata["config"],
        preprocessor,
    )


def _serialize_weights(arrays: Sequence[np.ndarray]) -> pa.Table:
    rows = [
        {
            "array_no": array_no,
            "start": start,
            "dtype": array.dtype.name,
            "shape": list(array.shape),
            "values": array.reshape(-1)[start : start + VALUES_PER_ROW].astype(float),
        }
        for array_no, array in enumerate(map(np.ascontiguousarray, arrays))
        for start in range(0, max(array.size, 1), VALUES_PER_ROW)
    ]
    if len(rows) > MAX_WEIGHT_ROWS:
        raise ValueError("the model is too large to be sent to every task")
    return pa.Table.from_pylist(rows)


def _deserialize_weights(weights: DataFrame) -> list[np.ndarray]:
    rows = collect_bounded(weights, MAX_WEIGHT_ROWS, "rows of weights")
    rows = rows.sort_by([("array_no", "ascending"), ("start", "ascending")])
    chunks = defaultdict(list)
    for row, values in zip(rows.drop_columns("values").to_pylist(), rows["values"]):
        chunks[row["array_no"], row["dtype"], tuple(row["shape"])].append(
            values.values.to_numpy()
        )
    return [
        np.concatenate(values).astype(dtype).reshape(shape)
        for (_, dtype, shape), values in chunks.items()
    ]
