"""Importing externally trained models that are published as two tables.

``terms`` has ``term``, ``idf`` and, for each model, ``<model_name>_weights``: the term's weight
for each unit of layer 1. ``units`` has ``model_name``, ``layer_no`` (1-based), ``unit_no``
(0-based), ``bias`` and the unit's input ``weights`` from the previous layer. The ``svm`` model has
one unit per class pair; all other models are ReLU networks with a softmax output.
"""

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewheel.learning.models import Model, Network, PairVoting
from tonewheel.operators.classify import Classifier
from tonewheel.operators.tfidf import (
    MAX_TERMS,
    AnyVectorizer,
    JoinedProjection,
    TfidfSettings,
    Vectorizer,
    build_vectorizer,
)
from tonewheel.runtime import collect_bounded, collect_if_within_limit, run_concurrently

MAX_UNITS = 20_000


def import_vectorizer(terms: DataFrame) -> AnyVectorizer:
    """Load only the vectorizer from a release."""
    return build_vectorizer(terms.select("term", "idf"), TfidfSettings())


def import_release(
    terms: DataFrame, units: DataFrame, model_names: Sequence[str] | None = None
) -> dict[str, Classifier]:
    """Load the named models (all by default), raising on an unknown name or a shape mismatch.

    A vocabulary that is too large to broadcast stays a DataFrame and is joined to the texts.
    """
    required_cols = (
        terms.columns
        if model_names is None
        else ["term", "idf", *(f"{n}_weights" for n in model_names)]
    )
    selected_df = terms.select(
        *(column for column in terms.columns if column in required_cols)
    )
    reads = [
        lambda: collect_if_within_limit(selected_df, MAX_TERMS),
        lambda: collect_bounded(units, MAX_UNITS, "saved units").to_pylist(),
    ]
    term_rows, unit_rows = run_concurrently(terms.sparkSession, reads)
    layers = defaultdict(lambda: defaultdict(dict))
    for unit in unit_rows:
        layers[unit["model_name"]][unit["layer_no"]][unit["unit_no"]] = unit

    model_names = sorted(layers) if model_names is None else model_names
    available = [name for name in layers if f"{name}_weights" in terms.columns]
    if unknown := sorted(set(model_names) - set(available)):
        raise ValueError(
            f"the release has no weights for {unknown}; it has {sorted(available)}"
        )
    weight_cols = [f"{name}_weights" for name in model_names]
    vectorizer, first_layers = (
        _build_joined_projection(terms, weight_cols)
        if term_rows is None
        else _held(term_rows, weight_cols)
    )
    return {
        name: Classifier(vectorizer, _build_model(name, first_layer, layers[name]))
        for name, first_layer in zip(model_names, first_layers)
    }


def _held(
    terms: pa.Table, weight_cols: list[str]
) -> tuple[Vectorizer, list[np.ndarray]]:
    """Return an in-memory vectorizer and each model's first-layer weights."""
    terms = terms.sort_by("term")
    return Vectorizer(terms.select(["term", "idf"])), [
        _to_matrix(terms[name]) for name in weight_cols
    ]


def _build_joined_projection(
    terms: DataFrame, weight_cols: list[str]
) -> tuple[JoinedProjection, list[np.ndarray]]:
    """Build a projection that computes the first layers of all models in a single join.

    Also return a selection matrix per model that extracts its slice of the output.
    """
    sizes = terms.select(*map(F.size, weight_cols)).distinct().take(2)
    if len(sizes) != 1:
        raise ValueError(
            "the shapes do not fit: the weights of a layer differ in length"
        )
    concatenated = terms.select("term", "idf", F.concat(*weight_cols).alias("weights"))
    selection_matrices = np.split(
        np.eye(sum(sizes[0])), np.cumsum(sizes[0])[:-1], axis=1
    )
    return JoinedProjection(concatenated, sum(sizes[0])), selection_matrices


def _build_model(
    name: str, first_layer: np.ndarray, layers: dict[int, dict[int, dict]]
) -> Model:
    sorted_layers = [
        _to_contiguous_list(layer, 0, name)
        for layer in _to_contiguous_list(layers, 1, name)
    ]
    biases = [np.array([unit["bias"] for unit in layer]) for layer in sorted_layers]
    remaining_weights = (
        pa.array([unit["weights"] for unit in layer]) for layer in sorted_layers[1:]
    )
    weights = [
        first_layer,
        *(_to_matrix(list_array).T for list_array in remaining_weights),
    ]
    if name != "svm":
        return Network(weights, biases)
    if len(weights) > 1:
        raise ValueError("the shapes of 'svm' do not fit: it must have a single layer")
    return PairVoting(weights[0], biases[0])


def _to_contiguous_list(items_by_index: dict, start: int, model_name: str) -> list:
    if sorted(items_by_index) != list(range(start, start + len(items_by_index))):
        raise ValueError(
            f"the shapes of {model_name!r} do not fit: a layer or unit is missing"
        )
    return [items_by_index[index] for index in sorted(items_by_index)]


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if len(pc.list_value_length(list_array).unique()) != 1:
        raise ValueError(
            "the shapes do not fit: the weights of a layer differ in length"
        )
    return np.array(pc.list_flatten(list_array), float).reshape(len(list_array), -1)
