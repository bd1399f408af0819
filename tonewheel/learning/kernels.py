"""Kernel approximation using the Nystroem method (Williams and Seeger, 2001).

An exact kernel machine evaluates the kernel for all pairs of rows. Here each row is evaluated
against a fixed number of landmark rows, and a linear model is trained on all rows in that space.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from tonewheel.functions.expressions import draw
from tonewheel.learning.examples import NO_FOLD, Batch, Examples, cache_batches, total
from tonewheel.learning.grids import (
    FeatureBasis,
    Moments,
    FeatureSpace,
    feature_moments,
    svm_trials,
)
from tonewheel.learning.linear import fit_linear_svm
from tonewheel.learning.models import KernelMap, KernelVoting, PairVoting
from tonewheel.learning.parameters import Svm
from tonewheel.learning.sparse import SparseRows
from tonewheel.runtime import run_concurrently

# MLlib caches a separate dense copy of the rows for each concurrent fit.
MAX_CONCURRENT_FITS = 3
# Limit on rows * landmarks that keeps those copies to a few hundred MB in total.
MAX_MLLIB_VALUES = 8_000_000
MAPPED_ROWS = 1_024
# Kernel values per chunk, sized to stay in the CPU cache between element-wise operations.
KERNEL_CHUNK_VALUES = 65_536


class Landmarks(NamedTuple):
    """Training rows sampled by hash, and their folds."""

    rows: SparseRows
    folds: np.ndarray

    @classmethod
    def of(cls, examples: Examples, parameters: Svm) -> "Landmarks":
        """Sample row ids first, then semi-join so only the selected vectors are transferred."""
        ids_df = examples.table.select("draw").orderBy(draw(parameters.seed, "draw"))
        sampled_df = examples.table.join(
            F.broadcast(ids_df.limit(parameters.landmarks)), "draw", "semi"
        )
        arrow_table = (
            sampled_df.withColumn("features", F.unwrap_udt("features"))
            .toArrow()
            .sort_by("draw")
        )
        vectors = SparseRows.from_vectors(arrow_table["features"].combine_chunks())
        return cls(vectors, arrow_table["fold"].to_numpy())

    def compared_with(self, batches: RDD[Batch]) -> RDD[Batch]:
        """Replace features with the inputs to any kernel: landmark dot products and squared norm."""
        return batches.map(
            lambda b: b._replace(matrix=np.float32(b.matrix.against(self.rows)))
        )

    def whitening(self, kernel_map: KernelMap, held_out: int = NO_FOLD) -> np.ndarray:
        """Return the projection from similarities to features whose dot products give the kernel.

        Landmarks in the held-out fold get zero weight to prevent data leakage.
        """
        train_indices = np.flatnonzero(self.folds != held_out)
        projection = np.zeros((len(self.rows), len(self.rows)))
        if len(train_indices):
            eigenvalues, eigenvectors = np.linalg.eigh(
                kernel_map.similarities(self.rows[train_indices])[:, train_indices]
            )
            # Duplicate landmarks give zero eigenvalues, and the sigmoid kernel gives negative ones.
            magnitudes = np.abs(eigenvalues)
            ridge = max(
                -eigenvalues[0],
                1e-3 * np.median(magnitudes),
                1e-12 * magnitudes.max(),
                1e-300,
            )
            projection[train_indices, : len(train_indices)] = eigenvectors / np.sqrt(
                magnitudes + ridge
            )
        return projection


def resolve_gamma(examples: Examples, gamma: str | float) -> float:
    """Resolve ``gamma`` (``auto``, ``scale`` or a number) to a float."""
    if gamma == "auto":
        return 1 / examples.width
    if gamma == "scale":
        moments = feature_moments(examples.batches)
        variance = float(moments.mean_squares.mean() - moments.means.mean() ** 2)
        return 1 / (examples.width * variance) if variance > 0 else 1.0
    return float(gamma)


def fit_kernel_svms(
    examples: Examples, tasks: Sequence[tuple[Svm, int]]
) -> list[KernelVoting]:
    """Fit a kernel SVM for each (parameters, held-out fold) task, using shared landmarks.

    The landmarks, gamma and landmark dot products are computed once. Each fit maps the products to
    its features, trains a linear SVM with MLlib, and absorbs the whitening into the weights.
    On larger datasets the fits run sequentially, so only one dense copy is cached at a time.
    """
    landmarks = Landmarks.of(examples, tasks[0][0])
    spark = examples.table.sparkSession
    gammas = {
        gamma: resolve_gamma(examples, gamma)
        for gamma in {params.gamma for params, _ in tasks}
    }
    kernel_maps = [
        KernelMap(params.kernel, gammas[params.gamma], landmarks.rows)
        for params, _ in tasks
    ]
    bases = _whitenings(examples, landmarks, kernel_maps, [fold for _, fold in tasks])
    if examples.row_count * len(landmarks.rows) > MAX_MLLIB_VALUES:
        return [
            _fit_on_batches(examples, *args) for args in zip(tasks, kernel_maps, bases)
        ]

    @F.arrow_udf("array<float>")
    def compute_products(vectors: pa.Array) -> pa.Array:
        return _to_list_array(SparseRows.from_vectors(vectors).against(landmarks.rows))

    def fit(
        task: tuple[Svm, int], kernel_map: KernelMap, basis: np.ndarray
    ) -> KernelVoting:
        kernel = kernel_map.function()
        basis_bc = spark.sparkContext.broadcast(basis)

        @F.arrow_udf("array<float>")
        def map_features(products: pa.Array) -> pa.Array:
            rows = products.flatten().to_numpy().reshape(len(products), -1)
            return _to_list_array(kernel(rows) @ basis_bc.value)

        features_df = products_df.withColumn(
            "features", array_to_vector(map_features("features"))
        )
        dense_examples = replace(examples, table=features_df, width=len(landmarks.rows))
        return _fold_whitening_into_weights(
            kernel_map, basis, fit_linear_svm(dense_examples, *task, is_dense=True)
        )

    products_df = examples.table.withColumn(
        "features", compute_products(F.unwrap_udt("features"))
    ).persist()
    try:
        products_df.count()
        fits = (partial(fit, *args) for args in zip(tasks, kernel_maps, bases))
        return run_concurrently(spark, fits, MAX_CONCURRENT_FITS)
    finally:
        products_df.unpersist()


def kernel_trials(
    examples: Examples,
    landmarks: Landmarks,
    compared: RDD[Batch],
    tasks: Sequence[tuple[Svm, int]],
) -> list[KernelVoting]:
    """Fit the trials for one kernel and gamma on the shared landmark products in ``compared``."""
    parameters = tasks[0][0]
    folds = sorted({fold for _, fold in tasks})
    gamma = resolve_gamma(examples, parameters.gamma)
    kernel_map = KernelMap(parameters.kernel, gamma, landmarks.rows)
    if examples.is_large:
        return _fit_on_principal_axes(
            landmarks, kernel_map, compared, examples.class_count, tasks
        )
    whitenings = _whitenings(examples, landmarks, [kernel_map] * len(folds), folds)
    bases_bc = compared.context.broadcast(dict(zip(folds, whitenings)))
    kernel = kernel_map.function()
    similarities = compared.map(
        lambda batch: batch._replace(matrix=kernel(batch.matrix))
    )
    linear_svms = svm_trials(
        FeatureSpace(similarities, examples.class_count, bases_bc), tasks
    )
    return [
        _fold_whitening_into_weights(kernel_map, bases_bc.value[fold], svm)
        for (_, fold), svm in zip(tasks, linear_svms)
    ]


def _fit_on_principal_axes(
    landmarks: Landmarks,
    kernel_map: KernelMap,
    compared: RDD[Batch],
    class_count: int,
    tasks: Sequence[tuple[Svm, int]],
) -> list[KernelVoting]:
    """Fit on decorrelated features, trading one covariance pass for fewer, cheaper training passes.

    Each fold's features are rotated onto their principal axes, which leaves the penalty and hence
    the optimum unchanged. The intercepts absorb the offset from centring the similarities.
    """
    centre, centred_kernel = _centred_kernel(kernel_map)
    similarities = compared.map(
        lambda batch: batch._replace(matrix=centred_kernel(batch.matrix))
    )

    def compute_sums(batch: Batch) -> list:
        rows = batch.matrix.astype(float)
        return [len(rows), rows.sum(axis=0), rows.T @ rows]

    row_count, sums, gram_matrix = total(similarities, compute_sums)

    def compute_principal_axes(fold: int) -> tuple[int, FeatureBasis]:
        basis = landmarks.whitening(kernel_map, fold)
        covariance = (gram_matrix - np.outer(sums, sums) / row_count) / row_count
        variances, rotation = np.linalg.eigh(basis.T @ covariance @ basis)
        means = sums / row_count @ basis @ rotation
        return fold, FeatureBasis(
            basis @ rotation, Moments(row_count, means, variances + means**2)
        )

    folds = sorted({fold for _, fold in tasks})
    axes = (
        compared.context.parallelize(folds, len(folds))
        .map(compute_principal_axes)
        .collectAsMap()
    )
    linear_svms = svm_trials(FeatureSpace(similarities, class_count, axes=axes), tasks)
    models = []
    for (_, fold), svm in zip(tasks, linear_svms):
        weights, biases = _fold_whitening_into_weights(
            kernel_map, axes[fold].basis, svm
        ).voting.arrays()
        adjusted_biases = biases - np.einsum("i,ij", centre, weights)
        models.append(KernelVoting(kernel_map, PairVoting(weights, adjusted_biases)))
    return models


def _centred_kernel(
    kernel_map: KernelMap,
) -> tuple[np.ndarray, Callable[[np.ndarray], np.ndarray]]:
    """Return the mean landmark similarities and a float32 :meth:`KernelMap.function` minus them.

    With a small gamma all RBF values are close to 1, so ``expm1`` subtracts it before rounding.
    """
    kernel = kernel_map.kernel
    gamma = np.float32(kernel_map.gamma)
    half_squared_norms = np.float32(kernel_map.landmarks.squared_norms() / 2)

    def evaluate(compared: np.ndarray, offset: np.ndarray | int = 0) -> np.ndarray:
        values = np.empty((len(compared), len(half_squared_norms)), np.float32)
        chunk_count = values.size // KERNEL_CHUNK_VALUES + 1
        for inputs, chunk in zip(
            np.array_split(compared, chunk_count), np.array_split(values, chunk_count)
        ):
            chunk[:] = inputs[:, :-1]
            if kernel == "rbf":
                chunk -= half_squared_norms
                chunk -= inputs[:, -1:] / 2
                np.expm1(np.multiply(chunk, 2 * gamma, out=chunk), out=chunk)
            elif kernel == "poly":
                chunk *= gamma
                chunk *= chunk * chunk
            else:
                np.tanh(np.multiply(chunk, gamma, out=chunk), out=chunk)
            chunk -= offset
        return values

    means = evaluate(kernel_map.landmarks.against(kernel_map.landmarks)).mean(axis=0)
    return means.astype(float) + (kernel == "rbf"), partial(evaluate, offset=means)


def _fit_on_batches(
    examples: Examples, task: tuple[Svm, int], kernel_map: KernelMap, basis: np.ndarray
) -> KernelVoting:
    """Fit all class pairs in shared passes over the kernel features, cached as float32."""
    basis_bc = examples.batches.context.broadcast(basis)

    def map_features(batch: Batch) -> Iterator[Batch]:
        products = np.float32(batch.matrix.against(kernel_map.landmarks))
        kernel = kernel_map.function()
        for start in range(0, len(products), MAPPED_ROWS):
            chunk, *metadata = (
                column[start : start + MAPPED_ROWS]
                for column in (products, *batch[1:4])
            )
            yield Batch(np.float32(kernel(chunk) @ basis_bc.value), *metadata)

    dense_batches = cache_batches(examples.batches.flatMap(map_features))
    try:
        return _fold_whitening_into_weights(
            kernel_map,
            basis,
            *svm_trials(FeatureSpace(dense_batches, examples.class_count), [task]),
        )
    finally:
        dense_batches.unpersist(blocking=True)
        basis_bc.destroy()


def _whitenings(
    examples: Examples,
    landmarks: Landmarks,
    kernel_maps: Sequence[KernelMap],
    held_out: Sequence[int],
) -> list[np.ndarray]:
    """Compute each whitening matrix in a separate Spark task."""
    indices_rdd = examples.batches.context.parallelize(
        range(len(kernel_maps)), len(kernel_maps)
    )
    return indices_rdd.map(
        lambda i: landmarks.whitening(kernel_maps[i], held_out[i])
    ).collect()


def _to_list_array(rows: np.ndarray) -> pa.Array:
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(offsets, np.float32(rows).ravel())


def _fold_whitening_into_weights(
    kernel_map: KernelMap, basis: np.ndarray, svm: PairVoting
) -> KernelVoting:
    """Absorb the whitening matrix into the weights so that they apply to raw similarities."""
    weights = np.einsum("ij,kj->ik", basis, np.ascontiguousarray(svm.weights.T, float))
    return KernelVoting(kernel_map, PairVoting(weights, svm.biases))
