"""Fitted models stored as NumPy arrays, with batch scoring."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np

from tonewheel.learning.sparse import SparseRows

KERNELS = ("rbf", "poly", "sigmoid")
NODE_BATCH_SIZE = 2_048


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def class_pairs(class_count: int) -> list[tuple[int, int]]:
    """Return the class pairs in the order of a one-vs-one SVM's margins."""
    return list(combinations(range(class_count), 2))


class Model:
    """Base class for fitted models. Scores are class probabilities by default."""

    has_probabilities = True

    def scores(self, matrix: SparseRows) -> np.ndarray:
        raise NotImplementedError

    def choose(self, scores: np.ndarray) -> np.ndarray:
        """Return each row's predicted class index, breaking ties by the lowest index."""
        return scores.argmax(axis=1)

    def fits(self, feature_count: int, class_count: int) -> bool:
        """Return whether the arrays match each other and the feature and class counts."""
        raise NotImplementedError

    def arrays(self) -> list[np.ndarray]:
        """Return the arrays from which :meth:`from_arrays` rebuilds the model."""
        raise NotImplementedError

    @classmethod
    def from_arrays(cls, arrays: list[np.ndarray]) -> "Model":
        raise NotImplementedError


@dataclass(frozen=True)
class Network(Model):
    """Dense ReLU network with a softmax output. A single layer is logistic regression."""

    weights: list[np.ndarray]
    biases: list[np.ndarray]

    def scores(self, matrix):
        logits = matrix @ self.weights[0] + self.biases[0]
        for weights, biases in zip(self.weights[1:], self.biases[1:]):
            # Multiply row by row so floating-point rounding does not depend on row position.
            logits = (np.maximum(logits, 0)[:, None] @ weights)[:, 0] + biases
        return softmax(logits.astype(float))

    def fits(self, feature_count, class_count):
        layer_sizes = [feature_count, *map(len, self.biases)]
        shapes = [weights.shape for weights in self.weights]
        return layer_sizes[-1] == class_count and shapes == list(
            zip(layer_sizes, layer_sizes[1:])
        )

    def arrays(self):
        return [*self.weights, *self.biases]

    @classmethod
    def from_arrays(cls, arrays):
        return cls(arrays[: len(arrays) // 2], arrays[len(arrays) // 2 :])


@dataclass(frozen=True)
class PairVoting(Model):
    """One linear SVM per class pair. Each votes for its lower class if its margin is positive."""

    weights: np.ndarray
    biases: np.ndarray
    has_probabilities = False

    def scores(self, matrix):
        return matrix @ self.weights + self.biases

    def choose(self, scores):
        class_count = int(np.sqrt(2 * len(self.biases))) + 1
        votes = np.zeros((len(scores), class_count), int)
        for margins, (lower, higher) in zip(scores.T, class_pairs(class_count)):
            votes[:, lower] += margins > 0
            votes[:, higher] += ~(margins > 0)
        return votes.argmax(axis=1)

    def fits(self, feature_count, class_count):
        pair_count = len(class_pairs(class_count))
        return (
            self.weights.shape == (feature_count, pair_count)
            and len(self.biases) == pair_count
        )

    def arrays(self):
        return [self.weights, self.biases]

    @classmethod
    def from_arrays(cls, arrays):
        return cls(*arrays)


class KernelMap(NamedTuple):
    """Feature map defined by a kernel and a set of landmark rows."""

    kernel: str
    gamma: float
    landmarks: SparseRows

    def function(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that applies the kernel to the output of :meth:`SparseRows.against`."""
        kernel = self.kernel
        gamma = self.gamma
        squared_norms = self.landmarks.squared_norms()

        def evaluate(products_and_norms: np.ndarray) -> np.ndarray:
            products = products_and_norms[:, :-1].astype(float)
            if kernel == "rbf":
                return np.exp(
                    gamma * (2 * products - products_and_norms[:, -1:] - squared_norms)
                )
            scaled = gamma * products
            return scaled * scaled * scaled if kernel == "poly" else np.tanh(scaled)

        return evaluate

    def similarities(self, matrix: SparseRows) -> np.ndarray:
        """Evaluate the kernel between every row and every landmark."""
        return self.function()(matrix.against(self.landmarks))


@dataclass(frozen=True)
class KernelVoting(Model):
    """:class:`PairVoting` applied to each row's kernel similarities to the landmarks."""

    mapping: KernelMap
    voting: PairVoting
    has_probabilities = False

    def scores(self, matrix):
        return self.voting.scores(self.mapping.similarities(matrix))

    def choose(self, scores):
        return self.voting.choose(scores)

    def fits(self, feature_count, class_count):
        landmarks = self.mapping.landmarks
        return landmarks.width == feature_count and self.voting.fits(
            len(landmarks), class_count
        )

    def arrays(self):
        kernel, gamma, rows = self.mapping
        scalars = np.array([KERNELS.index(kernel), gamma, rows.width])
        return [scalars, rows.offsets, rows.indices, rows.values, *self.voting.arrays()]

    @classmethod
    def from_arrays(cls, arrays):
        kernel, gamma, width = arrays[0]
        mapping = KernelMap(
            KERNELS[int(kernel)], gamma, SparseRows(*arrays[1:4], int(width))
        )
        return cls(mapping, PairVoting(*arrays[4:]))


class Forest(NamedTuple):
    """Tree ensemble stored as flat node arrays. Each tree contributes to one class's margin.

    A row moves from a node to ``children[node]``, plus one if its value for feature ``terms[node]``
    exceeds ``thresholds[node]``. A leaf is its own child and has an infinite threshold.
    """

    labels: np.ndarray
    roots: np.ndarray
    terms: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    values: np.ndarray

    @classmethod
    def joined(cls, forests: Sequence["Forest"]) -> "Forest":
        """Concatenate forests, preserving tree order."""
        offsets = np.cumsum([0, *(len(forest.terms) for forest in forests)])
        reindexed = (
            forest._replace(
                roots=forest.roots + offset, children=forest.children + offset
            )
            for forest, offset in zip(forests, offsets)
        )
        return cls(*map(np.concatenate, zip(*reindexed)))

    def leaves(self, matrix: SparseRows) -> np.ndarray:
        """Return the leaf node index for each tree and row."""
        return np.concatenate([nodes for _, nodes in self._walk(matrix)])

    def margins(self, matrix: SparseRows, class_count: int) -> np.ndarray:
        """Sum the leaf values for each row and class."""
        margins = np.zeros((len(matrix), class_count))
        for trees, nodes in self._walk(matrix):
            for label, leaves in zip(self.labels[trees], nodes):
                margins[:, label] += self.values[leaves]
        return margins

    def _walk(self, matrix: SparseRows) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Traverse the trees in batches, densifying only the features each batch uses."""
        ends = np.append(self.roots[1:], len(self.terms))
        rows = np.arange(len(matrix))
        bounds = np.flatnonzero(np.diff(self.roots // NODE_BATCH_SIZE))
        row_ids = matrix.entry_rows
        for trees in np.split(np.arange(len(self.roots)), bounds + 1):
            used_terms = np.unique(self.terms[self.roots[trees[0]] : ends[trees[-1]]])
            lookup = np.full(matrix.width, -1)
            lookup[used_terms] = np.arange(len(used_terms))
            entries = np.flatnonzero(lookup[matrix.indices] >= 0)
            dense = np.zeros((len(used_terms), len(matrix)), np.float32)
            dense[lookup[matrix.indices[entries]], row_ids[entries]] = matrix.values[
                entries
            ]
            nodes = np.repeat(self.roots[trees, None], len(matrix), axis=1)
            while ((children := self.children[nodes]) != nodes).any():
                nodes = children + (
                    dense[lookup[self.terms[nodes]], rows] > self.thresholds[nodes]
                )
            yield trees, nodes


@dataclass(frozen=True)
class BoostedTrees(Model):
    """Gradient-boosted trees, scored by a softmax over each class's summed leaf values."""

    class_count: int
    forest: Forest

    def scores(self, matrix):
        return softmax(self.forest.margins(matrix, self.class_count))

    def fits(self, feature_count, class_count):
        return (
            self.forest.terms < feature_count
        ).all() and self.class_count == class_count

    def arrays(self):
        return [np.array([self.class_count]), *self.forest]

    @classmethod
    def from_arrays(cls, arrays):
        return cls(int(arrays[0][0]), Forest(*arrays[1:]))
