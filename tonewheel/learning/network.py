"""Feed-forward network training with synchronous mini-batch gradient descent.

Each epoch hashes the rows into a fixed number of mini-batches, and one Spark job sums the gradient
of each. The result is therefore independent of the cluster configuration. MLlib's multilayer
perceptron is unsuitable because it densifies every row, making it hundreds of times larger.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tonewheel.learning.examples import NO_FOLD, VALIDATION, Batch, Examples, total_with
from tonewheel.learning.models import Network, softmax
from tonewheel.learning.parameters import FeedForward
from tonewheel.learning.sparse import SparseRows

MIN_LEARNING_RATE = 1e-7
MIN_LOSS_IMPROVEMENT = 1e-4
MOMENTUM = 0.8
# A gradient is model-sized regardless of row count, so buffer this many input values for each one.
VALUES_PER_GRADIENT = 1_500_000


class EpochMetrics(NamedTuple):
    """Mean log loss and accuracy after an epoch, and the learning rate it used."""

    epoch: int
    train_loss: float
    val_loss: float
    train_accuracy: float
    val_accuracy: float
    learning_rate: float


def fit_network(
    examples: Examples, parameters: FeedForward, held_out: int = NO_FOLD
) -> tuple[Network, list[EpochMetrics]]:
    """Train with early stopping and return the best epoch's network and the training history.

    Validation rows only control early stopping and the learning rate schedule. If there are none,
    the training rows are used instead.
    """
    weights = _initialize_weights(examples.width, examples.class_count, parameters)
    best_weights = [array.copy() for array in weights]
    velocities = [np.zeros_like(array) for array in weights]
    history: list[EpochMetrics] = []
    for epoch in range(1, parameters.max_epochs + 1):
        lr = next_learning_rate([metrics.val_loss for metrics in history], parameters)
        for step in range(parameters.steps_per_epoch):
            args = (parameters, held_out, epoch, step)
            _apply_gradient_step(
                weights, velocities, _step_gradients(examples, weights, *args), lr
            )
        history.append(
            EpochMetrics(
                epoch, *_compute_epoch_metrics(examples, weights, held_out), lr
            )
        )
        epochs_since_best = epoch - best_epoch(history)
        if not epochs_since_best:
            for best_array, array in zip(best_weights, weights):
                best_array[:] = array
        if epochs_since_best >= parameters.patience:
            break
    return Network.from_arrays(best_weights), history


def best_epoch(history: list[EpochMetrics]) -> int:
    """Return the number of the first epoch with the lowest validation loss."""
    return min(history, key=lambda metrics: metrics.val_loss).epoch


def next_learning_rate(val_losses: list[float], parameters: FeedForward) -> float:
    """Return the next learning rate, halving it whenever the validation loss plateaus."""
    lr = parameters.learning_rate
    best_loss = math.inf
    plateau_epochs = 0
    for loss in val_losses:
        if loss < best_loss - MIN_LOSS_IMPROVEMENT:
            best_loss, plateau_epochs = loss, 0
        elif (plateau_epochs := plateau_epochs + 1) == parameters.plateau_patience:
            lr = max(lr / 2, min(lr, MIN_LEARNING_RATE))
            plateau_epochs = 0
    return lr


def compute_gradients(
    network: Network, inputs: SparseRows, labels: np.ndarray
) -> list[np.ndarray]:
    """Backpropagate the summed log loss and return the gradient of each weight and bias array."""
    logits = inputs @ network.weights[0] + network.biases[0]
    activations = []
    for weights, biases in zip(network.weights[1:], network.biases[1:]):
        activations.append(np.maximum(logits, 0))
        logits = activations[-1] @ weights + biases
    deltas = [softmax(logits)]
    deltas[0][np.arange(len(labels)), labels] -= 1
    for weights, activation in zip(network.weights[:0:-1], reversed(activations)):
        deltas.insert(0, deltas[0] @ weights.T * (activation > 0))
    grads = [activation.T @ delta for activation, delta in zip(activations, deltas[1:])]
    return [
        inputs.transposed_times(deltas[0]),
        *grads,
        *(delta.sum(axis=0) for delta in deltas),
    ]


def _initialize_weights(
    width: int, class_count: int, parameters: FeedForward
) -> list[np.ndarray]:
    rng = np.random.default_rng(parameters.seed)
    layer_sizes = [width, *parameters.hidden, class_count]
    weights = [
        rng.standard_normal(shape, np.float32) * math.sqrt(2 / shape[0])
        for shape in zip(layer_sizes, layer_sizes[1:])
    ]
    return [*weights, *(np.zeros(size, np.float32) for size in layer_sizes[1:])]


def _apply_gradient_step(
    weights: list[np.ndarray],
    velocities: list[np.ndarray],
    gradients: list[np.ndarray],
    lr: float,
) -> None:
    """Apply a momentum update in place, overwriting ``gradients`` as scratch space.

    Each update direction is normalised to a root mean square of 1, so the learning rate has the
    same scale for any layer and corpus.
    """
    for array, velocity, gradient in zip(weights, velocities, gradients):
        velocity *= MOMENTUM
        velocity += gradient
        flat = velocity.ravel()
        rms = math.sqrt(np.einsum("i,i", flat, flat, dtype=float) / flat.size)
        array -= np.multiply(
            np.divide(velocity, rms or 1, out=gradient), lr, out=gradient
        )


def _step_gradients(
    examples: Examples,
    weights: list[np.ndarray],
    parameters: FeedForward,
    held_out: int,
    epoch: int,
    step: int,
) -> list[np.ndarray]:
    def iter_minibatch_chunks(batches: "Iterator[Batch]") -> Iterator[tuple]:
        matrices, labels = [], []
        for batch in batches:
            row_steps = np.floor(
                batch.lots(parameters.seed, epoch) * parameters.steps_per_epoch
            )
            rows = np.flatnonzero(batch.trains(held_out) & (row_steps == step))
            matrices.append(batch.matrix[rows])
            labels.append(batch.labels[rows])
            if sum(len(matrix.values) for matrix in matrices) >= VALUES_PER_GRADIENT:
                yield SparseRows.stack(matrices), np.concatenate(labels)
                matrices, labels = [], []
        if matrices:
            yield SparseRows.stack(matrices), np.concatenate(labels)

    def backpropagate(
        chunk: tuple, shared_weights: list[np.ndarray]
    ) -> list[np.ndarray]:
        return compute_gradients(Network.from_arrays(shared_weights), *chunk)

    return total_with(
        examples.batches.mapPartitions(iter_minibatch_chunks), weights, backpropagate
    )


def _compute_epoch_metrics(
    examples: Examples, weights: list[np.ndarray], held_out: int
) -> list[float]:
    """Return training loss, validation loss, training accuracy and validation accuracy."""

    def evaluate_batch(
        batch: Batch, shared_weights: list[np.ndarray]
    ) -> list[np.ndarray]:
        probs = Network.from_arrays(shared_weights).scores(batch.matrix)
        losses = -np.log(np.maximum(probs[np.arange(len(probs)), batch.labels], 1e-300))
        is_validation = batch.folds == VALIDATION
        masks = np.stack(
            [batch.trains(held_out) & ~is_validation, is_validation]
        ).astype(float)
        return [
            masks.sum(axis=1),
            masks @ losses,
            masks @ (probs.argmax(1) == batch.labels),
        ]

    row_counts, losses, correct = total_with(
        examples.all_batches(), weights, evaluate_batch
    )
    splits = [0, 1 if row_counts[1] else 0]
    return [
        float(total[i] / max(row_counts[i], 1))
        for total in (losses, correct)
        for i in splits
    ]
