"""Fit many linear models, such as grid search trials, in shared passes over the data.

The standard grids need 150 and 2,100 fits. Each pass broadcasts the current weights of the active
fits and aggregates their losses and gradients, whereas MLlib would cache and scan the data again
for every candidate, fold and class pair. Final models on large datasets are also fitted here.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
from pyspark import RDD, Broadcast

from tonewheel.learning.containment import Containment
from tonewheel.learning.examples import Batch, total, total_with
from tonewheel.learning.factored import FeatureHierarchy
from tonewheel.learning.linear import TYPICAL_CURVATURE
from tonewheel.learning.models import Network, PairVoting, class_pairs
from tonewheel.learning.parameters import Logistic, Svm
from tonewheel.learning.quasi_newton import Preconditioner, minimise

WEIGHTS_PER_PASS = 2_000_000
# Width of the margin interval over which the hinge loss is smoothed to make it differentiable.
HINGE_SMOOTHING = 0.05


class Moments(NamedTuple):
    """The row count and the per-feature means and mean squares."""

    rows: int
    means: np.ndarray
    mean_squares: np.ndarray


class FeatureBasis(NamedTuple):
    """A projection matrix and the moments of the projected features."""

    basis: np.ndarray
    moments: Moments


class FeatureSpace(NamedTuple):
    """Training batches. ``bases`` optionally maps each held-out fold to a projection matrix.

    Factored batches need their hierarchy in ``nesting``. ``containment`` provides a preconditioner
    that reduces the number of passes. ``axes`` is like ``bases``, but projects the weights once
    per pass instead of once per batch.
    """

    batches: RDD
    class_count: int
    bases: Broadcast | None = None
    is_large: bool = False
    nesting: FeatureHierarchy | None = None
    containment: Containment | None = None
    axes: Mapping[int, FeatureBasis] | None = None


class Problem(NamedTuple):
    """An optimization problem: softmax loss over all classes, or hinge loss for one ``pair``."""

    parameters: Logistic | Svm
    held_out: int
    pair: tuple[int, int] = (0, 0)


WeightsByProblem = dict[Problem, np.ndarray]
# Maps labels, margins shaped (output, row, problem) and class pairs to losses and margin gradients.
Loss = Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def logistic_trials(
    space: FeatureSpace, tasks: Sequence[tuple[Logistic, int]]
) -> list[Network]:
    """Fit a logistic regression model for each (parameters, held-out fold) task."""
    problems = [Problem(*task) for task in tasks]
    solutions = _solve_regularization_paths(
        space, problems, _log_loss, space.class_count
    )
    return [
        Network([solutions[p][:, :-1].T.copy()], [solutions[p][:, -1].copy()])
        for p in problems
    ]


def svm_trials(
    space: FeatureSpace, tasks: Sequence[tuple[Svm, int]]
) -> list[PairVoting]:
    """Fit a one-vs-one linear SVM for each (parameters, held-out fold) task."""
    groups = [
        [Problem(*task, pair) for pair in class_pairs(space.class_count)]
        for task in tasks
    ]
    solutions = _solve_regularization_paths(
        space, [p for group in groups for p in group], _hinge_loss, 1
    )
    stacked = (
        np.concatenate([solutions[problem] for problem in group]) for group in groups
    )
    return [
        PairVoting(weights[:, :-1].T.copy(), weights[:, -1].copy())
        for weights in stacked
    ]


def feature_moments(batches: RDD[Batch], basis: np.ndarray | None = None) -> Moments:
    """Compute feature moments in one pass, after projecting onto ``basis`` if given."""

    def compute_sums(batch: Batch, projection: np.ndarray | None) -> list:
        matrix = batch.matrix if projection is None else batch.matrix @ projection
        is_dense = isinstance(matrix, np.ndarray)
        ones = np.ones((len(matrix), 1))
        squares = (
            matrix**2
            if is_dense
            else matrix.with_values(matrix.values.astype(float) ** 2)
        )
        return [
            len(matrix),
            _transpose_matmul(matrix, ones),
            _transpose_matmul(squares, ones),
        ]

    row_count, *totals = total_with(batches, basis, compute_sums)
    return Moments(row_count, *(sums[:, 0] / row_count for sums in totals))


def _moments(space: FeatureSpace) -> Moments:
    """Compute feature moments for factored or unfactored batches."""
    if not space.nesting:
        return feature_moments(space.batches)

    def compute_sums(batch: Batch) -> list:
        matrix = batch.matrix
        ones = np.ones((len(batch.matrix), 1))
        return [
            len(matrix),
            matrix.transposed_times(ones),
            matrix.squares.astype(float),
        ]

    row_count, sums, squares = total(space.batches, compute_sums)
    return Moments(
        row_count, space.nesting.gathered(sums)[:, 0] / row_count, squares / row_count
    )


def _log_loss(
    labels: np.ndarray, margins: np.ndarray, _
) -> tuple[np.ndarray, np.ndarray]:
    target_index = (labels, np.arange(len(labels)))
    margins = margins - margins.max(axis=0)
    exp_margins = np.exp(margins)
    normalizers = exp_margins.sum(axis=0)
    margin_grads = exp_margins / normalizers
    margin_grads[target_index] -= 1
    return np.log(normalizers) - margins[target_index], margin_grads


def _hinge_loss(
    labels: np.ndarray, margins: np.ndarray, pairs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    signs = (labels[:, None] == pairs[:, 0]).astype(np.float32) - (
        labels[:, None] == pairs[:, 1]
    )
    violation = 1 - signs * margins[0]
    slope = np.clip(violation / HINGE_SMOOTHING + 0.5, 0, 1) * np.abs(signs)
    return (
        slope * (violation + HINGE_SMOOTHING / 2 * (1 - slope)),
        (-slope * signs)[None],
    )


def _transpose_matmul(matrix, dense: np.ndarray) -> np.ndarray:
    return (
        matrix.T @ dense
        if isinstance(matrix, np.ndarray)
        else matrix.transposed_times(dense)
    )


def _solve_regularization_paths(
    space: FeatureSpace, problems: list[Problem], loss: Loss, output_count: int
) -> WeightsByProblem:
    """Return each problem's weights, with one row per output and the intercept in the last column.

    Among problems that differ only in ``c``, the lowest and highest are solved first. The rest are
    warm-started by interpolating those two solutions, so they converge in a few iterations.
    """
    if space.axes:
        moments = {fold: basis.moments for fold, basis in space.axes.items()}
    elif space.bases:
        moments = {
            fold: feature_moments(space.batches, b)
            for fold, b in space.bases.value.items()
        }
    else:
        moments = dict.fromkeys((p.held_out for p in problems), _moments(space))
    paths = defaultdict(list)
    for problem in sorted(
        dict.fromkeys(problems), key=lambda problem: problem.parameters.c
    ):
        paths[problem._replace(parameters=replace(problem.parameters, c=1.0))].append(
            problem
        )

    zero_weights = np.zeros(
        (output_count, len(moments[problems[0].held_out].means) + 1), np.float32
    )
    endpoints = {
        problem: zero_weights
        for path in paths.values()
        for problem in (path[0], path[-1])
    }
    solutions, warm_starts = _solve(space, endpoints, loss, moments), {}
    for low, *interior, high in (path for path in paths.values() if len(path) > 2):
        for problem in interior:
            fraction = np.interp(
                problem.parameters.c, [low.parameters.c, high.parameters.c], [0, 1]
            )
            warm_starts[problem] = solutions[low] + np.float32(fraction) * (
                solutions[high] - solutions[low]
            )
    solutions |= _solve(space, warm_starts, loss, moments)
    points = np.stack([solutions[problem] for problem in problems])
    return dict(zip(problems, _fold_means_into_intercepts(problems, points, moments)))


def _solve(
    space: FeatureSpace,
    initial_weights: WeightsByProblem,
    loss: Loss,
    moments: Mapping[int, Moments],
) -> WeightsByProblem:
    """Run one optimizer per problem, evaluating as many per Spark job as fit in memory.

    Optimizer state is many times the size of the weights, so once the limit is reached a new
    optimizer starts only when another finishes.
    """
    if not initial_weights:
        return {}
    optimizers = {}
    active_points = {}
    solutions = {}
    pending = iter(initial_weights.items())
    output_count, width = next(iter(initial_weights.values())).shape
    penalty_mask = np.float32(np.arange(width) < width - 1)
    max_active = max(1, WEIGHTS_PER_PASS // (output_count * width))

    def start_optimizer(problem: Problem, initial_point: np.ndarray) -> None:
        settings = problem.parameters
        optimizers[problem] = minimise(
            initial_point.ravel(),
            np.resize(settings.l1_share * penalty_mask, initial_point.size),
            _build_preconditioner(
                space, settings, moments[problem.held_out], output_count
            ),
            settings.tolerance,
            settings.max_iterations,
        )
        active_points[problem] = next(optimizers[problem]).reshape(initial_point.shape)

    while len(solutions) < len(initial_weights):
        for problem, initial_point in islice(pending, max_active - len(active_points)):
            start_optimizer(problem, initial_point)
        active = list(active_points)
        points = np.stack([active_points[problem] for problem in active])
        losses, gradients = _sum_losses(
            space, active, _fold_means_into_intercepts(active, points, moments), loss
        )
        for problem, point, loss_sum, gradient in zip(
            active, points, losses, gradients
        ):
            cost = problem.parameters.c
            gradient[:, :-1] -= gradient[:, -1:] * moments[problem.held_out].means
            l2_grad = (1 - problem.parameters.l1_share) * penalty_mask * point
            objective = cost * loss_sum + np.sum(l2_grad * point, dtype=float) / 2
            try:
                value_and_grad = (
                    objective,
                    np.float32(cost * gradient + l2_grad).ravel(),
                )
                active_points[problem] = (
                    optimizers[problem].send(value_and_grad).reshape(point.shape)
                )
            except StopIteration as stop:
                solutions[problem] = stop.value.reshape(point.shape)
                del active_points[problem], optimizers[problem]
    return solutions


def _build_preconditioner(
    space: FeatureSpace, settings: Logistic | Svm, moments: Moments, output_count: int
) -> Preconditioner:
    """Approximate the inverse Hessian. It must be diagonal for L1, which zeroes single weights."""
    (row_count, means, mean_squares), curvature = (
        moments,
        TYPICAL_CURVATURE * settings.c,
    )
    diagonal = 1 / (
        1 + curvature * (row_count * np.append(np.abs(mean_squares - means**2), 1))
    )
    if not space.containment or settings.l1_share:
        return partial(np.multiply, np.tile(np.float32(diagonal), output_count))
    solve = space.containment.inverse(curvature * row_count * mean_squares)

    def precondition(gradient: np.ndarray) -> np.ndarray:
        scaled = gradient.reshape(output_count, -1).copy()
        for row in scaled:
            row[:-1], row[-1] = solve(row[:-1]), row[-1] * diagonal[-1]
        return scaled.ravel()

    return precondition


def _fold_means_into_intercepts(
    problems: list[Problem], points: np.ndarray, moments: Mapping
) -> np.ndarray:
    """Absorb mean centring into the intercepts so that the feature matrix can stay sparse."""
    weights = points.copy()
    for problem, coefs in zip(problems, weights):
        coefs[:, -1] -= np.einsum(
            "ij,j", coefs[:, :-1], moments[problem.held_out].means
        )
    return weights


def _apply_fold_bases(
    columns: np.ndarray, held_out: np.ndarray, bases: Mapping
) -> np.ndarray:
    """Multiply each problem's column by the basis of its held-out fold, if there is one."""
    projected = columns.astype(float) if bases else columns
    for fold, basis in bases.items():
        projected[:, held_out == fold] = basis @ columns[:, held_out == fold]
    return projected


def _project_rows(
    rows: np.ndarray, held_out: np.ndarray, axes: Mapping, subscripts: str
) -> np.ndarray:
    """Multiply each problem's rows by its fold's basis.

    Uses ``einsum`` to avoid BLAS threads, which Spark tasks would starve of CPU.
    """
    projected = np.empty_like(rows)
    for fold, (basis, _) in axes.items():
        projected[held_out == fold] = np.einsum(
            subscripts, basis, rows[held_out == fold].astype(float)
        )
    return projected


def _sum_losses(
    space: FeatureSpace, problems: Sequence[Problem], points: np.ndarray, loss: Loss
) -> tuple[np.ndarray, np.ndarray]:
    """Sum each problem's loss and gradient over its training rows, in one Spark job.

    Softmax is shift-invariant and its gradients sum to zero across classes. On large datasets it is
    faster to omit the last class from the matrix products and derive its gradient afterwards.
    """
    omitted_classes = int(space.is_large and points.shape[1] > 1)
    if omitted_classes:
        points = points[:, :-1] - points[:, -1:]
    (problem_count, output_count, _), bases_bc = points.shape, space.bases
    held_out = np.array([problem.held_out for problem in problems])
    pairs = np.array([problem.pair for problem in problems])
    if space.axes:
        points = points.copy()
        points[..., :-1] = _project_rows(
            points[..., :-1], held_out, space.axes, "ij,poj->poi"
        )

    def compute_loss_and_gradients(
        batch: "Batch", weights: np.ndarray
    ) -> list[np.ndarray]:
        bases = bases_bc.value if bases_bc else {}
        margins = (
            batch.matrix @ _apply_fold_bases(weights[:-1], held_out, bases)
            + weights[-1]
        )
        margins = (
            margins.reshape(-1, problem_count, output_count).transpose(2, 0, 1).copy()
        )
        margins = np.concatenate([margins, np.zeros_like(margins[:omitted_classes])])
        losses, margin_grads = loss(batch.labels, margins, pairs)
        train_mask = batch.trains(held_out)
        margin_grads = (
            (margin_grads[:output_count] * train_mask)
            .transpose(1, 2, 0)
            .reshape(-1, problem_count * output_count)
        )
        transposed_bases = {fold: basis.T for fold, basis in bases.items()}
        return [
            np.sum(losses * train_mask, axis=0, dtype=float),
            _apply_fold_bases(
                _transpose_matmul(batch.matrix, margin_grads),
                held_out,
                transposed_bases,
            ),
            margin_grads.sum(axis=0, dtype=float),
        ]

    columns = np.ascontiguousarray(points.reshape(problem_count * output_count, -1).T)
    if space.nesting:
        columns = np.concatenate([space.nesting.spread(columns[:-1]), columns[-1:]])
    losses, feature_grads, intercept_grads = total_with(
        space.batches, columns, compute_loss_and_gradients
    )
    if space.nesting:
        feature_grads = space.nesting.gathered(feature_grads)
    gradients = np.empty(columns.shape[::-1], points.dtype)
    gradients[:, :-1], gradients[:, -1] = feature_grads.T, intercept_grads
    gradients = gradients.reshape(points.shape)
    if space.axes:
        gradients[..., :-1] = _project_rows(
            gradients[..., :-1], held_out, space.axes, "ij,poi->poj"
        )
    if omitted_classes:
        gradients = np.concatenate(
            [gradients, -gradients.sum(axis=1, keepdims=True)], axis=1
        )
    return losses, gradients
