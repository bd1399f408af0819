"""Model selection: fit candidates of any family and compute confusion matrices on held-out rows."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace
from functools import partial
from itertools import chain, pairwise, product
from typing import NamedTuple

import numpy as np
from pyspark import RDD

from tonewheel.learning import grids, kernels, linear
from tonewheel.learning.boosting import fit_boosted
from tonewheel.learning.examples import (
    NO_FOLD,
    VALIDATION,
    Batch,
    Examples,
    cache_batches,
    total_with,
)
from tonewheel.learning.models import KernelVoting, Model, PairVoting
from tonewheel.learning.network import EpochMetrics, fit_network
from tonewheel.learning.parameters import (
    Boosted,
    FeedForward,
    Logistic,
    Parameters,
    Svm,
)
from tonewheel.runtime import run_concurrently

MAX_CONCURRENT_FITS = 5
# During training the driver holds several copies of a network: its state and in-flight transfers.
MAX_CONCURRENT_NETWORK_WEIGHTS = 4_000_000

Task = tuple[Parameters, int]


class FitResult(NamedTuple):
    """A fitted model and, for a network, its training history."""

    model: Model
    history: Sequence[EpochMetrics] = ()


def fit(
    examples: Examples, parameters: Parameters, held_out: int = NO_FOLD
) -> FitResult:
    """Fit one model, excluding the held-out fold if one is given."""
    _require_rows(examples)
    match parameters:
        case _ if _can_share_passes(examples, parameters):
            return _fit_in_shared_passes(examples, [(parameters, held_out)])[0]
        case Logistic():
            return FitResult(linear.fit_logistic(examples, parameters, held_out))
        case Svm(kernel="linear"):
            return FitResult(linear.fit_linear_svm(examples, parameters, held_out))
        case Svm():
            return FitResult(
                *kernels.fit_kernel_svms(examples, [(parameters, held_out)])
            )
        case Boosted():
            return FitResult(fit_boosted(examples, parameters, held_out))
        case FeedForward():
            return FitResult(*fit_network(examples, parameters, held_out))


def get_fit_parallelism(examples: Examples, candidates: Iterable[Parameters]) -> int:
    """Return how many candidates can be fitted concurrently within the driver's memory budget."""
    networks = (
        candidate for candidate in candidates if isinstance(candidate, FeedForward)
    )
    shapes = (
        pairwise([examples.width, *net.hidden, examples.class_count])
        for net in networks
    )
    max_weight_count = max(
        (sum(map(math.prod, layers)) for layers in shapes), default=1
    )
    return min(
        MAX_CONCURRENT_FITS, max(1, MAX_CONCURRENT_NETWORK_WEIGHTS // max_weight_count)
    )


def fit_all(
    examples: Examples,
    candidates: Sequence[Parameters],
    held_out: Sequence[int] = (NO_FOLD,),
) -> list[list[FitResult]]:
    """Run :func:`fit` for each candidate and fold. Results are indexed by candidate, then fold.

    Fits run concurrently, and kernel SVMs with the same landmarks reuse the landmark dot products.
    On large datasets, linear models of the same family share one cached copy and each pass over it.
    """
    _require_rows(examples)
    standalone_tasks = []
    kernel_tasks = defaultdict(list)
    shared_pass_tasks = defaultdict(list)
    for parameters, fold in product(candidates, held_out):
        if _has_kernel(parameters):
            kernel_tasks[parameters.landmarks, parameters.seed].append(
                (parameters, fold)
            )
        elif _can_share_passes(examples, parameters):
            shared_pass_tasks[parameters.family].append((parameters, fold))
        else:
            standalone_tasks.append((parameters, fold))
    jobs = (partial(fit, examples, *task) for task in standalone_tasks)
    workers = get_fit_parallelism(examples, candidates)
    fits = dict(
        zip(
            standalone_tasks,
            run_concurrently(examples.table.sparkSession, jobs, workers),
        )
    )
    for tasks in shared_pass_tasks.values():
        fits.update(zip(tasks, _fit_in_shared_passes(examples, tasks)))
    for tasks in kernel_tasks.values():
        fits.update(
            zip(tasks, map(FitResult, kernels.fit_kernel_svms(examples, tasks)))
        )
    return [[fits[candidate, fold] for fold in held_out] for candidate in candidates]


def evaluate_candidates(
    examples: Examples,
    candidates: Sequence[Parameters],
    held_out: Sequence[int] = (NO_FOLD,),
) -> list[list[np.ndarray]]:
    """Return each candidate's confusion matrix on each held-out fold, or on the validation set."""
    _require_rows(examples)
    tasks = [
        [(_canonicalize_parameters(candidate), fold) for fold in held_out]
        for candidate in candidates
    ]
    matrices_by_task = _run_trials(examples, list(dict.fromkeys(chain(*tasks))))
    return [
        [matrices_by_task[task] for task in candidate_tasks]
        for candidate_tasks in tasks
    ]


def compute_confusion_matrices(
    examples: Examples,
    models: Sequence[Model],
    held_out: Sequence[int],
    is_linear: bool = False,
) -> list[np.ndarray]:
    """Compute each model's confusion matrix (true by predicted class) on its held-out rows.

    Linear models read their held-out folds from the same batches they were fitted on.
    """
    model_cls = type(models[0])
    class_count = examples.class_count
    is_factored = bool(is_linear and examples.nesting and NO_FOLD not in held_out)

    def evaluate_batch(
        batch: Batch, chunk: list[tuple[list[np.ndarray], int]]
    ) -> list[np.ndarray]:
        counts = []
        for arrays, fold in chunk:
            model = model_cls.from_arrays(arrays)
            rows = np.flatnonzero(batch.folds == fold)
            if is_factored:
                scores = model.scores(batch.matrix)[rows]
            else:
                scores = model.scores(batch.matrix[rows])
            counts.append(
                _confusion_matrix(batch.labels[rows], model.choose(scores), class_count)
            )
        return counts

    def get_model_arrays(model: Model) -> list[np.ndarray]:
        first, *rest = model.arrays()
        return [examples.nesting.spread(first) if is_factored else first, *rest]

    batches = examples.linear_batches if is_factored else examples.all_batches()
    folds = [VALIDATION if fold == NO_FOLD else fold for fold in held_out]
    payloads = list(zip(map(get_model_arrays, models), folds))
    chunk_size = max(
        1, grids.WEIGHTS_PER_PASS // sum(array.size for array in payloads[0][0])
    )
    chunks = (
        payloads[start : start + chunk_size]
        for start in range(0, len(payloads), chunk_size)
    )
    return [*chain(*(total_with(batches, chunk, evaluate_batch) for chunk in chunks))]


def _kernel_confusion_matrices(
    products_rdd: RDD[Batch],
    models: Sequence[KernelVoting],
    held_out: Sequence[int],
    class_count: int,
) -> list[np.ndarray]:
    """Like :func:`compute_confusion_matrices`, but evaluate the models' shared kernel only once."""
    kernel = models[0].mapping.function()

    def evaluate_batch(
        batch: Batch, model_arrays: list[list[np.ndarray]]
    ) -> list[np.ndarray]:
        similarities = {
            fold: kernel(batch.matrix[batch.folds == fold]) for fold in set(held_out)
        }
        counts = []
        for svm, fold in zip(map(PairVoting.from_arrays, model_arrays), held_out):
            preds = svm.choose(svm.scores(similarities[fold]))
            counts.append(
                _confusion_matrix(batch.labels[batch.folds == fold], preds, class_count)
            )
        return counts

    return total_with(
        products_rdd, [model.voting.arrays() for model in models], evaluate_batch
    )


def _confusion_matrix(
    labels: np.ndarray, preds: np.ndarray, class_count: int
) -> np.ndarray:
    return np.bincount(
        labels * class_count + preds, minlength=class_count**2
    ).reshape(class_count, class_count)


def _require_rows(examples: Examples) -> None:
    if not examples.row_count:
        raise ValueError("there are no labelled rows to train on")


def _has_kernel(parameters: Parameters) -> bool:
    return isinstance(parameters, Svm) and parameters.kernel != "linear"


def _is_linear(parameters: Parameters) -> bool:
    return isinstance(parameters, Logistic | Svm) and not _has_kernel(parameters)


def _can_share_passes(examples: Examples, parameters: Parameters) -> bool:
    return _is_linear(parameters) and examples.is_large


def _build_feature_space(examples: Examples) -> grids.FeatureSpace:
    space = grids.FeatureSpace(
        examples.linear_batches, examples.class_count, nesting=examples.nesting
    )
    if examples.is_large:
        return space._replace(is_large=True, containment=examples.reader.containment)
    return space


def _fit_in_shared_passes(examples: Examples, tasks: Sequence[Task]) -> list[FitResult]:
    """Fit linear models of one family in shared passes and cast their arrays to float64."""
    fit_fn = (
        grids.logistic_trials if isinstance(tasks[0][0], Logistic) else grids.svm_trials
    )
    models = fit_fn(_build_feature_space(examples), tasks)
    return [
        FitResult(model.from_arrays([a.astype(float) for a in model.arrays()]))
        for model in models
    ]


def _canonicalize_parameters(candidate: Parameters) -> Parameters:
    """Reset unused hyperparameters to their defaults so equivalent candidates are fitted once."""
    if isinstance(candidate, Svm) and candidate.kernel == "linear":
        return replace(
            candidate, gamma=Svm.gamma, landmarks=Svm.landmarks, seed=Svm.seed
        )
    return candidate


def _run_trials(examples: Examples, tasks: list[Task]) -> dict[Task, np.ndarray]:
    """Group tasks that can share passes over the data and run the groups concurrently."""
    feature_space = _build_feature_space(examples)
    landmark_cache, groups = {}, defaultdict(list)
    fit_fns: dict[tuple, Callable[[list[Task]], Sequence[Model]]] = {}
    for index, task in enumerate(tasks):
        match parameters := task[0]:
            case Logistic():
                key, fit_fn = (), partial(grids.logistic_trials, feature_space)
            case Svm(kernel="linear"):
                key, fit_fn = (), partial(grids.svm_trials, feature_space)
            case Svm(landmarks=count, seed=seed):
                if (count, seed) not in landmark_cache:
                    landmarks = kernels.Landmarks.of(examples, parameters)
                    products_rdd = cache_batches(
                        landmarks.compared_with(examples.batches), compressed=False
                    )
                    landmark_cache[count, seed] = landmarks, products_rdd
                key = (parameters.kernel, parameters.gamma, count, seed)
                fit_fn = partial(
                    kernels.kernel_trials, examples, *landmark_cache[count, seed]
                )
            case _:
                key, fit_fn = index, lambda group: [fit(examples, *group[0]).model]
        groups[parameters.family, key].append(task)
        fit_fns[parameters.family, key] = fit_fn

    def run_group(key: tuple) -> list[np.ndarray]:
        (first_candidate, *_), folds = zip(*groups[key])
        models = fit_fns[key](groups[key])
        if _has_kernel(first_candidate) and examples.is_large and NO_FOLD not in folds:
            _, products_rdd = landmark_cache[
                first_candidate.landmarks, first_candidate.seed
            ]
            return _kernel_confusion_matrices(
                products_rdd, models, folds, examples.class_count
            )
        return compute_confusion_matrices(
            examples, models, folds, _is_linear(first_candidate)
        )

    try:
        jobs = (partial(run_group, key) for key in groups)
        workers = get_fit_parallelism(examples, (parameters for parameters, _ in tasks))
        group_matrices = run_concurrently(examples.table.sparkSession, jobs, workers)
    finally:
        for _, products_rdd in landmark_cache.values():
            products_rdd.unpersist()
    return dict(zip(chain(*groups.values()), chain(*group_matrices)))
