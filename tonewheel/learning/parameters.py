"""Hyperparameters for each model family. The defaults are tuned for comments about cars."""

from collections.abc import Mapping
from dataclasses import dataclass, fields
from typing import Any, ClassVar

from tonewheel.learning.models import KERNELS

PENALTIES = ("l1", "l2", "elasticnet")
GAMMA_RULES = ("scale", "auto")


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


@dataclass(frozen=True)
class Logistic:
    """Multinomial logistic regression, minimising ``c`` times the summed log loss plus a penalty.

    ``l1`` is the sum of absolute weights and ``l2`` is half the sum of squares. ``elasticnet``
    weights them by ``l1_ratio`` and ``1 - l1_ratio`` respectively. Intercepts are not penalised.
    """

    family: ClassVar[str] = "logistic"
    c: float = 8.3333
    penalty: str = "l2"
    l1_ratio: float = 0.5
    max_iterations: int = 500
    tolerance: float = 1e-4

    def __post_init__(self):
        _require(
            self.c > 0 and self.max_iterations > 0,
            "c and max_iterations must be positive",
        )
        _require(self.penalty in PENALTIES, f"penalty must be one of {PENALTIES}")
        _require(0 <= self.l1_ratio <= 1, "l1_ratio must lie in [0, 1]")

    @property
    def l1_share(self) -> float:
        return {"l1": 1.0, "l2": 0.0}.get(self.penalty, self.l1_ratio)


@dataclass(frozen=True)
class Svm:
    """One-vs-one SVM, minimising ``c`` times the summed hinge loss plus an L2 penalty.

    ``gamma`` is a number, ``auto`` (1 / feature count) or ``scale`` (``auto`` divided by the
    variance of the training matrix). Kernels are approximated using ``landmarks`` training rows.
    """

    family: ClassVar[str] = "svm"
    l1_share: ClassVar[float] = 0.0
    c: float = 2.8421
    kernel: str = "linear"
    gamma: str | float = "scale"
    landmarks: int = 1_024
    max_iterations: int = 500
    tolerance: float = 3e-4
    seed: int = 42

    def __post_init__(self):
        _require(
            self.c > 0 and self.max_iterations > 0,
            "c and max_iterations must be positive",
        )
        _require(
            self.kernel in ("linear", *KERNELS),
            f"kernel must be linear or one of {KERNELS}",
        )
        is_number = not isinstance(self.gamma, str) and self.gamma > 0
        _require(
            is_number or self.gamma in GAMMA_RULES,
            f"gamma must be positive or {GAMMA_RULES}",
        )
        _require(0 < self.landmarks <= 8_192, "landmarks must lie between 1 and 8192")


@dataclass(frozen=True)
class Boosted:
    """Gradient-boosted trees for the softmax loss, with one tree per class and boosting round.

    Each tree randomly samples ``row_share`` of the rows and ``feature_share`` of the features. A
    split requires a gain above ``min_gain`` and a Hessian sum of at least ``min_child_weight`` in
    each child. Each feature's positive values are bucketed into ``bins`` quantile bins.
    """

    family: ClassVar[str] = "boosted"
    max_depth: int = 5
    rounds: int = 697
    learning_rate: float = 0.0759
    row_share: float = 0.7058
    feature_share: float = 0.9921
    min_gain: float = 0.0
    min_child_weight: float = 1.0
    leaf_l1: float = 0.0
    leaf_l2: float = 1.0
    bins: int = 4
    seed: int = 42

    def __post_init__(self):
        _require(1 <= self.max_depth <= 16, "max_depth must lie between 1 and 16")
        _require(1 <= self.bins <= 32, "bins must lie between 1 and 32")
        _require(self.rounds > 0, "rounds must be positive")
        _require(
            min(self.learning_rate, self.leaf_l2) > 0,
            "rate and leaf_l2 must be positive",
        )
        sampling_rates = (self.row_share, self.feature_share)
        _require(
            0 < min(sampling_rates) and max(sampling_rates) <= 1,
            "shares must lie in (0, 1]",
        )
        reg_params = (self.min_gain, self.min_child_weight, self.leaf_l1)
        _require(
            min(reg_params) >= 0,
            "min_gain, min_child_weight and leaf_l1 must not be negative",
        )


@dataclass(frozen=True)
class FeedForward:
    """Feed-forward ReLU network. Each step changes a layer's weights by about ``learning_rate``.

    Training stops after ``patience`` epochs without a lower validation loss. The learning rate
    halves after every ``plateau_patience`` epochs without sufficient improvement, or never if that
    is ``None``.
    """

    family: ClassVar[str] = "fnn"
    hidden: tuple[int, ...] = (32, 64, 96)
    learning_rate: float = 0.001
    steps_per_epoch: int = 4
    max_epochs: int = 20
    patience: int = 5
    plateau_patience: int | None = 3
    seed: int = 42

    def __post_init__(self):
        _require(
            bool(self.hidden) and min(self.hidden) > 0,
            "hidden needs positive layer widths",
        )
        settings = (
            self.learning_rate,
            self.steps_per_epoch,
            self.max_epochs,
            self.patience,
        )
        _require(min(settings) > 0, "rate, steps, epochs and patience must be positive")


Parameters = Logistic | Svm | Boosted | FeedForward
FAMILIES = {family.family: family for family in (Logistic, Svm, Boosted, FeedForward)}


def parse_parameters(
    family: str, config: Mapping[str, Any] | None = None
) -> Parameters:
    """Build a model family's hyperparameters from a config, rejecting unsupported keys."""
    _require(
        family.lower() in FAMILIES,
        f"unknown model family {family!r}: use {list(FAMILIES)}",
    )
    params_cls, config = FAMILIES[family.lower()], config or {}
    unsupported = sorted(set(config) - {field.name for field in fields(params_cls)})
    _require(not unsupported, f"{family} does not support the parameters {unsupported}")
    return params_cls(
        **{key: tuple(v) if isinstance(v, list) else v for key, v in config.items()}
    )
