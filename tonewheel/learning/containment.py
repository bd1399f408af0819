"""A cheap inverse-Hessian preconditioner for linear models with nested n-gram features.

An n-gram occurs about as often as all of its right extensions combined, and likewise for its left
extensions. These features are nearly collinear, so shifting weight between them barely changes the
margins. The loss is almost flat in thousands of such directions, and an optimiser with only diagonal
scaling converges slowly along them. Modelling the features as a forest allows solving for them
jointly. This changes the optimisation path, but not the optimum.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

# Fraction of a feature's curvature that is always treated as unexplained by its extensions.
RESIDUAL_FRACTION = 0.002

Solver = Callable[[np.ndarray], np.ndarray]
# Indices of the features at one depth and of their parents. Roots have parent -1.
Level = tuple[np.ndarray, np.ndarray]


class Containment(NamedTuple):
    """Feature forests, stored by level, where any row containing a feature also has its parent.

    ``scales`` holds each feature's scale factor, which is shared by all of its values.
    """

    forests: list[list[Level]]
    scales: np.ndarray

    @classmethod
    def of(
        cls, forests: Sequence[tuple[np.ndarray, ...]], scales: np.ndarray
    ) -> "Containment":
        """Build from one ``(parents, depths)`` pair of per-feature arrays for each forest."""

        def build_levels(parents: np.ndarray, depths: np.ndarray) -> list[Level]:
            by_depth = (
                np.flatnonzero(depths == depth) for depth in range(depths.max() + 1)
            )
            return [(features, parents[features]) for features in by_depth]

        return cls([build_levels(*forest) for forest in forests], scales)

    def inverse(self, diagonal: np.ndarray) -> Solver:
        """Return a solver approximating ``(I + H)^-1``, given the diagonal of the Hessian ``H``."""
        curvature = diagonal / self.scales**2
        penalty = 1 / self.scales**2
        solvers = [
            _forest_solver(levels, curvature, penalty) for levels in self.forests
        ]

        def solve(gradient: np.ndarray) -> np.ndarray:
            rhs = gradient / self.scales
            return sum(solver(rhs) for solver in solvers) / (len(solvers) * self.scales)

        return solve


def _forest_solver(
    levels: list[Level], curvature: np.ndarray, penalty: np.ndarray
) -> Solver:
    """Build a solver that uses leaf-to-root elimination and root-to-leaf back substitution.

    ``penalty`` regularises each feature's own update. The residual curvature not explained by its
    children applies to the summed updates of the feature and its ancestors. One extra array slot
    serves as a sentinel parent for all roots.
    """
    residual, factors = np.append(curvature, 0), []
    for features, parents in levels[1:]:
        np.subtract.at(residual, parents, curvature[features])
    residual[:-1] = np.maximum(residual[:-1], 0) + RESIDUAL_FRACTION * curvature
    for features, parents in reversed(levels):
        inv_pivot = 1 / (penalty[features] + residual[features])
        factors.append((features, parents, inv_pivot, inv_pivot * residual[features]))
        np.add.at(residual, parents, penalty[features] * inv_pivot * residual[features])

    def solve(rhs: np.ndarray) -> np.ndarray:
        (child_sums, path_sums), updates = np.zeros((2, len(rhs) + 1)), np.empty(
            len(rhs)
        )
        for features, parents, inv_pivot, multiplier in factors:
            child_sum = child_sums.take(features)
            reduced_rhs = rhs.take(features) - child_sum
            updates[features] = inv_pivot * reduced_rhs
            np.add.at(child_sums, parents, child_sum + multiplier * reduced_rhs)
        for features, parents, _, multiplier in reversed(factors):
            ancestor_sum = path_sums.take(parents)
            updates[features] = update = (
                updates.take(features) - multiplier * ancestor_sum
            )
            path_sums[features] = ancestor_sum + update
        return updates

    return solve
