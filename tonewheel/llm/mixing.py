"""Sample documents to match target token shares using iterative proportional fitting (raking).

Spark aggregates token counts per cell, such as a (source, language, topic) combination. Each cell's
sampling rate is the product of one factor per margin, and the factors are adjusted in turn until
all margins meet their targets (Deming and Stephan, 1940). Documents are then sampled by hash, so
the result is deterministic across clusters and retries.

Small cell tables are raked in memory. Large ones, for example with one source per web host, run
the same algorithm with Spark joins.
"""

import warnings
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import cycle
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from tonewheel.functions.expressions import named, uniform
from tonewheel.llm.columns import (
    WHITE_SPACE,
    aggregate_by_key,
    get_unused_column_name,
    join_lookup_row,
)
from tonewheel.runtime import (
    collect_bounded,
    collect_if_within_limit,
    materialize,
    scratch_folder,
)
from tonewheel.sources.tables import store

MAX_CELLS_IN_MEMORY = 500_000
MAX_ITERATIONS = 500
TOLERANCE = 1e-6
# Rates above 1 only indicate a cell's token shortfall; this cap keeps them finite.
MAX_RATE = 1e12


class TemperedTargets(NamedTuple):
    """Targets proportional to each level's token count raised to ``exponent``.

    An exponent of 1 preserves the existing shares, and 0 makes them uniform.
    """

    exponent: float


# Weights by level, which need not sum to 1. Unlisted levels are excluded from the sample.
Targets = Mapping[Any, float] | TemperedTargets


def estimate_token_count(text: Column) -> Column:
    """Count whitespace-delimited words as a proxy for the token count before tokenization."""
    return F.regexp_count(text, F.lit(f"[^{WHITE_SPACE}]+")).cast("bigint")


def compute_nested_targets(
    docs: DataFrame,
    column: str,
    exponent: float,
    outer_column: str,
    outer_targets: TemperedTargets,
    tokens_column: str = "n_tokens",
) -> dict[Any, float]:
    """Return targets for a low-cardinality column, consistent with those of ``outer_column``.

    If most topics belong to a single language, tempering the two columns independently gives
    conflicting targets for the same documents. Instead, each language's target is split among its
    topics in proportion to their token counts raised to ``exponent``.
    """
    token_count = F.col("held")
    outer_window = Window.partitionBy("outer")
    cells = docs.groupBy(
        named(outer_column).alias("outer"), named(column).alias("level")
    )
    inner_share = token_count**exponent / F.sum(token_count**exponent).over(
        outer_window
    )
    weights = (
        cells.agg(_token_sum(tokens_column).alias("held"))
        .filter(token_count > 0)
        .withColumn(
            "weight",
            inner_share
            * F.sum(token_count).over(outer_window) ** outer_targets.exponent,
        )
        .groupBy("level")
        .sum("weight")
    )
    levels = collect_bounded(weights, MAX_CELLS_IN_MEMORY, f"levels of {column}")
    return dict(zip(*levels.to_pydict().values()))


class Mixture(NamedTuple):
    """Sampling ``rates`` for the cells defined by ``margins``. ``size`` is the number of cells."""

    margins: Sequence[str]
    rates: DataFrame
    size: int

    def draw(
        self, docs: DataFrame, id_column: str = "doc_id", seed: int = 42
    ) -> DataFrame:
        """Add the same columns as :func:`sample_mixture`. Unknown cells get probability 0."""
        lookup_column = get_unused_column_name(docs)
        rate = F.coalesce(F.col(lookup_column)["rate"], F.lit(0.0))
        random_value = uniform(seed, named(id_column))
        return (
            join_lookup_row(
                docs, lookup_column, _cell_key(self.margins), self.rates, self.size
            )
            .withColumns({"probability": rate, "selected": random_value < rate})
            .drop(lookup_column)
        )


def sample_mixture(
    docs: DataFrame,
    targets: Mapping[str, Targets],
    token_share: float,
    tokens_column: str = "n_tokens",
    id_column: str = "doc_id",
    seed: int = 42,
) -> DataFrame:
    """Add each row's calibrated sampling ``probability`` and a ``selected`` flag.

    In expectation, the sample contains ``token_share`` of all tokens, distributed over each
    column's levels according to ``targets``. Sampling is without replacement. If a level has too
    few tokens, or the targets conflict, a warning reports the deviation and the last margin is
    matched most closely. There is no limit on the number of levels.

    Null is treated as its own level, and null or negative token counts as 0. Rows with the same id,
    including null, share one random value. Existing columns with the output names are overwritten
    and all others pass through. Empty input produces empty output.
    """
    return calibrate(docs, targets, token_share, tokens_column).draw(
        docs, id_column, seed
    )


def calibrate(
    docs: DataFrame,
    targets: Mapping[str, Targets],
    token_share: float,
    tokens_column: str = "n_tokens",
) -> Mixture:
    """Fit the rates for :func:`sample_mixture` from only the documents' levels and token counts."""
    if not 0 < token_share <= 1:
        raise ValueError("token_share must be above 0 and at most 1")
    cell_key = _cell_key(list(targets)).alias("key")
    token_count = _token_sum(tokens_column).alias("tokens")
    cells = materialize(docs.groupBy(cell_key).agg(token_count))
    margin_targets = list(targets.values())
    if (local_cells := collect_if_within_limit(cells, MAX_CELLS_IN_MEMORY)) is None:
        rates = _rake_distributed(cells, margin_targets, token_share)
    else:
        rates = docs.sparkSession.createDataFrame(
            _rake_in_memory(local_cells, margin_targets, token_share)
        )
    return Mixture(list(targets), rates, cells.count())


def rake(
    tokens: np.ndarray,
    margins: Sequence[tuple[np.ndarray, np.ndarray]],
    token_share: float,
) -> np.ndarray:
    """Return each cell's sampling rate, given (cell levels, target shares) for each margin."""
    rates, budget = np.full(len(tokens), float(token_share)), token_share * tokens.sum()
    if not budget:
        return rates

    def compute_shares(levels: np.ndarray) -> np.ndarray:
        return np.bincount(levels, np.minimum(rates, 1) * tokens) / budget

    for _ in range(MAX_ITERATIONS):
        for levels, shares in margins:
            current = compute_shares(levels)
            factors = np.divide(shares, current, out=np.sign(shares), where=current > 0)
            rates = np.minimum(rates * factors[levels], MAX_RATE)
        max_error = max(
            np.abs(compute_shares(levels) - shares).max() for levels, shares in margins
        )
        if max_error < TOLERANCE:
            break
    else:
        _warn_unmet_targets(max_error)
    return np.minimum(rates, 1)


def _cell_key(margins: Sequence[str]) -> Column:
    return F.struct(
        *(named(name).alias(f"level_{n}") for n, name in enumerate(margins))
    )


def _token_sum(tokens_column: str) -> Column:
    return F.sum(F.greatest(named(tokens_column), F.lit(0))).cast("double")


def _rake_in_memory(
    cells: pa.Table, targets: Sequence[Targets], token_share: float
) -> pa.Table:
    """Rake a (key, tokens) table of cells in memory and return a (key, rate) table."""
    tokens, margins = cells["tokens"].to_numpy(), []
    for column, margin_targets in zip(cells["key"].flatten(), targets):
        levels = column.combine_chunks().dictionary_encode(null_encoding="encode")
        codes = levels.indices.to_numpy()
        margins.append(
            (
                codes,
                _compute_target_shares(
                    levels.dictionary, np.bincount(codes, tokens), margin_targets
                ),
            )
        )
    return pa.table({"key": cells["key"], "rate": rake(tokens, margins, token_share)})


def _rake_distributed(
    cells: DataFrame, targets: Sequence[Targets], token_share: float
) -> DataFrame:
    """Run the :func:`rake` algorithm on a DataFrame, with one aggregation and one join per step."""
    budget = token_share * (cells.agg(F.sum("tokens")).first()[0] or 0)
    cells = cells.withColumn("rate", F.lit(float(token_share)))
    if not budget:
        return cells.select("key", "rate")
    margins = cells.schema["key"].dataType.names
    capped_rate = F.least("rate", F.lit(1.0))
    current_share = (F.sum(capped_rate * F.col("tokens")) / budget).alias("reached")

    def rake_margin(cells: DataFrame, margin: str) -> DataFrame:
        keyed_cells = _with_level(cells, margin)
        factor = F.coalesce(F.try_divide(margin, "reached"), F.signum(margin))
        return (
            keyed_cells.join(
                aggregate_by_key(keyed_cells, "level", current_share), "level"
            )
            .withColumn("rate", F.least(F.col("rate") * factor, F.lit(MAX_RATE)))
            .drop("level", "reached")
        )

    def compute_errors(cells: DataFrame, margin: str) -> DataFrame:
        levels = _with_level(cells, margin).groupBy("level", margin).agg(current_share)
        return levels.select(F.abs(F.col("reached") - F.col(margin)).alias("gap"))

    # Each step reads only the previous step's output, so alternate between two scratch tables.
    table_names = cycle(("even", "odd"))
    with scratch_folder(cells.sparkSession, "raking") as folder:
        for margin, margin_targets in zip(margins, targets):
            cells = store(
                _with_target_shares(cells, margin, margin_targets),
                folder,
                next(table_names),
            )
        for _ in range(MAX_ITERATIONS):
            for margin in margins:
                cells = store(rake_margin(cells, margin), folder, next(table_names))
            errors = reduce(
                DataFrame.union, [compute_errors(cells, margin) for margin in margins]
            )
            if (max_error := errors.agg(F.max("gap")).first()[0]) < TOLERANCE:
                break
        else:
            _warn_unmet_targets(max_error)
        return materialize(cells.select("key", capped_rate.alias("rate")))


def _with_level(cells: DataFrame, margin: str) -> DataFrame:
    """Add each cell's ``level`` for a margin, wrapped in a struct to make joins null-safe."""
    return cells.withColumn("level", F.struct(F.col("key")[margin].alias("value")))


def _with_target_shares(cells: DataFrame, margin: str, targets: Targets) -> DataFrame:
    """Add the target share of each cell's level in a column named after the margin."""
    keyed_cells = _with_level(cells, margin)
    token_count = F.col("held")
    levels = aggregate_by_key(keyed_cells, "level", F.sum("tokens").alias("held"))
    if isinstance(targets, TemperedTargets):
        levels = levels.withColumn(
            "weight", F.greatest(token_count, F.lit(1.0)) ** targets.exponent
        )
    else:
        schema = (
            StructType([keyed_cells.schema["level"]])
            .add("weight", DoubleType())
            .toNullable()
        )
        weight_rows = [((level,), float(weight)) for level, weight in targets.items()]
        levels = levels.join(
            cells.sparkSession.createDataFrame(weight_rows, schema), "level", "left"
        )
    weight = F.coalesce(F.when(token_count > 0, F.col("weight")), F.lit(0.0))
    min_weight, total_weight = levels.agg(F.min(weight), F.sum(weight)).first()
    _validate_weights(min_weight, total_weight)
    shares = levels.select("level", (weight / total_weight).alias(margin))
    return keyed_cells.join(shares, "level").drop("level")


def _compute_target_shares(
    levels: pa.Array, tokens: np.ndarray, targets: Targets
) -> np.ndarray:
    """Return each level's normalized target share. Levels with no tokens get 0."""
    if isinstance(targets, TemperedTargets):
        weights = np.maximum(tokens, 1) ** targets.exponent
    else:
        weights = np.array(
            [targets.get(level, 0) for level in levels.to_pylist()], float
        )
    weights = weights * (tokens > 0)
    if tokens.any():
        _validate_weights(weights.min(), weights.sum())
    return weights / (weights.sum() or 1)


def _validate_weights(min_weight: float, total_weight: float) -> None:
    if min_weight < 0 or not total_weight:
        raise ValueError(
            "target weights must not be negative, and some level must have one"
        )


def _warn_unmet_targets(max_error: float) -> None:
    warnings.warn(
        f"the targets cannot all be met: one is missed by {max_error:.2%} of the sample"
    )
