"""Column expressions for class labels, class indices and per-class score arrays."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentiment labels, ordered by class index.
SENTIMENTS = ("negative", "neutral", "positive")


def class_index(label: Column, classes: Sequence[str]) -> Column:
    """Return the zero-based index of a label, or null if it is not in ``classes``."""
    position = F.array_position(F.lit(list(classes)), label)
    return F.when(position > 0, position - 1).cast("int")


def class_name(index: Column, classes: Sequence[str]) -> Column:
    """Return the label for a class index, or null if the index is out of range."""
    return F.get(F.lit(list(classes)), index)


def is_finite(score: Column) -> Column:
    """Check that a score is not null, NaN or infinite."""
    return score.isNotNull() & (F.abs(score) < math.inf)


def is_valid_score_array(scores: Column, class_count: int) -> Column:
    """Check that the array contains exactly one finite score per class."""
    is_valid = scores.isNotNull() & (F.size(scores) == class_count)
    for index in range(class_count):
        is_valid &= is_finite(F.get(scores, index))
    return is_valid


def argmax(scores: Column) -> Column:
    """Return the zero-based index of the maximum score, taking the first on ties."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either value is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
