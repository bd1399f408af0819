"""General-purpose helpers for building column expressions."""

import json
import zlib
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

ENTRIES_PER_BUCKET = 16


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a generator so it is evaluated once per row, regardless of later uses.

    Spark inlines a Python UDF and its inputs at every reference if another UDF follows.
    A generator prevents this while still allowing predicate pushdown on other columns.
    """
    return F.explode(F.array(value))


def array_window(values: Column, start: Column, length: int) -> list[Column]:
    """Return ``length`` consecutive array elements, beginning at index ``start``.

    Avoids ``slice``, which copies the whole array first when used inside a lambda.
    """
    return [F.get(values, start + offset) for offset in range(length)]


def collection_literal(value: Any, data_type: str) -> Column:
    """Convert a list or dict to a single literal; ``lit`` would build one per element."""
    return F.from_json(F.lit(json.dumps(value, ensure_ascii=False)), data_type)


def lookup(mapping: Mapping[str, Any], key: Column, value_type: str) -> Column:
    """Look up ``key`` in a constant mapping, returning null if it is missing.

    Spark map lookups are linear scans, so the entries are hashed into small buckets.
    """
    buckets = [{} for _ in range(len(mapping) // ENTRIES_PER_BUCKET + 1)]
    for entry_key, value in mapping.items():
        buckets[zlib.crc32(entry_key.encode()) % len(buckets)][entry_key] = value
    bucket_maps = collection_literal(buckets, f"array<map<string, {value_type}>>")
    return bucket_maps[(F.crc32(key) % len(buckets)).cast("int")][key]


def named(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def draw(seed: int, *keys: Column | str) -> Column:
    """Return a pseudo-random non-negative long that depends only on the seed and the keys.

    Unlike ``rand``, it is independent of partitioning, so task retries and reruns are reproducible.
    """
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 1)


def uniform(seed: int, *keys: Column | str) -> Column:
    """Return :func:`draw` scaled to a double in [0, 1)."""
    return F.shiftright(draw(seed, *keys), 10) / float(2**53)


def bin_index(value: Column, edges: Sequence[float]) -> Column:
    """Count the ascending ``edges`` that are at or below ``value``, by binary search."""
    edge_array = collection_literal(list(edges), "array<double>")
    strides = [2**power for power in reversed(range(len(edges).bit_length()))]
    return F.aggregate(
        collection_literal(strides, "array<int>"),
        F.lit(0),
        lambda acc, stride: F.when(
            F.get(edge_array, acc + stride - 1) <= value, acc + stride
        ).otherwise(acc),
    )
