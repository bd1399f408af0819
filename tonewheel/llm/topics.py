"""Topics for the mixing of a corpus that carries none, by spherical k-means over all its texts.

A text's profile counts its different words in hashed, signed bins, scaled to a fixed length and
rounded to a byte each. Centres are whole numbers too, so every sum and product is exact. That is
why this is not MLlib's k-means, whose clusters change with the partitioning: a mixture has to draw
the same documents on any cluster.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonewheel.functions.expressions import draw, named
from tonewheel.llm.batches import concat_binary
from tonewheel.llm.centroids import balanced_centroids
from tonewheel.llm.shingles import iter_shingle_sets

BINS = 256
# The product of the two stays below 2**24, up to which single precision counts exactly.
PROFILE_LENGTH, CENTRE_LENGTH = 127, 4096
SEEDS_PER_TOPIC = 64


class Topics(NamedTuple):
    """The centre of each topic, as a row of ``BINS`` numbers."""

    centres: np.ndarray

    def of(self, profiles: Column) -> Column:
        """Number the nearest topic of each :func:`profile`, the lowest on ties.

        A text without words has the topic null, as has every text if there are no centres.
        """
        centres = self.centres
        if not len(centres):
            return F.lit(None).cast("int")

        @F.arrow_udf("int")
        def nearest(packed: pa.Array) -> pa.Array:
            rows = _unpack_profiles(packed)
            return pa.array(
                _assign_clusters(rows, centres), pa.int32(), mask=~rows.any(axis=1)
            )

        return nearest(profiles)


def compute_profile(text: Column) -> Column:
    """Sum up the words of a whole text in ``BINS`` bytes, all 0 for a null or blank text."""

    @F.arrow_udf("binary")
    def profiled(texts: pa.Array) -> pa.Array:
        packed = []
        for _, words, sizes in iter_shingle_sets(texts, 1):
            cells = np.repeat(np.arange(len(sizes)) * BINS, sizes) + words % BINS
            counts = np.bincount(cells, np.sign(words), len(sizes) * BINS).reshape(
                -1, BINS
            )
            packed += map(bytes, _scale_to_norm(counts, PROFILE_LENGTH).astype(np.int8))
        return pa.array(packed, pa.binary())

    return profiled(F.coalesce(text, F.lit("")))


def fit(
    rows: DataFrame, column: str = "profile", count: int = 8, sweeps: int = 3
) -> Topics:
    """Find up to ``count`` topics in a stored column of profiles, reading it ``sweeps`` + 1 times.

    ``SEEDS_PER_TOPIC`` profiles a topic, drawn by their hash, give the starting centres. Each sweep
    then moves every centre to the mean of all rows nearest to it, and a task sends one sum per
    centre and bin, however large a topic is.

    Repeated rows count as often as they occur. Texts without words take no part, so a table with
    nothing else, or an empty one, has no topics. A centre that is nearest to no row goes.
    """
    profiles = rows.select(named(column).alias("profile")).filter(
        F.col("profile") != bytes(BINS)
    )
    lot = F.struct(draw(0, "profile").alias("lot"), "profile")
    drawn = profiles.groupBy(
        (draw(1, "profile") % (count * SEEDS_PER_TOPIC)).alias("urn")
    )
    seeds = drawn.agg(F.min(lot)["profile"].alias("profile")).toArrow().sort_by("urn")
    if not len(seeds):
        return Topics(np.empty((0, BINS), np.float32))
    points = _unpack_profiles(seeds["profile"].combine_chunks()) / PROFILE_LENGTH
    centres = _scale_to_norm(
        balanced_centroids(points, min(count, len(points)), 0), CENTRE_LENGTH
    )
    for _ in range(sweeps):
        centres = _update_centroids(profiles, centres)
    return Topics(centres)


def _update_centroids(profiles: DataFrame, centres: np.ndarray) -> np.ndarray:
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(centres.shape, np.int64)
        for batch in batches:
            rows = _unpack_profiles(batch["profile"])
            members = np.eye(len(centres))[_assign_clusters(rows, centres)]
            sums += (members.T @ rows).astype(np.int64)
        yield pa.record_batch({"cell": np.arange(sums.size), "total": sums.ravel()})

    cells = profiles.mapInArrow(summed, "cell bigint, total bigint").groupBy("cell")
    totals = cells.agg(F.sum("total").alias("total")).toArrow().sort_by("cell")
    sums = totals["total"].to_numpy().reshape(centres.shape)
    return (
        _scale_to_norm(sums[sums.any(axis=1)], CENTRE_LENGTH) if sums.any() else centres
    )


def _assign_clusters(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (rows @ centres.T).argmax(axis=1)


def _scale_to_norm(rows: np.ndarray, length: int) -> np.ndarray:
    norms = np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    return np.rint(rows / np.where(norms > 0, norms, 1) * length).astype(np.float32)


def _unpack_profiles(profiles: pa.Array) -> np.ndarray:
    return concat_binary(profiles).view(np.int8).reshape(-1, BINS).astype(np.float32)
