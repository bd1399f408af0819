"""Approximate maximum inner product search (based on Chen et al., 2021).

Each vector is assigned to the posting list of its nearest centroid and, if it lies near a cluster
boundary, replicated to neighbouring lists. A query traverses an in-memory centroid graph and probes
the lists within a given ratio of its distance to the nearest ones. The ratio is calibrated to the
smallest value that reaches the target recall against brute-force search on a sample of queries.

Posting lists are concatenated and split into equal-sized shards, so a skewed list spans many tasks.
Each task loads one shard, streams the queries against it, and emits only the top k per query.
"""

import logging
import math
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewheel.functions.expressions import draw, named, uniform
from tonewheel.llm import centroids
from tonewheel.llm.batches import (
    lengths_to_offsets,
    flatten_lists,
    to_list_array,
    concat_ranges,
    release_memory,
    run_bounds,
)
from tonewheel.llm.centroids import CentroidGraph
from tonewheel.operators.ranking import get_top_rows_per_group
from tonewheel.runtime import get_core_count, materialize

log = logging.getLogger(__name__)

MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double"
SHARD_VALUES = 2**22
QUERIES_AT_ONCE, MEMBERS_AT_ONCE = 2_048, 512
RESCORE_BATCH_VALUES = 2**20
# Lists within a query's reference distance hold this many primary vectors per requested result.
EXTRA_CANDIDATES = 8
PRUNING_RATIOS = (*(1 + 0.005 * (1.1**step - 1) for step in range(80)), math.inf)
# Well above the rounding error of the dot product of two unit vectors.
ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class IndexConfig:
    """Index build parameters.

    Centroids are fitted on at most ``max_sample`` vectors, with one centroid per ``list_size``
    input vectors, up to ``max_lists``. A vector is replicated to lists whose centroids are within
    ``boundary_ratio`` times its nearest-centroid distance, up to ``max_copies`` lists in total.

    The sample is also capped at ``max_sample_values`` components, so its driver memory usage is
    bounded regardless of vector dimension.
    """

    list_size: int = 64
    max_lists: int = 16_384
    max_sample: int = 131_072
    boundary_ratio: float = 1.15
    max_copies: int = 4
    seed: int = 42
    max_sample_values: int = 2**24


class VectorSpace(NamedTuple):
    """The vector dimension (``width``) and maximum norm (``radius``)."""

    width: int
    radius: float = 1.0

    def matrix(self, rows: pa.RecordBatch | pa.Table) -> np.ndarray:
        """Return the original vectors as a zero-padded float64 matrix."""
        values, lengths = flatten_lists(rows["vector"])
        matrix = np.zeros((len(rows), self.width))
        matrix[np.arange(self.width) < lengths[:, None]] = values
        return matrix

    def points(
        self, rows: pa.RecordBatch | pa.Table, as_queries: bool = False
    ) -> np.ndarray:
        """Map vectors to the unit sphere, reducing inner product search to nearest neighbours.

        An extra component pads shorter vectors to unit norm (Neyshabur and Srebro, 2015).
        """
        matrix = self.matrix(rows)
        norms = np.hypot.reduce(matrix, axis=1, keepdims=True, initial=0)
        scales = np.maximum(norms, np.finfo(float).tiny if as_queries else self.radius)
        return np.hstack(
            [matrix / scales, np.sqrt(1 - (norms / scales) ** 2)], dtype=np.float32
        )


class PruningCalibration(NamedTuple):
    """A distance ratio and the recall it achieved on the sampled queries."""

    ratio: float
    recall: float


def build_index(
    vectors: DataFrame, layout: IndexConfig = IndexConfig()
) -> "VectorIndex":
    """Index a table of ``vec_id`` and ``embedding``, materializing it in the shared directory.

    Rows are skipped, both when indexing and when querying, if the id is null or the vector is null,
    empty, all zeros or has a null or non-finite component. Rows are deduplicated by id, keeping the
    vector that sorts first. Shorter vectors are zero-padded. Other columns are ignored, and empty
    input yields an index that returns no matches.
    """
    valid_df = _clean_vectors(vectors)
    num_vectors, dim = valid_df.agg(F.count("*"), F.max(F.size("vector"))).first()
    space = VectorSpace(dim or 1)
    sample_size = min(layout.max_sample, layout.max_sample_values // space.width)
    sampled_df = valid_df.filter(uniform(layout.seed, "id") * num_vectors < sample_size)
    sample = sampled_df.orderBy("id").limit(sample_size).toArrow()
    if not len(sample):
        sample = pa.table({"vector": [[1.0]]})
    space = space._replace(
        radius=np.hypot.reduce(space.matrix(sample), axis=1, initial=0).max()
    )
    num_lists = min(num_vectors // layout.list_size + 1, layout.max_lists, len(sample))
    centroid_matrix = centroids.balanced_centroids(
        space.points(sample), num_lists, layout.seed
    )
    return VectorIndex.of(
        materialize(_assign_posting_lists(valid_df, centroid_matrix, space, layout)),
        centroid_matrix,
        space,
        layout,
    )


@dataclass(frozen=True, eq=False)
class VectorIndex:
    """An inverted index of ``postings`` (id, vector, lists), list sizes and a centroid graph."""

    postings: DataFrame
    list_sizes: np.ndarray
    graph: CentroidGraph
    space: VectorSpace
    layout: IndexConfig

    @classmethod
    def of(
        cls,
        postings: DataFrame,
        centroid_matrix: np.ndarray,
        space: VectorSpace,
        layout: IndexConfig,
    ) -> "VectorIndex":
        """Create an index from materialized postings, computing list sizes and the graph."""
        by_list = postings.select(F.posexplode("lists")).groupBy("col")
        sizes = np.zeros((len(centroid_matrix), 2), np.int64)
        for list_id, *counts in by_list.agg(
            F.count("*"), F.count_if(F.col("pos") == 0)
        ).collect():
            sizes[list_id] = counts
        return cls(
            postings,
            sizes[:, 0],
            CentroidGraph.of(centroid_matrix, sizes[:, 1]),
            space,
            layout,
        )

    def updated(self, changes: DataFrame) -> "VectorIndex":
        """Return a new index with ``changes`` upserted by id.

        New ids are inserted, and ids with an invalid vector, such as null, are deleted. Only the
        changed rows are assigned to posting lists. Centroids are not refitted, so search stays
        correct but prunes less as the vectors drift. Raises ``ValueError`` if a vector exceeds the
        index's dimension.
        """
        upserts = _clean_vectors(changes)
        centroid_matrix = self.graph.centroids
        if not upserts.filter(F.size("vector") > self.space.width).isEmpty():
            raise ValueError(
                f"the index holds vectors of at most {self.space.width} components"
            )
        changed_ids = changes.select(
            named("vec_id").cast("bigint").alias("id")
        ).distinct()
        unchanged = self.postings.join(changed_ids, "id", "anti")
        postings = materialize(
            unchanged.union(
                _assign_posting_lists(upserts, centroid_matrix, self.space, self.layout)
            )
        )
        return VectorIndex.of(postings, centroid_matrix, self.space, self.layout)

    def search(
        self, queries: DataFrame, count: int = 20, ratio: float | None = None
    ) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top matches.

        Queries have the same columns as the indexed table and never match their own id. Each query
        returns ``count`` rows, or all vectors if there are fewer. Scores are double-precision inner
        products, with ties broken by the smaller id. If ``ratio`` is omitted, :meth:`calibrate`
        chooses it. An infinite ratio makes the search exact.
        """
        ratio = ratio or self.calibrate(queries, count).ratio
        space, sizes = self.space, self.list_sizes
        # Broadcast plain arrays so executors can unpickle them without this package installed.
        graph_bc = queries.sparkSession.sparkContext.broadcast(tuple(self.graph))
        offsets = lengths_to_offsets(sizes)
        num_cores = get_core_count(queries.sparkSession)
        shard_size = int(min(SHARD_VALUES // space.width, offsets[-1] // num_cores)) + 1

        def route_postings(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                list_ids, list_counts = flatten_lists(batch["lists"])
                rows = np.repeat(np.arange(len(batch)), list_counts)
                positions = (
                    offsets[list_ids] + batch["lot"].to_numpy()[rows] % sizes[list_ids]
                )
                yield from _route_to_shards(
                    batch, False, rows, positions // shard_size, list_ids
                )

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            graph = CentroidGraph(*graph_bc.value)
            for batch in _slice_batches(batches, QUERIES_AT_ONCE):
                pairs = graph.select(
                    space.points(batch, True), EXTRA_CANDIDATES * (count + 1), ratio
                )
                rows, list_ids = pairs[:, sizes[pairs[1]] > 0]
                first_shard = offsets[list_ids] // shard_size
                spans = (offsets[list_ids + 1] - 1) // shard_size - first_shard + 1
                shard_ids = concat_ranges(first_shard, spans)
                yield from _route_to_shards(
                    batch, True, rows.repeat(spans), shard_ids, list_ids.repeat(spans)
                )

        def search_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            loaded_shard_id, shard = None, None
            for (shard_id, is_query), chunks in groupby(
                _split_by_routing_key(batches), _get_routing_key
            ):
                if not is_query:
                    loaded_shard_id = shard_id
                    shard = _Shard(pa.Table.from_batches(chunks), space, count)
                elif loaded_shard_id == shard_id:
                    yield from map(
                        shard.answer, _slice_batches(chunks, QUERIES_AT_ONCE)
                    )
            release_memory()

        def apply_routing(rows: DataFrame, route_fn) -> DataFrame:
            ddl = rows.select("id", "vector").schema.toDDL()
            return rows.mapInArrow(
                route_fn, f"shard int, is_query boolean, {ddl}, lists array<int>"
            )

        routed_postings = apply_routing(
            self.postings.withColumn("lot", draw(0, "id")), route_postings
        )
        routed = routed_postings.union(
            apply_routing(self._seekers(queries), route_queries)
        )
        routed = routed.repartitionById(int(offsets[-1]) // shard_size + 1, "shard")
        matches = routed.sortWithinPartitions("shard", "is_query").mapInArrow(
            search_shards, MATCH_SCHEMA
        )
        return _rank_matches(matches, count)

    def calibrate(
        self,
        queries: DataFrame,
        count: int = 20,
        recall: float = 0.96,
        max_queries: int = 256,
    ) -> PruningCalibration:
        """Find the smallest ratio that reaches ``recall`` on ``max_queries`` hash-sampled queries.

        The ground truth comes from one brute-force pass over all vectors.
        """
        space = self.space
        sample = (
            self._seekers(queries).orderBy(draw(1, "id")).limit(max_queries).toArrow()
        )
        sample = sample.sort_by("id")

        def search_exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            top_k = _TopKAccumulator(
                sample["id"].to_numpy(), space.matrix(sample), count
            )
            for batch in batches:
                top_k.offer(
                    np.arange(len(sample)), batch["id"].to_numpy(), space.matrix(batch)
                )
            yield top_k.matches()

        exact_matches = _rank_matches(
            self.postings.drop("lists").mapInArrow(search_exact, MATCH_SCHEMA), count
        )
        joined = self.postings.join(
            F.broadcast(exact_matches), F.col("id") == F.col("vec_id")
        )
        ground_truth = joined.select("query_id", "lists").toArrow()
        if not len(ground_truth):
            return PruningCalibration(math.inf, 1.0)
        list_ids, list_counts = flatten_lists(ground_truth["lists"])
        query_idx = np.searchsorted(
            sample["id"].to_numpy(), ground_truth["query_id"].to_numpy()
        )
        points = space.points(sample, True)

        def recall_at(ratio: float) -> float:
            probed = np.zeros((len(sample), len(self.list_sizes)), bool)
            probed[
                tuple(self.graph.select(points, EXTRA_CANDIDATES * (count + 1), ratio))
            ] = True
            hits = probed[query_idx.repeat(list_counts), list_ids]
            return float(
                np.logical_or.reduceat(
                    hits, lengths_to_offsets(list_counts)[:-1]
                ).mean()
            )

        ratio = PRUNING_RATIOS[
            bisect_left(
                PRUNING_RATIOS, recall, hi=len(PRUNING_RATIOS) - 1, key=recall_at
            )
        ]
        calibration = PruningCalibration(ratio, recall_at(ratio))
        log.info(
            "a ratio of %.3f gave a recall of %.3f for %d queries",
            *calibration,
            len(sample),
        )
        return calibration

    def _seekers(self, queries: DataFrame) -> DataFrame:
        return _clean_vectors(queries).withColumn(
            "vector", F.slice("vector", 1, self.space.width)
        )


class _TopKAccumulator:
    """Tracks the top ``count`` vectors seen so far for each query in a batch."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, count: int):
        self.ids = ids
        self.vectors = vectors
        self.count = count
        self.slack = ROUNDING_TOLERANCE * np.abs(vectors).sum(axis=1)
        self.floors = np.full(len(ids), -np.inf)
        self.found = [(ids[:0], ids[:0], self.floors[:0])]
        self.unsorted = 0

    def offer(
        self, query_idx: np.ndarray, ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        """Score candidate vectors with distinct ids against the queries at ``query_idx``.

        Rounding in a matrix product depends on position, so it is only used as a prefilter. The
        remaining pairs are rescored individually, so identical vectors always get identical scores.
        """
        for start in range(0, len(ids), MEMBERS_AT_ONCE):
            block_ids, block = (
                array[start : start + MEMBERS_AT_ONCE] for array in (ids, vectors)
            )
            approx_scores = self.vectors[query_idx] @ block.T
            tolerance = self.slack[query_idx] * np.abs(block).max()
            unset = np.flatnonzero(np.isinf(self.floors[query_idx]))
            if len(block_ids) > self.count:
                kth = len(block_ids) - self.count - 1
                self.floors[query_idx[unset]] = np.partition(approx_scores[unset], kth)[
                    :, kth
                ]
            rows, cols = np.nonzero(
                approx_scores >= (self.floors[query_idx] - tolerance)[:, None]
            )
            step = RESCORE_BATCH_VALUES // block.shape[1] + 1
            for i in range(0, len(rows), step):
                query_rows = query_idx[rows[i : i + step]]
                block_rows = cols[i : i + step]
                scores = (self.vectors[query_rows] * block[block_rows]).sum(axis=1)
                self.found.append((query_rows, block_ids[block_rows], scores))
            self.unsorted += len(rows)
            if self.unsorted > 2 * self.count * len(self.ids):
                self._thin()

    def matches(self) -> pa.RecordBatch:
        """Return the current top matches as a batch with ``MATCH_SCHEMA``."""
        self._thin()
        query_idx, ids, scores = self.found[0]
        return pa.record_batch(
            {"query_id": self.ids[query_idx], "vec_id": ids, "score": scores}
        )

    def _thin(self) -> None:
        query_idx, ids, scores = map(np.concatenate, zip(*self.found))
        order = np.lexsort((ids, -scores, query_idx))
        order = order[run_bounds(query_idx[order], ids[order])[:-1]]
        order = order[ids[order] != self.ids[query_idx[order]]]
        ranks = _positions_within_runs(query_idx[order])
        kth = order[ranks == self.count - 1]
        top_k = order[ranks < self.count]
        self.floors[query_idx[kth]] = scores[kth]
        self.found, self.unsorted = [(query_idx[top_k], ids[top_k], scores[top_k])], 0


class _Shard:
    """The vectors of one shard, grouped by posting list."""

    def __init__(self, postings: pa.Table, space: VectorSpace, count: int):
        self.space, self.count = space, count
        self.ids = postings["id"].to_numpy()
        self.vectors = space.matrix(postings)
        list_ids, list_counts = flatten_lists(postings["lists"])
        rows = np.repeat(np.arange(len(postings)), list_counts)
        vector_bytes = self.vectors.view(f"V{self.vectors[0].nbytes}")[:, 0]
        vector_codes = np.unique(vector_bytes, return_inverse=True)[1][rows]
        order = np.lexsort((self.ids[rows], vector_codes, list_ids))
        # Among duplicate vectors, only those with the smallest ids can reach a query's top k.
        order = order[
            _positions_within_runs(list_ids[order], vector_codes[order]) <= count
        ]
        self.members = _group_by_posting_list(list_ids[order], rows[order])

    def answer(self, queries: pa.RecordBatch) -> pa.RecordBatch:
        """Return each query's top matches from the posting lists it probes."""
        top_k = _TopKAccumulator(
            queries["id"].to_numpy(), self.space.matrix(queries), self.count
        )
        list_ids, list_counts = flatten_lists(queries["lists"])
        for list_id, query_idx in _group_by_posting_list(
            list_ids, np.arange(len(queries)).repeat(list_counts)
        ).items():
            if (rows := self.members.get(list_id)) is not None:
                top_k.offer(query_idx, self.ids[rows], self.vectors[rows])
        return top_k.matches()


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(named("vec_id").cast("bigint"), "embedding").toDF(
        "id", "vector"
    )
    min_val = F.array_min("vector")
    max_val = F.array_max("vector")
    has_no_nulls = F.size(F.array_compact("vector")) == F.size("vector")
    is_finite = (min_val > -math.inf) & (max_val < math.inf)
    valid_df = df.filter(
        F.isnotnull("id") & has_no_nulls & is_finite & ((min_val < 0) | (max_val > 0))
    )
    return valid_df.groupBy("id").agg(F.min("vector").alias("vector"))


def _assign_posting_lists(
    rows: DataFrame,
    centroid_matrix: np.ndarray,
    space: VectorSpace,
    layout: IndexConfig,
) -> DataFrame:
    """Add a ``lists`` column with each vector's posting list ids, nearest centroid first."""
    centroids_bc = rows.sparkSession.sparkContext.broadcast(centroid_matrix)

    def assign_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = space.points(batch)
            nearest, distances = centroids.find_nearest_centroids(
                points, centroids_bc.value, layout.max_copies
            )
            is_assigned = distances <= max(layout.boundary_ratio, 1) * distances[:, :1]
            yield batch.append_column(
                "lists",
                to_list_array(
                    nearest[is_assigned], lengths_to_offsets(is_assigned.sum(axis=1))
                ),
            )

    return rows.mapInArrow(assign_lists, f"{rows.schema.toDDL()}, lists array<int>")


def _rank_matches(matches: DataFrame, count: int) -> DataFrame:
    deduplicated = matches.repartition("query_id").distinct()
    top_k = get_top_rows_per_group(
        deduplicated, count, ["query_id"], F.desc("score"), "vec_id"
    )
    return top_k.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


def _route_to_shards(
    batch: pa.RecordBatch,
    is_query: bool,
    rows: np.ndarray,
    shard_ids: np.ndarray,
    list_ids: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Emit each row once per target shard, with its posting list ids for that shard."""
    order = np.lexsort((shard_ids, rows))
    bounds = run_bounds(rows[order], shard_ids[order])
    shard_lists = to_list_array(list_ids[order].astype(np.int32), bounds)
    for start in range(0, len(shard_lists), QUERIES_AT_ONCE):
        chunk = slice(start, start + QUERIES_AT_ONCE)
        run_starts = order[bounds[:-1][chunk]]
        columns = {
            "shard": np.int32(shard_ids[run_starts]),
            "is_query": np.full(len(run_starts), is_query),
        }
        columns |= {
            name: batch[name].take(rows[run_starts]) for name in ("id", "vector")
        }
        yield pa.record_batch(columns | {"lists": shard_lists[chunk]})


def _slice_batches(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch[i : i + size] for batch in batches for i in range(0, len(batch), size)
    )


def _split_by_routing_key(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bounds = run_bounds(np.asarray(batch["shard"]), np.asarray(batch["is_query"]))
        yield from (batch[start:stop] for start, stop in zip(bounds, bounds[1:]))


def _get_routing_key(piece: pa.RecordBatch) -> tuple[int, bool]:
    return piece["shard"][0].as_py(), piece["is_query"][0].as_py()


def _positions_within_runs(*keys: np.ndarray) -> np.ndarray:
    """Return each row's zero-based position within its run of equal keys."""
    bounds = run_bounds(*keys)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds))


def _group_by_posting_list(
    list_ids: np.ndarray, rows: np.ndarray
) -> dict[int, np.ndarray]:
    order = np.argsort(list_ids, kind="stable")
    run_starts = run_bounds(list_ids[order])[:-1]
    return dict(
        zip(list_ids[order[run_starts]].tolist(), np.split(rows[order], run_starts[1:]))
    )
