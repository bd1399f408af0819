"""Compute link counts and connected components from the links found by each task.

A cluster of near-duplicates has quadratically many links, so tasks never emit them. They emit a
count for each node and a spanning forest, and Spark merges the forests.
"""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewheel.llm.columns import aggregate_by_key
from tonewheel.runtime import materialize, scratch_folder
from tonewheel.sources.tables import store

LINK_SUMMARY_SCHEMA = "node bigint, links bigint, root bigint"


class LinkAccumulator:
    """Link counts and union-find state for one tile. A node represents a set of identical rows."""

    def __init__(self, tile: pa.Table):
        self.nodes = tile["node"].to_numpy()
        self.copies = tile["copies"].to_numpy()
        self.links = np.zeros(len(tile), np.int64)
        self.roots = np.arange(len(tile))

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Record links between the tile's rows; each must be added exactly once across tiles."""
        np.add.at(self.links, left, self.copies[right])
        np.add.at(self.links, right, self.copies[left])
        while (roots_differ := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[roots_differ]]
            right = self.roots[right[roots_differ]]
            swap = self.nodes[left] < self.nodes[right]
            self.roots[np.where(swap, right, left)] = np.where(swap, left, right)
            while (self.roots != (grandparents := self.roots[self.roots])).any():
                self.roots = grandparents

    def rows(self) -> pa.RecordBatch:
        """Return each linked node, its link count and the smallest node reachable in this tile."""
        columns = {
            "node": self.nodes,
            "links": self.links,
            "root": self.nodes[self.roots],
        }
        return pa.record_batch(
            {name: values[self.links > 0] for name, values in columns.items()}
        )


def build_equivalence_classes(members_df: DataFrame) -> DataFrame:
    """Group (id, key) rows into one ``node`` per non-null key, with ``first_id`` and ``copies``."""
    classes_df = (
        members_df.filter(F.isnotnull("key"))
        .groupBy("key")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
    )
    return materialize(classes_df.withColumn("node", F.monotonically_increasing_id()))


def label_classes(classes_df: DataFrame, link_summary_df: DataFrame) -> DataFrame:
    """Label each linked class's ``key`` with ``n_links`` and ``component_id``, the minimum id.

    Rows in the same class count as linked. Classes in the same component share a ``group``.
    """
    link_summary_df = materialize(link_summary_df)
    roots_df = connected_components(link_summary_df.select("node", "root"))
    link_counts_df = link_summary_df.groupBy("node").agg(F.sum("links").alias("links"))
    linked_df = (
        classes_df.join(link_counts_df, "node", "left")
        .join(roots_df, "node", "left")
        .select(
            "key",
            "first_id",
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("root", "node").alias("group"),
        )
        .filter("n_links > 0")
    )
    linked_df = materialize(linked_df)
    component_ids_df = aggregate_by_key(
        linked_df, "group", F.min("first_id").alias("component_id")
    )
    return linked_df.drop("first_id").join(component_ids_df, "group")


def label_members(members_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Join class labels onto (id, key) rows. Rows with a null key have no links."""
    return members_df.join(labels_df, "key", "left").withColumns(
        {
            "n_links": F.coalesce("n_links", F.lit(0)),
            "component_id": F.coalesce("component_id", "id"),
        }
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return (node, root) for each non-root node, where root is its component's smallest node.

    Large-star and small-star steps (Kiveris et al., 2014) alternate until only stars are left,
    which takes logarithmically many steps. Each is a partial aggregate and a join that adaptive
    query execution can split, so no task holds all neighbours of a node.
    """
    with scratch_folder(edges_df.sparkSession, "components") as folder:
        for step in count():
            edges_df = store(_orient_edges(edges_df).distinct(), folder, f"step-{step}")
            if _is_star_forest(edges_df):
                return materialize(edges_df)
            edges_df = _small_star(_large_star(edges_df))


def _orient_edges(edges_df: DataFrame) -> DataFrame:
    endpoints = edges_df.columns
    oriented_df = edges_df.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
    )
    return oriented_df.filter("node != root")


def _find_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return aggregate_by_key(edges_df, "node", F.min("root").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours_df = _find_min_neighbours(edges_df).withColumnRenamed("node", "root")
    joined_df = edges_df.join(min_neighbours_df, "root", "left")
    return joined_df.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    endpoints = F.explode(F.array("node", "root")).alias("end")
    return edges_df.join(_find_min_neighbours(edges_df), "node").select(
        endpoints, "lowest"
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("root", "node")).alias("is_larger", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("is_larger").alias("leaf"), F.count("*").alias("n")
    )
    return degrees_df.filter("leaf = 1 AND n > 1").count() == 0
