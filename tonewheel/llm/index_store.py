"""Vector index persistence, so an index can be built once and searched or updated by later jobs.

The index directory contains the ``postings`` and ``centroids`` tables and the ``index`` metadata
document. No paths are stored, so the directory can be copied anywhere.
"""

from dataclasses import asdict

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from tonewheel.llm.batches import flatten_lists
from tonewheel.llm.vector_index import IndexConfig, VectorSpace, VectorIndex
from tonewheel.runtime import collect_bounded
from tonewheel.sources.replacing import write_table
from tonewheel.sources.tables import read_document, store, write_rows, write_document


def save_index(index: VectorIndex, folder: str, name: str) -> None:
    """Save an index to ``<folder>/<name>``, replacing any existing index as a single unit."""
    spark = index.postings.sparkSession
    centroids = index.graph.centroids
    metadata = {
        "space": index.space._asdict(),
        "layout": asdict(index.layout),
        "posting_count": int(index.list_sizes.sum()),
    }

    def write_index(path: str) -> None:
        store(index.postings, path, "postings")
        centroid_table = pa.table(
            {"list_no": np.arange(len(centroids)), "centroid": list(centroids)}
        )
        write_rows(spark, centroid_table, path, "centroids")
        write_document(spark, metadata, path, "index")

    write_table(spark, write_index, folder, name)


def load_index(spark: SparkSession, folder: str, name: str) -> VectorIndex:
    """Load an index written by :func:`save_index`, keeping the postings as a DataFrame.

    Raises ``ValueError`` if the posting count does not match the saved metadata.
    """
    path = f"{folder}/{name}"
    metadata = read_document(spark, path, "index")
    space = VectorSpace(**metadata["space"])
    config = IndexConfig(**metadata["layout"])
    centroid_table = collect_bounded(
        spark.read.parquet(f"{path}/centroids"), config.max_lists, "lists"
    )
    centroids = flatten_lists(centroid_table.sort_by("list_no")["centroid"])[0].reshape(
        len(centroid_table), -1
    )
    index = VectorIndex.of(
        spark.read.parquet(f"{path}/postings"), centroids, space, config
    )
    if (actual_count := index.list_sizes.sum()) != metadata["posting_count"]:
        raise ValueError(
            f"{path} has {actual_count} of its {metadata['posting_count']} postings"
        )
    return index
