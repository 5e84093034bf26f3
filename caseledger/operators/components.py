"""Connected components, in a number of iterations logarithmic in the size of the graph.

Each iteration runs the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). Before and after each iteration, every task runs union-find on its own
partition, so few or no iterations are often needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, least, when

from caseledger.operators.skew import with_group_aggregates
from caseledger.session import configure_worker_pythonpath
from caseledger.sources.scratch import materialize

# Number of Arrow batches a task merges at a time, which bounds its memory usage.
_MAX_BUFFERED_BATCHES = 200


def label_components(
    nodes_df: DataFrame, key_col: str, edges_df: DataFrame
) -> DataFrame:
    """Add a ``component`` column holding the smallest key in each node's connected component.

    ``edges_df`` holds undirected edges as two columns of 64-bit keys.
    """
    parents_df = _merge_within_partitions(edges_df.toDF("node", "parent"))
    while not _is_star_forest(parents_df):
        parents_df = _merge_within_partitions(_small_star(_large_star(parents_df)))
    labelled_df = nodes_df.join(parents_df.toDF(key_col, "component"), key_col, "left")
    return labelled_df.withColumn("component", coalesce("component", key_col))


def merge_trees(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Run union-find on the edges and return each node's root, the smallest index in its tree."""
    while (roots[src] != roots[dst]).any():
        lower, higher = np.sort([roots[src], roots[dst]], axis=0)
        np.minimum.at(roots, higher, lower)
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _merge_within_partitions(edges_df: DataFrame) -> DataFrame:
    """Return equivalent edges that point each node to the smallest node in its local component."""

    def merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _MAX_BUFFERED_BATCHES)):
            endpoints = np.concatenate(
                [col.to_numpy() for col in pa.Table.from_batches(chunk).columns]
            )
            keys, indices = np.unique(endpoints, return_inverse=True)
            roots = merge_trees(np.arange(len(keys)), *indices.reshape(2, -1))
            has_parent = keys != keys[roots]
            yield pa.record_batch(
                {"node": keys[has_parent], "parent": keys[roots][has_parent]}
            )

    configure_worker_pythonpath(edges_df.sparkSession)
    # Rebalancing co-locates a parent's edges, unless there are too many for one task.
    rebalanced_df = edges_df.hint("rebalance", "parent")
    return materialize(
        rebalanced_df.mapInArrow(merge_batches, "node bigint, parent bigint").distinct()
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node has at most one parent and every parent is a root."""
    occurrences_df = edges_df.select("node").union(edges_df.select("parent").distinct())
    return occurrences_df.groupBy("node").count().filter("count > 1").isEmpty()


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Attach each node's children to its smallest parent, if it has one."""
    symmetric_df = edges_df.union(edges_df.select("parent", "node")).toDF(
        "other", "centre"
    )
    with_min_df = with_group_aggregates(
        symmetric_df, ["centre"], "other", smallest=(F.min, "other")
    )
    children_df = with_min_df.filter("other > centre")
    return (
        children_df.select("other", least("smallest", "centre"))
        .toDF("node", "parent")
        .distinct()
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Attach each node and its other parents to its smallest parent."""
    with_min_df = with_group_aggregates(
        edges_df, ["node"], "parent", smallest=(F.min, "parent")
    )
    child = when(F.col("parent") == F.col("smallest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return with_min_df.select(child.alias("node"), F.col("smallest").alias("parent"))
