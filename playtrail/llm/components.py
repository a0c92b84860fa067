"""Connected components of a table of links, by Spark joins alone."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrail.llm.workspace import Workspace


# Links that one task can hold with ease (16 MB); more are joined by passes over all of them.
TASK_LINKS = 1 << 20


def least_reachable(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of the links (a, b), sorted, and for each the least node that it reaches."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    i, j = at[: len(a)], at[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low, before = np.minimum(root[i], root[j]), root.copy()
        np.minimum.at(root, before[i], low)
        np.minimum.at(root, before[j], low)
        root = root[root]
        if np.array_equal(root, before):
            return nodes, nodes[root]


def _thinned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The links of one partition, thinned to one for each node: to the least node it reaches there."""
    node = root = np.empty(0, np.int64)
    for batch in batches:
        a, b = (np.concatenate([old, batch.column(k).to_numpy()]) for k, old in enumerate((node, root)))
        node, root = least_reachable(a, b)
    keep = node != root
    yield pa.RecordBatch.from_arrays([pa.array(node[keep]), pa.array(root[keep])], names=["node", "root"])


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """One row (``node``, ``root``) for every linked node but the least of its component.

    ``root`` is the least node of the component.  Links may repeat and point
    either way.  Each partition first thins its own links.  Up to a million
    links are then finished in one task.  For more, two steps alternate until
    every node points at one root and no root points on: hand a node's larger
    neighbours to its least neighbour, then its smaller ones.  The number of
    passes grows with the logarithm of the longest chain.
    """
    work = Workspace(links.sparkSession)
    edges = work.keep(links.select(F.col(a).cast("long").alias("node"), F.col(b).cast("long").alias("root")).dropna().mapInArrow(_thinned, "node long, root long"))
    if edges.count() <= TASK_LINKS:
        return work.keep(edges.coalesce(1).mapInArrow(_thinned, "node long, root long"))
    while True:
        odd = edges.groupBy("node").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("node")
        on = edges.select(F.col("root").alias("node")).join(edges.select("node"), "node", "left_semi")
        if odd.unionByName(on).isEmpty():
            return edges
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least")).select("node", F.least("node", "least").alias("least"))
        larger = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root")).where("node != root")
        before = edges
        edges = work.keep(smaller.unionByName(least.select("node", F.col("least").alias("root"))).distinct().mapInArrow(_thinned, "node long, root long"))
        work.drop(before)
