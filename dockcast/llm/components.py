"""Distributed connected components, computed without collecting the edges on one machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockcast.llm.arrays import slice_by_size
from dockcast.llm.frames import stored, join_aggregate

_EDGES_PER_BATCH = 1 << 19


def _build_star_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges from each node to the smallest node in its component, preserving connectivity."""
    nodes, endpoints = np.unique(np.stack((src, dst)), return_inverse=True)
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
    non_root = parent != np.arange(len(nodes))
    return nodes[non_root], nodes[parent[non_root]]


def build_spanning_edges(adjacency: DataFrame) -> DataFrame:
    """Reduce adjacency lists (``node``, ``neighbours``) to a sparse set of spanning edges.

    Each task reduces its partition to a spanning forest, so a dense cluster is never shuffled pair
    by pair. The forest depends on row order, so it is materialized before any shuffle: a retried
    task must not mix its edges with those of its first attempt.
    """

    def reduce_to_forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest = np.empty((2, 0), np.int64)
        for batch in batches:
            degrees = batch["neighbours"].value_lengths().to_numpy()
            for chunk in slice_by_size(degrees, _EDGES_PER_BATCH):
                nodes = np.repeat(batch["node"][chunk].to_numpy(), degrees[chunk])
                edges = np.stack(
                    (nodes, batch["neighbours"][chunk].flatten().to_numpy())
                )
                forest = np.stack(_build_star_edges(*np.hstack((forest, edges))))
                if forest.shape[1] > _EDGES_PER_BATCH // 8:
                    yield pa.record_batch(list(forest), ["node", "root"])
                    forest = forest[:, :0]
        yield pa.record_batch(list(forest), ["node", "root"])

    forests = adjacency.select("node", "neighbours").mapInArrow(
        reduce_to_forest, "node long, root long"
    )
    return stored(forests, "links")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect the larger neighbours of each node to its smallest neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
    return join_aggregate(edges, min_neighbours, ["root"], "left").select(
        "node", F.coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    new_src = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    new_edges = join_aggregate(edges, min_neighbours, ["node"]).select(
        new_src, "lowest"
    )
    return new_edges.toDF("node", "root").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has degree one."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("side") == 0) & (F.col("links") > 1)).count() == 0


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its connected component.

    Input edges must point from ``node`` to a smaller ``root``. The smallest node of each component
    gets no output row. Alternating large-star and small-star steps (Kiveris et al. 2014) converge
    in a few iterations, even for long chains. A high-degree node costs a partial aggregation and a
    skewed join that Spark can split.
    """
    edges = stored(edges.distinct(), "links")
    while not _is_star_forest(edges):
        edges = stored(_small_star(_large_star(edges)), "links")
    return edges
