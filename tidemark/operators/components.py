"""Connected components of a graph given as an edge list.

Each task first contracts its own edges into stars, which resolves every component contained in a single partition. The
rest are resolved with the alternating large-star / small-star algorithm of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014): the edge count never grows, and a chain takes a logarithmic number of iterations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark import scratch
from tidemark.operators.series import coalesce_batches
from tidemark.operators.skew import with_group_totals


def local_component_roots(
    node_count: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node reachable from each node, given zero-based ids and edges between ``src`` and ``dst``."""
    root = np.arange(node_count)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_root := root[root], root):
            root = next_root
        src, dst = root[src], root[dst]
        unmerged = src != dst
        src, dst = src[unmerged], dst[unmerged]
    return root


def component_roots(edge_list: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in the edge list to its ``root``, the smallest node in its component.

    ``edge_list`` must have two columns of the same sortable type. Direction, duplicate edges and self-loops are
    ignored. Only the result is kept in the shared scratch directory; intermediate tables are deleted.
    """
    edges = edge_list.select(
        F.greatest(*edge_list.columns).alias("node"),
        F.least(*edge_list.columns).alias("root"),
    )
    edges = edges.filter(F.col("node") != F.col("root")).hint("rebalance", "node")
    with scratch.workspace(edge_list.sparkSession) as checkpoint:
        edges = checkpoint(edges.mapInArrow(_contract_local_components, edges.schema))
        while not _is_star_forest(edges):
            edges = checkpoint(_small_star(checkpoint(_large_star(edges))))
        return scratch.materialize(edges)


def with_component(
    nodes: DataFrame, key: str, edge_list: DataFrame, output_column: str
) -> DataFrame:
    """Add the smallest ``key`` in each node's component as ``output_column``. An isolated node is its own component."""
    roots = component_roots(edge_list).toDF(key, output_column)
    return nodes.join(roots, key, "left").withColumn(
        output_column, F.coalesce(output_column, key)
    )


def _contract_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for edges in coalesce_batches(batches):
        nodes = pa.concat_arrays(edges.columns).unique().sort()
        root = local_component_roots(
            len(nodes),
            *(pc.index_in(column, nodes).to_numpy() for column in edges.columns),
        )
        leaves = np.flatnonzero(root != np.arange(len(nodes)))
        yield pa.record_batch(
            [nodes.take(leaves), nodes.take(root[leaves])], schema=edges.schema
        )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = edges.union(edges.select("root", "node")).toDF(
        "centre", "neighbour"
    )
    neighbours = with_group_totals(
        symmetric_edges, ["centre"], "neighbour", least=(F.min, "neighbour")
    )
    larger_neighbours = neighbours.filter(F.col("neighbour") > F.col("centre"))
    return larger_neighbours.select("neighbour", F.least("centre", "least")).toDF(
        "node", "root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    neighbours = with_group_totals(edges, ["node"], "root", least=(F.min, "root"))
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return neighbours.select(source_node, "least").toDF("node", "root").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every component is a star: no node has two roots, and no root has a root of its own."""
    endpoints = edges.select("node", F.lit(1).alias("upward")).union(
        edges.select("root", F.lit(0))
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("upward").alias("upward"), F.count("*").alias("degree")
    )
    return degrees.filter((F.col("upward") == 1) & (F.col("degree") > 1)).isEmpty()
