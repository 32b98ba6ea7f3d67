"""Connected components for graphs with arbitrary diameter and node degree.

Alternating large-star and small-star steps rewrite the edges until every component is a star
rooted at its smallest node (Kiveris et al., "Connected Components in MapReduce and Beyond",
SoCC 2014). Between rounds, each task contracts its edges locally, which saves most iterations.
Once the graph is small enough, it is solved in a single task.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmill.operators.batches import CHUNK_ROWS, chunks, index_nodes
from trailmill.operators.joins import join_lookup
from trailmill.operators.sequences import fits_in_one_task
from trailmill.sources.workspace import materialize, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its smallest reachable node as ``component``.

    ``edges`` is an undirected edge list with numeric or string ``src`` and ``dst`` columns.
    """
    contracted = _contract_edges(edges.select("src", "dst"))
    while not _is_star_forest(contracted):
        is_small = fits_in_one_task(contracted) and contracted.count() < CHUNK_ROWS
        previous = contracted
        contracted = _contract_edges(
            contracted if is_small else _small_star(_large_star(contracted))
        )
        release(previous)
    members = contracted.select(
        F.col("src").alias("node"), F.col("dst").alias("component")
    )
    roots = members.select(F.col("component").alias("node"), "component").distinct()
    return members.unionByName(roots)


def with_components(nodes: DataFrame, node_column: str, edges: DataFrame) -> DataFrame:
    """Add ``component`` and ``component_size`` to a table with one row per node, isolated or not."""
    members = connected_components(edges).withColumnRenamed("node", node_column)
    sizes = members.groupBy("component").agg(F.count("*").alias("component_size"))
    return nodes.join(
        join_lookup(members, sizes, "component"), node_column, "left"
    ).select(
        *nodes.columns,
        F.coalesce("component", node_column).alias("component"),
        F.coalesce("component_size", F.lit(1)).alias("component_size"),
    )


def smallest_reachable(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node reachable from each node of an in-memory graph."""
    root = np.arange(n_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, root[root]):
            root = root[root]
        roots_differ = root[src] != root[dst]
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
    return root


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Contract edges per partition, preserving components. Output edges have ``src > dst``."""
    partitioned = (
        edges.coalesce(1) if fits_in_one_task(edges) else edges.hint("rebalance", "dst")
    )
    return materialize(
        partitioned.mapInArrow(_contract_partition, edges.schema), "links"
    )


def _contract_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in chunks(batches):
        nodes, src, dst = index_nodes(edges)
        root = smallest_reachable(len(nodes), src, dst)
        non_roots = np.flatnonzero(root != np.arange(len(nodes)))
        yield pa.record_batch(
            {"src": nodes.take(non_roots), "dst": nodes.take(root[non_roots])}
        )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("dst", "src")).alias("is_src", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_src").alias("is_src"), F.count("*").alias("n")
    )
    return degrees.where((F.col("is_src") == 1) & (F.col("n") > 1)).isEmpty()


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("src").agg(F.min("dst").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _smallest_neighbours(edges).withColumnRenamed("src", "dst")
    joined = join_lookup(edges, min_neighbours, "dst", "left")
    return joined.select("src", F.coalesce("smallest", "dst").alias("dst")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = join_lookup(edges, _smallest_neighbours(edges), "src")
    new_src = F.when(F.col("dst") == F.col("smallest"), F.col("src")).otherwise(
        F.col("dst")
    )
    return joined.select(
        new_src.alias("src"), F.col("smallest").alias("dst")
    ).distinct()
