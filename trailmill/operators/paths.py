"""Single-source shortest paths with no limit on path length.

Uses frontier-based Bellman-Ford. Edges are sorted by source node and split into blocks, and each
iteration processes only the blocks with a node whose cost has just decreased. Each task relaxes its
local edges until convergence before the costs are shuffled, so a long path needs far fewer
iterations than it has edges.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmill.operators.batches import chunks, index_nodes
from trailmill.operators.sequences import (
    BLOCK_COLUMN,
    get_max_block_rows,
    assign_fixed_size_blocks,
)
from trailmill.sources.workspace import materialize, release

_UNREACHED = int(np.iinfo(np.int64).max)
_MIN_TIME = int(np.iinfo(np.int64).min)

# Maps source node costs and edge weights to destination node costs.
_CostFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]


def shortest_paths(edges: DataFrame, source: Column | str) -> DataFrame:
    """Return each reachable ``node``, its minimum ``cost`` and the fewest ``hops`` at that cost.

    ``edges`` has the columns ``src``, ``dst`` and ``weight``, a non-negative integer.
    The source is included with zero cost and zero hops.
    """
    return _propagate_costs(edges, source, 0, np.add)


def earliest_arrivals(edges: DataFrame, source: Column | str) -> DataFrame:
    """Return the earliest arrival ``time`` at each ``node`` reachable by a time-respecting path.

    ``edges`` has the columns ``src``, ``dst`` and an integer ``time``. An edge can be traversed
    only if its ``src`` is reached at or before its ``time``. The result excludes ``source``.
    """
    weighted_edges = edges.withColumnRenamed("time", "weight")
    arrivals = _propagate_costs(weighted_edges, source, _MIN_TIME, _extend_arrival_time)
    return arrivals.where(F.col("node") != source).select(
        "node", F.col("cost").alias("time")
    )


def _extend_arrival_time(arrival: np.ndarray, time: np.ndarray) -> np.ndarray:
    return np.where(arrival <= time, time, _UNREACHED)


def _propagate_costs(
    edges: DataFrame, source: Column | str, start_cost: int, extend: _CostFunction
) -> DataFrame:
    edges = materialize(edges.select("src", "dst", "weight"), "edges")
    blocks = assign_fixed_size_blocks(
        edges, edges.columns, get_max_block_rows(edges.sparkSession)
    )
    frontier = edges.sparkSession.range(1).select(
        F.lit(source).cast(edges.schema["src"].dataType).alias("node"),
        F.lit(start_cost).cast("long").alias("cost"),
        F.lit(0).cast("long").alias("hops"),
    )
    best_costs, prev_checkpoint = frontier, edges
    while not frontier.isEmpty():
        frontier_edges = get_frontier_edges(blocks, frontier)
        relaxed_costs = frontier_edges.mapInArrow(
            partial(_relax_edges, extend=extend), best_costs.schema
        )
        # On a tie the existing row sorts first, so only a strict improvement counts as new.
        candidates = best_costs.withColumn("is_new", F.lit(False)).unionByName(
            relaxed_costs.withColumn("is_new", F.lit(True))
        )
        min_costs = candidates.groupBy("node").agg(
            F.min(F.struct("cost", "hops", "is_new")).alias("winner")
        )
        merged = materialize(min_costs.select("node", "winner.*"), "costs")
        release(prev_checkpoint)
        best_costs = merged.drop("is_new")
        frontier = merged.where("is_new").drop("is_new")
        prev_checkpoint = merged
    return best_costs


def get_frontier_edges(blocks: DataFrame, frontier: DataFrame) -> DataFrame:
    """Return the edge blocks with a ``src`` in the frontier, left-joined to the frontier."""
    src_nodes = frontier.withColumnRenamed("node", "src")
    active_blocks = (
        blocks.join(src_nodes, "src", "left_semi").select(BLOCK_COLUMN).distinct()
    )
    return (
        blocks.join(active_blocks, BLOCK_COLUMN, "left_semi")
        .join(src_nodes, "src", "left")
        .repartition(BLOCK_COLUMN)
    )


def _relax_edges(
    batches: Iterable[pa.RecordBatch], extend: _CostFunction
) -> Iterator[pa.RecordBatch]:
    for edges in chunks(batches):
        if edges["cost"].null_count == edges.num_rows:
            continue
        nodes, src, dst = index_nodes(edges)
        weight = edges["weight"].to_numpy()
        cost, hops = np.full((2, len(nodes)), _UNREACHED)
        cost[src] = edges["cost"].fill_null(_UNREACHED).to_numpy()
        hops[src] = edges["hops"].fill_null(_UNREACHED).to_numpy()

        improved = cost != _UNREACHED
        while improved.any():
            active = np.flatnonzero(improved[src])
            targets = dst[active]
            new_cost = extend(cost[src[active]], weight[active])
            new_hops = hops[src[active]] + 1
            old_cost, old_hops = cost.copy(), hops.copy()
            np.minimum.at(cost, targets, new_cost)
            hops[cost < old_cost] = _UNREACHED
            is_min_cost = (new_cost == cost[targets]) & (new_cost != _UNREACHED)
            np.minimum.at(hops, targets[is_min_cost], new_hops[is_min_cost])
            improved = (cost < old_cost) | (hops < old_hops)

        reached = np.flatnonzero(cost != _UNREACHED)
        yield pa.record_batch(
            {"node": nodes.take(reached), "cost": cost[reached], "hops": hops[reached]}
        )
