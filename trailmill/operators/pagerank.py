"""Weighted PageRank using iterative joins and aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmill.operators.joins import stack
from trailmill.sources.workspace import materialize, release


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each ``node`` with its ``score`` after ``iterations`` steps from uniform scores.

    ``edges`` has the numeric columns ``src``, ``dst`` and ``weight``. A node distributes its score
    in proportion to its outgoing edge weights; a dangling node distributes it across all nodes.
    Scores sum to 1, so any mass not propagated along an edge is redistributed uniformly, and
    dangling nodes need no extra edges.
    """
    edges = materialize(edges, "edges")
    nodes = materialize(_sum_outgoing_weights(edges), "nodes")
    n_nodes = nodes.count()
    if n_nodes == 0:
        return nodes.select("node", F.lit(0.0).alias("score"))

    transitions = materialize(_compute_transition_probabilities(edges, nodes), "shares")
    scores = nodes.select("node", F.lit(1 / n_nodes).alias("score"))
    prev_checkpoint = edges
    damped_sum = (F.sum(F.col("score") * F.col("share")) * damping).alias("received")
    for _ in range(iterations):
        contributions = materialize(
            transitions.join(scores, "node").groupBy("dst").agg(damped_sum), "scores"
        )
        release(prev_checkpoint)
        residual = contributions.agg((1 - F.sum("received")) / n_nodes).scalar()
        scores = contributions.select("dst", F.col("received") + residual).toDF(
            "node", "score"
        )
        prev_checkpoint = contributions
    return scores


def _sum_outgoing_weights(edges: DataFrame) -> DataFrame:
    src_nodes = edges.select(F.col("src").alias("node"), "weight")
    dst_nodes = edges.select(F.col("dst").alias("node"), F.lit(0).alias("weight"))
    return (
        stack(src_nodes, dst_nodes)
        .groupBy("node")
        .agg(F.sum("weight").alias("outflow"))
    )


def _compute_transition_probabilities(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the transition probability from each ``node`` to each ``dst``.

    Every node also gets a zero-probability self-loop, so nodes with no incoming edges are retained.
    """
    out_edges = edges.withColumnRenamed("src", "node").join(nodes, "node")
    transitions = out_edges.select(
        "node", "dst", (F.col("weight") / F.col("outflow")).alias("share")
    )
    return transitions.union(nodes.select("node", "node", F.lit(0.0)))
