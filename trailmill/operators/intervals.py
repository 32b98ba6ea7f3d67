"""Interval join matching each point to its highest-valued time span, at any overlap depth."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailmill.operators.joins import join_lookup, stack
from trailmill.sources.workspace import materialize

# Time is bucketed into slots of 1,024 units to bound the segments each point is compared with.
_SLOT_BITS = 10


def with_covering_span(points: DataFrame, spans: DataFrame, key: str) -> DataFrame:
    """Add ``value``: the maximum over the spans that match the point's key and cover its time.

    Points have an integer ``time``. Spans have ``start`` and ``end``, both inclusive, and a
    ``value`` of any orderable type. A direct range join would duplicate a point for every covering
    span. Instead, the maximum is computed only at slot starts and span boundaries. This splits
    each time slot into non-overlapping segments, and a point joins to at most one of them.
    """
    spans = materialize(spans.where(F.col("start") <= F.col("end")), "spans")
    slot = F.shiftright("time", _SLOT_BITS)
    boundaries = stack(
        points.select(key, F.shiftleft(slot, _SLOT_BITS).alias("time")),
        spans.select(key, F.explode(F.array("start", F.col("end") + 1)).alias("time")),
    ).distinct()
    next_boundary = F.lead("since").over(
        Window.partitionBy("owner", "slot").orderBy("since")
    )
    segments = (
        _find_max_covering_values(boundaries, spans, key)
        .withColumn("slot", slot)
        .withColumnsRenamed({key: "owner", "time": "since"})
        .withColumn("until", next_boundary)
        .where(F.col("value").isNotNull())
    )
    time, until = F.col("time"), F.col("until")
    join_conditions = [
        F.col(key) == F.col("owner"),
        slot == F.col("slot"),
        time >= F.col("since"),
        until.isNull() | (time < until),
    ]
    return join_lookup(points, segments, join_conditions, "left").select(
        *points.columns, "value"
    )


def _find_max_covering_values(
    boundaries: DataFrame, spans: DataFrame, key: str
) -> DataFrame:
    """Return each boundary with the maximum value of the spans covering it, using a segment tree.

    A node at level ``n`` represents an aligned interval of ``2**n`` units. A span is the union of
    at most two nodes per level, and a boundary falls in exactly one node per level.
    """
    max_length = spans.agg(F.max(F.col("end") - F.col("start") + 1)).first()[0] or 1
    level = F.explode(F.sequence(F.lit(0), F.lit(max_length.bit_length() - 1))).alias(
        "level"
    )

    def node_index(time: Column) -> Column:
        return F.call_function("shiftright", time, F.col("level"))

    # Nodes in [first, stop) are fully contained in the span. An outermost node is needed only if
    # its sibling is outside that range, since their parent covers both otherwise.
    first = node_index(F.col("start") - 1) + 1
    stop = node_index(F.col("end") + 1)
    outer_nodes = F.array(
        F.when(first % 2 != 0, first), F.when(stop % 2 != 0, stop - 1)
    )
    nodes = (
        spans.select("*", level)
        .where(first < stop)
        .select(key, "level", F.explode(outer_nodes).alias("node"), "value")
        .where(F.col("node").isNotNull())
        .groupBy(key, "level", "node")
        .agg(F.max("value").alias("value"))
    )
    probes = boundaries.select("*", level).withColumn("node", node_index(F.col("time")))
    # Force a sort-merge join: Spark's size estimates ignore explode, so auto-broadcast is unsafe.
    matches = join_lookup(probes.hint("merge"), nodes, [key, "level", "node"])
    candidates = matches.select(key, "time", "value").unionByName(
        boundaries, allowMissingColumns=True
    )
    return candidates.groupBy(key, "time").agg(F.max("value").alias("value"))
