"""Frequent route mining: district sequences of any length that are shared by many users.

Every contiguous subsequence of a frequent route is also frequent (the Apriori property). Each
iteration therefore keeps only occurrences of frequent routes and combines consecutive ones into
longer candidates. Route length grows geometrically, so even very long routes need few iterations.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmill.analytics.tracks import get_cell_entries, with_user
from trailmill.functions.geo import DISTRICT_DECIMALS, unpack_cell
from trailmill.operators.joins import stack, with_membership
from trailmill.operators.sequences import Sequences, position, recent
from trailmill.sources.workspace import materialize, release

MIN_USERS = 5
MIN_CELLS = 3

_ROUTE_GROWTH = 3


def find_frequent_routes(
    activities: DataFrame, trackpoints: DataFrame, min_users: int = MIN_USERS
) -> DataFrame:
    """Return each ``route`` of three or more distinct districts with at least ``min_users`` users.

    Each user and activity is counted once per route. A route ``is_maximal`` if no longer route in
    the result contains it.
    """
    entries = (
        get_cell_entries(trackpoints, DISTRICT_DECIMALS)
        .with_running(place=position())
        .rows
    )
    entries = entries.select("activity_id", "place", F.array("cell").alias("cells"))
    occurrences = materialize(with_user(entries, activities), "passages")
    results = []
    length = 1
    while True:
        candidates = _extend_routes(occurrences, length)
        by_user = candidates.groupBy("cells", "user_id").agg(
            F.count_distinct("activity_id").alias("n")
        )
        counts = by_user.groupBy("cells").agg(
            F.count("*").alias("n_users"), F.sum("n").alias("n_activities")
        )
        results.append(
            materialize(counts.where(F.col("n_users") >= min_users), "routes")
        )

        length *= _ROUTE_GROWTH
        is_longest = F.size("cells") == length
        if results[-1].where(is_longest).isEmpty():
            return _format_routes(stack(*results).where(F.size("cells") >= MIN_CELLS))
        frequent = candidates.where(is_longest).join(
            results[-1].where(is_longest), "cells", "left_semi"
        )
        previous = occurrences
        occurrences = materialize(frequent, "passages")
        release(previous)


def _extend_routes(occurrences: DataFrame, length: int) -> DataFrame:
    """Prepend preceding cells to each route of ``length`` cells that ends at index ``place``."""
    start = F.struct("place", F.col("cells")[0].alias("cell"))
    preceding = recent(start, (_ROUTE_GROWTH - 1) * length)
    rows = (
        Sequences.of(occurrences, ["activity_id"], ["place"])
        .with_running(before=preceding)
        .rows
    )
    contiguous = F.filter(
        "before", lambda prev, i: prev["place"] == F.col("place") - i - 1
    )
    route = F.concat(F.reverse(F.slice("lead_in", 1, F.col("pos") + 1)), "cells")
    return (
        rows.withColumn("lead_in", contiguous["cell"])
        .select(*occurrences.columns, "lead_in", F.posexplode("lead_in"))
        .withColumn("cells", route)
        .where(F.size(F.array_distinct("cells")) == F.size("cells"))
        .select(occurrences.columns)
    )


def _format_routes(routes: DataFrame) -> DataFrame:
    def format_cell(cell: Column) -> Column:
        return F.concat_ws(":", *unpack_cell(cell))

    n_cells = F.size("cells")
    prefix_and_suffix = F.array(
        F.slice("cells", 1, n_cells - 1), F.slice("cells", 2, n_cells - 1)
    )
    subroutes = routes.select(F.explode(prefix_and_suffix).alias("cells"))
    return with_membership(routes, subroutes, "is_inside").select(
        F.array_join(F.transform("cells", format_cell), ">").alias("route"),
        n_cells.alias("n_cells"),
        "n_users",
        "n_activities",
        (~F.col("is_inside")).alias("is_maximal"),
    )
