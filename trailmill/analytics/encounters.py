"""Co-location analysis: meetings between users, encounter groups and contact tracing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmill.analytics.questions import FOCUS_USER, get_distinct_users
from trailmill.analytics.tracks import get_activity_users
from trailmill.functions.steps import is_usable
from trailmill.functions.times import epoch_seconds, from_epoch_seconds
from trailmill.operators.components import with_components
from trailmill.operators.joins import join_lookup, stack, with_membership
from trailmill.operators.meetings import Encounters, find_encounters
from trailmill.operators.paths import earliest_arrivals
from trailmill.sources.workspace import materialize

MEETING_METRES = 100.0
MEETING_SECONDS = 60


def find_meetings(
    activities: DataFrame,
    trackpoints: DataFrame,
    metres: float = MEETING_METRES,
    seconds: int = MEETING_SECONDS,
) -> Encounters:
    """Find when activities of different users were co-located. Times are in epoch seconds."""
    points = trackpoints.where(is_usable()).withColumns(
        {"track": F.col("activity_id"), "time": epoch_seconds(F.col("date_time"))}
    )
    return find_encounters(
        points, get_activity_users(activities).toDF("track", "owner"), metres, seconds
    )


def summarise_meetings_by_pair(meetings: Encounters) -> DataFrame:
    """Count co-located activity pairs per user pair, with the first and last meeting times."""
    time_ranges = meetings.moments.groupBy("a_shape", "b_shape").agg(
        F.min("time").alias("first"), F.max("time").alias("last")
    )
    return (
        meetings.between_owners(time_ranges)
        .groupBy(F.col("a_owner").alias("user_a"), F.col("b_owner").alias("user_b"))
        .agg(
            F.sum("n_track_pairs").alias("n_activity_pairs"),
            from_epoch_seconds(F.min("first")).alias("first_met"),
            from_epoch_seconds(F.max("last")).alias("last_met"),
        )
    )


def find_encounter_groups(activities: DataFrame, meetings: Encounters) -> DataFrame:
    """Assign each user with an activity to a connected component of the meeting graph.

    Users with identical sets of track shapes form an equivalence class: they have met each other
    and share all other contacts. Only one representative per class is paired, weighted by the
    class size.
    """
    fingerprint = F.struct(
        *[F.bit_xor(F.xxhash64(F.lit(seed), "shape")) for seed in (1, 2)]
    )
    users = meetings.owners.groupBy("owner").agg(fingerprint.alias("shapes"))
    classes = users.groupBy("shapes").agg(
        F.min("owner").alias("delegate"), F.count("*").alias("n")
    )
    members = materialize(
        join_lookup(users, classes, "shapes").drop("shapes"), "user-classes"
    )
    representatives = members.where(F.col("owner") == F.col("delegate")).select(
        "owner", "n"
    )

    class_meetings = meetings._replace(
        owners=meetings.owners.join(representatives, "owner", "semi")
    )
    matches = class_meetings.between_owners(
        meetings.moments.select("a_shape", "b_shape").distinct()
    )
    pairs = materialize(
        matches.select("a_owner", "b_owner").distinct(), "delegate-pairs"
    )
    symmetric_pairs = stack(
        pairs.toDF("delegate", "owner"), pairs.toDF("owner", "delegate")
    )
    neighbour_sizes = symmetric_pairs.join(representatives, "owner").drop("owner")
    by_class = stack(neighbour_sizes, representatives.toDF("delegate", "n")).groupBy(
        "delegate"
    )
    contacts = join_lookup(
        members, by_class.agg((F.sum("n") - 1).alias("n_contacts")), "delegate"
    )

    edges = pairs.union(members.select("owner", "delegate")).toDF("src", "dst")
    return (
        with_components(get_distinct_users(activities), "user_id", edges)
        .withColumnsRenamed({"component": "group_id", "component_size": "group_size"})
        .join(
            contacts.select(F.col("owner").alias("user_id"), "n_contacts"),
            "user_id",
            "left",
        )
        .fillna(0, ["n_contacts"])
    )


def trace_contacts(meetings: Encounters, source: str = FOCUS_USER) -> DataFrame:
    """Return the users reachable from ``source`` through a time-ordered chain of meetings.

    A path may use several edges with the same timestamp, so participants only need to be connected
    to one hub per meeting rather than pairwise.
    """
    moments = materialize(meetings.moments.distinct(), "moments")
    hubs = meetings.owners.groupBy("shape").agg(F.min("owner")).toDF("a_shape", "src")
    edges = (
        join_lookup(moments, hubs, "a_shape")
        .withColumn("shape", F.explode(F.array_distinct(F.array("a_shape", "b_shape"))))
        .join(meetings.owners, "shape")
        .where(F.col("src") != F.col("owner"))
        .select("src", F.col("owner").alias("dst"), "time")
    )
    reached = earliest_arrivals(
        stack(edges, edges.toDF("dst", "src", "time")), source
    ).select(
        F.col("node").alias("user_id"),
        from_epoch_seconds(F.col("time")).alias("reached_at"),
    )
    return with_membership(
        reached, _find_direct_contacts(moments, meetings.owners, source), "met_source"
    )


def _find_direct_contacts(
    moments: DataFrame, owners: DataFrame, user_id: str
) -> DataFrame:
    pairs = moments.select("a_shape", "b_shape")
    symmetric_pairs = stack(pairs.toDF("shape", "other"), pairs.toDF("other", "shape"))
    user_pairs = symmetric_pairs.join(
        owners.where(F.col("owner") == user_id), "shape", "left_semi"
    )
    contact_shapes = user_pairs.select(F.col("other").alias("shape")).distinct()
    return join_lookup(owners, contact_shapes, "shape", "left_semi").select(
        F.col("owner").alias("user_id")
    )
