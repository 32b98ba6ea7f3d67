"""De-identify tracks for sharing by removing ids and generalising positions and timestamps.

Trip endpoints reveal where people live and work, and rarely visited cells can identify individuals,
so both are suppressed. This reduces re-identification risk but does not eliminate it.
"""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmill.analytics.tracks import with_user
from trailmill.functions.geo import (
    AXES,
    CELL_COLUMNS,
    EPSILON_M,
    STREET_DECIMALS,
    haversine_km,
    bounding_box,
    grid_cell,
    to_cartesian,
    length,
)
from trailmill.functions.steps import is_usable
from trailmill.operators.joins import stack, with_membership
from trailmill.operators.sequences import Sequences, block_index, position
from trailmill.sources.target import Target
from trailmill.sources.workspace import materialize, measured

MASKED_TRACKS = "masked_tracks"
END_RADIUS_M = 200.0
MIN_USERS = 5

# Maximum number of trip endpoints per bounding box.
_BOX_ENDS = 128


def publish_masked(
    activities: DataFrame,
    trackpoints: DataFrame,
    target: Target,
    radius_m: float = END_RADIUS_M,
    min_users: int = MIN_USERS,
) -> DataFrame:
    """Write publishable points to ``masked_tracks`` and return a ``verdict`` for every point.

    The first matching verdict applies: ``unusable`` (missing activity, time or valid position),
    ``near_end`` (within ``radius_m`` of an endpoint of any of the user's activities), ``rare_cell``
    (fewer than ``min_users`` users have a remaining point in its street cell), then ``published``.

    The table contains only ``track_code``, the cell and ``hour_start``, sorted by those columns.
    Track codes are keyed hashes; the key is generated per run and is not included in the output.
    """
    flagged = materialize(
        _flag_near_endpoints(activities, trackpoints, radius_m), "marked"
    )
    candidates = flagged.where(~F.col("is_near"))
    cells = candidates.groupBy(CELL_COLUMNS).agg(
        F.count_distinct("user_id").alias("n_users")
    )
    eligible_cells = measured(
        cells.where(F.col("n_users") >= min_users).select(CELL_COLUMNS), "busy-cells"
    )

    hash_input = F.concat(
        F.lit(secrets.token_hex(32)), F.col("activity_id").cast("string")
    )
    output_columns = {
        "track_code": F.substring(F.sha2(hash_input, 256), 1, 32),
        **{name: F.col(name) for name in (*CELL_COLUMNS, "hour_start")},
    }
    verdicts = with_membership(candidates, eligible_cells, "is_busy").select(
        "id",
        F.when(F.col("is_busy"), "published").otherwise("rare_cell").alias("verdict"),
        *[
            F.when(F.col("is_busy"), value).alias(name)
            for name, value in output_columns.items()
        ],
    )
    verdicts = materialize(verdicts, "verdicts")
    published = verdicts.where(F.col("verdict") == "published").select(*output_columns)
    target.save(MASKED_TRACKS, published.orderBy(*output_columns))

    suppressed = stack(
        _find_unusable_points(activities, trackpoints).select(
            "id", F.lit("unusable").alias("verdict")
        ),
        flagged.where(F.col("is_near")).select(
            "id", F.lit("near_end").alias("verdict")
        ),
    )
    all_verdicts = verdicts.unionByName(suppressed, allowMissingColumns=True)
    return all_verdicts.withColumnRenamed("id", "point_id")


def _find_unusable_points(activities: DataFrame, trackpoints: DataFrame) -> DataFrame:
    """Find the points that lack a user, a timestamp or a valid position."""
    is_valid = F.coalesce(is_usable(), F.lit(False))
    points = trackpoints.select("id", "activity_id", is_valid.alias("is_sound"))
    points = with_user(points, activities, "left")
    return points.where(~F.col("is_sound") | F.col("user_id").isNull())


def _flag_near_endpoints(
    activities: DataFrame, trackpoints: DataFrame, radius_m: float
) -> DataFrame:
    """Return usable points with their user, cell, hour and ``is_near`` endpoint proximity flag."""
    zone_width = 4 * (radius_m + 1)
    points = trackpoints.where(is_usable())
    boxes = materialize(
        _build_endpoint_boxes(activities, points, radius_m, zone_width), "trip-ends"
    )

    zone = F.xxhash64(
        *[F.floor(coord / zone_width) for coord in to_cartesian().values()]
    )
    day = F.to_date("date_time").cast("timestamp_ntz")
    bin_columns = {
        "zone": zone,
        "hour_start": F.timestamp_add("HOUR", F.hour("date_time"), day),
    }
    usable = points.withColumns(bin_columns).select(
        "id", "activity_id", "lat", "lon", *bin_columns
    )
    usable = with_user(usable, activities).where(F.col("user_id").isNotNull())

    # Don't broadcast the boxes: they grow with the trip count and expand to several times their
    # on-disk size. Both joins project the same columns, so they reuse one shuffle of the points.
    # Unlike a single existence join, they also let AQE split a skewed (user, zone) partition.
    branches = [
        usable.join(boxes.hint("merge"), _is_near_endpoint(radius_m), how).withColumn(
            "is_near", flag
        )
        for how, flag in (("left_semi", F.lit(True)), ("left_anti", F.lit(False)))
    ]
    return (
        stack(*branches)
        .withColumns(grid_cell(STREET_DECIMALS))
        .drop("lat", "lon", "zone")
    )


def _build_endpoint_boxes(
    activities: DataFrame, points: DataFrame, radius_m: float, zone_width: float
) -> DataFrame:
    """Group each ``owner``'s trip endpoints into small bounding boxes, one row per zone in range."""
    endpoint_structs = [
        F.struct(*[agg_func(axis, "id").alias(axis) for axis in ("lat", "lon")])
        for agg_func in (F.min_by, F.max_by)
    ]
    trips = points.groupBy("activity_id").agg(F.array(*endpoint_structs).alias("ends"))
    trips = with_user(trips, activities).where(F.col("user_id").isNotNull())
    endpoints = trips.select(F.col("user_id").alias("owner"), F.inline("ends"))
    subzone = F.xxhash64(*[F.floor(F.col(axis) * 8 / zone_width) for axis in AXES])
    endpoints = materialize(
        endpoints.distinct().withColumns(to_cartesian()).withColumn("spot", subzone),
        "ends",
    )

    numbered = Sequences.of(endpoints, ["owner", "spot"], ["lat", "lon"]).with_running(
        place=position()
    )
    boxes = numbered.rows.groupBy(
        "owner", "spot", block_index("place", _BOX_ENDS).alias("box")
    ).agg(*bounding_box(), F.collect_list(F.struct("lat", "lon")).alias("ends"))
    for axis in AXES:
        low = F.col(f"low_{axis}") - EPSILON_M
        high = F.col(f"high_{axis}") + EPSILON_M
        zones = F.sequence(
            F.floor((low - radius_m) / zone_width),
            F.floor((high + radius_m) / zone_width),
        )
        boxes = boxes.withColumn(axis, F.explode(zones))
    return boxes.withColumn("reached_zone", F.xxhash64(*AXES)).drop(
        "spot", "box", *AXES
    )


def _is_near_endpoint(radius_m: float) -> Column:
    """Build a join condition that prunes distant boxes and stops at the first endpoint in range.

    Cartesian coordinates are computed inline because three more double columns would roughly
    double the shuffle size.
    """
    axis_distances = [
        F.greatest(
            F.col(f"low_{axis}") - coord, coord - F.col(f"high_{axis}"), F.lit(0)
        )
        for axis, coord in to_cartesian().items()
    ]

    def is_in_range(endpoint: Column) -> Column:
        return (
            haversine_km(F.col("lat"), F.col("lon"), endpoint["lat"], endpoint["lon"])
            * 1000
            <= radius_m
        )

    keys_match = F.expr("user_id = owner AND zone = reached_zone")
    return (
        keys_match
        & (length(axis_distances) <= radius_m + EPSILON_M)
        & F.exists("ends", is_in_range)
    )
