"""Approximate analytics that use bounded-size sketches where exact results are expensive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmill.analytics.maps import count_points_per_cell
from trailmill.analytics.questions import filter_labelled
from trailmill.analytics.tracks import (
    filter_points_with_activity_id,
    get_timed_steps,
    with_user,
)
from trailmill.functions.geo import (
    CELL_COLUMNS,
    DISTRICT_DECIMALS,
    STREET_DECIMALS,
    grid_cell,
    has_valid_position,
    pack_cell,
    packed_cell,
)
from trailmill.functions.steps import is_usable, speed_kmh
from trailmill.operators.similarity import find_similar_pairs

SPEED_QUANTILES = {"p50_kmh": 0.5, "p85_kmh": 0.85, "p99_kmh": 0.99}
MIN_ROUTE_CELLS = 10
MIN_ROUTE_SIMILARITY = 0.5

# HyperLogLog with 2**14 registers has a standard error of 0.8 percent.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# Routes are split into tiles of 256 by 256 cells to bound the array size per row.
_TILE_BITS = 8


def estimate_visitors_per_district(
    activities: DataFrame, trackpoints: DataFrame
) -> DataFrame:
    """Estimate the number of distinct users per district.

    Points are pre-aggregated to one row per activity and district before the join, so the activity
    count is exact at no extra cost.
    """
    visits = with_user(
        count_points_per_cell(trackpoints, DISTRICT_DECIMALS), activities
    )
    # Hash first so that the sketch also counts empty ids.
    user_sketch = F.hll_sketch_agg(F.xxhash64("user_id"), _SKETCH_BITS)
    return visits.groupBy(*CELL_COLUMNS).agg(
        F.sum("n_points").alias("n_points"),
        F.hll_sketch_estimate(user_sketch).alias("approx_users"),
        F.count("*").alias("approx_activities"),
    )


def monthly_coverage(trackpoints: DataFrame) -> DataFrame:
    """Return the point count and a mergeable sketch of street cells for each month."""
    by_month = trackpoints.where(is_usable()).groupBy(
        F.year("date_time").alias("year"), F.month("date_time").alias("month")
    )
    cell_sketch = F.hll_sketch_agg(packed_cell(STREET_DECIMALS), _SKETCH_BITS)
    return by_month.agg(F.count("*").alias("n_points"), cell_sketch.alias("cells"))


def estimate_coverage_by_period(monthly_sketches: DataFrame) -> DataFrame:
    """Estimate distinct cells per month, per year and overall from ``monthly_coverage`` output."""
    periods = F.array(
        F.format_string("%04d-%02d", "year", "month"),
        F.format_string("%04d", "year"),
        F.lit("all"),
    )
    return (
        monthly_sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("n_points").alias("n_points"),
            F.hll_sketch_estimate(F.hll_union_agg("cells")).alias("approx_cells"),
        )
    )


def estimate_speed_quantiles(
    activities: DataFrame, trackpoints: DataFrame
) -> DataFrame:
    """Estimate the median and upper quantiles of step speed per transportation mode."""
    steps = get_timed_steps(trackpoints, filter_labelled(activities))
    quantiles = F.percentile_approx(
        "kmh", list(SPEED_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        steps.withColumn("kmh", speed_kmh(F.col("km"), F.col("seconds")))
        .groupBy("transportation_mode")
        .agg(
            F.count("*").alias("n_steps"),
            *[quantiles[i].alias(name) for i, name in enumerate(SPEED_QUANTILES)],
        )
    )


def find_similar_routes(
    trackpoints: DataFrame,
    min_similarity: float = MIN_ROUTE_SIMILARITY,
    min_cells: int = MIN_ROUTE_CELLS,
) -> DataFrame:
    """Match each activity to another that covers a similar set of street cells.

    Reported similarities are exact. False negatives are possible, but rare at 0.7 or above.
    """
    tile = pack_cell(
        *[F.shiftright(n, _TILE_BITS) for n in grid_cell(STREET_DECIMALS).values()]
    )
    routes = (
        filter_points_with_activity_id(trackpoints)
        .where(has_valid_position())
        .groupBy(F.col("activity_id").alias("id"), tile.alias("piece"))
        .agg(F.collect_set(packed_cell(STREET_DECIMALS)).alias("items"))
    )
    matches = find_similar_pairs(routes, min_similarity, min_cells)
    return matches.toDF("activity_id", "match_id", "similarity")
