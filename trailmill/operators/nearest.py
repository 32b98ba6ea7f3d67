"""Geospatial nearest-neighbour join that avoids a cross join of points and sites."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailmill.functions.geo import AXES, EPSILON_M, distance_m, to_cartesian, length
from trailmill.operators.ranking import first_per_group
from trailmill.sources.workspace import materialize

# Log2 of the cube width in metres at each search level. A top-level cube covers an octant.
_SEARCH_LEVELS = (23, 16, 12, 9)


def join_nearest_site(
    points: DataFrame, point_id: str, sites: DataFrame, site_id: str
) -> DataFrame:
    """Join each point to its nearest site, with no distance limit, and add ``distance_m``.

    Points have ``lat`` and ``lon``, sites ``site_lat`` and ``site_lon``; ties go to the smallest
    ``site_id``. Cubes containing points are subdivided level by level, and each cube inherits only
    the candidate sites that could be nearest to a location inside it. Pruning scales with the area
    covered rather than the point count, and leaves only a few sites to compare with each point.
    """
    cube_cols = [f"cube_{axis}" for axis in AXES]
    finest_level = _SEARCH_LEVELS[-1]
    indexed_points = points.withColumns(
        {
            f"cube_{axis}": F.floor(value / 2**finest_level)
            for axis, value in to_cartesian().items()
        }
    )
    indexed_points = materialize(indexed_points, "located")
    occupied_cubes = indexed_points.select(*cube_cols).distinct()

    candidates = sites.withColumns(to_cartesian("site_"))
    for name in cube_cols:
        candidates = candidates.withColumn(
            name, F.explode(F.lit([-1, 0]).cast("array<long>"))
        )
    for parent_level, child_level in zip(_SEARCH_LEVELS, _SEARCH_LEVELS[1:]):
        child_cubes = occupied_cubes.select(
            *[
                F.shiftright(name, parent_level - finest_level).alias(name)
                for name in cube_cols
            ],
            *[
                F.shiftright(name, child_level - finest_level).alias(f"inner_{name}")
                for name in cube_cols
            ],
        ).distinct()
        inherited = child_cubes.join(candidates, cube_cols).drop(*cube_cols)
        candidates = _filter_candidate_sites(
            inherited.withColumnsRenamed({f"inner_{name}": name for name in cube_cols}),
            2**child_level,
        )

    distances = indexed_points.join(candidates.hint("rebalance"), cube_cols).select(
        *points.columns, *sites.columns, distance_m("site_").alias("distance_m")
    )
    return first_per_group(distances, [point_id], "distance_m", site_id)


def _filter_candidate_sites(sites_by_cube: DataFrame, width: int) -> DataFrame:
    """Keep sites at most one cube diagonal farther from the cube's centre than the nearest site."""
    centre_distance = length(
        [(F.col(f"cube_{axis}") + 0.5) * width - F.col(f"site_{axis}") for axis in AXES]
    )
    min_distance = F.min("from_centre").over(
        Window.partitionBy(*[f"cube_{axis}" for axis in AXES])
    )
    return (
        sites_by_cube.withColumn("from_centre", centre_distance)
        .withColumn("closest", min_distance)
        .where(
            F.col("from_centre")
            <= F.col("closest") + (width * math.sqrt(3) + EPSILON_M)
        )
        .drop("from_centre", "closest")
    )
