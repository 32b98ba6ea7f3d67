"""Read and write tracks as newline-delimited GeoJSON (RFC 7946) for mapping tools.

Each feature is written as a stream of fragments, one per step, so the writer never holds a whole
track in memory. A feature still occupies one line, so a single task has to write or read it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmill.analytics.tracks import rename_to_activity_id, build_tracks
from trailmill.functions.geo import has_valid_position
from trailmill.operators.joins import stack
from trailmill.schemas import ACTIVITY_VALUE_COLUMNS
from trailmill.sources.workspace import materialize

_FEATURE_SCHEMA = """
    properties struct<activity_id: long, user_id: string, transportation_mode: string,
                      start_date_time: timestamp_ntz, end_date_time: timestamp_ntz>,
    geometry struct<type: string, coordinates: string>
"""
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss",
}


def write_features(
    activities: DataFrame, trackpoints: DataFrame, output_dir: str
) -> None:
    """Write one feature per activity with at least two valid positions to a new directory.

    A line that crosses the antimeridian is split there into a ``MultiLineString``.
    """
    start = _format_position(F.col("prev_lon"), F.col("prev_lat"))
    crosses_antimeridian = F.abs(F.col("lon") - F.col("prev_lon")) > 180
    steps = (
        build_tracks(trackpoints, activities)
        .where(has_valid_position())
        .with_previous("lat", "lon")
    )
    steps = steps.rows.where(F.col("prev_lat").isNotNull()).select(
        "activity_id",
        "id",
        start.alias("start"),
        crosses_antimeridian.alias("is_cut"),
        F.concat_ws(
            ",",
            F.lit(""),
            F.when(crosses_antimeridian, _cut()),
            _format_position("lon", "lat"),
        ).alias("text"),
    )
    steps = materialize(steps, "steps")

    lines = steps.groupBy("activity_id").agg(
        F.min_by("start", "id").alias("start"), F.bool_or("is_cut").alias("is_cut")
    )
    prefix = F.format_string(
        '{"type":"Feature","properties":%s,"geometry":{"type":"%s","coordinates":%s%s',
        F.to_json(F.struct("activity_id", *ACTIVITY_VALUE_COLUMNS), _JSON_OPTIONS),
        F.when(F.col("is_cut"), "MultiLineString").otherwise("LineString"),
        F.when(F.col("is_cut"), "[[").otherwise("["),
        "start",
    )
    suffix = F.when(F.col("is_cut"), "]]}}").otherwise("]}}")
    wrappers = lines.join(rename_to_activity_id(activities), "activity_id").select(
        "activity_id",
        F.lit(0).alias("id"),
        F.posexplode(F.array(prefix, F.lit(None), suffix)),
    )
    fragments = stack(
        wrappers.toDF("activity_id", "id", "part", "text").dropna(),
        steps.select("activity_id", "id", F.lit(1).alias("part"), "text"),
    )
    by_activity = fragments.repartition("activity_id")
    sorted_fragments = by_activity.sortWithinPartitions("activity_id", "part", "id")
    # The lower 33 bits are the row index within a partition, and each partition becomes one file.
    is_first_row = F.monotonically_increasing_id() % 2**33 == 0
    line_break = F.when((F.col("part") == 0) & ~F.col("opens_file"), "\n").otherwise("")
    output = sorted_fragments.withColumn("opens_file", is_first_row).select(
        F.concat(line_break, "text")
    )
    output.write.text(output_dir, lineSep=" ")


def read_positions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory of features into one numbered row per position, with feature properties."""
    parsed = F.from_json("value", _FEATURE_SCHEMA, _JSON_OPTIONS | {"mode": "FAILFAST"})
    features = spark.read.text(input_dir, lineSep="\n").select(
        F.inline(F.array(parsed))
    )
    coordinates = F.col("geometry.coordinates")
    is_linestring = F.col("geometry.type") == "LineString"
    nested = F.when(
        is_linestring, F.concat(F.lit("["), coordinates, F.lit("]"))
    ).otherwise(coordinates)
    parts = F.posexplode(F.from_json(nested, "array<array<array<double>>>"))
    return (
        features.select("properties.*", parts.alias("part", "positions"))
        .select("*", F.posexplode("positions").alias("place", "position"))
        .select(
            "activity_id",
            (F.col("part") + 1).alias("part_no"),
            (F.col("place") + 1).alias("position_no"),
            F.col("position")[0].alias("lon"),
            F.col("position")[1].alias("lat"),
            *ACTIVITY_VALUE_COLUMNS,
        )
    )


def _format_position(lon: Column | str, lat: Column | str) -> Column:
    return F.concat(F.lit("["), F.concat_ws(",", lon, lat), F.lit("]"))


def _cut() -> Column:
    """Build the JSON fragment that splits a line where a step crosses the antimeridian."""
    degrees_before = 180 - F.abs("prev_lon")
    degrees_after = 180 - F.abs("lon")
    fraction = F.coalesce(
        F.try_divide(degrees_before, degrees_before + degrees_after), F.lit(0)
    )
    lat = F.col("prev_lat") + (F.col("lat") - F.col("prev_lat")) * fraction
    lon = F.signum("prev_lon") * 180
    return F.concat(
        _format_position(lon, lat), F.lit("],["), _format_position(-lon, lat)
    )
