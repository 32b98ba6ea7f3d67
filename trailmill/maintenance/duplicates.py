"""Duplicate activity detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmill.analytics.tracks import (
    filter_points_with_activity_id,
    get_activity_users,
    build_tracks,
)
from trailmill.functions.steps import FIX_COLUMNS
from trailmill.operators.joins import join_lookup
from trailmill.operators.sequences import Sequences, position
from trailmill.sources.workspace import materialize

# Digests are split into words of this many hex digits so that each fits a signed 64-bit integer.
_HEX_DIGITS_PER_WORD = 15
_DIGEST_WORDS = 4


def find_duplicate_activities(
    activities: DataFrame, trackpoints: DataFrame
) -> DataFrame:
    """Return every activity with the same point sequence as an activity with a smaller id.

    Points are compared by position, altitude and time. An order-independent checksum rules out
    nearly all activities without shuffling the points; only the remaining candidates are sorted
    and hashed. Duplicates are then grouped by digest, which avoids pairwise comparison.
    """
    candidates = materialize(_find_checksum_matches(trackpoints), "suspects")
    digests = compute_track_digests(build_tracks(trackpoints).join(candidates))
    activity_digests = materialize(
        digests.join(get_activity_users(activities), "activity_id"), "digests"
    )

    content_key = ["n_points", "digest"]
    groups = activity_digests.groupBy(*content_key).agg(
        F.min("activity_id").alias("original_id"),
        F.min_by("user_id", "activity_id").alias("original_user"),
        F.count("*").alias("n_copies"),
    )
    return (
        join_lookup(activity_digests, groups, content_key)
        .where(F.col("activity_id") != F.col("original_id"))
        .select(
            "activity_id",
            "original_id",
            "n_points",
            "n_copies",
            (F.col("user_id") == F.col("original_user")).alias("same_user"),
        )
    )


def _find_checksum_matches(trackpoints: DataFrame) -> DataFrame:
    checksums = (
        filter_points_with_activity_id(trackpoints)
        .groupBy("activity_id")
        .agg(
            F.xxhash64(F.count("*"), F.bit_xor(F.xxhash64(*FIX_COLUMNS))).alias(
                "checksum"
            )
        )
    )
    duplicates = checksums.groupBy("checksum").count().where(F.col("count") > 1)
    return join_lookup(checksums, duplicates, "checksum", "left_semi").select(
        "activity_id"
    )


def compute_track_digests(tracks: Sequences) -> DataFrame:
    """XOR the SHA-256 hashes of each point's index and values into a 240-bit digest per track."""
    indexed = tracks.with_running(place=position())
    # Adding zero normalizes -0.0 to 0.0, so equal values hash the same.
    values = [F.col("place"), F.col("lat") + 0.0, F.col("lon") + 0.0]
    values += [F.col("altitude"), F.col("date_time")]
    serialized = F.array_join(
        F.array(*[value.cast("string") for value in values]), ",", "null"
    )
    words = [
        F.conv(
            F.substring("sha", i * _HEX_DIGITS_PER_WORD + 1, _HEX_DIGITS_PER_WORD),
            16,
            10,
        ).cast("long")
        for i in range(_DIGEST_WORDS)
    ]
    return (
        indexed.rows.withColumn("sha", F.sha2(serialized, 256))
        .groupBy(*tracks.keys)
        .agg(
            F.count("*").alias("n_points"),
            F.array(*map(F.bit_xor, words)).alias("digest"),
        )
    )
