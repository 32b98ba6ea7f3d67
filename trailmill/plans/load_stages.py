"""Individual ingestion stages, for inspecting how a delivery is parsed or writing a single table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmill.functions.steps import valid_altitude
from trailmill.functions.text import file_stem, tokens
from trailmill.functions.times import parse_time
from trailmill.ingest import labels, load, parsing, users
from trailmill.ingest.parsing import FILE_KEY, MAX_POINTS
from trailmill.schemas import ACTIVITIES, TRACKPOINTS, USERS
from trailmill.sources.deliveries import read_delivery, read_raw
from trailmill.sources.target import Target


def scan_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all parsed labels, before deduplication."""
    return labels.parse_labels(*read_raw(spark, data_dir, "label_lines"))


def scan_labeled_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trimmed, distinct ids of the users whose labels should be applied."""
    return users.get_listed_users(*read_raw(spark, data_dir, "labeled_ids"))


def label_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each label's join key, which is matched against trajectory file stems."""
    return scan_labels(spark, data_dir).select("user_id", "line_no", "label_key")


def path_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user id parsed from each trajectory folder path and the stem of each file in it.

    Empty folders have a null file name and stem. Files with no matching folder have a null path.
    """
    lines, folders = read_raw(spark, data_dir, "trajectory_lines", "dataset_folders")
    files = (
        lines.select(*FILE_KEY)
        .distinct()
        .join(users.filter_user_folders(folders), "user_id", "full")
    )
    return files.select(
        "folder_path", *FILE_KEY, file_stem(F.col("file_name")).alias("file_stem")
    )


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize every line of the trajectory files, including headers."""
    tokens_col = tokens(F.col("line_text")).alias("tokens")
    return _read_trajectory_lines(spark, data_dir).select(
        *FILE_KEY, "line_no", tokens_col
    )


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the timestamp of every data line, returning null where parsing fails."""
    timestamp_col = parse_time(F.get("tokens", 5), F.get("tokens", 6)).alias(
        "date_time"
    )
    return parsing.tokenise_lines(_read_trajectory_lines(spark, data_dir)).select(
        *FILE_KEY, "seq", timestamp_col
    )


def round_altitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each well-formed line's altitude, rounded for storage, with a validity flag."""
    is_valid = valid_altitude().isNotNull().alias("is_valid")
    return project_trackpoints(spark, data_dir).select(
        *FILE_KEY, "line_no", "altitude", is_valid
    )


def project_trackpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse well-formed data lines into typed columns, including lines from rejected files."""
    return parsing.parse_well_formed_points(_read_trajectory_lines(spark, data_dir))


def filter_max_points(
    spark: SparkSession, data_dir: str, max_points: int = MAX_POINTS
) -> DataFrame:
    """Return the files with at most ``max_points`` data lines, without reading the line text."""
    lines_by_file = _read_trajectory_lines(spark, data_dir).groupBy(*FILE_KEY)
    line_counts = lines_by_file.agg(
        F.count_if(parsing.is_data_line()).alias("n_data_lines")
    )
    return line_counts.where(F.col("n_data_lines") <= max_points)


def filter_users_before(
    spark: SparkSession, data_dir: str, stop_at_user: str = "112"
) -> DataFrame:
    """Return the users whose ids sort before ``stop_at_user``, with their file counts."""
    delivery = load.users_before(read_delivery(spark, data_dir), stop_at_user)
    return users.discover_users(delivery).select("user_id", "n_files")


def flag_labeled_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that a load would write to the user table."""
    return users.build_user_rows(read_delivery(spark, data_dir))


def activity_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loadable file's start and end timestamps, from its first and last data lines."""
    return parsing.find_loadable_files(_read_trajectory_lines(spark, data_dir)).drop(
        "last_line_no"
    )


def write_users(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write only a delivery's user table and read it back."""
    return load.load_users(read_delivery(spark, data_dir), Target(spark, target)).read(
        USERS
    )


def write_activities(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write only a delivery's activity table and read it back. Ids match a full load."""
    output = load.load_activities(read_delivery(spark, data_dir), Target(spark, target))
    return output.read(ACTIVITIES)


def write_trackpoints(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write only a delivery's trackpoint table and read it back. Ids match a full load."""
    return load.load_trackpoints(
        _read_trajectory_lines(spark, data_dir), Target(spark, target)
    ).read(TRACKPOINTS)


def _read_trajectory_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "trajectory_lines")[0]
