"""Discover the users in a delivery and determine which of them have labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmill.functions.text import trim_whitespace
from trailmill.ingest.parsing import FILE_KEY
from trailmill.operators.joins import stack
from trailmill.sources.tables import Delivery

_USER_FOLDER_PATTERN = r"\AData/([^/]+)/Trajectory\z"


def get_listed_users(labeled_ids: DataFrame) -> DataFrame:
    """Return the distinct ``user_id`` values whose labels should be used."""
    return labeled_ids.select(
        trim_whitespace(F.col("line_text")).alias("user_id")
    ).distinct()


def filter_user_folders(folders: DataFrame) -> DataFrame:
    """Filter to user ``Trajectory`` folders and extract ``user_id`` from each path."""
    matched = folders.where(F.col("folder_path").rlike(_USER_FOLDER_PATTERN))
    return matched.withColumn(
        "user_id", F.regexp_extract("folder_path", _USER_FOLDER_PATTERN, 1)
    )


def discover_users(delivery: Delivery, files: DataFrame | None = None) -> DataFrame:
    """Return the users that have a ``Trajectory`` folder (even if empty) or any trajectory line.

    ``has_labels`` requires both an entry in ``labeled_ids`` and a label file, which may contain
    only a header. Pass ``files`` (one row per trajectory file) to avoid scanning the lines.
    """
    if files is None:
        files = delivery.trajectory_lines.select(*FILE_KEY).distinct()
    sources = {
        "file": files,
        "folder": filter_user_folders(delivery.folders),
        "list": get_listed_users(delivery.labeled_ids),
        "label": delivery.label_lines,
    }
    user_sources = stack(
        *[
            df.select("user_id", F.lit(name).alias("source"))
            for name, df in sources.items()
        ]
    )
    counts = user_sources.groupBy("user_id").agg(
        *[F.count_if(F.col("source") == name).alias(name) for name in sources]
    )
    is_listed = F.col("list") > 0
    has_label_file = F.col("label") > 0
    return counts.where(F.col("file") + F.col("folder") > 0).select(
        "user_id",
        is_listed.alias("is_listed"),
        has_label_file.alias("has_label_file"),
        (is_listed & has_label_file).alias("has_labels"),
        F.col("file").alias("n_files"),
    )


def build_user_rows(delivery: Delivery, files: DataFrame | None = None) -> DataFrame:
    """Return the delivery's users in the schema of the store's user table."""
    return discover_users(delivery, files).select(
        F.col("user_id").alias("id"), "has_labels"
    )
