"""Parse trajectory lines into typed points and assign each file a validation status."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailmill.functions.text import (
    NUMBER,
    SEPARATOR,
    TOKEN,
    file_stem,
    parse_finite_double,
    tokens,
    parse_altitude_feet,
)
from trailmill.functions.times import DATE, TIME, to_time

HEADER_LINES = 6
MAX_POINTS = 2_500

FILE_KEY = ["user_id", "file_name"]
POINT_COLUMNS = ["lat", "lon", "altitude", "date_days", "date_time"]

_ACCEPTED_DETAIL_COLUMNS = ["last_line_no", "start_date_time", "end_date_time"]
_MALFORMED_DETAIL_COLUMNS = ["n_bad_lines", "first_bad_line_no", "first_bad_text"]

# Latitude, longitude, an unused token, altitude, day number, date and time.
_FIELD_PATTERNS = [NUMBER, NUMBER, TOKEN, NUMBER, NUMBER, DATE, TIME]
_GENERAL_LINE_PATTERN = (
    rf"\A{SEPARATOR}*+"
    + f"{SEPARATOR}++".join(_FIELD_PATTERNS)
    + rf"(?:{SEPARATOR}|\z)"
)
# Fast path for nearly all lines. A match guarantees in-range numbers and a trailing timestamp.
_PLAIN_LINE_PATTERN = (
    r"\A(?:-?+\d{1,9}+(?:\.\d++)?+,){5}(?!0000)\d{4}-\d\d-\d\d,\d\d:\d\d:\d\d\z"
)


def is_data_line() -> Column:
    return F.col("line_no") > HEADER_LINES


def tokenise_lines(trajectory_lines: DataFrame) -> DataFrame:
    """Tokenise every line after the header, including malformed lines."""
    tokenised = trajectory_lines.where(is_data_line()).select(
        *FILE_KEY,
        _data_line_index().alias("seq"),
        file_stem(F.col("file_name")).alias("file_stem"),
        tokens(F.col("line_text")).alias("tokens"),
    )
    return tokenised.withColumn("n_tokens", F.size("tokens"))


def with_point_values(lines: DataFrame) -> DataFrame:
    """Add typed point columns to lines that have already been validated."""
    line = F.col("line_text")
    is_plain = F.col("is_plain")
    return (
        lines.withColumn("is_plain", line.rlike(_PLAIN_LINE_PATTERN))
        .withColumn(
            "tokens", F.when(is_plain, F.split(line, ",")).otherwise(tokens(line))
        )
        .withColumns(_parse_tokens())
        .drop("is_plain", "tokens")
    )


def with_validated_time(lines: DataFrame) -> DataFrame:
    """Add a ``date_time`` column, which is null unless the whole line is well-formed.

    Lines on the fast path are validated without tokenising them or casting their numeric fields.
    """
    line = F.col("line_text")
    is_plain = F.col("is_plain")
    values = _parse_tokens()
    timestamp_text = F.replace(F.substring_index(line, ",", -2), F.lit(","), F.lit(" "))
    plain_timestamp = timestamp_text.try_cast("timestamp_ntz")
    has_all_values = reduce(and_, [value.isNotNull() for value in values.values()])
    return (
        lines.withColumn("is_plain", line.rlike(_PLAIN_LINE_PATTERN))
        .withColumn(
            "tokens",
            F.when(~is_plain & line.rlike(_GENERAL_LINE_PATTERN), tokens(line)),
        )
        .withColumn(
            "date_time",
            F.when(is_plain, plain_timestamp).when(has_all_values, values["date_time"]),
        )
        .drop("is_plain", "tokens")
    )


def _parse_tokens() -> dict[str, Column]:
    lat, lon, _, altitude, day_number, date, time = (
        F.get("tokens", i) for i in range(7)
    )
    return {
        "lat": parse_finite_double(lat),
        "lon": parse_finite_double(lon),
        "altitude": parse_altitude_feet(altitude),
        "date_days": parse_finite_double(day_number),
        "date_time": to_time(date, time),
    }


def parse_well_formed_points(trajectory_lines: DataFrame) -> DataFrame:
    """Parse all well-formed data lines into typed points, regardless of file status."""
    # Filter via explode: predicate pushdown would repeat the validation for every value tested.
    line_if_valid = F.when(F.col("date_time").isNotNull(), F.array("line_text"))
    validated = with_validated_time(trajectory_lines.where(is_data_line()))
    valid_lines = validated.select(
        *FILE_KEY, "line_no", F.explode(line_if_valid).alias("line_text")
    )
    return with_point_values(valid_lines).drop("line_text")


def inspect_lines(trajectory_lines: DataFrame) -> DataFrame:
    """Aggregate each file into one row for its valid lines and one row per malformed data line."""
    data_line_no = F.when(is_data_line(), F.col("line_no"))
    is_malformed = is_data_line() & F.col("date_time").isNull()
    return (
        with_validated_time(trajectory_lines)
        .groupBy(
            *FILE_KEY,
            F.when(is_malformed, F.col("line_no")).alias("bad_line_no"),
            F.when(is_malformed, F.col("line_text")).alias("bad_text"),
        )
        .agg(
            F.count(data_line_no).alias("n_data_lines"),
            F.max(data_line_no).alias("last_line_no"),
            F.min_by("date_time", data_line_no).alias("start_date_time"),
            F.max_by("date_time", data_line_no).alias("end_date_time"),
        )
    )


def classify_files(line_stats: DataFrame, max_points: int = MAX_POINTS) -> DataFrame:
    """Assign a ``status`` to each file in the output of ``inspect_lines``.

    In order of precedence, the statuses are ``oversized``, ``empty``, ``malformed`` and
    ``accepted``. Malformed files report their first bad line. Accepted files take their start and
    end times from the first and last data lines, regardless of the timestamps in between.
    """
    files = line_stats.groupBy(*FILE_KEY).agg(
        F.sum("n_data_lines").alias("n_data_lines"),
        F.count("bad_line_no").alias("n_bad_lines"),
        F.min("bad_line_no").alias("first_bad_line_no"),
        F.min_by("bad_text", "bad_line_no").alias("first_bad_text"),
        *[F.max(name).alias(name) for name in _ACCEPTED_DETAIL_COLUMNS],
    )
    status = (
        F.when(F.col("n_data_lines") > max_points, "oversized")
        .when(F.col("n_data_lines") == 0, "empty")
        .when(F.col("n_bad_lines") > 0, "malformed")
        .otherwise("accepted")
    )
    return files.select(
        *FILE_KEY,
        "n_data_lines",
        status.alias("status"),
        *[
            F.when(status == "malformed", F.col(name)).alias(name)
            for name in _MALFORMED_DETAIL_COLUMNS
        ],
        *_ACCEPTED_DETAIL_COLUMNS,
    )


def verdicts(classified_files: DataFrame) -> DataFrame:
    """Return each file's status and diagnostic columns from the output of ``classify_files``."""
    return classified_files.drop(*_ACCEPTED_DETAIL_COLUMNS)


def filter_accepted_files(classified_files: DataFrame) -> DataFrame:
    """Return the files accepted by ``classify_files``, with their point counts and time ranges."""
    return classified_files.where(F.col("status") == "accepted").select(
        *FILE_KEY, F.col("n_data_lines").alias("n_points"), *_ACCEPTED_DETAIL_COLUMNS
    )


def find_loadable_files(
    trajectory_lines: DataFrame, max_points: int = MAX_POINTS
) -> DataFrame:
    """Return the files with 1 to ``max_points`` data lines, all of them well-formed."""
    return filter_accepted_files(
        classify_files(inspect_lines(trajectory_lines), max_points)
    )


def parse_file_points(trajectory_lines: DataFrame, files: DataFrame) -> DataFrame:
    """Parse the points of the given accepted files, adding ``seq`` and the file-level columns.

    The user ID range and maximum line number are collected first. They prune the scan and exclude
    most lines of oversized files, which can be arbitrarily large, from the join. Sorting is only
    needed if line numbers have gaps, in which case the file size limit bounds each window partition.
    """
    min_user_id, max_user_id, max_line_no, has_line_gaps = files.agg(
        F.min("user_id"),
        F.max("user_id"),
        F.max("last_line_no"),
        F.bool_or(F.col("last_line_no") != F.col("n_points") + HEADER_LINES),
    ).first()
    candidate_lines = trajectory_lines.where(
        F.col("user_id").between(min_user_id, max_user_id)
        & F.col("line_no").between(HEADER_LINES + 1, max_line_no)
    )
    points = with_point_values(candidate_lines).drop("line_text").join(files, FILE_KEY)
    row_index = (
        F.row_number().over(Window.partitionBy(*FILE_KEY).orderBy("line_no")) - 1
    )
    return points.withColumn("seq", row_index if has_line_gaps else _data_line_index())


def _data_line_index() -> Column:
    return (F.col("line_no") - (HEADER_LINES + 1)).cast("int")
