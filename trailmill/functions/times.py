"""Parsing and arithmetic for ``TIMESTAMP_NTZ`` values, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3_600
DAY = 86_400

DATE = r"(?!0000)[0-9]{4}[-/][0-9]{1,2}[-/][0-9]{1,2}"
TIME = r"[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}"

# GPS loggers count days from 1899-12-30; this is the day number of the Unix epoch (1970-01-01).
_DAY_NUMBER_OF_EPOCH = 25_569


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def to_time(date: Column, time: Column) -> Column:
    """Build a timestamp from tokens matching ``DATE`` and ``TIME``, or null if out of range."""
    text = F.concat(F.replace(date, F.lit("/"), F.lit("-")), F.lit(" "), time)
    return text.try_cast("timestamp_ntz")


def parse_time(date: Column, time: Column) -> Column:
    """Parse unvalidated date and time tokens into a timestamp, or null if either is invalid."""
    has_valid_format = date.rlike(rf"\A{DATE}\z") & time.rlike(rf"\A{TIME}\z")
    return F.when(has_valid_format, to_time(date, time))


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in whole seconds. The result may be negative."""
    return (end - start).cast("long")


def epoch_seconds(timestamp: Column) -> Column:
    return seconds_between(_epoch(), timestamp)


def from_epoch_seconds(seconds: Column) -> Column:
    return _epoch() + seconds.cast("interval second")


def floor_to(seconds: Column, interval: int) -> Column:
    """Round toward negative infinity to a multiple of ``interval``."""
    return seconds - F.pmod(seconds, F.lit(interval))


def day_number_error(day_number: Column, timestamp: Column) -> Column:
    """Return a day number's absolute difference from ``timestamp`` in seconds, or null for NaN."""
    error = F.abs((day_number - _DAY_NUMBER_OF_EPOCH) * DAY - epoch_seconds(timestamp))
    return F.when(~F.isnan(day_number), error)


def whole_hours(seconds: Column, wrap_days: bool = False) -> Column:
    """Floor a duration to hours. With ``wrap_days``, return the hours modulo 24 (0 to 23)."""
    duration = F.pmod(seconds, F.lit(DAY)) if wrap_days else seconds
    return F.call_function("div", floor_to(duration, HOUR), F.lit(HOUR))


def start_year() -> Column:
    """Return an activity's start year, to which it is attributed regardless of duration."""
    return F.year("start_date_time")


def duration_seconds() -> Column:
    """Return an activity's duration in seconds, negative if it ends before it starts."""
    return seconds_between(F.col("start_date_time"), F.col("end_date_time"))
