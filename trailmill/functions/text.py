"""Column expressions for parsing tokens, numbers and file names from the raw text files."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers prevent backtracking, so matching is linear even on long malformed lines.
SEPARATOR = r"[,\p{IsWhite_Space}]"
TOKEN = r"[^,\p{IsWhite_Space}]++"
NUMBER = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"


def tokens(line: Column) -> Column:
    """Split on commas and Unicode whitespace. Unlike CSV parsing, this drops empty fields."""
    return F.regexp_extract_all(line, F.lit(TOKEN), 0)


def trim_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.regexp_extract(text, r"(?s)\P{IsWhite_Space}(?:.*\P{IsWhite_Space})?", 0)


def file_stem(file_name: Column) -> Column:
    """Return the file name without its last extension."""
    return F.regexp_replace(file_name, r"\.[^.]*+\z", "")


def label_key(date: Column, time: Column) -> Column:
    """Format a label's start time to match trajectory file names, without adding zero padding."""
    return F.concat(F.replace(date, F.lit("/")), F.replace(time, F.lit(":")))


def parse_finite_double(text: Column) -> Column:
    """Parse a string as a double. Return null if it is unparseable, infinite or NaN."""
    value = text.try_cast("double")
    return F.when(F.abs(value) < float("inf"), value)


def parse_altitude_feet(text: Column) -> Column:
    """Parse an altitude, rounding half to even. Return null unless it fits a 32-bit integer."""
    return F.rint(text.try_cast("double")).try_cast("int")
