"""Table names and fixed schemas. Timestamps have no time zone and altitudes are in feet."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

USERS = "gps_users"
ACTIVITIES = "activities"
TRACKPOINTS = "trackpoints"

# Names used for the three store tables in reports; also valid in SQL statements.
DISPLAY_NAMES = {USERS: "User", ACTIVITIES: "Activity", TRACKPOINTS: "TrackPoint"}

_TEXT = StringType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TIME = TimestampNTZType()


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


_ACTIVITY_VALUE_TYPES = {
    "user_id": _TEXT,
    "transportation_mode": _TEXT,
    "start_date_time": _TIME,
    "end_date_time": _TIME,
}
ACTIVITY_VALUE_COLUMNS = list(_ACTIVITY_VALUE_TYPES)

# Ordered by dependency: parent tables before child tables.
STORE_SCHEMAS = {
    USERS: _build_schema(id=_TEXT, has_labels=BooleanType()),
    ACTIVITIES: _build_schema(id=_LONG, **_ACTIVITY_VALUE_TYPES),
    TRACKPOINTS: _build_schema(
        id=_LONG,
        activity_id=_LONG,
        lat=_DOUBLE,
        lon=_DOUBLE,
        altitude=IntegerType(),
        date_days=_DOUBLE,
        date_time=_TIME,
    ),
}

# Each entry is (child table, foreign key column, parent table).
FOREIGN_KEYS = [
    (ACTIVITIES, "user_id", USERS),
    (TRACKPOINTS, "activity_id", ACTIVITIES),
]

DELIVERY_SCHEMAS = {
    "trajectory_lines": _build_schema(
        user_id=_TEXT, file_name=_TEXT, line_no=_LONG, line_text=_TEXT
    ),
    "label_lines": _build_schema(user_id=_TEXT, line_no=_LONG, line_text=_TEXT),
    "labeled_ids": _build_schema(line_text=_TEXT),
    "dataset_folders": _build_schema(folder_path=_TEXT),
}

SIDE_INPUT_SCHEMAS = {
    "activity_edits": _build_schema(
        edit_id=_LONG, activity_id=_LONG, **_ACTIVITY_VALUE_TYPES, edited_at=_TIME
    ),
    "delete_requests": _build_schema(user_id=_TEXT, activity_id=_LONG),
    "point_feed": _build_schema(
        fix_id=_LONG,
        user_id=_TEXT,
        track_id=_LONG,
        lat=_DOUBLE,
        lon=_DOUBLE,
        altitude=IntegerType(),
        date_time=_TIME,
        received_at=_TIME,
    ),
    "places": _build_schema(
        place_id=_LONG,
        place_name=_TEXT,
        lat=_DOUBLE,
        lon=_DOUBLE,
        radius_m=_DOUBLE,
        boundary=ArrayType(_build_schema(lat=_DOUBLE, lon=_DOUBLE)),
    ),
}

SCHEMAS = STORE_SCHEMAS | DELIVERY_SCHEMAS | SIDE_INPUT_SCHEMAS
