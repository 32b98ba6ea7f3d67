"""Helpers for building small input tables in tests."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trailmill.schemas import SCHEMAS

NOON = datetime(2008, 6, 1, 12)
METRES_PER_DEGREE = 111_195


def time_at(seconds: float, base_time: datetime = NOON) -> datetime:
    return base_time + timedelta(seconds=seconds)


def make_arrow_table(schema: StructType, rows) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, table_or_ddl: str, rows) -> DataFrame:
    """Create a DataFrame using a named table's schema or a DDL string such as ``"id long"``."""
    schema = SCHEMAS.get(table_or_ddl) or StructType.fromDDL(table_or_ddl)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_tables(folder: Path, **tables) -> Path:
    folder.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(SCHEMAS[name], rows), folder / f"{name}.parquet"
        )
    return folder


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, optionally selecting only the given columns."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def point(point_id, activity_id, lat=40.0, lon=116.0, altitude=0, seconds=0) -> tuple:
    time = None if seconds is None else time_at(seconds)
    return point_id, activity_id, lat, lon, altitude, time and to_day_number(time), time


def to_day_number(time: datetime) -> float:
    return (time - datetime(1899, 12, 30)) / timedelta(days=1)


def format_data_line(lat=40.0, lon=116.0, altitude=0, time: datetime = NOON) -> str:
    return f"{lat},{lon},0,{altitude},{to_day_number(time)},{time:%Y-%m-%d,%H:%M:%S}"


def make_trajectory_rows(user_id: str, file_name: str, data_lines) -> list[tuple]:
    lines = [f"header {n}" for n in range(6)] + list(data_lines)
    return [
        (user_id, file_name, line_no, text) for line_no, text in enumerate(lines, 1)
    ]


def format_label_line(start: datetime, end: datetime, mode: str) -> str:
    return f"{start:%Y/%m/%d %H:%M:%S}\t{end:%Y/%m/%d %H:%M:%S}\t{mode}"


def make_label_rows(user_id: str, labels) -> list[tuple]:
    return [
        (user_id, line_no, text) for line_no, text in enumerate(["header", *labels], 1)
    ]
