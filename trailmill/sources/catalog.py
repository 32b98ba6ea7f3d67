"""Expose the store as persistent Spark catalog tables and as temporary views for ad-hoc SQL."""

import re
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from trailmill.schemas import DISPLAY_NAMES, STORE_SCHEMAS
from trailmill.sources.files import SharedPath
from trailmill.sources.tables import Store
from trailmill.sources.workspace import new_folder_path


def run_sql(
    store: Store, statement: str, params: Mapping | Sequence | None = None
) -> DataFrame:
    """Run a Spark SQL statement on the store, binding ``params`` to ``:name`` or ``?`` markers.

    Each table is registered as a temporary view under both its name and its display name, such as
    ``Activity``. Syntax errors and unresolved references raise immediately.
    """
    for name, df in store.by_name().items():
        df.createOrReplaceTempView(name)
        df.createOrReplaceTempView(DISPLAY_NAMES[name])
    return store.users.sparkSession.sql(statement, args=params)


class Namespace:
    """A catalog namespace for the store's tables, created if it does not exist.

    Tables are external, each in a new directory under ``location``: dropping one deletes no
    files, and a recreated table starts empty. If ``name`` is omitted, a unique one is generated.
    """

    def __init__(
        self, spark: SparkSession, name: str | None = None, location: str | None = None
    ):
        self.spark = spark
        self.name = name or f"trailmill_{uuid.uuid4().hex}"
        if not re.fullmatch(r"\w+", self.name, re.ASCII):
            raise ValueError(f"not a plain namespace name: {self.name!r}")
        self.location = location or new_folder_path(spark, "tables")
        escaped_location = self.location.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self.name} LOCATION '{escaped_location}'"
        )

    def create_tables(self, tables: Sequence[str] = tuple(STORE_SCHEMAS)) -> None:
        """Create any missing tables as empty tables with their fixed schemas."""
        for table in tables:
            if not self.spark.catalog.tableExists(self._qualified(table)):
                table_dir = f"{self.location}/{table}-{uuid.uuid4().hex[:12]}"
                SharedPath(self.spark, table_dir).make_folder()
                self.spark.catalog.createTable(
                    self._qualified(table), table_dir, "parquet", STORE_SCHEMAS[table]
                )

    def list_tables(self) -> list[str]:
        table_rows = self.spark.sql(f"SHOW TABLES IN {self.name}").collect()
        return sorted(row.tableName for row in table_rows if not row.isTemporary)

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self._qualified(table))

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows as new files. Columns are matched by name."""
        df.select(*self.read(table).columns).write.insertInto(self._qualified(table))

    def drop_table(self, table: str, if_exists: bool = False) -> None:
        """Drop a table. Raise if it is missing, unless ``if_exists`` is set."""
        exists_clause = "IF EXISTS" if if_exists else ""
        self.spark.sql(
            f"DROP TABLE {exists_clause} IDENTIFIER(?)", args=[self._qualified(table)]
        )

    def drop_tables(self, if_exists: bool = False) -> None:
        """Drop all three tables, child tables first."""
        for table in reversed(STORE_SCHEMAS):
            self.drop_table(table, if_exists)

    def _qualified(self, table: str) -> str:
        return f"{self.name}.{table}"
