"""Read a delivery from either a directory tree of text files or tables of raw lines."""

from pyspark.sql import DataFrame, SparkSession

from trailmill.schemas import DELIVERY_SCHEMAS
from trailmill.sources.files import SharedPath
from trailmill.sources.tables import Delivery, read_tables
from trailmill.sources.tree import DirectoryTreeReader
from trailmill.sources.workspace import materialize


def read_raw(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named delivery tables, from raw text files if ``data_dir`` contains ``Data``.

    Raw files are materialized to Parquet so that repeated scans don't reread many small files.
    """
    if not SharedPath(spark, f"{data_dir}/Data").exists():
        return read_tables(spark, data_dir, *names)
    reader = DirectoryTreeReader(spark, data_dir)
    return [materialize(getattr(reader, name)(), name) for name in names]


def read_delivery(spark: SparkSession, data_dir: str) -> Delivery:
    return Delivery(*read_raw(spark, data_dir, *DELIVERY_SCHEMAS))
