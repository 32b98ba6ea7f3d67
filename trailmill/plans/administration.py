"""Admin commands for the store in ``data_dir``. Each returns the resulting table listing."""

from pyspark.sql import DataFrame, SparkSession

from trailmill.maintenance import databases, store_tables
from trailmill.sources.jdbc import configured_database
from trailmill.sources.target import Target


def list_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the store's tables with their row counts."""
    counts = store_tables.count_tables(Target(spark, data_dir))
    return spark.createDataFrame(counts.items(), "table_name string, n_rows long")


def drop_tables(spark: SparkSession, data_dir: str, tables: str = "") -> DataFrame:
    """Drop a comma-separated list of tables without deleting files. List child tables first."""
    if not tables:
        raise ValueError("name the tables to drop")
    store_tables.drop_tables(Target(spark, data_dir), tables.split(","))
    return list_tables(spark, data_dir)


def import_store(
    spark: SparkSession, data_dir: str, overwrite: bool = False
) -> DataFrame:
    """Import a store from the configured SQL database into the data directory."""
    with configured_database(spark) as database:
        databases.import_store(database, Target(spark, data_dir), overwrite=overwrite)
    return list_tables(spark, data_dir)
