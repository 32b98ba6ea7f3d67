"""List and drop the tables of a loaded store. Drops only update the manifest, not data files."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame

from trailmill.ingest.load import load_delivery
from trailmill.maintenance.integrity import IntegrityError
from trailmill.maintenance.transfers import STAGE_REPORT
from trailmill.schemas import FOREIGN_KEYS, STORE_SCHEMAS, TRACKPOINTS
from trailmill.sources.tables import Delivery, Store
from trailmill.sources.target import Target

TABLE_DROP_ORDER = tuple(reversed(STORE_SCHEMAS))


def list_tables(store: Target) -> list[str]:
    """Return the names of the user, activity and trackpoint tables that exist in the store."""
    existing = store.snapshot().tables()
    return [table for table in STORE_SCHEMAS if table in existing]


def count_tables(store: Target) -> dict[str, int]:
    return {table: store.read(table).count() for table in list_tables(store)}


def drop_tables(store: Target, tables: Iterable[str] = TABLE_DROP_ORDER) -> None:
    """Atomically drop the given tables in order, skipping any that don't exist.

    Raises ``IntegrityError`` if a table would be dropped while another still references it.
    """
    existing = store.snapshot().tables()
    to_drop = [table for table in dict.fromkeys(tables) if table in existing]
    if not to_drop:
        return
    with store.commit() as commit:
        for table in to_drop:
            for child, _, parent in FOREIGN_KEYS:
                if parent == table and child in commit.tables():
                    raise IntegrityError(
                        f"{table} can't be dropped while {child} refers to it"
                    )
            commit.drop(table)
        # Reset progress so a multi-part load doesn't treat dropped data as already loaded.
        commit.note_progress(n_parts=None)


def copy_store(store: Store, target: Target) -> None:
    """Copy all rows of a store into an empty target."""
    with target.commit() as commit:
        commit.create_empty(STORE_SCHEMAS)
        commit.replace(store.by_name())


def drop_and_reload(store: Target, delivery: Delivery) -> DataFrame:
    """Drop and reload a store; report each table's existence and row count at every stage."""
    stages = {
        "stored": lambda: None,
        "points_dropped": lambda: drop_tables(store, [TRACKPOINTS]),
        "all_dropped": lambda: drop_tables(store),
        "reloaded": lambda: load_delivery(delivery, store),
    }
    report = []
    for stage, run_stage in stages.items():
        run_stage()
        counts = count_tables(store)
        report += [
            (stage, table, table in counts, counts.get(table))
            for table in STORE_SCHEMAS
        ]
    return store.spark.createDataFrame(
        pa.table(list(zip(*report)), schema=STAGE_REPORT)
    )
