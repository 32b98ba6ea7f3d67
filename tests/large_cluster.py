"""Spark session settings that simulate a large cluster."""

from trailmill.operators.joins import BROADCAST_ROWS_SETTING
from trailmill.operators.sequences import BLOCK_ROWS_SETTING

# Force small tables through the large-table code paths: split sequences into blocks, and disable
# broadcast joins and shuffle partition coalescing.
LARGE_CLUSTER_CONF = {
    BLOCK_ROWS_SETTING: 4,
    BROADCAST_ROWS_SETTING: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.shuffle.partitions": 3,
}
