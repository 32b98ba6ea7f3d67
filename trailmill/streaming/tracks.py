"""Streaming jobs over steps between consecutive fixes, where a late fix splits one step into two.

State holds each track's fixes in small blocks of consecutive ids, and a table stores one summary
per block. A batch recomputes only the blocks it updates. Its changes are limited to the range from
a track's first updated block to its last, plus the steps to the adjacent block on either side.
Results are computed for that range alone, before and after the update, and only the delta is
applied. No task ever holds a whole track, even when sparse ids put every fix in its own block.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmill.functions.steps import (
    GAP_MINUTES,
    is_gap,
    altitude_gain_feet,
    step_km,
    step_seconds,
)
from trailmill.operators.sequences import (
    BLOCK_COLUMN,
    AdjacentPairTotals,
    Sequences,
    block_index,
    fits_in_one_task,
)
from trailmill.sources.target import Commit, Snapshot
from trailmill.streaming.job import StreamJob
from trailmill.streaming.keyed_table import KeyedTable

# The block size can't be changed once a job has state.
FIXES_PER_BLOCK = 4_096

_TRACK_KEY = ["user_id", "track_id"]

# Sum distances as decimals so that retracting a step introduces no rounding error.
_TOTAL_TYPES = {
    "n_fixes": "long",
    "distance_km": "decimal(38, 18)",
    "ascent_feet": "long",
}

TRACK_TOTALS = KeyedTable("track_totals", _TRACK_KEY)
GAP_ALERTS = KeyedTable("gap_alerts", ["track_id", "fix_id"])
_TRACK_BLOCKS = KeyedTable("track_blocks", ["track_id", "user_id", BLOCK_COLUMN])


def track_totals(fixes: DataFrame, block_fixes: int = FIXES_PER_BLOCK) -> StreamJob:
    """Incrementally maintain each track's fix count, distance and altitude gain."""
    aggregator = AdjacentPairTotals(
        keys=_TRACK_KEY,
        number="fix_id",
        values=["lat", "lon", "altitude"],
        pair_sums={"distance_km": step_km(), "ascent_feet": altitude_gain_feet()},
        row_totals={"n_fixes": (F.sum, F.lit(1))},
    )

    def compute_delta(name: str) -> Column:
        subtotals = [F.col(name), aggregator.pair_sums.get(name, F.lit(0))]
        total = sum(F.coalesce(subtotal, F.lit(0)) for subtotal in subtotals).cast(
            _TOTAL_TYPES[name]
        )
        return F.when(F.col("is_current"), total).otherwise(-total).alias(name)

    def write_batch(commit: Commit, batch_df: DataFrame) -> None:
        updated_blocks = _TRACK_BLOCKS.upsert(
            commit, aggregator.per_block(_explode_blocks(batch_df))
        )
        boundary_pairs = aggregator.pairs_between_blocks(
            get_changed_block_ranges(commit, updated_blocks)
        )
        partial_totals = boundary_pairs.select(
            *_TRACK_KEY, *map(compute_delta, _TOTAL_TYPES)
        )
        if commit.folders(TRACK_TOTALS.name):
            partial_totals = partial_totals.unionByName(
                TRACK_TOTALS.read_groups(commit, updated_blocks.select(*_TRACK_KEY))
            )
        sum_exprs = [F.sum(name).alias(name) for name in _TOTAL_TYPES]
        TRACK_TOTALS.upsert(commit, partial_totals.groupBy(*_TRACK_KEY).agg(*sum_exprs))

    def read_result(snapshot: Snapshot) -> DataFrame:
        return TRACK_TOTALS.read(snapshot).withColumn(
            "distance_km", F.expr("double(distance_km)")
        )

    blocks = _group_fixes_into_blocks(
        fixes, ["fix_id", *aggregator.values], block_fixes
    )
    return StreamJob(blocks, "update", write_batch, read_result)


def gap_alerts(
    fixes: DataFrame, gap_minutes: int = GAP_MINUTES, block_fixes: int = FIXES_PER_BLOCK
) -> StreamJob:
    """Emit an alert for each gap, and update or retract it when a late fix falls within the gap."""
    aggregator = AdjacentPairTotals(
        keys=_TRACK_KEY, number="fix_id", values=["fix_id", "date_time"]
    )
    alert = F.struct(
        "fix_id",
        "prev_fix_id",
        *_TRACK_KEY,
        F.col("prev_date_time").alias("gap_start"),
        F.col("date_time").alias("gap_end"),
        step_seconds().alias("gap_seconds"),
    )
    alert_if_gap = F.when(is_gap(gap_minutes), alert)

    def write_batch(commit: Commit, batch_df: DataFrame) -> None:
        summaries = aggregator.per_block(
            _explode_blocks(batch_df), F.collect_list(alert_if_gap).alias("inner_gaps")
        )
        changed_ranges = get_changed_block_ranges(
            commit, _TRACK_BLOCKS.upsert(commit, summaries)
        )
        gaps = F.inline(F.array_compact(F.array_append("inner_gaps", alert_if_gap)))
        change = F.when(F.col("is_current"), 1).otherwise(-1).alias("change")
        GAP_ALERTS.apply_changes(
            commit, aggregator.pairs_between_blocks(changed_ranges).select(gaps, change)
        )

    return StreamJob(
        _group_fixes_into_blocks(fixes, aggregator.values, block_fixes),
        "update",
        write_batch,
        GAP_ALERTS.read,
    )


def get_changed_block_ranges(
    snapshot: Snapshot, updated_blocks: DataFrame
) -> Sequences:
    """Return summaries for each track's updated block range and the nearest block on each side.

    Includes the versions from before and after the latest write, with the latter flagged by
    ``is_current``. All other summaries are discarded map-side.
    """
    block_bounds = updated_blocks.groupBy(*_TRACK_KEY).agg(
        F.min(BLOCK_COLUMN).alias("low"), F.max(BLOCK_COLUMN).alias("high")
    )
    # Clamp blocks outside the range to one position on each side, then keep the nearest block.
    clamped_index = F.least(
        F.greatest(BLOCK_COLUMN, F.col("low") - 1), F.col("high") + 1
    )
    priority = F.struct(-F.abs(F.col(BLOCK_COLUMN) - clamped_index), "version")
    summary = F.struct(*updated_blocks.drop(*_TRACK_KEY, BLOCK_COLUMN).columns)
    previous_summary = F.max_by(
        summary, F.when(F.col("version") < snapshot.version, priority)
    )
    summary_versions = F.create_map(
        F.lit(False), previous_summary, F.lit(True), F.max_by(summary, priority)
    )
    summaries = (
        _TRACK_BLOCKS.versions_from(snapshot, updated_blocks)
        .join(block_bounds, _TRACK_KEY)
        .groupBy(*_TRACK_KEY, clamped_index.alias("place"))
        .agg(summary_versions.alias("both"))
        .select(*_TRACK_KEY, "place", F.explode("both").alias("is_current", "summary"))
        .where(F.col("summary").isNotNull())
        .select(*_TRACK_KEY, "place", "is_current", "summary.*")
    )
    # The planner overestimates join sizes, so use the full table size to bound sequence length.
    if fits_in_one_task(snapshot.read(_TRACK_BLOCKS.name)):
        return Sequences(summaries, None, _TRACK_KEY, ["place"], ["is_current"])
    return Sequences.of(summaries, [*_TRACK_KEY, "is_current"], ["place"])


def _group_fixes_into_blocks(
    fixes: DataFrame, value_columns: Sequence[str], block_fixes: int
) -> DataFrame:
    """Collect each block's fixes into a set, which also deduplicates them."""
    blocks = fixes.groupBy(
        *_TRACK_KEY, block_index("fix_id", block_fixes).alias(BLOCK_COLUMN)
    )
    return blocks.agg(F.collect_set(F.struct(*value_columns)).alias("fixes"))


def _explode_blocks(blocks: DataFrame) -> DataFrame:
    # collect_set may keep duplicates of a fix that contains NaN, so deduplicate again.
    return (
        blocks.repartition(*_TRACK_KEY, BLOCK_COLUMN)
        .select(*_TRACK_KEY, BLOCK_COLUMN, F.inline("fixes"))
        .distinct()
    )
