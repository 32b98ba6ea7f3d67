"""Scalable joins for skewed keys, high fan-out and point-in-box lookups."""

from collections.abc import Sequence
from functools import reduce
from operator import and_, mul
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmill.session import shuffle_partitions

BROADCAST_ROWS_SETTING = "spark.trailmill.broadcastRows"

# Ratio of cell widths between consecutive grid levels.
_LEVEL_RATIO = 8


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: str | list[str] | list[Column],
    how: str = "inner",
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table aggregated by the join key.

    Adaptive query execution (AQE) splits skewed partitions only if both sides come directly from
    a shuffle. A lookup aggregated by the join key needs no further shuffle, so the rebalance hint
    adds one.
    """
    return df.join(lookup.hint("rebalance"), on, how)


def join_salted(
    df: DataFrame, lookup: DataFrame, key: str, salt_columns: Sequence[str]
) -> DataFrame:
    """Left-join a skewed DataFrame to a lookup table with one row per key, using salting.

    A hash of ``salt_columns`` distributes each key's rows across all partitions. Lookup rows are
    replicated only for the salts that occur, so a rare key costs no more than in a plain join.
    """
    salt = F.pmod(F.xxhash64(*salt_columns), F.lit(shuffle_partitions(df.sparkSession)))
    salted = df.withColumn("salt", salt)
    salted_lookup = salted.select(key, "salt").distinct().join(lookup, key)
    return salted.join(salted_lookup, [key, "salt"], "left").drop("salt")


def join_with_fanout(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Run a high fan-out join across all shuffle partitions.

    AQE sizes partitions by the join's input, and would otherwise coalesce it into a single task.
    """
    repartitioned = left.repartition(shuffle_partitions(left.sparkSession), *keys)
    return repartitioned.join(right.hint("merge"), keys)


def with_membership(df: DataFrame, members: DataFrame, flag_column: str) -> DataFrame:
    """Add ``flag_column``: whether the row has a match in ``members`` on all of its columns."""
    flagged = members.distinct().withColumn(flag_column, F.lit(True))
    joined = join_lookup(df, flagged, members.columns, "left")
    return joined.select(*df.columns, F.col(flag_column).isNotNull().alias(flag_column))


def with_prefix(df: DataFrame, prefix: str, *exclude: str) -> DataFrame:
    """Prefix all columns except ``exclude``, to disambiguate the two sides of a self-join."""
    return df.toDF(*[name if name in exclude else prefix + name for name in df.columns])


def stack(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


class Extent(NamedTuple):
    """The lower and upper bounds of a box along one axis. Both are finite and inclusive."""

    low: Column
    high: Column


class BoxIndex:
    """Multi-level grid index that finds the boxes containing a point via an equi-join on cells.

    Each box is indexed in the finest grid where it spans at most nine cells per axis, so the rows
    per box are bounded regardless of its size. Each point is looked up once per grid level in use.
    With a single axis this is an interval join. The points may be a streaming DataFrame.
    """

    def __init__(self, boxes: DataFrame, extents: Sequence[Extent], finest_cell: float):
        self._extents = extents
        self._cells = [f"grid_{axis}" for axis in range(len(extents))]

        longest_side = F.greatest(
            F.lit(float(finest_cell)), *[high - low for low, high in extents]
        )
        level = F.ceil(F.log(float(_LEVEL_RATIO), longest_side / finest_cell)) - 1
        width = F.pow(F.lit(_LEVEL_RATIO), F.greatest(level, F.lit(0))) * finest_cell
        indexed = boxes.withColumn("grid_width", width)

        cell_ranges = [(self._cell(low), self._cell(high)) for low, high in extents]
        n_cells = reduce(mul, [last - first + 1 for first, last in cell_ranges])
        entries_by_width = dict(
            indexed.groupBy("grid_width").agg(F.sum(n_cells)).collect()
        )
        self._widths = sorted(entries_by_width) or [float(finest_cell)]

        for name, (first, last) in zip(self._cells, cell_ranges):
            indexed = indexed.withColumn(name, F.explode(F.sequence(first, last)))
        # Spark's size estimate ignores explode, so choose the join strategy by actual row count.
        broadcast_threshold = int(
            boxes.sparkSession.conf.get(BROADCAST_ROWS_SETTING, "500000")
        )
        self._entries = indexed.hint(
            "broadcast"
            if sum(entries_by_width.values()) <= broadcast_threshold
            else "merge"
        )

    def join(
        self, points: DataFrame, coordinates: Sequence[str], keys: Sequence[str] = ()
    ) -> DataFrame:
        """Return one row for each point and each box that contains it and matches on ``keys``."""
        values = [F.col(name) for name in coordinates]
        probes = points.withColumn(
            "grid_width", F.explode(F.lit(self._widths))
        ).withColumns(
            {name: self._cell(value) for name, value in zip(self._cells, values)}
        )
        within_bounds = [
            value.between(*extent) for value, extent in zip(values, self._extents)
        ]
        return (
            probes.join(self._entries, [*keys, "grid_width", *self._cells])
            .where(reduce(and_, within_bounds))
            .drop("grid_width", *self._cells)
        )

    @staticmethod
    def _cell(value: Column) -> Column:
        return F.floor(value / F.col("grid_width"))
