"""Skew-resistant window computations that never process a long sequence in a single task.

A standard window sorts all rows of a key in one partition. That suits short sequences, which need
a single shuffle. Long sequences are handled separately and split into consecutive blocks with a
bounded row count. The window runs within each block, and state is propagated across block
boundaries through one summary row per block.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from trailmill.sources.workspace import (
    estimated_bytes,
    fits_broadcast,
    materialize,
    measured,
)

BLOCK_COLUMN = "block"
BLOCK_ROWS_SETTING = "spark.trailmill.blockRows"

# Assumed row size, used to compare a table's size in bytes with a row limit.
_ROW_BYTES = 128


def get_max_block_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows of one sequence that a task may process."""
    return int(spark.conf.get(BLOCK_ROWS_SETTING, "65536"))


def fits_in_one_task(df: DataFrame) -> bool:
    """Check whether a table's estimated size fits in one block, without scanning it."""
    return estimated_bytes(df) <= get_max_block_rows(df.sparkSession) * _ROW_BYTES


def block_index(index_col: str, block_size: int) -> Column:
    """Bucket integers into consecutive blocks of at most ``block_size`` distinct values."""
    return F.shiftright(index_col, block_size.bit_length() - 1)


def assign_range_blocks(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition rows evenly by ``order`` and add the partition ID as ``block``.

    Spark recomputes range boundaries in every job, so the result is materialized to keep them stable.
    """
    partitioned = df.repartitionByRange(*order).withColumn(
        BLOCK_COLUMN, F.spark_partition_id()
    )
    return materialize(partitioned, "ranges")


def assign_fixed_size_blocks(
    df: DataFrame, order: Sequence[Column | str], block_size: int
) -> DataFrame:
    """Like ``assign_range_blocks``, but split each range into blocks of ``block_size`` rows."""
    # The ID has the partition ID in its upper bits and the row's index within it in the lower bits.
    block = F.call_function("div", F.monotonically_increasing_id(), F.lit(block_size))
    partitioned = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(partitioned.withColumn(BLOCK_COLUMN, block), "blocks")


@dataclass(frozen=True)
class _Windows:
    keys: Sequence[str]
    order: Sequence[str]

    def ordered(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    def earlier(self) -> WindowSpec:
        return self.ordered().rowsBetween(Window.unboundedPreceding, -1)

    def later(self) -> WindowSpec:
        # Sort descending, because Spark recomputes an unbounded-following frame for every row.
        descending = Window.partitionBy(*self.keys).orderBy(*map(F.desc, self.order))
        return descending.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class RunningAggregate:
    """A window aggregate over either the preceding or the following rows.

    ``fold`` computes it over rows or block summaries. ``summarise`` reduces a block's values, given
    their order, to a single summary. ``combine`` merges the block-local result with the value
    carried over from other blocks.
    """

    value: Column
    fold: Callable[[Column, _Windows], Column]
    summarise: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column, _Windows], Column]


def previous(value: Column) -> RunningAggregate:
    """Return the previous row's value (lag), even if it is null."""
    return RunningAggregate(
        value,
        lambda v, windows: F.lag(v).over(windows.ordered()),
        F.max_by,
        lambda local, carry, windows: F.when(
            F.row_number().over(windows.ordered()) == 1, carry
        ).otherwise(local),
    )


def following(value: Column) -> RunningAggregate:
    """Return the next row's value (lead), even if it is null."""
    return RunningAggregate(
        value,
        lambda v, windows: F.lead(v).over(windows.ordered()),
        F.min_by,
        lambda local, carry, windows: F.when(
            F.lead(windows.order[0]).over(windows.ordered()).isNull(), carry
        ).otherwise(local),
    )


def recent(value: Column, n: int) -> RunningAggregate:
    """Return the values of up to ``n`` preceding rows as an array, most recent first."""

    def take_latest(ordered_arrays: Column) -> Column:
        return F.slice(F.flatten(F.reverse(ordered_arrays)), 1, n)

    return RunningAggregate(
        F.array(value),
        lambda v, windows: take_latest(
            F.collect_list(v).over(windows.ordered().rowsBetween(-n, -1))
        ),
        lambda v, order: take_latest(
            F.sort_array(F.collect_list(F.struct(order, v.alias("v"))))["v"]
        ),
        lambda local, carry, _: F.slice(
            F.concat(local, F.coalesce(carry, F.array())), 1, n
        ),
    )


def last_known(value: Column) -> RunningAggregate:
    """Return the last non-null value in the preceding rows."""
    return RunningAggregate(
        value,
        lambda v, windows: F.last(v, ignorenulls=True).over(windows.earlier()),
        lambda v, order: F.max_by(v, F.when(v.isNotNull(), order)),
        lambda local, carry, _: F.coalesce(local, carry),
    )


def next_known(value: Column) -> RunningAggregate:
    """Return the first non-null value in the following rows."""
    return RunningAggregate(
        value,
        lambda v, windows: F.last(v, ignorenulls=True).over(windows.later()),
        lambda v, order: F.min_by(v, F.when(v.isNotNull(), order)),
        lambda local, carry, _: F.coalesce(local, carry),
    )


def first_before(value: Column) -> RunningAggregate:
    """Return the first non-null value in the preceding rows."""
    return RunningAggregate(
        value,
        lambda v, windows: F.first(v, ignorenulls=True).over(windows.earlier()),
        lambda v, order: F.min_by(v, F.when(v.isNotNull(), order)),
        lambda local, carry, _: F.coalesce(carry, local),
    )


def max_before(value: Column) -> RunningAggregate:
    """Return the maximum value in the preceding rows."""
    return RunningAggregate(
        value,
        lambda v, windows: F.max(v).over(windows.earlier()),
        lambda v, _: F.max(v),
        lambda local, carry, _: F.greatest(local, carry),
    )


def _running_sum(
    value: Column, frame: Callable[[_Windows], WindowSpec]
) -> RunningAggregate:
    return RunningAggregate(
        value,
        lambda v, windows: F.coalesce(F.sum(v).over(frame(windows)), F.lit(0)),
        lambda v, _: F.sum(v),
        lambda local, carry, _: local + F.coalesce(carry, F.lit(0)),
    )


def sum_before(value: Column) -> RunningAggregate:
    """Return the sum over the preceding rows, or 0 for the first row."""
    return _running_sum(value, _Windows.earlier)


def sum_after(value: Column) -> RunningAggregate:
    """Return the sum over the following rows, or 0 for the last row."""
    return _running_sum(value, _Windows.later)


def position() -> RunningAggregate:
    """Return the row's zero-based index in its sequence."""
    return sum_before(F.lit(1))


@dataclass(frozen=True)
class Sequences:
    """Rows that form one sequence per key. Running aggregates require an order without ties.

    ``short`` holds the sequences that fit in one block. They are shuffled once, and later steps are
    standard windows on that partitioning. ``long`` holds any others, with a ``block`` on each row.
    """

    short: DataFrame
    long: DataFrame | None
    keys: Sequence[str]
    order: Sequence[str]
    subkeys: Sequence[str] = ()

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "Sequences":
        """Split rows into short and long sequences. Detecting hot keys scans the key columns."""
        if fits_in_one_task(df):
            return cls(df, None, keys, order)
        block_size = get_max_block_rows(df.sparkSession)
        lengths = df.groupBy(*keys).agg(F.count("*").alias("length"))
        hot_keys = materialize(lengths.where(F.col("length") > block_size), "long-keys")
        if hot_keys.isEmpty():
            return cls(df, None, keys, order)

        short_df, long_df = (
            df.join(hot_keys, list(keys), how).select(df.columns)
            for how in ("left_anti", "left_semi")
        )
        # The hash lets range boundaries split tied rows, which can make up most of a sequence.
        blocks = assign_fixed_size_blocks(
            long_df, [*keys, *order, F.hash(*df.columns)], block_size
        )
        return cls(short_df, blocks, keys, order)

    @property
    def rows(self) -> DataFrame:
        return (
            self.short
            if self.long is None
            else self.short.unionByName(self.long.drop(BLOCK_COLUMN))
        )

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Sequences":
        """Apply a transformation, which must preserve the key, order and block columns."""
        return self._each(func, func)

    def where(self, condition: Column) -> "Sequences":
        return self.transform(lambda df: df.where(condition))

    def join(self, lookup: DataFrame) -> "Sequences":
        """Inner-join the sequences to ``lookup`` on the key columns.

        If ``lookup`` is too large to broadcast, long sequences are joined on key and block.
        """
        lookup, keys = measured(lookup, "details"), list(self.keys)

        def join_long(df: DataFrame) -> DataFrame:
            if fits_broadcast(lookup):
                return df.join(lookup, keys)
            block_lookup = df.select(*keys, BLOCK_COLUMN).distinct().join(lookup, keys)
            return df.join(block_lookup, [*keys, BLOCK_COLUMN])

        return self._each(lambda df: df.join(lookup, keys), join_long)

    def split_by(self, key: str) -> "Sequences":
        """Split each sequence into subsequences by an additional key."""
        return replace(self, subkeys=[*self.subkeys, key])

    def merge_ties(self, *aggregates: Column) -> "Sequences":
        """Aggregate rows with the same key and order values into one row."""
        group_cols = [*self._sequence_keys(), *self.order]
        return self._each(
            lambda df: df.repartition(*self.keys).groupBy(group_cols).agg(*aggregates),
            lambda df: df.groupBy(group_cols).agg(
                *aggregates, F.min(BLOCK_COLUMN).alias(BLOCK_COLUMN)
            ),
        )

    def with_previous(self, *names: str, **aggregates: RunningAggregate) -> "Sequences":
        """Add the lag of each named column as ``prev_<name>``, plus any additional aggregates."""
        lags = {f"prev_{name}": previous(F.col(name)) for name in names}
        return self.with_running(**lags, **aggregates)

    def with_running(self, **aggregates: RunningAggregate) -> "Sequences":
        """Add one column per running aggregate, named after its keyword argument."""
        block_keys = [*self._sequence_keys(), BLOCK_COLUMN]
        key_windows, block_windows = (
            _Windows(keys, self.order) for keys in (self._sequence_keys(), block_keys)
        )

        def aggregate_short(df: DataFrame) -> DataFrame:
            columns = {
                name: agg.fold(agg.value, key_windows)
                for name, agg in aggregates.items()
            }
            return df.repartition(*self.keys).withColumns(columns)

        def aggregate_long(df: DataFrame) -> DataFrame:
            carry_cols = {name: f"carried_{name}" for name in aggregates}
            columns = {
                name: agg.combine(
                    agg.fold(agg.value, block_windows),
                    F.col(carry_cols[name]),
                    block_windows,
                )
                for name, agg in aggregates.items()
            }
            # Without an explicit repartition, Spark would reuse a partitioning by key alone (e.g.
            # from an upstream join), and all blocks of a hot key would end up in one task.
            repartitioned = df.repartition(*self.keys, BLOCK_COLUMN)
            joined = repartitioned.join(self._carried(aggregates), block_keys, "left")
            return joined.withColumns(columns).drop(*carry_cols.values())

        return self._each(aggregate_short, aggregate_long)

    def short_pieces(self) -> DataFrame:
        """Partition and sort the short sequences for ``mapInArrow``, each as a single ``piece``."""
        ordered = self.short.repartition(*self.keys).sortWithinPartitions(
            *self.keys, *self.order
        )
        return ordered.withColumn("piece", F.lit(0).cast("long"))

    def long_pieces(self) -> DataFrame:
        """Add a row index ``seq`` and a fixed-size chunk index ``piece`` to each long sequence."""
        numbered = self.with_running(seq=position()).long.drop(BLOCK_COLUMN)
        return numbered.withColumn(
            "piece", block_index("seq", get_max_block_rows(numbered.sparkSession))
        )

    def _each(
        self,
        short_func: Callable[[DataFrame], DataFrame],
        long_func: Callable[[DataFrame], DataFrame],
    ) -> "Sequences":
        long_df = None if self.long is None else long_func(self.long)
        return replace(self, short=short_func(self.short), long=long_df)

    def _sequence_keys(self) -> list[str]:
        return [*self.keys, *self.subkeys]

    def _carried(self, aggregates: Mapping[str, RunningAggregate]) -> DataFrame:
        """Return the values carried into each block from the other blocks of its sequence."""
        order = F.struct(*self.order) if len(self.order) > 1 else F.col(self.order[0])
        summary_windows = _Windows(self._sequence_keys(), [BLOCK_COLUMN])
        summaries = self.long.groupBy(*summary_windows.keys, BLOCK_COLUMN).agg(
            *[
                agg.summarise(agg.value, order).alias(name)
                for name, agg in aggregates.items()
            ]
        )
        carry_cols = [
            agg.fold(F.col(name), summary_windows).alias(f"carried_{name}")
            for name, agg in aggregates.items()
        ]
        return summaries.select(*summary_windows.keys, BLOCK_COLUMN, *carry_cols)


@dataclass(frozen=True)
class AdjacentPairTotals:
    """Per-key sums over pairs of adjacent rows, computed with a single shuffle of the input.

    Expressions in ``pair_sums`` can reference the current row's ``values`` by name and the previous
    row's as ``prev_<name>``, which is null for the first row. ``row_totals`` pairs an aggregate
    function (``sum``, ``min`` or ``max``) with the per-row expression it reduces.
    """

    keys: Sequence[str]
    number: str
    values: Sequence[str]
    pair_sums: Mapping[str, Column] = field(default_factory=dict)
    row_totals: Mapping[str, tuple[Callable, Column]] = field(default_factory=dict)

    def of(self, df: DataFrame) -> DataFrame:
        """Return one row per key with its totals, ``first_<name>`` and ``last_<name>``."""
        sequences = Sequences.of(df, self.keys, [self.number])
        short_blocks = self.per_block(
            sequences.short.repartition(*self.keys).withColumn(BLOCK_COLUMN, F.lit(0))
        )
        short_totals = short_blocks.withColumns(
            {name: F.coalesce(name, F.lit(0)) for name in self.pair_sums}
        )
        if sequences.long is None:
            return short_totals.drop(BLOCK_COLUMN)
        long_blocks = self.per_block(
            sequences.long.repartition(*self.keys, BLOCK_COLUMN)
        )
        long_totals = self.merge_blocks(
            Sequences(long_blocks, None, self.keys, [BLOCK_COLUMN])
        )
        return short_totals.drop(BLOCK_COLUMN).unionByName(long_totals)

    def per_block(self, df: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Compute the first and last values, totals and ``extra_aggs`` per key and ``block``."""
        window = Window.partitionBy(*self.keys, BLOCK_COLUMN).orderBy(self.number)
        pairs = df.withColumns(
            {f"prev_{name}": F.lag(name).over(window) for name in self.values}
        )
        return pairs.groupBy(*self.keys, BLOCK_COLUMN).agg(
            *[
                F.min_by(name, self.number).alias(f"first_{name}")
                for name in self.values
            ],
            *[
                F.max_by(name, self.number).alias(f"last_{name}")
                for name in self.values
            ],
            *[F.sum(expr).alias(name) for name, expr in self.pair_sums.items()],
            *[
                agg_func(value).alias(name)
                for name, (agg_func, value) in self.row_totals.items()
            ],
            *extra_aggs,
        )

    def pairs_between_blocks(self, blocks: Sequences) -> DataFrame:
        """Pair each block's first row with the last row of the previous block."""
        lags = {f"prev_{name}": previous(F.col(f"last_{name}")) for name in self.values}
        first_values = {name: F.col(f"first_{name}") for name in self.values}
        return blocks.with_running(**lags).rows.withColumns(first_values)

    def merge_blocks(self, blocks: Sequences) -> DataFrame:
        """Merge the partial aggregates from ``per_block``, adding pairs that span two blocks."""

        def sum_or_zero(value: Column | str) -> Column:
            return F.coalesce(F.sum(value), F.lit(0))

        (order_col,) = blocks.order
        grouped = self.pairs_between_blocks(blocks).groupBy(*self.keys)
        return grouped.agg(
            *[
                F.min_by(f"first_{name}", order_col).alias(f"first_{name}")
                for name in self.values
            ],
            *[
                F.max_by(f"last_{name}", order_col).alias(f"last_{name}")
                for name in self.values
            ],
            *[
                (sum_or_zero(name) + sum_or_zero(expr)).alias(name)
                for name, expr in self.pair_sums.items()
            ],
            *[
                agg_func(name).alias(name)
                for name, (agg_func, _) in self.row_totals.items()
            ],
        )
