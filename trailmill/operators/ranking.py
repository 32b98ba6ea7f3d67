"""Top-k rows, medians and running totals, without sorting a table or a group in a single task."""

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailmill.operators.sequences import (
    BLOCK_COLUMN,
    Sequences,
    assign_range_blocks,
    sum_after,
    sum_before,
)


def top_k(df: DataFrame, metric_col: str, tie_break_col: str, k: int) -> DataFrame:
    """Return the top ``k`` rows by ``metric_col``; ties go to the smallest ``tie_break_col``."""
    return df.orderBy(F.desc(metric_col), tie_break_col).limit(k)


def first_per_group(
    df: DataFrame, keys: Sequence[str], *order: Column | str
) -> DataFrame:
    """Keep each group's first row. Spark applies the limit both before and after the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).where(F.col("place") == 1).drop("place")


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's exact ``median`` of an integer column, computed from value counts."""
    counts = df.where(F.col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    count = F.col("count")
    below = F.col("below")
    above = F.col("above")
    ranked = Sequences.of(counts, keys, [value_col]).with_running(
        below=sum_before(count), above=sum_after(count)
    )
    middle_values = ranked.rows.where(F.abs(below - above) <= count)
    return middle_values.groupBy(*keys).agg(F.avg(value_col).alias("median"))


def with_running_totals(
    df: DataFrame, order: Sequence[str], **amounts: Column
) -> DataFrame:
    """Add a global cumulative sum of each amount, including the current row.

    An amount of 1 gives 1-based row numbers. Rows are range-partitioned by ``order``, which must
    have no ties; only one total per shuffle partition is collected to the driver.
    """
    partitioned = assign_range_blocks(df, order)
    sums = [F.sum(amount).alias(name) for name, amount in amounts.items()]
    totals = (
        partitioned.groupBy(BLOCK_COLUMN).agg(*sums).toArrow().sort_by(BLOCK_COLUMN)
    )
    prefix_sums = {
        name: pc.subtract(pc.cumulative_sum(totals[name]), totals[name])
        for name in amounts
    }
    offsets = df.sparkSession.createDataFrame(
        pa.table({BLOCK_COLUMN: totals[BLOCK_COLUMN], **prefix_sums})
    )

    window = (
        Window.partitionBy(BLOCK_COLUMN)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: F.col(name) + F.sum(amount).over(window)
        for name, amount in amounts.items()
    }
    return (
        partitioned.join(F.broadcast(offsets), BLOCK_COLUMN)
        .withColumns(running_totals)
        .drop(BLOCK_COLUMN)
    )
