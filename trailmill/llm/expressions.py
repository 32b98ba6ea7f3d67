"""Higher-order function helpers for array column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCAN_CHUNK = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``. Inside a lambda, Spark re-evaluates it per element."""
    return F.transform(F.array(value), body)[0]


def scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the prefix scan of ``numbers`` with a leading 0. ``combine`` must be associative.

    Appending to an array copies it, so the input is processed in chunks to keep the copies small.
    """

    def accumulate(values: Column, initial: Column) -> Column:
        return F.aggregate(
            values,
            F.array(initial),
            lambda acc, x: F.array_append(acc, combine(F.element_at(acc, -1), x)),
        )

    def split_into_chunks(values: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(values) + 1, F.lit(_SCAN_CHUNK))
        return F.transform(starts, lambda start: F.slice(values, start, _SCAN_CHUNK))

    def scan_chunks(chunks: Column) -> Column:
        zero = F.lit(0).cast("long")
        totals = F.transform(chunks, lambda chunk: F.aggregate(chunk, zero, combine))
        prefixes = F.slice(accumulate(totals, zero), 1, F.size(chunks))
        scanned = F.zip_with(
            chunks,
            prefixes,
            lambda chunk, prefix: F.slice(accumulate(chunk, prefix), 2, _SCAN_CHUNK),
        )
        return F.concat(F.array(zero), F.flatten(scanned))

    return let(let(numbers, split_into_chunks), scan_chunks)
