"""Helpers for processing Arrow record batches on executors."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

import trailmill

# Pickle task functions by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(trailmill)

CHUNK_ROWS = 1_000_000


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*batch.to_pydict().values())


def to_batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while batch_rows := list(islice(rows, 10_000)):
        yield pa.record_batch(
            [list(column) for column in zip(*batch_rows)], schema=schema
        )


def chunks(
    batches: Iterable[pa.RecordBatch], chunk_size: int = CHUNK_ROWS
) -> Iterator[pa.Table]:
    """Combine a partition's batches into tables of about ``chunk_size`` rows to bound memory."""
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += batch.num_rows
        if n_rows >= chunk_size:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(buffer)


def group_starts(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Return the index of each group's first row in a table sorted by the numeric ``keys``."""
    is_group_start = np.zeros(table.num_rows, dtype=bool)
    is_group_start[0] = True
    for key in keys:
        values = table[key].to_numpy()
        is_group_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_group_start)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Rebatch input sorted by ``keys`` so that no group is split across tables.

    Unlike ``applyInArrow``, this yields many small groups at once, so NumPy can vectorize over them.
    """
    remainder = None
    for table in chunks(batches, CHUNK_ROWS // 10):
        if remainder is not None:
            table = pa.concat_tables([remainder, table])
        last_start = group_starts(table, keys)[-1]
        if last_start:
            yield table.slice(0, last_start)
        remainder = table.slice(last_start)
    if remainder is not None:
        yield remainder


def index_nodes(edges: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the sorted nodes of an edge table, and ``src`` and ``dst`` as indexes into them."""
    endpoints = pa.concat_arrays(edges["src"].chunks + edges["dst"].chunks)
    nodes = endpoints.unique().sort()
    src, dst = np.split(pc.index_in(endpoints, nodes).to_numpy(), 2)
    return nodes, src, dst
