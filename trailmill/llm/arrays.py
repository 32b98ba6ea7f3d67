"""Executor-side helpers for Arrow batches and NumPy arrays."""

from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def chunk_text_batches(
    batches: Iterable[pa.RecordBatch], n_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks whose ``text`` exceeds ``n_bytes`` by at most one row."""
    for batch in batches:
        row_offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[
            :-1
        ]
        boundaries = [*run_starts(row_offsets // n_bytes), batch.num_rows]
        for start, end in zip(boundaries, boundaries[1:]):
            yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, dtype=np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), dtype=bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def as_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """View a numeric array as an Arrow binary array, split at the given element offsets."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary(values: list[bytes], dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Decode binary values into a flat numeric array and the element offsets that delimit them."""
    decoded = np.frombuffer(b"".join(values), dtype=dtype)
    n_bytes = np.fromiter(map(len, values), dtype=np.int64, count=len(values))
    return decoded, lengths_to_offsets(n_bytes // decoded.itemsize)


class DistinctHashes:
    """Deduplicates unsigned 64-bit hashes into ``values``, sorted in ascending order."""

    def __init__(self, hashes: np.ndarray):
        # sort is several times faster than argsort, so pack each index into the low bits of its
        # hash. A second sort fixes the few entries whose order depended on the overwritten bits.
        index_bits = len(hashes).bit_length()
        unused_bits = 64 - int(hashes.max(initial=1)).bit_length()
        index_mask = np.uint64((1 << index_bits) - 1)
        packed = hashes << unused_bits
        packed &= ~index_mask
        packed |= np.arange(len(hashes), dtype=np.uint64)
        packed.sort()
        packed &= index_mask
        order = packed.view(np.int64)
        sorted_hashes = hashes.take(order)
        if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
            permutation = np.argsort(sorted_hashes, kind="stable")
            order = order[permutation]
            sorted_hashes = sorted_hashes[permutation]
        self._order = order
        self._starts = run_starts(sorted_hashes)
        self.values = sorted_hashes[self._starts]

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of occurrences of each distinct value."""
        return np.diff(self._starts, append=len(self._order))

    @cached_property
    def firsts(self) -> np.ndarray:
        """The input index of the first occurrence of each distinct value."""
        return self._order[self._starts]

    @cached_property
    def codes(self) -> np.ndarray:
        """The index into ``values`` of each input hash."""
        return self.spread(np.arange(len(self.values)))

    def spread(self, per_value: np.ndarray) -> np.ndarray:
        """Scatter one entry per distinct value back to the original input positions."""
        result = np.empty(len(self._order), dtype=per_value.dtype)
        result[self._order] = np.repeat(per_value, self.counts)
        return result

    def totals(self, amounts: np.ndarray) -> np.ndarray:
        """Sum ``amounts``, one per input hash, grouped by distinct value."""
        return np.add.reduceat(amounts[self._order], self._starts)
