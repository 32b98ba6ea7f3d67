"""Serialise batches of small records into binary values to reduce shuffle overhead.

With one row per n-gram, Spark's row cost would be several times that of the n-gram itself. Instead,
records of a few unsigned integers are batched into parcels: zstd-compressed binary values that
store each field as byte planes, least significant first. Small values take very little space in
this layout, so sorted keys are delta-encoded.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from trailmill.llm.arrays import lengths_to_offsets

# Parcel header: record count, field count, then the byte width of each field.
_COUNT_BYTES = 4


def pack(fields: Sequence[np.ndarray], offsets: np.ndarray) -> list[bytes]:
    """Serialise the records between each pair of consecutive offsets into one parcel."""
    widths = [(int(field.max(initial=1)).bit_length() + 7) // 8 for field in fields]
    planes = np.empty((sum(widths), len(fields[0])), dtype=np.uint8)
    for field, (first_plane, end) in zip(fields, pairwise(lengths_to_offsets(widths))):
        values = np.ascontiguousarray(field, dtype=field.dtype.newbyteorder("<"))
        planes[first_plane:end] = (
            values.view(np.uint8).reshape(-1, field.itemsize).T[: end - first_plane]
        )
    layout = bytes([len(widths), *widths])
    codec = pa.Codec("zstd")
    return [
        (end - start).to_bytes(_COUNT_BYTES)
        + layout
        + codec.compress(planes[:, start:end].ravel(), asbytes=True)
        for start, end in pairwise(offsets.tolist())
    ]


def unpack(parcels: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Deserialise parcels into an (n_fields, n_records) array and per-parcel record offsets."""
    offsets = lengths_to_offsets(
        [int.from_bytes(parcel[:_COUNT_BYTES]) for parcel in parcels]
    )
    n_fields = parcels[0][_COUNT_BYTES] if parcels else 1
    codec = pa.Codec("zstd")
    header_bytes = _COUNT_BYTES + 1 + n_fields
    buffer = np.zeros((n_fields, offsets[-1], 8), dtype=np.uint8)
    for parcel, (start, end) in zip(parcels, pairwise(offsets.tolist())):
        widths = parcel[_COUNT_BYTES + 1 : header_bytes]
        raw = codec.decompress(
            parcel[header_bytes:], sum(widths) * (end - start), asbytes=True
        )
        planes = np.frombuffer(raw, dtype=np.uint8).reshape(sum(widths), end - start)
        # Copying one plane at a time is several times faster than a single transposed copy.
        indices = (
            (field, byte) for field, width in enumerate(widths) for byte in range(width)
        )
        for (field, byte), plane in zip(indices, planes):
            buffer[field, start:end, byte] = plane
    return buffer.view("<u8")[:, :, 0], offsets


def pack_keyed(
    keys: np.ndarray, fields: Sequence[np.ndarray], offsets: np.ndarray
) -> list[bytes]:
    """Like ``pack``, with ascending ``keys`` delta-encoded as the first field.

    Every parcel must contain at least one record.
    """
    deltas = np.diff(keys, prepend=keys[:1])
    deltas[offsets[:-1]] = keys[offsets[:-1]]
    return pack([deltas, *fields], offsets)


def unpack_keyed(parcels: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Like ``unpack``, but also decode the delta-encoded keys written by ``pack_keyed``."""
    records, offsets = unpack(parcels)
    for start, end in pairwise(offsets.tolist()):
        np.cumsum(records[0, start:end], out=records[0, start:end])
    return records, offsets
