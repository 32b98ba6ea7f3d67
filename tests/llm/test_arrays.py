"""Test the array helpers and parcel serialisation against plain Python equivalents."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from trailmill.llm.arrays import DistinctHashes
from trailmill.llm.parcels import pack, unpack

UINT64_VALUES = st.integers(0, 2**64 - 1)


@given(st.lists(UINT64_VALUES | st.integers(2**64 - 4, 2**64 - 1) | st.integers(0, 3)))
def test_distinct_hashes_tracks_counts_and_indices(hashes):
    distinct = DistinctHashes(np.array(hashes, np.uint64))
    values = sorted(set(hashes))
    assert distinct.values.tolist() == values
    assert distinct.counts.tolist() == [hashes.count(value) for value in values]
    assert distinct.firsts.tolist() == [hashes.index(value) for value in values]
    assert distinct.codes.tolist() == [values.index(value) for value in hashes]
    assert distinct.spread(distinct.values).tolist() == hashes


@pytest.mark.parametrize("dtype", ["u1", "<i4", ">u4", "<i8", ">u8"])
def test_pack_supports_any_integer_dtype(dtype):
    numbers = np.array([0, 1, 200, np.iinfo(dtype).max], dtype)
    assert unpack(pack([numbers], np.array([0, 1, 4])))[0].tolist() == [
        numbers.tolist()
    ]


@given(
    st.lists(st.lists(st.tuples(UINT64_VALUES, UINT64_VALUES), min_size=1), min_size=1)
)
def test_unpack_handles_mixed_width_payloads(groups):
    payloads = [
        payload
        for records in groups
        for payload in pack(np.array(records, np.uint64).T, np.array([0, len(records)]))
    ]
    fields, offsets = unpack(payloads)
    assert list(zip(*fields.tolist())) == [
        record for records in groups for record in records
    ]
    assert np.diff(offsets).tolist() == [len(records) for records in groups]
