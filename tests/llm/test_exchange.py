"""Test parcel serialisation and request/reply routing between blocks and shards."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from trailmill.llm.arrays import DistinctHashes, lengths_to_offsets
from trailmill.llm.exchange import (
    FAN_OUT_SETTING,
    MESSAGE_SCHEMA,
    Exchange,
    Inbox,
    route_replies,
    build_message_table,
    decode_replies,
)
from trailmill.llm.parcels import pack_keyed, unpack_keyed
from trailmill.session import using_settings

# Include small values and large values that differ only in their low-order bits.
UINT64_VALUES = (
    st.integers(0, 9) | st.integers(2**64 - 9, 2**64 - 1) | st.integers(0, 2**64 - 1)
)


@settings(deadline=None)
@given(st.lists(UINT64_VALUES))
def test_distinct_hashes_matches_numpy_unique(numbers):
    hashes = np.array(numbers, dtype=np.uint64)
    distinct = DistinctHashes(hashes)
    actual = distinct.values, distinct.firsts, distinct.codes, distinct.counts
    assert all(map(np.array_equal, actual, np.unique(hashes, True, True, True)))


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.tuples(UINT64_VALUES, UINT64_VALUES), min_size=1).map(sorted),
        min_size=1,
    )
)
def test_pack_keyed_round_trips(groups):
    records = np.array(sum(groups, []), dtype=np.uint64).T
    offsets = lengths_to_offsets(list(map(len, groups)))
    actual_records, actual_offsets = unpack_keyed(
        pack_keyed(records[0], records[1:], offsets)
    )
    assert np.array_equal(actual_records, records) and np.array_equal(
        actual_offsets, offsets
    )


def test_replies_to_all_senders_and_credits_only_first_sender_per_key():
    keys_by_sender = {7: [2, 3], 4: [1, 2]}
    requests = [
        build_message_table(
            [0],
            sender,
            pack_keyed(np.array(keys, dtype=np.uint64), [], lengths_to_offsets([2])),
        )
        for sender, keys in keys_by_sender.items()
    ]
    inbox = Inbox(pa.concat_tables(requests))
    replies = inbox.reply([inbox.keys * 10, np.ones_like(inbox.keys)], with_credit=True)
    assert replies["address"].to_pylist() == [4, 7]
    assert decode_replies(replies[:1]).tolist() == [[10, 20], [1, 1]]
    assert decode_replies(replies[1:]).tolist() == [[20, 30], [0, 1]]


@pytest.mark.parametrize("n_blocks, n_shards, n_hops", [(4, 3, 1), (60, 23, 3)])
def test_exchange_returns_totals_and_respects_fan_out_limit(
    spark, small_blocks, n_blocks, n_shards, n_hops
):
    rng = np.random.default_rng(1)
    key_pool = rng.integers(0, 2**64, 2000, dtype=np.uint64)
    keys_by_block = [
        np.union1d(rng.choice(key_pool, 200), key_pool[:1]) for _ in range(n_blocks)
    ]
    with using_settings(spark, {FAN_OUT_SETTING: 4}):
        exchange = Exchange(spark, n_blocks, n_shards)
    requests = [
        exchange.send(block, keys, np.ones_like(keys))
        for block, keys in enumerate(keys_by_block)
    ]
    hops = exchange.deliver(
        spark.createDataFrame(pa.concat_tables(requests)).coalesce(2)
    )

    assert len(hops) == n_hops
    for hop in hops:
        endpoint_columns = (
            hop.select("sender", "address").toArrow().to_pydict().values()
        )
        assert max(max(Counter(column).values()) for column in endpoint_columns) <= 4

    totals_df = (
        hops[-1]
        .groupBy("address")
        .applyInArrow(
            lambda messages: Inbox(messages).reply(Inbox(messages).totals()),
            MESSAGE_SCHEMA,
        )
    )
    replies = route_replies(hops, totals_df).toArrow()
    expected = Counter(np.concatenate(keys_by_block))
    for block, keys in enumerate(keys_by_block):
        (actual,) = decode_replies(
            replies.filter(replies["address"].to_numpy() == block)
        )
        assert actual.tolist() == [expected[key] for key in keys]
