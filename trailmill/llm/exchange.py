"""Aggregate hashed keys from all corpus blocks into shards and route results back to the blocks.

Every block has keys for every shard. With a direct all-to-all shuffle, messages would shrink to
single records as the corpus grows, and the shard of a hot key would receive one from every block.
Above ``fan_out`` blocks, records therefore go through extra shuffles, as in a tree aggregation: each
relay sums one key range from a few senders and forwards the totals to a few narrower ranges. No
node sends or receives more than ``fan_out`` messages, and the default of 256 supports 16 million
blocks in 3 hops.

Replies take the reverse route. They preserve request order, so they don't need to carry keys.
"""

import math
from collections.abc import Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from trailmill.llm.arrays import DistinctHashes, run_starts
from trailmill.llm.parcels import pack, pack_keyed, unpack, unpack_keyed

FAN_OUT_SETTING = "spark.trailmill.exchangeFanOut"

MESSAGE_SCHEMA = "address long, sender long, records binary"


class Inbox:
    """The messages received at one address, with their distinct ``keys`` in ascending order."""

    def __init__(self, messages: pa.Table):
        # Sort so that the first sender of each key is deterministic across task retries.
        messages = messages.sort_by("sender")
        self.address = messages["address"][0].as_py()
        self._senders = messages["sender"].to_numpy()
        self._records, self._offsets = unpack_keyed(messages["records"].to_pylist())
        self._distinct = DistinctHashes(self._records[0])
        self.keys = self._distinct.values

    def totals(self) -> list[np.ndarray]:
        """Sum each value field by key."""
        return [self._distinct.totals(values) for values in self._records[1:]]

    def reply(
        self, results: Sequence[np.ndarray], with_credit: bool = False
    ) -> pa.Table:
        """Build replies that return each key's results to every sender of that key.

        If ``with_credit`` is set, only a key's first sender gets the last field; the others get 0.
        """
        shared_fields = results[:-1] if with_credit else results
        reply_fields = [field[self._distinct.codes] for field in shared_fields]
        if with_credit:
            credit = np.zeros(self._offsets[-1], dtype=results[-1].dtype)
            credit[self._distinct.firsts] = results[-1]
            reply_fields.append(credit)
        return build_message_table(
            self._senders, self.address, pack(reply_fields, self._offsets)
        )


class Exchange:
    """Routes messages from blocks to shards, which partition the key space into equal ranges."""

    def __init__(
        self, spark: SparkSession, n_blocks: int, n_shards: int, key_bits: int = 64
    ):
        fan_out = int(spark.conf.get(FAN_OUT_SETTING, "256"))
        if fan_out < 2:
            raise ValueError(f"{FAN_OUT_SETTING} must be at least 2")
        self._n_shards = n_shards
        self._key_bits = key_bits
        self._n_hops = next(
            hops for hops in count(1) if fan_out**hops >= max(n_blocks, n_shards)
        )
        self._joined, self._divided = (
            next(degree for degree in count(1) if degree**self._n_hops >= n)
            for n in (n_blocks, n_shards)
        )

    def shards_of(self, keys: np.ndarray) -> np.ndarray:
        return ((keys >> (self._key_bits - 32)) * self._n_shards >> 32).view(np.int64)

    def send(self, block: int, keys: np.ndarray, *values: np.ndarray) -> pa.Table:
        """Build a block's messages inside its task. ``keys`` must be distinct and ascending."""
        return self._pass_on(0, block, keys, values)

    def deliver(self, messages: DataFrame) -> list[DataFrame]:
        """Return the messages for each hop. In the last hop, ``address`` is the target shard."""
        hops = [messages]
        for hop in range(1, self._n_hops):
            hops.append(self._relay(hop, hops[-1]))
        return hops

    def _relay(self, hop: int, incoming: DataFrame) -> DataFrame:
        def aggregate_and_forward(messages: pa.Table) -> pa.Table:
            inbox = Inbox(messages)
            return self._pass_on(hop, inbox.address, inbox.keys, inbox.totals())

        return incoming.groupBy("address").applyInArrow(
            aggregate_and_forward, MESSAGE_SCHEMA
        )

    def _pass_on(
        self, hop: int, sender: int, keys: np.ndarray, values: Sequence[np.ndarray]
    ) -> pa.Table:
        """Build the messages for the next hop.

        An address encodes a block group and a shard range: initially one block and all shards.
        """
        group = sender // self._n_ranges(hop) // self._joined
        range_ids = self.shards_of(keys) // self._range_width(hop + 1)
        starts = run_starts(range_ids)
        payloads = pack_keyed(keys, values, np.append(starts, len(keys)))
        return build_message_table(
            group * self._n_ranges(hop + 1) + range_ids[starts], sender, payloads
        )

    def _range_width(self, hop: int) -> int:
        return self._divided ** (self._n_hops - hop)

    def _n_ranges(self, hop: int) -> int:
        return math.ceil(self._n_shards / self._range_width(hop))


def route_replies(
    hops: list[DataFrame], replies: DataFrame, with_credit: bool = False
) -> DataFrame:
    """Route shard replies back through ``hops`` until ``address`` is the originating block."""

    def relay(requests: pa.Table, responses: pa.Table) -> pa.Table:
        return Inbox(requests).reply(decode_replies(responses), with_credit)

    for requests in reversed(hops[:-1]):
        by_relay = requests.groupBy("address").cogroup(replies.groupBy("address"))
        replies = by_relay.applyInArrow(relay, MESSAGE_SCHEMA)
    return replies


def decode_replies(replies: pa.Table) -> np.ndarray:
    """Decode the replies to one sender into one row per field, in the order of the keys it sent."""
    return unpack(replies.sort_by("sender")["records"].to_pylist())[0]


def build_message_table(
    addresses: Sequence[int], sender: int, payloads: list[bytes]
) -> pa.Table:
    return pa.table(
        {
            "address": pa.array(addresses, pa.int64()),
            "sender": np.full(len(payloads), sender),
            "records": pa.array(payloads, pa.binary()),
        }
    )
