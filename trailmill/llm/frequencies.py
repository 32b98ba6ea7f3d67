"""Look up the corpus-wide frequency of each word shingle in every block of texts.

Each block sends only the hash prefix and count of each distinct shingle, and receives a log-scale
frequency. Shingles with the same hash prefix are counted together, so a frequency is never
underestimated, rarely overestimated, and consistent across blocks.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trailmill.llm.arrays import DistinctHashes, run_starts
from trailmill.llm.corpus import Blocks
from trailmill.llm.exchange import (
    MESSAGE_SCHEMA,
    Exchange,
    Inbox,
    route_replies,
    decode_replies,
)
from trailmill.llm.words import Words, new_hash_key


class Shingles(NamedTuple):
    """The shingles of a block. The shingle at word ``starts[i]`` has hash ``hashes[codes[i]]``.

    ``hashes`` is sorted in ascending order. ``levels`` holds floor(log2(corpus frequency)) for each
    hash. Level 0 guarantees that the shingle is unique in the corpus.
    """

    words: Words
    starts: np.ndarray
    codes: np.ndarray
    hashes: np.ndarray
    levels: np.ndarray


def map_with_frequencies(
    blocks: Blocks,
    tokenise: Callable[[pa.ChunkedArray], Words],
    shingle_size: int,
    map_func: Callable[[pa.Table, Shingles], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``map_func`` to each block's rows and shingles, and return the combined results."""
    hash_key = new_hash_key()
    n_shards = math.ceil(blocks.n_blocks / 2)
    dropped_bits = 32 - (n_shards - 1).bit_length()
    exchange = Exchange(
        blocks.rows.sparkSession, blocks.n_blocks, n_shards, 64 - dropped_bits
    )

    def request_frequencies(block: pa.Table) -> pa.Table:
        prefixes = np.sort(
            tokenise(block["text"]).shingles(shingle_size, hash_key) >> dropped_bits
        )
        group_starts = run_starts(prefixes)
        counts = np.diff(group_starts, append=len(prefixes))
        return exchange.send(block["block"][0].as_py(), prefixes[group_starts], counts)

    def map_block(block: pa.Table, replies: pa.Table) -> pa.Table:
        words = tokenise(block["text"])
        distinct = DistinctHashes(words.shingles(shingle_size, hash_key))
        hashes_per_prefix = np.diff(
            run_starts(distinct.values >> dropped_bits), append=len(distinct.values)
        )
        levels = np.repeat(
            decode_replies(replies)[0].astype(np.uint8), hashes_per_prefix
        )
        starts = words.shingle_starts(shingle_size)
        return map_func(
            block, Shingles(words, starts, distinct.codes, distinct.values, levels)
        )

    by_block = blocks.rows.groupBy("block")
    hops = exchange.deliver(by_block.applyInArrow(request_frequencies, MESSAGE_SCHEMA))
    replies_df = route_replies(
        hops,
        hops[-1]
        .groupBy("address")
        .applyInArrow(_reply_with_frequencies, MESSAGE_SCHEMA),
    )
    return by_block.cogroup(replies_df.groupBy("address")).applyInArrow(
        map_block, schema
    )


def _reply_with_frequencies(questions: pa.Table) -> pa.Table:
    inbox = Inbox(questions)
    _, exponents = np.frexp(inbox.totals()[0])
    return inbox.reply([(exponents - 1).astype(np.uint8)])
