"""Pack documents into full training sequences with balanced compute cost.

Attention is limited to each document piece, so a piece of n tokens costs n + n^2 / ``break_even``:
a sequence of a few long pieces is more expensive than one of many short pieces. Pieces are assigned
greedily, longest first, to the lowest-cost sequence with enough remaining capacity.

Documents are hash-partitioned into pools of bounded size, which are packed independently. Each pool
uses the minimum number of sequences, so its total padding is less than one sequence.
"""

import heapq
import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmill.llm.arrays import (
    as_binary,
    lengths_to_offsets,
    ranges,
    chunk_text_batches,
)
from trailmill.llm.corpus import get_block_bytes, count_blocks, select_texts
from trailmill.llm.tokenizing import DocumentTokenizer

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,"
    " cost double, ids binary"
)

_BLOCKS_PER_POOL = 3
_PIECES_PER_BATCH = 512


def pack_documents(
    docs: DataFrame,
    tokenizer: DocumentTokenizer,
    capacity: int,
    break_even: float = 12288.0,
) -> DataFrame:
    """Pack documents into sequences of ``capacity`` tokens and return one row per document piece.

    A piece covers ``length`` tokens from ``start`` in a document of ``doc_tokens`` tokens. It is
    placed at ``offset`` in sequence ``sequence_id``, has an estimated ``cost``, and stores its
    token ``ids`` as little-endian uint32. A document is split only if it exceeds ``capacity`` or no
    sequence has room for it. Pieces are contiguous within a sequence, but sequence ids may have
    gaps. ``break_even`` is the length at which attention costs as much as all other computation,
    about six times the model's hidden size.

    Every row is packed in full, including duplicates and rows with a null id. Null or empty text
    encodes to just the end token. Ties go to the earlier document and sequence. Other columns are
    ignored, and empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    n_pools = math.ceil(count_blocks(docs) / _BLOCKS_PER_POOL)
    shuffle_key = F.xxhash64("doc_id", "text")
    partitioned_docs = (
        select_texts(docs)
        .repartition(n_pools, shuffle_key)
        .sortWithinPartitions(shuffle_key, "doc_id", "text")
    )
    pack = partial(
        _pack_partition,
        tokenizer,
        capacity,
        break_even,
        get_block_bytes(docs.sparkSession),
    )
    return partitioned_docs.mapInArrow(pack, _PIECE_SCHEMA)


def piece_cost(length: int | np.ndarray, break_even: float) -> float | np.ndarray:
    return length + length * length / break_even


def assign_pieces(lengths: np.ndarray, capacity: int, break_even: float) -> np.ndarray:
    """Bin-pack documents by length; return rows of (sequence, offset, document, start, length)."""
    pieces = [
        (-min(capacity, length - start), document, start)
        for document, length in enumerate(lengths.tolist())
        for start in range(0, length, capacity)
    ]
    heapq.heapify(pieces)
    n_sequences = -(-int(lengths.sum()) // capacity)
    # Min-heaps: sequences that may fit the current piece by cost, and the rest by tokens used.
    by_cost = [(0.0, sequence, 0) for sequence in range(n_sequences)]
    by_usage = []
    assignments = []
    while pieces:
        neg_length, document, start = heapq.heappop(pieces)
        max_used = capacity + neg_length
        while by_usage and by_usage[0][0] <= max_used:
            heapq.heappush(by_cost, heapq.heappop(by_usage)[::-1])
        while by_cost and by_cost[0][2] > max_used:
            heapq.heappush(by_usage, heapq.heappop(by_cost)[::-1])

        cost, sequence, used = (
            heapq.heappop(by_cost) if by_cost else heapq.heappop(by_usage)[::-1]
        )
        length = min(-neg_length, capacity - used)
        if length < -neg_length:
            heapq.heappush(pieces, (neg_length + length, document, start + length))
        assignments.append((sequence, used, document, start, length))
        heapq.heappush(
            by_cost, (cost + piece_cost(length, break_even), sequence, used + length)
        )
    return np.array(sorted(assignments), dtype=np.int64).reshape(-1, 5)


def _pack_partition(
    tokenizer: DocumentTokenizer,
    capacity: int,
    break_even: float,
    chunk_bytes: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    base_sequence_id = TaskContext.get().partitionId() << 32
    for doc_ids, token_ids, lengths in _tokenise_into_pools(
        tokenizer, chunk_bytes, batches
    ):
        doc_starts = lengths_to_offsets(lengths)
        pieces = assign_pieces(lengths, capacity, break_even)
        for i in range(0, len(pieces), _PIECES_PER_BATCH):
            sequence, offset, document, start, length = pieces[
                i : i + _PIECES_PER_BATCH
            ].T
            piece_token_ids = token_ids[
                ranges(doc_starts[document] + start, length)
            ].astype("<u4")
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(document),
                    "start": start,
                    "length": length,
                    "doc_tokens": lengths[document],
                    "sequence_id": base_sequence_id + sequence,
                    "offset": offset,
                    "cost": piece_cost(length, break_even),
                    "ids": as_binary(piece_token_ids, lengths_to_offsets(length)),
                }
            )
        base_sequence_id += int(pieces[-1, 0]) + 1


def _tokenise_into_pools(
    tokenizer: DocumentTokenizer, chunk_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Tokenise a partition into one pool, or several if duplicate rows have made it too large."""

    def concat_chunks(chunks: list[tuple]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        doc_ids, token_ids, lengths = zip(*chunks)
        return pa.chunked_array(doc_ids).combine_chunks(), *map(
            np.concatenate, (token_ids, lengths)
        )

    buffer, n_bytes = [], 0
    for chunk in chunk_text_batches(batches, chunk_bytes):
        token_ids, offsets = tokenizer.encode(chunk["text"])
        buffer.append((chunk["doc_id"], token_ids, np.diff(offsets)))
        n_bytes += chunk.nbytes
        if n_bytes >= 2 * _BLOCKS_PER_POOL * chunk_bytes:
            yield concat_chunks(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield concat_chunks(buffer)
