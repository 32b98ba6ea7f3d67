"""Test that sequence packing preserves all tokens, limits padding and balances cost."""

from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import documents, make_mixed_rows
from trailmill.llm.packing import assign_pieces, pack_documents, piece_cost
from trailmill.llm.tokenizing import DocumentTokenizer, vocabulary_path

VOCABULARY = "word_bpe_49k.json"


@pytest.fixture(scope="module")
def tokenizer(spark):
    return DocumentTokenizer(spark, vocabulary_path(VOCABULARY), end_id=2)


def reference_packing(
    lengths: list[int], capacity: int, break_even: float
) -> list[list[int]]:
    pending = [
        (-min(capacity, length - start), doc_index, start)
        for doc_index, length in enumerate(lengths)
        for start in range(0, length, capacity)
    ]
    sequences = range(-(-sum(lengths) // capacity))
    used = [0] * len(sequences)
    cost = [0.0] * len(sequences)
    assignments = []
    while pending:
        pending.sort(reverse=True)
        neg_length, doc_index, start = pending.pop()
        candidates = [n for n in sequences if used[n] - neg_length <= capacity]
        target = (
            min(candidates, key=cost.__getitem__)
            if candidates
            else used.index(min(used))
        )
        length = min(-neg_length, capacity - used[target])
        if not candidates:
            pending.append((neg_length + length, doc_index, start + length))
        assignments.append([target, used[target], doc_index, start, length])
        used[target] += length
        cost[target] += piece_cost(length, break_even)
    return sorted(assignments)


@given(st.lists(st.integers(1, 60), max_size=40), st.integers(1, 25))
def test_assigns_each_piece_to_lowest_cost_sequence_with_capacity(lengths, capacity):
    assignments = assign_pieces(np.array(lengths, dtype=np.int64), capacity, 8.0)
    assert assignments.tolist() == reference_packing(lengths, capacity, 8.0)


def test_pieces_cover_documents_and_sequences_without_gaps_or_overlaps(
    spark, small_blocks, tokenizer
):
    rows = make_mixed_rows() + [(950, "the same row over and over again " * 20)] * 300
    pieces = pack_documents(documents(spark, rows), tokenizer, capacity=256).collect()

    ref_tokenizer = Tokenizer.from_file(vocabulary_path(VOCABULARY))
    encoded = [
        (n, [*ref_tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        for n, text in rows
    ]
    assert Counter(
        (piece.doc_id, piece.doc_tokens, position, token)
        for piece in pieces
        for position, token in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    ) == Counter(
        (n, len(ids), *indexed_token)
        for n, ids in encoded
        for indexed_token in enumerate(ids)
    )

    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert [*offsets, sum(lengths)] == list(accumulate(lengths, initial=0))
        assert sum(lengths) <= 256
    assert sum(piece.length for piece in pieces) >= 0.98 * 256 * len(sequences)


def test_empty_input_returns_no_pieces(spark, tokenizer):
    assert pack_documents(documents(spark, []), tokenizer, capacity=16).isEmpty()
