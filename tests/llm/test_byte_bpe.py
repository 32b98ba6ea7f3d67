"""Test the serialised SentencePiece model for tiktoken parity and encode/decode round trips."""

import random
from collections import Counter

import pytest
import tiktoken
from pyspark.sql import functions as F

from tests.building import make_df
from tests.llm.corpora import documents, make_mixed_rows
from trailmill.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteBpe,
    read_ranked_tokens,
    serialise_model,
)
from trailmill.llm.tokenizing import vocabulary_path

SINGLE_BYTES = [bytes([byte]) for byte in range(256)]


def make_garbled_texts() -> list[str]:
    """Generate synthetic fuzz inputs with a wide range of whitespace characters."""
    rng = random.Random(3)
    common_parts = [
        " ",
        "  ",
        "\n",
        "\t",
        "\r\n",
        "'s",
        "'ll",
        "'",
        "a",
        "The",
        "42",
        "٣",
        "é",
        "!?",
        "🙂",
    ]
    rare_parts = [
        "\u00a0",
        "\u2003",
        "\u2028",
        "\u3000",
        "\x85",
        "\x1c",
        "\x1f",
        "\u0301",
        "▁",
        "\x00",
    ]
    return [
        "".join(rng.choices(common_parts + rare_parts * (n % 2), k=30))
        for n in range(400)
    ]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_encoding_matches_tiktoken_and_round_trips(spark, small_blocks, name):
    tokens = read_ranked_tokens(vocabulary_path(name))
    ranks = {token: rank for rank, token in enumerate(tokens)}
    reference_encoding = tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    rows = [*make_mixed_rows(), *enumerate(make_garbled_texts(), 1000)]

    bpe = ByteBpe(spark, tokens)
    result_df = bpe.encode(documents(spark, rows)).withColumn(
        "decoded", bpe.decode(F.col("ids"))
    )
    assert Counter(
        (row.doc_id, tuple(row.ids), row.decoded) for row in result_df.collect()
    ) == Counter(
        (
            doc_id,
            tuple(reference_encoding.encode_ordinary(text or "")),
            (text or "").encode(),
        )
        for doc_id, text in rows
    )


def test_token_unreachable_by_merges_requires_exact_match(spark):
    bpe = ByteBpe(spark, [*SINGLE_BYTES, b"abc"])
    assert bpe.encode(documents(spark, [(1, "abc abc")])).first().ids == [256, *b" abc"]


def test_unknown_ids_decode_to_null_and_empty_input_returns_no_rows(spark):
    bpe = ByteBpe(spark, SINGLE_BYTES)
    rows = [([104, 255],), ([],), (None,), ([104, None],), ([256],), ([-1],)]
    ids_df = make_df(spark, "ids array<int>", rows).coalesce(1)
    decoded_df = ids_df.select(bpe.decode(F.col("ids")))
    assert [row[0] for row in decoded_df.collect()] == [
        b"h\xff",
        b"",
        None,
        None,
        None,
        None,
    ]
    assert bpe.encode(documents(spark, [])).isEmpty()


def test_rejects_vocabulary_with_missing_byte():
    with pytest.raises(ValueError, match="every byte"):
        serialise_model(SINGLE_BYTES[1:])
