"""Byte-level BPE encoding and decoding, backed by sentencepiece.

sentencepiece operates on characters and always merges the pair whose result has the highest score.
A ranked byte vocabulary is converted by mapping each byte to a unique character and using each
token's negated rank as its score. The model is serialised directly, so no training is needed.
"""

import base64
import codecs
import struct
from array import array
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from trailmill.llm.arrays import from_binary, lengths_to_offsets, chunk_text_batches
from trailmill.llm.corpus import WHITE_SPACE, get_block_bytes, select_texts
from trailmill.llm.span_memory import SpanCache, get_or_build_per_worker
from trailmill.llm.words import Words

# Standard pre-tokenisation: contractions, then words, numbers and symbols with an optional
# leading space.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Map byte b to U+0100 + b so that no piece contains whitespace or a control character.
_BYTE_CHARACTERS = "".join(chr(0x100 + byte) for byte in range(256))

# A pre-token only crosses the end of a word if that word ends in non-ASCII whitespace.
_MIXED_WHITE_SPACE = rf"(\x85|[^\PZ\x20])[{WHITE_SPACE}]"

_DECODED_ROWS = 256


def read_ranked_tokens(path: str) -> list[bytes]:
    """Read a file with one base64 token and its rank per line. Return the tokens in rank order."""
    lines = [
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    ]
    by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
    if sorted(by_rank) != list(range(len(lines))):
        raise ValueError(f"the ranks in {path} don't count up from 0")
    return [by_rank[rank] for rank in range(len(lines))]


class ByteBpe:
    """Byte-level BPE tokeniser for a vocabulary of ``tokens``, indexed by rank."""

    def __init__(self, spark: SparkSession, tokens: Sequence[bytes]):
        self._shared = spark.sparkContext.broadcast({"model": serialise_model(tokens)})

    def encode(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and token ``ids``, encoding each ``SPLIT_PATTERN`` match independently.

        There are no special tokens. Every input row produces an output row, including duplicates
        and rows with a null ``doc_id``. Null or empty text yields an empty array, text is never
        truncated, and other columns are ignored. Merges of equal rank are applied left to right.
        """
        return self._encoded(docs, and_decoded=False)

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Like ``encode``, but also decode the IDs to a binary ``decoded`` column in one pass."""
        return self._encoded(docs, and_decoded=True)

    def decode(self, ids: Column) -> Column:
        """Decode token IDs to bytes. Return null for a null array or any null or unknown ID."""

        @F.arrow_udf("binary")
        def decode_batch(id_lists: pa.Array) -> pa.Array:
            starts = range(0, len(id_lists), _DECODED_ROWS)
            return pa.concat_arrays(
                [self._spell(id_lists.slice(i, _DECODED_ROWS)) for i in starts]
            )

        return decode_batch(ids.cast("array<int>"))

    def _encoded(self, docs: DataFrame, and_decoded: bool) -> DataFrame:
        chunk_bytes = get_block_bytes(docs.sparkSession)

        def encode_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            cache = get_or_build_per_worker(
                self._shared, "memory", lambda: SpanCache(self._encode_spans)
            )
            for chunk in chunk_text_batches(batches, chunk_bytes):
                ids, offsets = from_binary(
                    cache.encode(*_split_into_spans(chunk["text"])), np.int32
                )
                id_lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)
                batch = pa.record_batch({"doc_id": chunk["doc_id"], "ids": id_lists})
                yield (
                    batch.append_column("decoded", self._spell(id_lists))
                    if and_decoded
                    else batch
                )

        schema = "doc_id long, ids array<int>" + (
            ", decoded binary" if and_decoded else ""
        )
        return select_texts(docs).mapInArrow(encode_partition, schema)

    def _processor(self) -> SentencePieceProcessor:
        build = partial(SentencePieceProcessor, model_proto=self._shared.value["model"])
        return get_or_build_per_worker(self._shared, "processor", build)

    def _ranks(self) -> dict[str, int]:
        def build() -> dict[str, int]:
            pieces = self._processor().id_to_piece(
                list(range(self._processor().unk_id()))
            )
            return {piece: rank for rank, piece in enumerate(pieces)}

        return get_or_build_per_worker(self._shared, "ranks", build)

    def _encode_spans(self, spans: list[bytes]) -> list[bytes]:
        split = regex.compile(SPLIT_PATTERN).findall
        ranks = self._ranks()
        pre_tokens = [split(span.decode()) for span in spans]
        distinct_pre_tokens = list(set(chain.from_iterable(pre_tokens)))
        pieces = [_as_piece(pre_token.encode()) for pre_token in distinct_pre_tokens]
        id_lists = self._processor().encode(pieces, num_threads=1)
        # A pre-token in the vocabulary maps to a single ID, even if no merge sequence produces it.
        packed_ids = {
            pre_token: array("i", [ranks[piece]] if piece in ranks else ids).tobytes()
            for pre_token, piece, ids in zip(distinct_pre_tokens, pieces, id_lists)
        }
        return [b"".join(map(packed_ids.get, parts)) for parts in pre_tokens]

    def _spell(self, id_lists: pa.ListArray) -> pa.Array:
        def build() -> pa.Array:
            char_to_byte = {
                ord(character): byte for byte, character in enumerate(_BYTE_CHARACTERS)
            }
            return pa.array(
                [
                    piece.translate(char_to_byte).encode("latin-1")
                    for piece in self._ranks()
                ]
            )

        vocab = get_or_build_per_worker(self._shared, "spellings", build)
        ids = id_lists.flatten()
        is_known = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(vocab)))
        tokens = vocab.take(pc.if_else(is_known, ids, None))
        offsets = pa.array(
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy()),
            pa.int32(),
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=id_lists.is_null()), b""
        )


def serialise_model(tokens: Sequence[bytes]) -> bytes:
    """Serialise a sentencepiece model whose piece IDs are the indices into ``tokens``."""
    if len({token for token in tokens if len(token) == 1}) < 256:
        raise ValueError("every byte must be a token")

    # Field numbers and enum values follow sentencepiece's published ModelProto schema.
    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return _encode_field(
            1,
            _encode_field(1, text.encode())
            + _encode_field(2, score)
            + _encode_field(3, piece_type),
        )

    normal, unknown, bpe = 1, 2, 2
    pieces = [
        encode_piece(_as_piece(token), -float(rank), normal)
        for rank, token in enumerate(tokens)
    ]
    trainer = _encode_field(3, bpe) + _encode_field(4, len(tokens) + 1)
    # Disable the dummy prefix, whitespace trimming and whitespace escaping.
    normaliser = (
        _encode_field(1, b"identity")
        + _encode_field(3, 0)
        + _encode_field(4, 0)
        + _encode_field(5, 0)
    )
    specs = _encode_field(2, trainer) + _encode_field(3, normaliser)
    return b"".join([*pieces, encode_piece("<unk>", 0.0, unknown), specs])


def _as_piece(token: bytes) -> str:
    return codecs.charmap_decode(token, "strict", _BYTE_CHARACTERS)[0]


def _split_into_spans(
    texts: pa.Array,
) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Split each text after every word, unless that could change its pre-tokenisation."""
    words = Words(texts)
    is_mixed = pc.match_substring_regex(texts, _MIXED_WHITE_SPACE).to_numpy(
        zero_copy_only=False
    )
    split_points = words.ends[~is_mixed[words.rows]]
    n_splits = np.where(is_mixed, 0, words.counts)
    offsets = lengths_to_offsets(n_splits)
    starts = np.insert(split_points, offsets[:-1], words.text_starts[:-1])
    ends = np.insert(split_points, offsets[1:], words.text_starts[1:] - 1)
    return words.data, starts, ends, lengths_to_offsets(n_splits + 1)


def _encode_field(number: int, value: int | float | bytes) -> bytes:
    """Encode one field of a protocol buffer message."""
    if isinstance(value, bytes):
        return _encode_varint(number << 3 | 2) + _encode_varint(len(value)) + value
    if isinstance(value, float):
        return _encode_varint(number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
