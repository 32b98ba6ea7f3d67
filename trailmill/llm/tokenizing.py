"""Encode texts as token ids on executors, using a vocabulary from the ``tokenizers`` library."""

import json
import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from trailmill.llm.arrays import from_binary
from trailmill.llm.span_memory import SpanCache, get_or_build_per_worker
from trailmill.llm.words import Words

# Config of a tokenizer that lowercases, drops whitespace, and splits letters from punctuation.
_CASELESS_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Latin-1 letters followed by optional punctuation.
_PLAIN_WORD_PATTERN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:;?]*)")

# Special tokens are matched, and combining accents composed, before lowercasing.
_CASE_SENSITIVE_CHAR_PATTERN = r"[<\x{300}-\x{36F}]"


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class DocumentTokenizer:
    """Encodes texts in full, appending ``end_id`` to each and adding no other special tokens.

    The vocabulary file is read once and broadcast, so executors don't need a local copy.
    """

    def __init__(self, spark: SparkSession, path: str, end_id: int):
        definition = Path(path).read_text(encoding="utf-8")
        max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        self.end_id = end_id
        self.dtype = np.dtype(np.uint16 if max_id < 2**16 else np.uint32)
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets of the text boundaries."""
        broadcast = self._shared
        type_code = self.dtype.char
        encode = get_or_build_per_worker(
            broadcast,
            "encoder",
            lambda: _build_encoder(broadcast.value["definition"], type_code),
        )
        end_token = array(type_code, [self.end_id]).tobytes()
        return from_binary([ids + end_token for ids in encode(texts)], self.dtype)


def _build_encoder(
    definition: str, type_code: str
) -> Callable[[pa.Array], list[bytes]]:
    """Return a function that encodes texts as packed token ids."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_text(text: str) -> bytes:
        return array(
            type_code, tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()

    if not _encodes_word_by_word(json.loads(definition)):
        return lambda texts: [encode_text(text) for text in texts.to_pylist()]

    # Normalise and pre-tokenise each character up front, so plain words can skip those steps.
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    tokenize = tokenizer.model.tokenize
    char_map = [
        "".join(part for part, _ in pre_tokenize(chr(code).lower()))
        for code in range(256)
    ]

    def encode_span(span: str) -> bytes:
        return array(
            type_code, [token.id for token in tokenize(span.translate(char_map))]
        ).tobytes()

    encode_punctuation = lru_cache(1024)(encode_span)

    def encode_word(word: str) -> bytes:
        match = _PLAIN_WORD_PATTERN.fullmatch(word)
        return (
            encode_span(match[1]) + encode_punctuation(match[2])
            if match
            else encode_text(word)
        )

    cache = SpanCache(lambda words: [encode_word(word.decode()) for word in words])
    return lambda texts: cache.encode(*_split_word_spans(texts))


def _split_word_spans(
    texts: pa.Array,
) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Split texts into words. Lowercase and detach a final period or comma for more cache hits."""
    is_case_sensitive = pc.match_substring_regex(texts, _CASE_SENSITIVE_CHAR_PATTERN)
    words = Words(pc.if_else(is_case_sensitive, texts, pc.ascii_lower(texts)))
    byte_values = np.frombuffer(words.data, dtype=np.uint8)
    last = byte_values[words.ends - 1]
    second_last = byte_values[words.ends - 2]
    split_indices = np.flatnonzero(
        ((last == ord(".")) | (last == ord(","))) & (second_last - ord("a") < 26)
    )
    starts = np.insert(words.starts, split_indices + 1, words.ends[split_indices] - 1)
    ends = np.insert(words.ends, split_indices, words.ends[split_indices] - 1)
    return (
        words.data,
        starts,
        ends,
        words.firsts + np.searchsorted(split_indices, words.firsts),
    )


def _encodes_word_by_word(definition: dict) -> bool:
    """Return whether encoding word by word, ignoring case, is guaranteed to give the same ids."""
    return (
        (definition["normalizer"] or {}).get("normalizers") == _CASELESS_NORMALISERS
        and (definition["pre_tokenizer"] or {}).get("pretokenizers")
        == _WORDWISE_PRE_TOKENIZERS
        and not definition["model"].get("dropout")
        and all(
            re.fullmatch(r"<\S+", token["content"])
            for token in definition["added_tokens"]
        )
    )
