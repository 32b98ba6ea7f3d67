"""Vectorized tokenization and word hashing for a batch of texts.

Words are split on ASCII whitespace. Within a batch, they are compared by their bytes. Across
batches, they are identified by their SipHash under a secret key generated per job, so even
adversarial input can't make two words or n-grams collide with probability above 2**-64.
"""

import secrets
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa


def new_hash_key() -> str:
    """Generate a random 16-character hash key for one job or model."""
    return secrets.token_urlsafe(12)


def extend(ngram_hash: np.ndarray, word_hash: np.ndarray) -> np.ndarray:
    """Extend an n-gram hash by one word. Extending the empty n-gram (0) gives the word's hash."""
    return (ngram_hash ^ (ngram_hash >> 29)) * 0x9E3779B97F4A7C15 + word_hash


def factorize_spans(
    data: bytes, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode consecutive byte spans; return a code per span and the unique values."""
    offsets = np.append(np.column_stack([starts, ends]), len(data)).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    spans_and_gaps = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
    encoded = spans_and_gaps.take(
        np.arange(0, len(spans_and_gaps), 2)
    ).dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary.to_numpy(zero_copy_only=False)


class Words:
    """The words in a batch of texts, indexed consecutively. Null texts are treated as empty.

    Word i is ``data[starts[i]:ends[i]]``, and text t has the words from ``firsts[t]`` up to
    ``firsts[t + 1]``. In ``data``, text t begins at ``text_starts[t]`` and is followed by a space.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        encoded = texts.fill_null("").cast(pa.binary()).to_pylist()
        self.data = b" ".join([*encoded, b" " * 8])
        self.text_starts = np.cumsum([0, *(len(text) + 1 for text in encoded)])
        raw_bytes = np.frombuffer(self.data, dtype=np.uint8)
        offsets = np.flatnonzero(
            np.diff((raw_bytes != 32) & (raw_bytes - 9 > 4), prepend=False)
        )
        self.starts = offsets[0::2].astype(np.int32)
        self.ends = offsets[1::2].astype(np.int32)
        self.firsts = np.searchsorted(self.starts, self.text_starts.astype(np.int32))
        self.counts = np.diff(self.firsts)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def rows(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word (inclusive) to the end of its text."""
        text_ends = np.repeat(self.firsts[1:].astype(np.int32), self.counts)
        return text_ends - np.arange(len(self), dtype=np.int32)

    def vocabulary(self, hash_key: str) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's dictionary code and the word hashes indexed by code."""
        codes, unique_words = factorize_spans(self.data, self.starts, self.ends)
        return codes, pd.util.hash_array(
            unique_words, hash_key=hash_key, categorize=False
        )

    def shingle_starts(self, n: int) -> np.ndarray:
        """Return the start index of each n-word shingle. A shorter text forms a single shingle."""
        is_start = self.remaining >= n
        is_start[self.firsts[:-1][self.counts > 0]] = True
        return np.flatnonzero(is_start)

    def shingles(self, n: int, hash_key: str) -> np.ndarray:
        """Hash the shingle at each index in ``shingle_starts``."""
        codes, vocab_hashes = self.vocabulary(hash_key)
        hashes = vocab_hashes[codes]
        ngrams = hashes.copy()
        for k in range(1, n):
            np.copyto(
                ngrams[:-k],
                extend(ngrams[:-k], hashes[k:]),
                where=self.remaining[:-k] > k,
            )
        return ngrams[self.shingle_starts(n)]
