"""Tests that words are distinguished by their bytes or by unpredictable keyed hashes."""

import pyarrow as pa

from tests.llm.corpora import HASH_COLLISION_WORDS, prose
from trailmill.llm.span_memory import SpanCache
from trailmill.llm.words import Words, new_hash_key


def test_hashes_depend_on_key_and_every_byte():
    words = Words(
        pa.array([" ".join([*HASH_COLLISION_WORDS, "a", "a\x00", "a\x00b", "a"])])
    )
    (codes, first_hashes), (_, second_hashes) = (
        words.vocabulary(new_hash_key()) for _ in range(2)
    )
    assert codes.tolist() == [0, 1, 2, 3, 4, 2]
    assert len({*first_hashes, *second_hashes}) == 10


def test_full_cache_evicts_entries_and_returns_correct_encodings():
    cache_misses = []

    def encode(spans: list[bytes]) -> list[bytes]:
        cache_misses.extend(spans)
        return [span[::-1] for span in spans]

    cache = SpanCache(encode, capacity=40)
    for text in [
        f"common {text}"
        for text in [*HASH_COLLISION_WORDS, *map(prose, range(9), [50] * 9)]
    ]:
        words = Words(pa.array([text]))
        actual = cache.encode(words.data, words.starts, words.ends, words.firsts)
        assert actual == [b"".join(word[::-1] for word in text.encode().split())]
    assert (
        cache_misses.count(b"common") == 1 < len(cache_misses) - len(set(cache_misses))
    )
