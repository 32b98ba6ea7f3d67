"""Cache span encodings so that each word is tokenized roughly once per worker."""

from collections.abc import Callable
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast

from trailmill.llm.words import factorize_spans

_MAX_CACHED_SPANS = 1 << 20
_MAX_CACHED_SPAN_BYTES = 48


def get_or_build_per_worker[T](
    cache: Broadcast, name: str, factory: Callable[[], T]
) -> T:
    """Build a value once per worker and cache it in a broadcast dict that persists across tasks."""
    if name not in cache.value:
        cache.value[name] = factory()
    return cache.value[name]


class SpanCache:
    """Cache of ``encode`` results, keyed by span bytes.

    On overflow, the oldest entries are kept, up to half the capacity, since they include the most
    frequent spans.
    """

    def __init__(
        self,
        encode: Callable[[list[bytes]], list[bytes]],
        capacity: int = _MAX_CACHED_SPANS,
    ):
        self._encode, self._capacity = encode, capacity
        self._known: dict[bytes, bytes] = {}

    def encode(
        self, data: bytes, starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
    ) -> list[bytes]:
        """Concatenate span encodings per text; text ``t`` has spans ``offsets[t]:offsets[t+1]``."""
        codes, spans = factorize_spans(data, starts, ends)
        encodings = list(map(self._known.get, spans))
        cache_misses = [
            code for code, encoding in enumerate(encodings) if encoding is None
        ]
        uncached_spans = spans[cache_misses].tolist()
        for code, span, encoding in zip(
            cache_misses, uncached_spans, self._encode(uncached_spans)
        ):
            encodings[code] = encoding
            if len(span) <= _MAX_CACHED_SPAN_BYTES:
                self._known[span] = encoding
        if len(self._known) > self._capacity:
            self._known = dict(islice(self._known.items(), self._capacity // 2))

        span_encodings = pa.array(encodings, pa.binary()).take(codes)
        by_text = pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), span_encodings
        )
        return pc.binary_join(by_text, b"").to_pylist()
