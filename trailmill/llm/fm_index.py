"""A compressed FM-index over one shard's passages, used to find duplicated word sequences.

The index is the Burrows-Wheeler transform of the passages (Ferragina and Manzini, "Opportunistic
Data Structures with Applications", FOCS 2000), stored in a wavelet tree that is laid out level by
level (Claude and Navarro, "The Wavelet Matrix", SPIRE 2012). It uses 1.5 * log2(vocabulary) bits
per word, and stores neither the text nor its suffix array.
"""

import numpy as np

from trailmill.llm.arrays import lengths_to_offsets, run_starts

SEPARATOR = 0


class _WaveletLevel:
    """One wavelet tree level: a bit vector with one bit per symbol and constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        padded = np.pad(bits, (0, 64 - len(bits) % 64))
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words)).astype(
            np.int32
        )
        self._n_zeros = len(bits) - self._ones_before[-1]

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map positions to the next level, among the symbols with the given bit at this level."""
        word_index = positions >> 6
        remaining_bits = self._words.take(word_index) >> (positions & 63).astype(
            np.uint8
        )
        ones_before = self._ones_before[1:].take(word_index) - np.bitwise_count(
            remaining_bits
        )
        return np.where(bits, self._n_zeros + ones_before, positions - ones_before)


class FMIndex:
    """Counts occurrences of word sequences in passages, each terminated by a ``SEPARATOR``."""

    def __init__(self, symbols: np.ndarray):
        self.size = len(symbols)
        self._levels = []
        bwt = symbols[_build_suffix_array(symbols) - 1]
        for level in range(int(symbols.max()).bit_length()):
            bits = (bwt & (1 << level)) != 0
            self._levels.append(_WaveletLevel(bits))
            bwt = np.concatenate([bwt.compress(~bits), bwt.compress(bits)])

    def prepend(self, symbols: np.ndarray, ranges: np.ndarray) -> np.ndarray:
        """Run one backward search step on each pattern's [start, end) suffix array range.

        The levels sort by least significant bit first, so after the last level the symbols are
        fully sorted and each position is already its suffix array row.
        """
        for bit_index, level in enumerate(self._levels):
            ranges = level.descend(ranges, (symbols & (1 << bit_index)) != 0)
        return ranges


def find_long_matches(
    index: FMIndex, symbols: np.ndarray, min_occurrences: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Match passages against an index and return the passage, start and end of each long match.

    The matching statistic at an end position is the length of the longest match ending there that
    occurs at least ``min_occurrences[passage]`` times. Matches of at least ``min_length`` words are
    returned. An end position is skipped if an earlier match or mismatch already resolves its last
    ``min_length`` words, so the intervals cover exactly the words of the matching windows.
    """
    ends = np.flatnonzero(symbols == SEPARATOR)
    offsets = np.append(0, ends[:-1] + 1)
    passages, starts = np.arange(len(ends)), ends
    full_range = np.array([[0], [index.size]], dtype=np.int32)
    ranges = np.repeat(full_range, len(ends), axis=1)
    matches = [np.empty((3, 0), dtype=np.int64)]
    while (is_active := ends - offsets[passages] >= min_length).any():
        passages = passages[is_active]
        starts = starts[is_active]
        ends = ends[is_active]
        ranges = index.prepend(symbols[starts - 1], ranges.compress(is_active, axis=1))
        should_stop = (ranges[1] - ranges[0] < min_occurrences[passages]) | (
            starts == offsets[passages]
        )

        is_long = should_stop & (ends - starts >= min_length)
        matches.append(np.stack([passages[is_long], starts[is_long], ends[is_long]]))
        ends = np.where(should_stop, np.minimum(ends, starts + min_length) - 1, ends)
        starts = np.where(should_stop, ends, starts - 1)
        ranges = np.where(should_stop, full_range, ranges)
    passages, starts, ends = np.concatenate(matches, axis=1)
    return passages, starts - offsets[passages], ends - offsets[passages]


def _build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, treating each separator as a distinct symbol."""
    size = len(symbols)
    suffixes = np.arange(size)
    ranks = np.empty(size, dtype=np.int64)
    tied_rows = np.arange(size)
    sort_keys = np.where(symbols == SEPARATOR, suffixes - size, symbols)
    prefix_length = 1
    while len(tied_rows):
        order = np.argsort(sort_keys, kind="stable")
        tied_suffixes = suffixes[tied_rows] = suffixes[tied_rows][order]
        group_starts = run_starts(sort_keys[order])
        group_sizes = np.diff(group_starts, append=len(tied_suffixes))
        tied_ranks = ranks[tied_suffixes] = np.repeat(
            tied_rows[group_starts], group_sizes
        )

        still_tied = np.repeat(group_sizes > 1, group_sizes)
        tied_rows = tied_rows[still_tied]
        sort_keys = (
            tied_ranks[still_tied] * size
            + ranks[tied_suffixes[still_tied] + prefix_length]
        )
        prefix_length *= 2
    return suffixes
