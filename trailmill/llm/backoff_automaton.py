"""A smoothed n-gram model as a weighted automaton with failure arcs.

Every n-gram is a state. Its single incoming arc starts at its history, consumes its last token, and
has weight log10 P(token | history). A state with no arc for the next token backs off to its suffix
(the n-gram without its first token) and adds its backoff weight (Allauzen, Mohri and Roark,
"Generalized Algorithms for Constructing Statistical Language Models", ACL 2003).
"""

from typing import NamedTuple

import numpy as np

from trailmill.llm.arrays import DistinctHashes
from trailmill.llm.words import extend

# Hashes of the empty n-gram and the end-of-text token, which is also the next text's history.
EMPTY_NGRAM = np.uint64(0)
END = np.uint64(0x2545F4914F6CDD1D)

# The state of the empty n-gram, also used for any n-gram that is not in the model.
_ROOT = 0

_MAX_LANES = 2048


class SmoothingParams(NamedTuple):
    """Global smoothing parameters: training token count, vocabulary size and discounts.

    ``discounts`` has one entry per n-gram length, from 2 up to the model's order.
    """

    n_tokens: int
    n_types: int
    discounts: tuple[float, ...]


def n_grams(tokens: np.ndarray, order: int) -> np.ndarray:
    """Return a matrix whose row n - 1 holds the hash of the n-gram ending at each token.

    ``tokens`` is a stream of ``END``-terminated texts. An entry is ``EMPTY_NGRAM`` if the n-gram
    would start before the previous text's end token.
    """
    return list_reachable_ngrams(tokens, order)[1:].reshape(order, -1)


def list_reachable_ngrams(tokens: np.ndarray, order: int) -> np.ndarray:
    """Return the empty n-gram followed by the stream's ``n_grams`` in row-major order."""
    flat_ngrams = np.empty(1 + order * len(tokens), dtype=np.uint64)
    ngrams = flat_ngrams[1:].reshape(order, -1)
    flat_ngrams[0], ngrams[0] = EMPTY_NGRAM, tokens
    for row in range(1, order):
        histories = np.roll(ngrams[row - 1], 1)
        ngrams[row] = extend(histories, tokens)
        if row > 1:
            ngrams[row, (histories == EMPTY_NGRAM) | np.roll(tokens == END, 1)] = (
                EMPTY_NGRAM
            )
    return flat_ngrams


class BackoffAutomaton:
    """The subset of an n-gram model that is reachable from a token stream.

    For each distinct n-gram from ``list_reachable_ngrams``, ``counts`` holds its training frequency
    and ``n_arcs`` the number of distinct tokens that follow it in training. An n-gram's history and
    suffix can't be recovered from its hash, so they come from its first occurrence in the stream.

    States are numbered by length, then by first occurrence, so memory access is nearly sequential.
    """

    def __init__(
        self,
        ngrams: DistinctHashes,
        counts: np.ndarray,
        n_arcs: np.ndarray,
        smoothing: SmoothingParams,
    ):
        order = len(smoothing.discounts) + 1
        first_indices, ngram_states = _number_states(ngrams.firsts, counts > 0)
        # ``_targets[n, i]`` is the target of the arc that consumes token i from a state of length n.
        self._targets = ngrams.spread(ngram_states)[1:].reshape(order, -1)
        n_positions = self._targets.shape[1]
        n_states = len(first_indices)
        state_offsets = np.searchsorted(
            first_indices, 1 + n_positions * np.arange(order + 1)
        )
        lengths = np.arange(order + 1, dtype=np.min_scalar_type(order))
        self._lengths = np.repeat(lengths, np.diff(state_offsets, prepend=0))

        state_counts = np.zeros(n_states)
        arc_counts = np.zeros(n_states)
        state_counts[ngram_states], arc_counts[ngram_states] = counts, n_arcs
        # The empty n-gram has count 0, so the root's self-loop scores out-of-vocabulary words.
        probability = (state_counts + 1) / (smoothing.n_tokens + smoothing.n_types + 1)
        backoff = np.ones(n_states)
        has_arcs = arc_counts > 0
        self._failure_targets = np.full(n_states, _ROOT, dtype=ngram_states.dtype)
        for row, discount in enumerate(smoothing.discounts, 1):
            contexts, states = (
                slice(*state_offsets[n : n + 2]) for n in (row - 1, row)
            )
            reserved_mass = discount * arc_counts[contexts]
            np.divide(
                reserved_mass,
                state_counts[contexts],
                out=backoff[contexts],
                where=has_arcs[contexts],
            )
            positions = first_indices[states] - (1 + row * n_positions)
            history, suffix = (
                self._targets[row - 1].take(positions - lag) for lag in (1, 0)
            )
            probability[states] = (state_counts[states] - discount) / state_counts[
                history
            ]
            probability[states] += backoff[history] * probability[suffix]
            self._failure_targets[states] = suffix

        self._arc_weights = np.log10(probability, out=probability)
        self._failure_weights = np.log10(backoff, out=backoff)
        self._has_arcs = has_arcs

    def without_context(self) -> tuple[np.ndarray, np.ndarray]:
        """Return an in-vocabulary mask and the unigram log10 probability of each token."""
        return self._targets[0] != _ROOT, self._arc_weights[self._targets[0]]

    def walk(self) -> np.ndarray:
        """Traverse the stream and return the log10 probability of each token given its history.

        The stream is split into lanes that advance in lockstep. A state depends only on the last
        few tokens, so each lane initialises its state by consuming the tokens just before it. The
        first lane wraps around to the end of the stream, which finishes with an end token.
        """
        order, n_positions = self._targets.shape
        # An odd lane length avoids CPU cache conflicts between lanes.
        lane_length = -(-n_positions // _MAX_LANES) | 1
        starts = np.arange(0, n_positions, lane_length)
        states = np.full(len(starts), _ROOT)
        steps = range(1 - order, lane_length)
        weights = [
            self._advance(states, (starts + step) % n_positions) for step in steps
        ]
        return np.array(weights[order - 1 :]).T.ravel()[:n_positions]

    def _advance(self, states: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Consume one token per lane, updating ``states`` in place. Return the summed weights."""
        weights = np.zeros(len(states))
        active_lanes = np.arange(len(states))
        while len(active_lanes):
            current = states[active_lanes]
            target = self._targets[
                self._lengths[current], positions[active_lanes]
            ].astype(np.int64)
            consumed = (target != _ROOT) | (current == _ROOT)
            step_weights = np.where(
                consumed, self._arc_weights[target], self._failure_weights[current]
            )
            weights[active_lanes] += step_weights
            # A state with no outgoing arcs backs off at no cost, so follow its failure arc now.
            reached = np.where(consumed, target, current)
            skip_backoff = consumed & self._has_arcs[target]
            states[active_lanes] = np.where(
                skip_backoff, reached, self._failure_targets[reached]
            )
            active_lanes = active_lanes[~consumed]
        return weights


def _number_states(
    first_indices: np.ndarray, is_known: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of the root and of each known n-gram, and every n-gram's state ID."""
    known_indices = np.where(is_known, first_indices, _ROOT)
    is_state = np.zeros(known_indices.max() + 1, dtype=bool)
    is_state[known_indices] = True
    state_numbers = np.cumsum(is_state, dtype=np.min_scalar_type(len(is_state)))
    return np.flatnonzero(is_state), state_numbers.take(known_indices) - 1
