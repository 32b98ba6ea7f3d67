"""A minimal word acceptor, a single-edit transducer, and their composition.

Composing acceptor, transducer and acceptor yields exactly the word pairs at edit distance one
(Mohri, "Edit-Distance of Weighted Automata", 2003). The composition is built lazily from an initial
state. Words with common suffixes share states, so the results for each state are memoized.
"""

from collections.abc import Callable, Collection, Iterable
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

# Transducer states. Each character is also a state, meaning that character was just deleted.
UNEDITED, EDITED = "unedited", "edited"

_MAX_CACHED_STATES = 1 << 18


class Acceptor:
    """A minimal acyclic automaton with one initial state per word set.

    States are built bottom-up from the suffixes and deduplicated through a register
    (Daciuk et al., "Incremental Construction of Minimal Acyclic Finite-State Automata", 2000).
    """

    def __init__(self):
        self.arcs: list[dict[str, int]] = []
        self.is_final: list[bool] = []
        self._register: dict[tuple, int] = {}

    def add(self, words: Iterable[str]) -> int:
        """Add a word set and return the initial state that accepts exactly those words."""
        return self._state_of(sorted(words))

    def _state_of(self, suffixes: list[str]) -> int:
        arcs = {
            char: self._state_of([suffix[1:] for suffix in group])
            for char, group in groupby(filter(None, suffixes), itemgetter(0))
        }
        is_final = suffixes[:1] == [""]
        state = self._register.setdefault((is_final, *arcs.items()), len(self.arcs))
        if state == len(self.arcs):
            self.arcs.append(arcs)
            self.is_final.append(is_final)
        return state


def one_edit_arcs(
    state: str, in_char: str, alphabet: Collection[str]
) -> list[tuple[str, str]]:
    """Return the transducer's arcs for an input character as (output, next state) pairs.

    An edit either deletes the last character of a repeated run or substitutes a smaller character.
    Any other edit is equivalent or inverse to one of these, so each word pair at edit distance one
    has exactly one path.
    """
    arcs = []
    if in_char in alphabet and state != in_char:
        arcs.append((in_char, UNEDITED if state == UNEDITED else EDITED))
    if state == UNEDITED:
        arcs.append(("", in_char))
        arcs += [(out_char, EDITED) for out_char in alphabet if out_char < in_char]
    return arcs


def compose(
    acceptor: Acceptor,
) -> Callable[[int, str, int], tuple[tuple[str, str], ...]]:
    """Return a memoized function mapping a composed state to the word pairs accepted from it."""
    arcs, is_final = acceptor.arcs, acceptor.is_final

    @lru_cache(_MAX_CACHED_STATES)
    def get_accepted_pairs(
        left: int, edit_state: str, right: int
    ) -> tuple[tuple[str, str], ...]:
        pairs = (
            [("", "")]
            if edit_state != UNEDITED and is_final[left] and is_final[right]
            else []
        )
        for in_char, next_left in arcs[left].items():
            for out_char, next_edit_state in one_edit_arcs(
                edit_state, in_char, arcs[right]
            ):
                next_right = arcs[right][out_char] if out_char else right
                for in_suffix, out_suffix in get_accepted_pairs(
                    next_left, next_edit_state, next_right
                ):
                    pairs.append((in_char + in_suffix, out_char + out_suffix))
        return tuple(pairs)

    return get_accepted_pairs
