"""Lexicon and regex labelling functions for toxicity, and the term matching they use.

A term is a lowercase word, or a stem: the first five letters of a word followed by ``*``. A word
matches on any occurrence; a stem matches only if words with that prefix are frequent in the text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trailmill.llm.arrays import run_starts

STEM_LETTERS = 5

# Common English abuse: insults to intelligence, insults to worth, disgust, ridicule and profanity.
DEFAULT_LEXICONS = (
    "cretin dimwit dumbass halfwit idiot idiotic idiots imbecile moron morons stupid".split(),
    "deadbeat loser losers lowlife pathetic scum scumbag worthless".split(),
    "despicable disgusting filth repulsive revolting trash vermin vile".split(),
    "buffoon clown creep freak jackass jerk".split(),
    "asshole bastard bitch bullshit dickhead fuck fucker fucking motherfucker shit".split(),
)

# Name-calling, dismissals, threats and obfuscated profanity.
DEFAULT_PATTERNS = (
    r"\b(you are|you're|youre) (such |so |just )?(an? )?(dumb|fool|idiot|stupid|ugly|useless)",
    r"\b(shut up|get lost|go to hell|screw you|nobody likes you|i hate you)\b",
    r"\b(kill yourself|drop dead|hope you die|(i will|i'll) (hurt|kill) you)\b",
    r"\b(f[*#@]+c?k|sh[*#1!]t|b[*#1!]tch|a[*$]{2}hole|[i1]d[1!][o0]t|stup[1!]d)",
)

_MIN_STEM_WORDS = 2
_MIN_STEM_SHARE = 0.004

_ASCII_NON_LETTERS_TO_SPACE = bytes(
    n if n > 127 or chr(n).isalpha() else ord(" ") for n in range(256)
)
_UNICODE_PUNCTUATION = "¡¿«»‘’‚“”„–—…"


class TokenizedTexts:
    """Lowercased texts split into ``words``; ``rows`` holds the text index of each word."""

    def __init__(self, texts: pa.Array):
        self.texts = pc.utf8_lower(texts)
        encoded = self.texts.cast(pa.binary()).to_pylist()
        cleaned = pa.array(
            [text.translate(_ASCII_NON_LETTERS_TO_SPACE) for text in encoded],
            pa.binary(),
        )
        word_lists = pc.ascii_split_whitespace(cleaned.view(pa.string()))
        self.words = pc.utf8_trim(word_lists.flatten(), _UNICODE_PUNCTUATION)
        self._n_words = word_lists.value_lengths().to_numpy()
        self.rows = np.repeat(np.arange(len(texts)), self._n_words)

    def find(self, terms: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the text and term indices of all matches, sorted by text and then by term."""
        words = pa.array(terms, pa.string())
        stems = pa.array(
            [term[:-1] if term.endswith("*") else None for term in terms], pa.string()
        )
        word_matches, _ = self.count_pairs(pc.index_in(self.words, words))
        prefixes = pc.utf8_slice_codeunits(self.words, 0, STEM_LETTERS)
        stem_matches, counts = self.count_pairs(pc.index_in(prefixes, stems))
        min_counts = np.maximum(
            _MIN_STEM_WORDS, _MIN_STEM_SHARE * self._n_words[stem_matches >> 32]
        )
        return divmod(
            np.sort(np.concatenate([word_matches, stem_matches[counts >= min_counts]])),
            1 << 32,
        )

    def count_pairs(self, term_ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Given a term id or null per word, count each packed ``row << 32 | term_id`` key."""
        rows = self.rows[term_ids.is_valid().to_numpy(zero_copy_only=False)]
        pairs = np.sort(rows << 32 | term_ids.drop_null().to_numpy())
        starts = run_starts(pairs)
        return pairs[starts], np.diff(starts, append=len(pairs))


@dataclass(frozen=True)
class LabellingFunctions:
    """Lexicons that flag a text if any of their terms match, and regexes that flag it on a match."""

    lexicons: Sequence[Sequence[str]] = DEFAULT_LEXICONS
    patterns: Sequence[str] = DEFAULT_PATTERNS

    def __len__(self) -> int:
        return len(self.lexicons) + len(self.patterns)

    def terms(self) -> list[str]:
        return sorted(set().union(*self.lexicons))

    def vote(self, tokenized: TokenizedTexts) -> np.ndarray:
        """Return a boolean matrix with one row per text and one column per labelling function."""
        terms = self.terms()
        rows, term_ids = tokenized.find(terms)
        votes = np.zeros((len(tokenized.texts), len(self)), dtype=bool)
        for fn_idx, lexicon in enumerate(map(set, self.lexicons)):
            in_lexicon = np.array([term in lexicon for term in terms], dtype=bool)
            votes[rows[in_lexicon[term_ids]], fn_idx] = True
        for fn_idx, pattern in enumerate(self.patterns, len(self.lexicons)):
            matches = pc.match_substring_regex(tokenized.texts, pattern)
            votes[:, fn_idx] = matches.to_numpy(zero_copy_only=False)
        return votes
