"""Test spelling groups against a brute-force pairwise comparison of words."""

import random
import re
from collections import Counter
from itertools import combinations, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.building import make_df
from tests.llm.corpora import (
    collect_multiset,
    documents,
    ascii_lowercase,
    make_mixed_rows,
)
from trailmill.llm.spelling import (
    group_spellings,
    find_one_edit_pairs,
    word_occurrences,
)
from trailmill.llm.word_automata import UNEDITED, Acceptor, compose


def are_near(word: str, other: str) -> bool:
    shorter, longer = sorted([word, other], key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(word, other)) == 1
    deletions = (longer[:n] + longer[n + 1 :] for n in range(len(longer)))
    return len(longer) == len(shorter) + 1 and shorter in deletions


def all_near_pairs(words) -> Counter:
    return Counter(
        frozenset(pair) for pair in combinations(words, 2) if are_near(*pair)
    )


def extract_alphabetic_words(text: str | None) -> list[str]:
    return re.findall("[a-z\xc0-\xff]+", ascii_lowercase(text))


def brute_force(words: list[str], min_length: int = 6, min_count: int = 5) -> Counter:
    counts = {
        w: n
        for w, n in Counter(words).items()
        if len(w) >= min_length and n >= min_count
    }
    neighbours = {
        word: [other for other in counts if are_near(word, other)] for word in counts
    }

    def find_parent(word: str) -> str | None:
        best = min(
            neighbours[word], key=lambda other: (-counts[other], other), default=word
        )
        return best if counts[best] >= 5 * counts[word] else None

    def find_root(word: str) -> str:
        return find_root(find_parent(word)) if find_parent(word) else word

    return Counter(
        (
            word,
            find_parent(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(find_parent(word)),
        )
        for word, n in counts.items()
    )


VOCABULARIES = st.sets(st.text("abé", max_size=5), min_size=1, max_size=40)


@settings(deadline=None)
@given(VOCABULARIES)
def test_acceptor_has_one_state_per_suffix_set(words):
    acceptor = Acceptor()
    acceptor.add(words)
    prefixes = {word[:end] for word in words for end in range(len(word) + 1)}
    suffix_sets = {
        frozenset(w[len(p) :] for w in words if w.startswith(p)) for p in prefixes
    }
    assert len(acceptor.arcs) == len(suffix_sets)


@settings(deadline=None)
@given(VOCABULARIES)
def test_composition_accepts_each_one_edit_pair_once(words):
    acceptor = Acceptor()
    initial_state = acceptor.add(words)
    accepted = compose(acceptor)(initial_state, UNEDITED, initial_state)
    assert Counter(map(frozenset, accepted)) == all_near_pairs(words)


@pytest.mark.parametrize("task_words", [60, 30_000])
def test_finds_each_pair_once_for_any_partition_size(spark, small_blocks, task_words):
    rng = random.Random(4)
    suffixes = [
        "".join(letters) for n in range(5) for letters in product("ab🙂", repeat=n)
    ]
    words = {*suffixes[:40], *[f"intercon{suffix}" for suffix in suffixes]}
    words |= {"".join(rng.choices("ab", k=rng.randint(5, 8))) for _ in range(80)}
    vocabulary_df = make_df(
        spark, "word string, n int", [(word, len(word)) for word in words]
    )
    actual = find_one_edit_pairs(vocabulary_df.coalesce(1), task_words).collect()
    assert Counter(
        frozenset([row.word, row.other]) for row in actual
    ) == all_near_pairs(words)
    assert all(
        (row.n, row.other_n) == (len(row.word), len(row.other)) for row in actual
    )


def test_groups_match_brute_force_with_chains_ties_and_edge_cases(spark, small_blocks):
    chain = {
        "Colour": 3125,
        "colours": 625,
        "coloursé": 125,
        "koloursé": 25,
        "kolorsé": 5,
    }
    tie = {
        "zzzzzb": 25,
        "zzzzza": 25,
        "zzzzzÉ": 5,
        "zzzzzd": 6,
        "zzzzz": 900,
        "zzzzze": 4,
    }
    very_long = {"y" * 300: 25, "y" * 299: 5}
    variant_texts = [f"{word}, " * n for word, n in (chain | tie | very_long).items()]
    rows = [*make_mixed_rows(10), *enumerate(variant_texts, 1000)]

    occurrences_df = word_occurrences(documents(spark, rows))
    actual = collect_multiset(
        group_spellings(occurrences_df.withColumn("n", occurrences_df.doc_id))
    )
    assert actual == brute_force(
        [word for _, text in rows for word in extract_alphabetic_words(text)]
    )
    assert ("kolorsé", "koloursé", "colour", 5, 1, 25) in actual
    assert ("zzzzzÉ", "zzzzza", "zzzzza", 5, 3, 25) in actual


def test_null_or_empty_input_returns_no_rows_and_invalid_ratio_raises(
    spark, small_blocks
):
    assert word_occurrences(documents(spark, [])).isEmpty()
    assert group_spellings(make_df(spark, "word string", [(None,)] * 9)).isEmpty()
    with pytest.raises(ValueError, match="circle"):
        group_spellings(make_df(spark, "word string", []), ratio=1)
