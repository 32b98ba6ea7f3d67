"""Test substring deduplication against a brute-force count of sliding windows."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    documents,
    edited,
    make_mixed_rows,
    prose,
    split_into_words,
)
from trailmill.llm.fm_index import SEPARATOR, FMIndex, find_long_matches
from trailmill.llm.repeats import remove_repeats


def find_repeated_positions(texts: list[list], window: int) -> list[set[int]]:
    def make_ngrams(words: list) -> list[tuple]:
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    counts = Counter(ngram for words in texts for ngram in make_ngrams(words))
    starts = [
        [n for n, ngram in enumerate(make_ngrams(words)) if counts[ngram] > 1]
        for words in texts
    ]
    return [
        {start + n for start in doc_starts for n in range(window)}
        for doc_starts in starts
    ]


def assert_matches_brute_force(spark, rows: list[tuple], window: int) -> None:
    texts = [split_into_words(text) for _, text in rows]
    expected = Counter(
        (
            doc_id,
            len(words),
            len(removed),
            tuple(w for n, w in enumerate(words) if n not in removed),
        )
        for (doc_id, _), words, removed in zip(
            rows, texts, find_repeated_positions(texts, window)
        )
    )
    actual = remove_repeats(documents(spark, rows), window).collect()
    assert expected == Counter(
        (row.doc_id, row.n_words, row.n_removed, tuple(split_into_words(row.text)))
        for row in actual
    )


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(1, 3), min_size=1), min_size=1), st.integers(1, 6))
def test_backward_search_finds_exactly_the_repeated_windows(passages, window):
    symbols = np.array(
        [symbol for passage in passages for symbol in (*passage, SEPARATOR)]
    )
    matches = find_long_matches(
        FMIndex(symbols), symbols, np.full(len(passages), 2), window
    )
    actual = [set() for _ in passages]
    for passage, start, end in zip(*matches):
        actual[passage].update(range(start, end))
    assert actual == find_repeated_positions(passages, window)


@pytest.mark.parametrize("window", [4, 35])
def test_removes_exactly_the_words_in_repeated_windows(spark, relayed, window):
    shared_passages = [
        f"{prose(seed, 30)}\n{prose(length, length)}  {prose(-seed, seed % 3 * 9)}"
        for length in (33, 34, 35, 36, 200)
        for seed in range(length * 10, length * 10 + 3)
    ]
    near_duplicates = [edited(prose(60, 150), seed, 3) for seed in range(60)]
    intra_doc_repeats = [
        "la " * 500,
        "tick tock " * 18,
        "tick tack " * 19,
        f"{prose(9, 40)} x {prose(9, 40)}",
    ]
    texts = shared_passages + near_duplicates + intra_doc_repeats + [prose(61, 80)] * 40
    assert_matches_brute_force(
        spark, [*make_mixed_rows(), *enumerate(texts, 1000)], window
    )


def test_handles_skewed_anchor_with_many_distinct_passages(spark, small_blocks):
    rng = random.Random(8)
    texts = [" ".join(rng.choices("01", k=150)) for _ in range(400)]
    assert_matches_brute_force(spark, list(enumerate(texts)), 24)


def test_preserves_remaining_text_and_other_columns(spark, small_blocks):
    rows = [
        (1, " Start\n\na b\tc  end\n"),
        (2, "a b c"),
        (3, None),
        (4, " \n"),
        (5, "A  b c\n"),
    ]
    docs = documents(spark, rows)
    cleaned_df = remove_repeats(docs.withColumn("n_words", docs.text), window=3)
    assert cleaned_df.columns == [*docs.columns, "n_words", "n_removed", "removed"]
    actual = sorted(cleaned_df.collect())
    assert [row.text for row in actual] == [
        " Start\n\nend\n",
        "",
        None,
        " \n",
        "A  b c\n",
    ]
    assert [row.removed for row in actual] == [[(1, 4)], [(0, 3)], [], [], []]
    assert {(row.block, row.row, row.lang) for row in actual} == {
        ("block", "row", None)
    }


def test_empty_input_returns_no_rows(spark, small_blocks):
    assert remove_repeats(documents(spark, [])).isEmpty()
