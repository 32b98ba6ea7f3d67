"""Test the sharded n-gram automaton against a per-token implementation of the smoothing formula."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    HASH_COLLISION_WORDS,
    documents,
    edited,
    ascii_lowercase,
    make_mixed_rows,
    prose,
    split_into_words,
)
from trailmill.llm.exchange import Exchange
from trailmill.llm.language_model import (
    score_texts,
    train_and_score,
    train_language_model,
)
from trailmill.llm.parcels import unpack_keyed

END = None


class ReferenceModel:
    def __init__(self, texts: list, order: int):
        self.order = order
        self.counts = Counter()
        self.seen = Counter()
        self.arcs = Counter()
        for text in texts:
            for ngram in self.grams(text):
                self.counts.update(ngram[start:] for start in range(len(ngram)))
        for ngram, count in self.counts.items():
            self.seen[ngram[:-1]] += count
            self.arcs[ngram[:-1]] += 1
        self.n_seen = Counter(
            (len(ngram), count) for ngram, count in self.counts.items()
        )

    def grams(self, text: str | None) -> list[tuple]:
        tokens = (END, *split_into_words(ascii_lowercase(text)), END)
        return [
            tokens[max(0, end - self.order) : end] for end in range(2, len(tokens) + 1)
        ]

    def probability(self, ngram: tuple) -> float:
        if len(ngram) == 1:
            return (self.counts[ngram] + 1) / (self.seen[()] + self.arcs[()] + 1)
        context_count = self.seen[ngram[:-1]]
        backoff_prob = self.probability(ngram[1:])
        if not context_count:
            return backoff_prob
        n_singletons = self.n_seen[len(ngram), 1]
        n_doubletons = self.n_seen[len(ngram), 2]
        discount = (n_singletons + 1) / (n_singletons + 2 * n_doubletons + 2)
        backoff_mass = discount * self.arcs[ngram[:-1]]
        return (
            max(self.counts[ngram] - discount, 0) + backoff_mass * backoff_prob
        ) / context_count

    def row(self, doc_id: int | None, text: str | None) -> tuple:
        ngrams = self.grams(text)
        return (
            doc_id,
            len(ngrams),
            sum(ngram[-1:] in self.counts for ngram in ngrams),
            self.seen[()],
            sum(math.log10(self.probability(ngram[-1:])) for ngram in ngrams),
            sum(math.log10(self.probability(ngram)) for ngram in ngrams),
        )


def sort_score_rows(rows) -> list:
    return sorted(map(tuple, rows), key=lambda row: (str(row[:4]), round(row[4], 6)))


def assert_scores(scores_df, reference: ReferenceModel, rows: list) -> None:
    expected = sort_score_rows(reference.row(*row) for row in rows)
    for actual_row, expected_row in zip(
        sort_score_rows(scores_df.collect()), expected, strict=True
    ):
        assert actual_row[:4] == expected_row[:4]
        assert actual_row[4:] == pytest.approx(expected_row[4:], rel=1e-9)


def assert_matches_reference_model(
    spark, training_rows: list, rows: list, order: int, n_passes: int
) -> int:
    """Train a model, check its sizes and scores against the reference, and return its shard count."""
    model = train_language_model(documents(spark, training_rows), order)
    reference = ReferenceModel([text for _, text in training_rows], order)
    assert dict(enumerate(model.sizes, 1)) == Counter(map(len, reference.counts))

    assert_scores(score_texts(documents(spark, rows), model, n_passes), reference, rows)
    return model.n_shards


@pytest.mark.parametrize("order, n_passes", [(2, 2), (4, 1)])
def test_scores_match_reference_model(spark, relayed, order, n_passes):
    training_rows = make_mixed_rows() + [
        (n, edited(prose(7, 54), n, 2)) for n in range(100, 130)
    ]
    held_out_rows = [
        (200, prose(200, 300)),
        (201, "never seen words"),
        (202, edited(prose(7, 54), 0, 5)),
    ]
    assert (
        assert_matches_reference_model(
            spark, training_rows, training_rows + held_out_rows, order, n_passes
        )
        > 4
    )


def test_single_shard_model_scores_larger_corpus(spark, small_blocks):
    training_rows = [(1, prose(1, 200)), (2, HASH_COLLISION_WORDS[0])]
    assert (
        assert_matches_reference_model(
            spark, training_rows, make_mixed_rows(), order=3, n_passes=1
        )
        == 1
    )


@pytest.mark.parametrize("order, remainders", [(3, [0, 1]), (1, [])])
def test_train_and_score_matches_reference_model(
    spark, small_blocks, order, remainders
):
    rows = [*make_mixed_rows(), (None, "a null id makes the condition null")]
    training_texts = [
        text for doc_id, text in rows if doc_id is not None and doc_id % 3 in remainders
    ]
    is_training = F.pmod("doc_id", F.lit(3)).isin(remainders)
    scores_df = train_and_score(documents(spark, rows), is_training, order, n_passes=1)
    assert_scores(scores_df, ReferenceModel(training_texts, order), rows)


def test_scores_training_texts_with_multi_hop_exchange(spark, relayed):
    rows = [
        *make_mixed_rows(),
        (None, "a null id"),
        (2, None),
        (2, ""),
        *[(4, prose(4, 40))] * 2,
    ]
    training_texts = [
        text for doc_id, text in rows if doc_id is not None and doc_id % 2 == 0
    ]
    scores_df = train_and_score(
        documents(spark, rows), F.col("doc_id") % 2 == 0, n_passes=2
    )
    assert_scores(scores_df, ReferenceModel(training_texts, 3), rows)


@pytest.mark.parametrize("training", [["a b a b c", "b a", "b a", None], [None, ""]])
def test_only_held_out_ngrams_are_reshuffled(spark, monkeypatch, training):
    original_deliver, payloads = Exchange.deliver, []

    def capture_and_deliver(exchange, messages_df):
        payloads.extend(row.records for row in messages_df.collect())
        return original_deliver(exchange, messages_df)

    monkeypatch.setattr(Exchange, "deliver", capture_and_deliver)
    rows = [*enumerate(training), (None, "a b d")]
    reference = ReferenceModel(training, 3)
    assert_scores(
        train_and_score(documents(spark, rows), F.col("doc_id") >= 0), reference, rows
    )

    n_sent = sum(unpack_keyed([payload])[1][-1] for payload in payloads)
    lookup_ngrams = {(), *ReferenceModel(["a b d"], 3).counts}
    assert n_sent == len(reference.counts) + len(lookup_ngrams)


def test_model_is_read_without_shuffle(spark, small_blocks):
    model = train_language_model(documents(spark, make_mixed_rows()), order=2)
    plan = model.states.groupBy("address").count()._jdf.queryExecution().executedPlan()
    assert "Exchange" not in plan.toString()


def test_reference_probabilities_sum_to_one():
    reference = ReferenceModel(["a b a b c", "a b c", "b a", ""], 3)
    for context in [(END,), (END, "a"), ("a", "b"), ("c", "a"), ("x", "y")]:
        total = sum(
            reference.probability((*context, word))
            for word in ["a", "b", "c", END, "other"]
        )
        assert total == pytest.approx(1)


def test_empty_tables(spark, small_blocks):
    model = train_language_model(documents(spark, []), order=3)
    assert score_texts(documents(spark, []), model).isEmpty()
    assert tuple(score_texts(documents(spark, [(1, "a b")]), model).first()) == (
        1,
        3,
        0,
        0,
        0,
        0,
    )
