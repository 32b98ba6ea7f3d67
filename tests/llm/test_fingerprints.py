"""Test consistent weighted sampling as an estimator of generalised Jaccard similarity."""

import math
import struct
from collections import Counter
from statistics import mean

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.building import make_df
from tests.llm.corpora import (
    collect_multiset,
    documents,
    make_mixed_rows,
    prose,
    split_into_words,
)
from trailmill.llm.fingerprints import compute_fingerprints, estimate_jaccard

# Pairs of word-count vectors. The first three pairs have the same words and differ only in weights.
WEIGHTS = [
    ([1] * 20, [4] * 20),
    ([60, 1, 1, 1], [1, 1, 1, 60]),
    ([300, *[1] * 100], [100, *[1] * 100]),
    ([2] * 30 + [0] * 10, [0] * 10 + [3] * 30),
    ([1, 0], [0, 1]),
]


def reference_fingerprint(text: str | None, n_samples: int) -> str:
    """Compute a weighted MinHash fingerprint by brute force, using the same hash as Spark."""

    def hash_uint64(value: int, seed: int = 42) -> int:
        return xxh64_intdigest(struct.pack("<Q", value), seed)

    def to_uniform(bits: int, shift: int, width: int) -> float:
        return ((bits >> shift) % 2**width + 0.5) / 2**width

    def compute_weighted_hash(word: str, weight: int, sample: int) -> float:
        bits = hash_uint64(xxh64_intdigest(word.encode(), 42) ^ sample)
        r = -math.log(to_uniform(bits, 0, 20) * to_uniform(bits, 20, 20))
        c = -math.log(to_uniform(bits, 40, 12) * to_uniform(bits, 52, 12))
        beta = to_uniform(hash_uint64(bits), 0, 32)
        return math.log(c) - r * (math.floor(math.log(weight) / r + beta) - beta + 1)

    weights = Counter(split_into_words((text or "").lower()))
    fingerprint = ""
    for sample in range(n_samples):
        weighted_hashes = [
            compute_weighted_hash(word, weight, sample)
            for word, weight in weights.items()
        ]
        digest = (
            xxh64_intdigest(struct.pack("<f", min(weighted_hashes)), 42)
            if weighted_hashes
            else 0
        )
        fingerprint += f"{digest >> 48:04X}"
    return fingerprint


def test_fingerprints_match_brute_force_reference(spark):
    rows = [
        *make_mixed_rows(20),
        *[(1000 + n, prose(n, 1 + n % 12)) for n in range(3000)],
    ]
    expected = Counter(
        (doc_id, reference_fingerprint(text, 16)) for doc_id, text in rows
    )
    assert (
        collect_multiset(compute_fingerprints(documents(spark, rows), n_samples=16))
        == expected
    )


def test_collision_rate_approximates_generalised_jaccard_similarity(spark):
    def make_text(counts: list[int], trial: int) -> str:
        return " ".join(
            f"t{trial}w{word} " * count for word, count in enumerate(counts)
        )

    rows = [
        (case, trial, side, make_text(counts, trial))
        for case, pair in enumerate(WEIGHTS)
        for trial in range(60)
        for side, counts in enumerate(pair)
    ]
    input_df = make_df(
        spark, "case int, trial int, side int, text string", rows
    ).coalesce(2)
    pairs = compute_fingerprints(input_df, ["case", "trial", "side"]).groupBy(
        "case", "trial"
    )
    estimates = pairs.agg(
        estimate_jaccard(F.min("fingerprint"), F.max("fingerprint"))
    ).collect()
    for case, pair in enumerate(WEIGHTS):
        expected = sum(map(min, *pair)) / sum(map(max, *pair))
        assert mean(row[2] for row in estimates if row.case == case) == pytest.approx(
            expected, abs=0.025
        )


def test_equal_bags_of_words_have_equal_fingerprints_on_edge_cases(spark):
    rows = [
        *make_mixed_rows(),
        (801, prose(800, 20_000)),
        (802, prose(800, 20_000) + " end" * 9_000),
    ]
    result_rows = compute_fingerprints(documents(spark, rows), n_samples=16).collect()
    assert Counter(row.doc_id for row in result_rows) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert {len(row.fingerprint) for row in result_rows} == {16 * 4}
    fingerprints = dict(result_rows)
    assert (
        fingerprints[900]
        == fingerprints[901]
        == fingerprints[902]
        != fingerprints[903]
        == fingerprints[904]
    )
    assert fingerprints[800] == fingerprints[801] != fingerprints[802]


def test_empty_input_returns_no_rows_and_plan_has_no_python_udfs(spark):
    assert compute_fingerprints(documents(spark, []), n_samples=2).isEmpty()
    plan = compute_fingerprints(
        documents(spark, [(1, "a")]), n_samples=2
    )._jdf.queryExecution()
    assert "Python" not in plan.executedPlan().toString()
