"""Test the threshold-based top-k search against brute-force pairwise inner products."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.building import make_df
from trailmill.llm.top_k import quantize, score_candidate_pairs, top_k_inner_products


def make_vectors_df(spark, rows):
    df = make_df(spark, "vec_id long, vector array<long>", rows).coalesce(1)
    return df.withColumns({"score": F.lit("extra"), "block": F.lit(None).cast("int")})


def brute_force(queries: dict, candidates: dict, k: int) -> list[tuple]:
    results = []
    for query_id, query in queries.items():
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates.items()
            if vec_id != query_id
        ]
        top_k = enumerate(sorted(scores)[:k], 1)
        results += [(query_id, rank, vec_id, -score) for rank, (score, vec_id) in top_k]
    return sorted(results)


@pytest.mark.parametrize("n_lists", [2, 5])
def test_matches_brute_force_with_ties_duplicates_and_edge_cases(
    spark, small_blocks, n_lists
):
    rng = random.Random(n_lists)
    vectors = {n: [rng.randint(-4, 4) for _ in range(9)] for n in range(150)}
    vectors |= {n: vectors[0] for n in range(150, 225)}
    vectors |= {
        300: [0] * 9,
        305: [3, -1],
        310: [],
        315: [2**28 + 1] * 9,
        316: [2**28 + 3] * 9,
    }
    invalid_rows = [
        (None, [9] * 9),
        (400, None),
        (405, [1, None] * 4),
        (5, vectors[5]),
        (10, [-9] * 9),
    ]
    df = make_vectors_df(spark, [*vectors.items(), *invalid_rows])

    result_df = top_k_inner_products(
        df.where("vec_id % 5 = 0"), df, 4, n_lists, block_rows=8
    )
    queries = {n: vector for n, vector in vectors.items() if n % 5 == 0}
    assert sorted(map(tuple, result_df.collect())) == brute_force(queries, vectors, 4)


def test_limits_candidates_per_tile_and_prunes_low_norm_vectors(spark, small_blocks):
    rng = random.Random(9)
    scales = [100] * 1500 + [5] * 1500
    vectors = {
        n: [rng.randint(-scale, scale) for _ in range(12)]
        for n, scale in enumerate(scales)
    }
    df = make_vectors_df(spark, list(vectors.items()))

    candidates_df = score_candidate_pairs(
        df.where("vec_id < 40"), df, 3, n_lists=2, block_rows=16
    )
    actual = candidates_df.collect()
    assert max(Counter((row.block, row.query_id) for row in actual).values()) <= 3
    assert len(actual) < 8 * 3 * 40
    assert max(row.vec_id for row in actual) < 1500
    top_k = brute_force({n: vectors[n] for n in range(40)}, vectors, 3)
    assert {(row[0], row[2]) for row in top_k} <= {
        (row.query_id, row.vec_id) for row in actual
    }


def test_returns_all_candidates_when_fewer_than_k(spark, small_blocks):
    vectors = {1: [1, 2], 2: [-5, -5], 3: [-1, 0]}
    df = make_vectors_df(spark, list(vectors.items()))
    result_df = top_k_inner_products(df, df, 5)
    assert sorted(map(tuple, result_df.collect())) == brute_force(vectors, vectors, 5)


def test_empty_input_returns_no_rows(spark, small_blocks):
    assert top_k_inner_products(
        make_vectors_df(spark, []), make_vectors_df(spark, []), 5
    ).isEmpty()


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    rows = [([0.5, -0.001],), ([1.0, None],), ([math.nan],), ([-math.inf],), (None,)]
    df = make_df(spark, "embedding array<float>", rows)
    actual = df.select(quantize(F.col("embedding"), 256)).collect()
    assert [row[0] for row in actual] == [[128, -1], None, None, None, None]
