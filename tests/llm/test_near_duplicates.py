"""Test the Jaccard join against a brute-force pairwise comparison of documents."""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from tests.building import make_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    edited,
    ascii_lowercase,
    make_mixed_rows,
    prose,
    split_into_words,
)
from trailmill.llm import near_duplicates, set_links
from trailmill.llm.near_duplicates import drop_near_duplicates, jaccard_join
from trailmill.llm.overlap_join import candidate_lists, choose_size_boundary


def brute_force(rows: list[tuple], n: int, threshold: str) -> Counter:
    def make_shingles(words: list[str]) -> set:
        return {
            " ".join(words[i : i + n])
            for i in range(max(len(words) - n + 1, bool(words)))
        }

    sets = [make_shingles(split_into_words(ascii_lowercase(text))) for _, text in rows]
    min_similarity = Fraction(threshold)
    groups, n_links = list(range(len(rows))), Counter()
    for (i, a), (j, b) in combinations(enumerate(sets), 2):
        if (overlap := len(a & b)) and overlap >= min_similarity * (
            len(a) + len(b) - overlap
        ):
            n_links.update((i, j))
            if (target := groups[i]) != (source := groups[j]):
                groups = [target if group == source else group for group in groups]

    def min_doc_id(group: int) -> int | None:
        ids = [
            row[0]
            for row, row_group in zip(rows, groups)
            if row_group == group and row[0] is not None
        ]
        return min(ids, default=None)

    return Counter(
        (doc_id, len(sets[i]), min_doc_id(groups[i]), n_links[i])
        for i, (doc_id, _) in enumerate(rows)
    )


def make_near_duplicate_rows() -> list[tuple]:
    """Build near-duplicate groups (from pairs to larger than a tile), a chain, and exact duplicates."""
    texts = [edited(prose(1, 90), seed, seed % 4) for seed in range(800)]
    for size in range(2, 12):
        texts += [edited(prose(size, 120), seed, seed % 3) for seed in range(size)]
    texts += [
        " ".join(f"w{n}" for n in range(start, start + 60)) for start in range(0, 60, 3)
    ]
    texts += [prose(3, 26)] * 50 + [
        edited(prose(800, 20_000), 1, 40),
        "a b c",
        "A  b c d",
        "b c",
    ]
    return [*make_mixed_rows(), *enumerate(texts, 1000), (None, prose(3, 26))]


@pytest.mark.parametrize(
    "n, threshold, boundary", [(3, "0.9", 15), (5, "0.8", None), (2, "0.3", 4)]
)
def test_groups_and_link_counts_match_brute_force(
    spark, relayed, n, threshold, boundary
):
    rows = make_near_duplicate_rows()
    result_df = jaccard_join(
        documents(spark, rows), n, float(threshold), True, boundary
    )
    assert collect_multiset(result_df) == brute_force(rows, n, threshold)


def test_skipping_connected_sets_preserves_components(spark, small_blocks, monkeypatch):
    """Two large groups are linked by a few members, and each has members near the threshold."""
    monkeypatch.setattr(set_links, "PACK_SETS", 12)
    bases = [prose(1, 90), edited(prose(1, 90), 5, 4)]
    rows = [
        *EDGE_CASE_ROWS,
        *[(1000 + n, edited(bases[n % 2], n, 1 + n % 5)) for n in range(400)],
    ]
    expected = Counter(row[:3] for row in brute_force(rows, 3, "0.8").elements())
    assert collect_multiset(jaccard_join(documents(spark, rows), 3, 0.8)) == expected


def test_tile_count_scales_linearly_with_group_size(spark, monkeypatch):
    original_compare = set_links.compare_tiles
    n_tiles = Counter()

    def compare_tiles_spy(tiles, *args):
        n_tiles[size] += tiles.count()
        return original_compare(tiles, *args)

    monkeypatch.setattr(set_links, "compare_tiles", compare_tiles_spy)
    monkeypatch.setattr(set_links, "PACK_SETS", 24)
    base = prose(1, 150)
    for size in (1000, 4000):
        rows = [(0, base), *[(n, edited(base, n, 2)) for n in range(1, size)]]
        assert collect_multiset(
            jaccard_join(documents(spark, rows)).select("component_id")
        ) == {(0,): size}
    assert 30 < n_tiles[1000] and n_tiles[4000] < 4.5 * n_tiles[1000]


def test_classes_link_only_through_size_aware_join(spark, small_blocks, monkeypatch):
    def empty_candidate_lists(*args):
        return candidate_lists(*args).limit(0)

    monkeypatch.setattr(near_duplicates, "candidate_lists", empty_candidate_lists)
    rows = [(n, " ".join(f"w{word}" for word in range(100 + n))) for n in range(20)]
    assert (
        jaccard_join(documents(spark, rows)).where("component_id != doc_id").isEmpty()
    )


def test_deduplication_keeps_first_per_group_with_inclusive_threshold(
    spark, small_blocks
):
    def make_number_text(n_words: int) -> str:
        return " ".join(map(str, range(n_words)))

    similar_rows = [
        (3, make_number_text(14)),
        (2, make_number_text(12)),
        (1, make_number_text(10)),
    ]
    docs = documents(spark, similar_rows + EDGE_CASE_ROWS)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    dropped = Counter(
        [similar_rows[0], (904, "ONE"), (907, "a row that is sent twice")]
    )
    assert (
        collect_multiset(deduped_df.select("doc_id", "text"))
        == Counter(similar_rows + EDGE_CASE_ROWS) - dropped
    )


def test_empty_input_returns_no_rows(spark, small_blocks):
    assert jaccard_join(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("boundary", [0, 4, 100])
def test_candidate_lists_cover_all_similar_pairs_at_any_size_boundary(
    spark, small_blocks, boundary
):
    rng = random.Random(5)
    sets = [set(rng.sample(range(14), rng.randint(1, 9))) for _ in range(90)]
    rows = [
        (
            100 + n,
            len(items),
            len(items),
            sorted(items)[: len(items) - math.ceil(len(items) / 2) + 2],
        )
        for n, items in enumerate(sets)
    ]
    df = make_df(spark, "node long, size long, n_shared long, prefix array<long>", rows)
    entries = candidate_lists(df.coalesce(1), Fraction(1, 2), boundary).collect()
    candidate_pairs = {
        frozenset([a.node - 100, b.node - 100])
        for a, b in combinations(entries, 2)
        if a.list_id == b.list_id and (a.scans or b.scans)
    }
    for (i, a), (j, b) in combinations(enumerate(sets), 2):
        assert 2 * len(a & b) < len(a | b) or {i, j} in candidate_pairs
        assert a & b or {i, j} not in candidate_pairs


def test_size_boundary_is_at_subset_and_scan_cost_crossover(spark):
    costs = [(3, 500), (10, 500), (20, 150), (40, 500)]
    rows = [([0] * size, math.comb(size, 2), scan_cost) for size, scan_cost in costs]
    sets_df = make_df(
        spark, "prefix array<long>, subset_cost long, scan_cost long", rows
    )
    assert choose_size_boundary(sets_df) == 10
