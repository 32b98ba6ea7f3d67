"""Tests comparing the generic operators with brute-force Python implementations."""

import math
import random
import statistics
from collections import defaultdict
from itertools import accumulate, combinations, pairwise

import pytest
from pyspark.sql import functions as F

from tests.building import make_df, collect_rows
from trailmill.operators import sequences
from trailmill.operators.components import connected_components
from trailmill.operators.density import density_clusters
from trailmill.operators.intervals import with_covering_span
from trailmill.operators.joins import BoxIndex, Extent
from trailmill.operators.meetings import find_encounters
from trailmill.operators.nearest import join_nearest_site
from trailmill.operators.pagerank import pagerank
from trailmill.operators.paths import earliest_arrivals, shortest_paths
from trailmill.operators.ranking import exact_median, with_running_totals
from trailmill.operators.sequences import AdjacentPairTotals, Sequences
from trailmill.operators.similarity import find_similar_pairs

pytestmark = pytest.mark.usefixtures("at_any_scale")


@pytest.fixture
def rng():
    return random.Random(7)


def haversine_metres(a: tuple, b: tuple) -> float:
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a, *b))
    haversine = math.sin((lat_b - lat_a) / 2) ** 2
    haversine += math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return 2 * 6_371_008.8 * math.asin(min(1.0, math.sqrt(haversine)))


def reference_connected_components(edges) -> dict:
    component_ids = {node: node for edge in edges for node in edge}
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def make_keyed_values(rng) -> list[tuple]:
    ids = sorted(rng.sample(range(-60, 200), 120))
    return [
        (rng.choice([0, 0, 0, 1, 2]), n, rng.choice([None, None, n % 7])) for n in ids
    ]


@pytest.mark.parametrize("order", [["id"], ["id", "value"]])
def test_running_values_carry_across_block_boundaries(spark, rng, order):
    rows = make_keyed_values(rng) + [(9, 500, 1)]
    value = F.col("value")
    ordered = Sequences.of(
        make_df(spark, "key long, id long, value long", rows), ["key"], order
    )
    outputs = {
        "place": sequences.position(),
        "previous": sequences.previous(value),
        "following": sequences.following(value),
        "first": sequences.first_before(value),
        "last": sequences.last_known(value),
        "next": sequences.next_known(value),
        "recent": sequences.recent(value, 5),
        "largest": sequences.max_before(value),
        "before": sequences.sum_before(value),
        "after": sequences.sum_after(value),
    }
    expected = []
    for key, n, _ in rows:
        preceding = [v for k, m, v in rows if k == key and m < n]
        non_null_before = [v for v in preceding if v is not None]
        following = [v for k, m, v in rows if k == key and m > n]
        non_null_after = [v for v in following if v is not None]
        frames = (
            preceding[::-1],
            following,
            non_null_before,
            non_null_before[::-1],
            non_null_after,
        )
        values = [next(iter(frame), None) for frame in frames] + [preceding[::-1][:5]]
        expected.append(
            (
                n,
                len(preceding),
                *values,
                max(non_null_before, default=None),
                sum(non_null_before),
                sum(non_null_after),
            )
        )
    assert (
        collect_rows(ordered.with_running(**outputs).rows, "id", *outputs) == expected
    )


def test_pair_totals_count_every_pair_once(spark, rng):
    rows = make_keyed_values(rng)
    abs_diff = F.abs(F.col("value") - F.col("prev_value"))
    totals = AdjacentPairTotals(
        ["key"], "id", ["value"], {"jumps": abs_diff}, {"top": (F.max, F.col("id"))}
    )
    expected = []
    for key in range(3):
        ids, values = zip(*[(n, value) for k, n, value in rows if k == key])
        total_abs_diff = sum(
            abs(a - b) for a, b in pairwise(values) if None not in (a, b)
        )
        expected.append((key, values[0], values[-1], total_abs_diff, ids[-1]))
    assert (
        collect_rows(totals.of(make_df(spark, "key long, id long, value long", rows)))
        == expected
    )


def test_running_totals_follow_code_point_order(spark, rng):
    names = sorted({"".join(rng.choices("aB1é𝒳\uffff", k=3)) for _ in range(150)})
    sizes = [rng.randrange(9) for _ in names]
    df = make_df(
        spark, "name string, size long", rng.sample(list(zip(names, sizes)), len(names))
    )
    result = with_running_totals(df, ["name"], place=F.lit(1), total=F.col("size"))
    assert collect_rows(result) == list(
        zip(names, sizes, range(1, 999), accumulate(sizes))
    )


def test_exact_median(spark, rng):
    groups = {
        key: rng.choices(range(rng.choice([3, 50])), k=key + 1) for key in range(30)
    }
    rows = [(key, n) for key, values in groups.items() for n in [*values, None]]
    result = exact_median(make_df(spark, "key long, n long", rows), ["key"], "n")
    assert collect_rows(result) == [
        (key, statistics.median(values)) for key, values in groups.items()
    ]


def test_box_index_joins_each_pair_once_for_any_box_size(spark, rng):
    boxes = [(n, rng.randrange(-99, 99), 10 ** rng.randrange(8) - 1) for n in range(60)]
    points = range(-120, 120, 7)
    extent = Extent(F.col("low"), F.col("low") + F.col("size"))
    index = BoxIndex(
        make_df(spark, "box long, low long, size long", boxes), [extent], finest_cell=2
    )
    assert collect_rows(
        index.join(make_df(spark, "x long", zip(points)), ["x"]), "box", "x"
    ) == [
        (box, x) for box, low, size in boxes for x in points if low <= x <= low + size
    ]


def test_covering_span_returns_max_value_when_spans_overlap(spark, rng):
    spans = []
    for value in range(150):
        start = rng.randrange(-9_000, 9_000)
        length = rng.choice([-1, 0, 1, 63, 900, 5_000])
        spans.append((rng.choice("ab"), start, start + length, value))
    points = {
        (key, bound + offset)
        for key, *bounds, _ in spans
        for bound in bounds
        for offset in (-1, 0, 1)
    }
    points |= {("c", 0), ("a", 10**9)}
    result = with_covering_span(
        make_df(spark, "key string, time long", points),
        make_df(spark, "key string, start long, end long, value long", spans),
        "key",
    )
    assert collect_rows(result) == [
        (
            key,
            time,
            max(
                (v for k, a, b, v in spans if k == key and a <= time <= b), default=None
            ),
        )
        for key, time in sorted(points)
    ]


def test_connected_components_on_long_chain_and_star_graphs(spark, rng):
    nodes = [f"n{n}" for n in rng.sample(range(1_000), 500)]
    edges = [*pairwise(nodes[:300]), *[(node, nodes[300]) for node in nodes[301:450]]]
    edges += [tuple(rng.sample(nodes[450:], 2)) for _ in range(30)]
    rng.shuffle(edges)
    result = connected_components(make_df(spark, "src string, dst string", edges * 2))
    assert collect_rows(result) == sorted(reference_connected_components(edges).items())


def test_shortest_paths_minimise_cost_then_hops(spark, rng):
    edges = [
        (str(rng.randrange(50)), str(rng.randrange(50)), rng.randrange(4))
        for _ in range(150)
    ]
    best = {"0": (0, 0)}
    for src, dst, weight in edges * 50:
        if src in best:
            candidate = (best[src][0] + weight, best[src][1] + 1)
            best[dst] = min(best.get(dst, candidate), candidate)
    result = shortest_paths(
        make_df(spark, "src string, dst string, weight long", edges), "0"
    )
    assert collect_rows(result) == sorted(
        (node, *cost_and_hops) for node, cost_and_hops in best.items()
    )


def test_earliest_arrivals_follow_time_respecting_paths(spark):
    chain = [(f"c{n}", f"c{n + 1}", 5) for n in range(8)]
    edges = [
        ("s", "a", 9),
        ("s", "c0", -3),
        *chain,
        ("c8", "a", 6),
        ("a", "b", 7),
        ("b", "x", 6),
    ]
    result = earliest_arrivals(
        make_df(spark, "src string, dst string, time long", edges), "s"
    )
    assert dict(collect_rows(result)) == {"a": 6, "b": 7, "c0": -3} | {
        dst: 5 for _, dst, _ in chain
    }


def test_pagerank_redistributes_dangling_node_scores(spark, rng):
    edges = [
        (rng.randrange(15), rng.randrange(-5, 20), rng.randrange(1, 4))
        for _ in range(40)
    ]
    nodes = {node for src, dst, _ in edges for node in (src, dst)}
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(7):
        contributions = defaultdict(float)
        for node in nodes:
            out_edges = [(dst, w) for src, dst, w in edges if src == node] or [
                (n, 1) for n in nodes
            ]
            for dst, weight in out_edges:
                contributions[dst] += (
                    scores[node] * weight / sum(w for _, w in out_edges)
                )
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    result = pagerank(
        make_df(spark, "src long, dst long, weight long", edges), iterations=7
    )
    assert dict(collect_rows(result)) == pytest.approx(scores, rel=1e-12)


def test_nearest_site_matches_brute_force_worldwide(spark, rng):
    def sample_global_point():
        return rng.uniform(-90, 90), rng.uniform(-180, 180)

    def sample_antimeridian_point():
        return rng.gauss(0, 0.01), (rng.gauss(0, 0.01) % 360) - 180

    sites = [sample_global_point() for _ in range(10)] + [
        sample_antimeridian_point() for _ in range(60)
    ]
    sites += sites[:20]
    points = (
        [sample_global_point() for _ in range(80)]
        + [sample_antimeridian_point() for _ in range(80)]
        + [(90.0, 0.0)]
    )
    point_rows, site_rows = (
        [(n, *pos) for n, pos in enumerate(positions)] for positions in (points, sites)
    )
    result = join_nearest_site(
        make_df(spark, "id long, lat double, lon double", point_rows),
        "id",
        make_df(spark, "site long, site_lat double, site_lon double", site_rows),
        "site",
    )
    assert collect_rows(result, "id", "site") == [
        (
            n,
            min(
                range(len(sites)), key=lambda site: haversine_metres(sites[site], point)
            ),
        )
        for n, point in enumerate(points)
    ]


def test_encounters_in_dense_cluster_and_near_antimeridian_and_pole(spark, rng):
    points = [
        (n, rng.gauss(40, 2e-4), rng.gauss(116, 2e-4), rng.randrange(90))
        for n in range(400)
    ]
    for _ in range(150):
        owner = rng.randrange(10)
        time = rng.randrange(-300, 300)
        points.append((owner, rng.gauss(0, 6e-4), rng.gauss(0, 6e-4) % 360 - 180, time))
        points.append((owner, 90 - rng.uniform(0, 1e-3), rng.uniform(-180, 180), time))
    rows = [(n, *point) for n, point in enumerate(points)]
    df = make_df(
        spark, "track long, owner long, lat double, lon double, time long", rows
    )
    expected = [
        (a[0], b[0])
        for a, b in combinations(rows, 2)
        if a[1] != b[1]
        and abs(a[4] - b[4]) <= 60
        and haversine_metres(a[2:4], b[2:4]) <= 50
    ]
    result = find_encounters(
        df.drop("owner"), df.select("track", "owner"), metres=50, seconds=60
    )
    assert (
        collect_rows(result.moments.select("a_shape", "b_shape").distinct()) == expected
    )


def test_encounter_times_are_exact_for_dense_tracks(spark, rng):
    def sample_point(stddev: float) -> tuple:
        return rng.gauss(40, stddev), rng.gauss(116, stddev), rng.randrange(-40, 90)

    # Some tracks are fully within range of each other, some partly, and one spans several bounding boxes.
    track_specs = [(1e-5, 8)] * 40 + [(6e-4, 8)] * 40 + [(2e-4, 400)]
    rows = [
        (n, n % 2, *sample_point(stddev))
        for n, (stddev, size) in enumerate(track_specs)
        for _ in range(size)
    ]
    df = make_df(
        spark, "track long, owner long, lat double, lon double, time long", rows
    )
    expected = {
        (a[0], b[0], max(a[4], b[4]))
        for a, b in combinations(rows, 2)
        if a[1] != b[1]
        and abs(a[4] - b[4]) <= 60
        and haversine_metres(a[2:4], b[2:4]) <= 50
    }
    owners = df.select("track", "owner").distinct()
    result = find_encounters(
        df.drop("owner"), owners, metres=50, seconds=60
    ).moments.distinct()
    assert set(zip(*result.toArrow().to_pydict().values())) == expected


def test_density_clusters_with_gaps_near_distance_threshold(spark, rng):
    def make_cluster(north_m: float, spread_m: float, size: int) -> list[tuple]:
        return [
            (
                (north_m + rng.uniform(0, spread_m)) / 111_195,
                rng.uniform(0, spread_m) / 111_195,
            )
            for _ in range(size)
        ]

    positions = [
        pos
        for north_m in (0, 118, 238.2, 356.5)
        for pos in make_cluster(north_m, 20, 200)
    ]
    positions += (
        make_cluster(600, 1_200, 150)
        + make_cluster(5_000, 0, 4)
        + make_cluster(6_000, 0, 3)
    )
    points = dict(zip(rng.sample(range(9_999), len(positions)), positions))
    neighbours = {
        n: [m for m in points if haversine_metres(points[n], points[m]) <= 100]
        for n in points
    }
    core_ids = {n for n in points if len(neighbours[n]) >= 4}
    cluster_ids = reference_connected_components(
        [(n, m) for n in core_ids for m in neighbours[n] if m in core_ids]
    )
    expected = []
    for n in sorted(points):
        cluster_id = min(
            (cluster_ids[m] for m in neighbours[n] if m in core_ids), default=None
        )
        role = "core" if n in core_ids else "noise" if cluster_id is None else "border"
        expected.append((n, role, cluster_id))

    df = make_df(
        spark, "id long, lat double, lon double", [(n, *p) for n, p in points.items()]
    )
    assert (
        collect_rows(density_clusters(df, "id", metres=100, min_points=4)) == expected
    )


def test_finds_similar_pairs_among_many_below_threshold_candidates(spark, rng):
    common = set(range(20))
    sets = [common | set(range(100 * n, 100 * n + 12)) for n in range(1, 151)]
    sets += [items - {rng.choice(sorted(items))} for items in sets[:20]]
    sets += [set(range(-30, 0))] * 200 + [{1, 2}, {1, 2}]
    rows = [
        (n, chunk, [item for item in items if item % 3 == chunk])
        for n, items in enumerate(sets)
        for chunk in range(3)
    ]
    result = find_similar_pairs(
        make_df(spark, "id long, piece long, items array<long>", rows), 0.5, 10
    )
    actual = collect_rows(result)
    assert [n for n, _, _ in actual] == [*range(20), *range(150, 370)]
    for n, match_id, similarity in actual:
        assert n != match_id
        assert (
            similarity
            == len(sets[n] & sets[match_id]) / len(sets[n] | sets[match_id])
            >= 0.5
        )
