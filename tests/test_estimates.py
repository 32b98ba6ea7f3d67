"""Tests comparing approximate queries with exact results."""

import math
from collections import defaultdict

import pytest

from tests.building import collect_rows
from tests.comparison import run_duckdb
from trailmill.plans import estimation
from trailmill.plans.shared_sql import (
    VALID_POINTS_CTE,
    STEPS_CTE,
    cell,
    valid_position_sql,
)


@pytest.fixture(params=["awkward", "samples"])
def data_dir(request):
    return request.getfixturevalue(request.param) / (
        "sf0.1" if request.param == "samples" else ""
    )


def run_exact_query(query: str, data_dir) -> list[tuple]:
    return sorted(
        tuple(row.values()) for row in run_duckdb(query, data_dir).to_pylist()
    )


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_visitors_per_cell(spark, data_dir):
    expected = run_exact_query(
        f"""WITH {VALID_POINTS_CTE}
            SELECT {cell("lat", 100)} AS y, {cell("lon", 100)} AS x, count(*),
                   count(DISTINCT user_id), count(DISTINCT activity_id)
            FROM located JOIN activities ON activities.id = activity_id GROUP BY ALL""",
        data_dir,
    )
    actual = collect_rows(estimation.approx_visitors_per_cell(spark, str(data_dir)))
    for estimate, row in zip(actual, expected, strict=True):
        assert estimate[:3] == row[:3] and estimate[4] == row[4]
        assert estimate[3] >= 1 and is_close(estimate[3], row[3])


def test_coverage_by_period(spark, data_dir):
    expected = run_exact_query(
        f"""SELECT period, count(*), count(DISTINCT ({cell("lat", 1000)}, {cell("lon", 1000)}))
            FROM (SELECT *, unnest([strftime(date_time, '%Y-%m'), strftime(date_time, '%Y'), 'all'])
                            AS period
                  FROM trackpoints WHERE date_time IS NOT NULL AND {valid_position_sql()})
            GROUP BY period""",
        data_dir,
    )
    actual = collect_rows(estimation.approx_coverage_by_period(spark, str(data_dir)))
    for estimate, row in zip(actual, expected, strict=True):
        assert estimate[:2] == row[:2] and is_close(estimate[2], row[2])


def test_speed_quantiles(spark, data_dir):
    expected = run_exact_query(
        f"""WITH {STEPS_CTE}
            SELECT transportation_mode, list_sort(list(step_km * 3600 / step_seconds))
            FROM steps JOIN activities ON activities.id = activity_id
            WHERE transportation_mode IS NOT NULL AND step_km IS NOT NULL
              AND step_seconds BETWEEN 1 AND 299
            GROUP BY ALL""",
        data_dir,
    )
    actual = collect_rows(estimation.approx_speed_quantiles(spark, str(data_dir)))
    for (mode, n, *estimates), (expected_mode, speeds) in zip(
        actual, expected, strict=True
    ):
        assert (mode, n) == (expected_mode, len(speeds))
        for quantile, estimate in zip((0.5, 0.85, 0.99), estimates):
            lower_bound = speeds[max(math.floor((quantile - 0.002) * n), 1) - 1]
            upper_bound = speeds[min(math.ceil((quantile + 0.002) * n) + 1, n) - 1]
            assert lower_bound * (1 - 1e-9) <= estimate <= upper_bound * (1 + 1e-9)


def test_similar_routes_have_no_false_positives_and_high_recall(spark, data_dir):
    query = f"""WITH {VALID_POINTS_CTE}
        SELECT DISTINCT activity_id, {cell("lat", 1000)} AS y, {cell("lon", 1000)} AS x
        FROM located"""
    routes = defaultdict(set)
    for activity_id, *grid_cell in run_exact_query(query, data_dir):
        routes[activity_id].add(tuple(grid_cell))
    routes = {
        activity_id: cells for activity_id, cells in routes.items() if len(cells) >= 10
    }

    def jaccard(a: int, b: int) -> float:
        intersection_size = len(routes[a] & routes[b])
        return intersection_size / (len(routes[a]) + len(routes[b]) - intersection_size)

    actual = collect_rows(estimation.approx_similar_routes(spark, str(data_dir)))
    matched = {activity_id for activity_id, _, _ in actual}
    assert len(matched) == len(actual)
    assert all(
        a != b and similarity == jaccard(a, b) >= 0.5 for a, b, similarity in actual
    )

    strong_matches = [a for a, _, similarity in actual if similarity >= 0.7]
    false_negatives = [
        a
        for a in routes.keys() - matched
        if any(jaccard(a, b) >= 0.7 for b in routes if b != a)
    ]
    assert len(false_negatives) <= 0.02 * len(strong_matches)
