"""Small test tables with a high rate of invalid and boundary values.

All data, including the malformed lines, is synthetic and reproducible from a random seed.
"""

import math
import random
from datetime import datetime

from tests.building import (
    METRES_PER_DEGREE,
    time_at,
    format_data_line,
    to_day_number,
    make_label_rows,
    format_label_line,
    make_trajectory_rows,
)

NAN, INF = math.nan, math.inf

USERS = ["112", "112", "112", "007", "7", "1000", "113", "Åsa", "z"]
MODES = ["walk", "walk", "taxi", "bus", "car", "Walk", "步行", "", None, None]
# Areas around the landmark, the antimeridian, the equator at the prime meridian, and a pole.
AREAS = [(39.916, 116.397)] * 3 + [(-16.6, 179.9995), (0.0, 0.0), (89.9995, 10.0)]
# Times just before the start of daylight saving time, a year boundary, and the Unix epoch.
BASE_TIMES = [
    datetime(2008, 3, 9, 1, 50),
    datetime(2009, 12, 31, 23, 50),
    datetime(1969, 12, 31, 23, 50),
]

UNUSUAL_VALID_LINES = [
    " 1., .5 ,x,-776.5,+1e3,2008/2/9,3:4:5,and,more",
    "1\u3000-2E-2\u00a00\t102.5\u20280,,2008-02/29\u008523:59:59",
    "400,-999,0,2147483647.49,0,0001-01-01,00:00:00",
    "-0.0,1e-400,0,-2147483648.5,0,9999-12-31,23:59:59,",
    "1,2,0,-777.4,0,1582-10-10,02:30:00",
]
MALFORMED_LINES = [
    "",
    " ,\t",
    "1,2,,4,5,2008-01-01,00:00:00",
    "NaN,2,0,4,5,2008-01-01,00:00:00",
    "1,2d,0,4,5,2008-01-01,00:00:00",
    "1,2,0,4,1e999,2008-01-01,00:00:00",
    "0x1p3,2,0,4,5,2008-01-01,00:00:00",
    "١,2,0,4,5,2008-01-01,00:00:00",
    "1,2,0,2147483647.5,5,2008-01-01,00:00:00",
    "1,2,0,4,5,2009-02-29,00:00:00",
    "1,2,0,4,5,0000-01-01,00:00:00",
    "1,2,0,4,5,08-01-01,00:00:00",
    "1,2,0,4,5,2008-01-01,24:00:00",
    "1,2,0,4,5,2008-12-31,23:59:60",
    "1,2,0,4,5,2008-01-01,00:00",
    "1,2,0,4,5,2008-01-01,00:00:00.5",
    "1,2,0,4,5,2008-01-01,00:00:00Z",
    "1\u200b2,0,4,5,2008-01-01,00:00:00",
    "9" * 100_000 + "x",
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    tables = (
        _generate_store_tables(rng)
        | _generate_raw_tables(rng)
        | _generate_side_inputs(rng)
    )
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _random_timestamp(rng: random.Random) -> datetime:
    return time_at(rng.randrange(20) * 60, rng.choice(BASE_TIMES))


def _maybe_inject_fault(rng: random.Random, value, *faults):
    return rng.choice(faults) if rng.random() < 0.06 else value


def _offset_position(position: tuple, metres: float, bearing: float) -> tuple:
    lat, lon = position
    delta_lat = metres * math.cos(bearing) / METRES_PER_DEGREE
    delta_lon = (
        metres
        * math.sin(bearing)
        / METRES_PER_DEGREE
        / max(math.cos(math.radians(lat)), 1e-5)
    )
    return min(lat + delta_lat, 90.0), (lon + delta_lon + 180) % 360 - 180


def _generate_fixes(rng: random.Random, n_fixes: int) -> list[tuple]:
    """Generate a random walk of (lat, lon, altitude, time) fixes with stops, outliers and gaps."""
    position = rng.choice(AREAS)
    time = _random_timestamp(rng)
    altitude = 0
    fixes = []
    for _ in range(n_fixes):
        metres = rng.choice([0, 5, 5, 40, 40, 150, 700]) * rng.random()
        position = _offset_position(position, metres, rng.uniform(0, 7))
        time = time_at(rng.choice([0, 1, 7, 30, 60, 60, 61, 299, 300, 900, -45]), time)
        altitude += rng.randrange(-5, 6)
        lat, lon = _maybe_inject_fault(
            rng, position, _offset_position(position, 3_000, 2)
        )
        fixes.append(
            (
                _maybe_inject_fault(rng, lat, None, NAN, 90.5, -INF, -0.0),
                _maybe_inject_fault(rng, lon, None, NAN, 1e300, 180.0, -180.0),
                rng.choice([altitude] * 6 + [-777, -777, None, 2**31 - 1, -(2**31)]),
                _maybe_inject_fault(rng, time, None),
            )
        )
    return fixes


def _generate_store_tables(rng: random.Random) -> dict[str, list[tuple]]:
    tracks = [
        _generate_fixes(rng, n)
        for n in [300] + [rng.choice([0, 1, 2, 9, 30]) for _ in range(50)]
    ]
    tracks += [_generate_fixes(rng, 12)] * 3
    tracks += [
        tracks[-1][::-1],
        tracks[-1][:-1],
        [(39.9165, 116.3965, -777, BASE_TIMES[0])] * 6,
    ]
    activity_ids = rng.sample(range(-5, 80), len(tracks) - 1) + [2**40]

    activities = []
    for activity_id, fixes in zip(activity_ids, tracks):
        start, end = (
            (fixes[0][3], fixes[-1][3]) if fixes else (_random_timestamp(rng), None)
        )
        end = end or (
            start and time_at(rng.choice([-60, 0, 600, 1_800, 90_000]), start)
        )
        user, mode = _maybe_inject_fault(rng, rng.choice(USERS), "nobody"), rng.choice(
            MODES
        )
        activities.append(
            (activity_id, user, mode, _maybe_inject_fault(rng, start, None), end)
        )

    # Interleave points across activities. Point IDs start negative and are non-contiguous.
    pending_fixes = dict(
        zip(
            [*activity_ids, None, 2**41],
            [*tracks, _generate_fixes(rng, 9), _generate_fixes(rng, 9)],
        )
    )
    pending_fixes = {
        parent_id: list(fixes) for parent_id, fixes in pending_fixes.items() if fixes
    }
    points, point_id = [], -40
    while pending_fixes:
        parent_id = rng.choice(list(pending_fixes))
        for lat, lon, altitude, time in pending_fixes[parent_id][:7]:
            point_id += _maybe_inject_fault(rng, 1, 3, 2**33)
            days = _maybe_inject_fault(
                rng, time and to_day_number(time), None, NAN, INF, 0.0
            )
            points.append((point_id, parent_id, lat, lon, altitude, days, time))
        del pending_fixes[parent_id][:7]
        if not pending_fixes[parent_id]:
            del pending_fixes[parent_id]

    users = [(user, rng.random() < 0.7) for user in sorted({*USERS, "idle", ""})]
    return {"gps_users": users, "activities": activities, "trackpoints": points}


def _generate_raw_tables(rng: random.Random) -> dict[str, list[tuple]]:
    users = ["112", "007", "7", "1000", "113", "new"]
    lines = []
    labels = {user: [] for user in [*users[:-1], "no files"]}
    for user in users:
        for start in sorted({_random_timestamp(rng) for _ in range(8)}):
            times = [
                time_at(rng.randrange(-60, 3_000), start)
                for _ in range(rng.randrange(1, 9))
            ]
            extension = rng.choice(
                [".plt", ".plt", ".plt", "", ".plt.bak", " (1).plt", ".gz"]
            )
            points = [
                format_data_line(39.916, 116.397, rng.randrange(9) / 2, time)
                for time in times
            ]
            lines += make_trajectory_rows(
                user, f"{start:%Y%m%d%H%M%S}{extension}", points
            )
            matching_label = format_label_line(
                start, times[-1], rng.choice(["walk", "taxi"])
            )
            edge_case_labels = [
                format_label_line(start, time_at(1, times[-1]), "bus"),
                format_label_line(rng.choice(times), rng.choice(times), "bike"),
                format_label_line(
                    time_at(-rng.randrange(10**7), start),
                    time_at(rng.randrange(900), start),
                    "car",
                ),
                f"{start:%Y/%m/%d %H:%M:%S} 2008/13/01 00:00:00 boat",
                matching_label.replace("/", "-") + " with luggage",
                matching_label.rpartition("\t")[0],
                "",
            ]
            labels.get(user, []).extend(
                rng.sample(
                    [matching_label, matching_label, matching_label, *edge_case_labels],
                    3,
                )
            )
    labels["7"].insert(2, "0001/01/01 00:00:00 9999/12/31 23:59:59 always")
    labels["113"] = []

    for n, line in enumerate(UNUSUAL_VALID_LINES + MALFORMED_LINES):
        lines += make_trajectory_rows(
            rng.choice(users), f"odd {n}.plt", [format_data_line(), line, line]
        )
    for name in ["_under", ".hidden", "a+b%20c[1]*:.plt"]:
        lines += make_trajectory_rows("007", name, [format_data_line()])
    lines += make_trajectory_rows("007", "empty.plt", []) + [("7", "short.plt", 1, "")]
    lines += make_trajectory_rows("007", "full.plt", [format_data_line()] * 2_500)
    lines += make_trajectory_rows(
        "only large", "large.plt", [format_data_line()] * 2_500 + ["bad"]
    )

    folders = [
        "Data/007",
        "Data/007/Trajectory",
        "Data/000/Trajectory",
        "Data/001/trajectory",
    ]
    folders += ["Data/002/old/Trajectory", "Data/003/Trajectory2", "Data/Trajectory"]
    labeled_ids = [
        "112",
        "112",
        "\u00a0007\t",
        " 7",
        "0113",
        "113",
        "new",
        "",
        "no files",
    ]
    return {
        "trajectory_lines": lines,
        "label_lines": [
            row
            for user, texts in labels.items()
            for row in make_label_rows(user, texts)
        ],
        "labeled_ids": [(text,) for text in labeled_ids],
        "dataset_folders": [(path,) for path in folders],
    }


def _generate_side_inputs(rng: random.Random) -> dict[str, list[tuple]]:
    edits = [
        (
            edit_id,
            rng.choice([None, rng.randrange(60, 90)]),
            rng.choice([*USERS, None, "nobody"]),
            rng.choice([*MODES, "🚲" * 40, " " * 41]),
            _maybe_inject_fault(rng, _random_timestamp(rng), None),
            _maybe_inject_fault(rng, _random_timestamp(rng), None),
            rng.choice(BASE_TIMES),
        )
        for edit_id in rng.sample(range(-20, 500), 120)
    ]
    delete_requests = [
        ("007", None),
        ("007", 3),
        ("nobody", 2**41),
        (None, None),
        (None, 2**40),
    ] * 2

    feed, fix_id = [], -10
    for n_fixes in [120] + [rng.choice([1, 3, 20]) for _ in range(25)]:
        track_key = rng.choice(USERS), rng.randrange(3)
        for fix in _generate_fixes(rng, n_fixes):
            fix_id += _maybe_inject_fault(rng, 1, 5_000)
            received_at = time_at(
                rng.choice([-5, 2, 3_600, 3_601, 10**9]), fix[3] or BASE_TIMES[0]
            )
            feed.append((fix_id, *track_key, *fix, received_at))

    return {
        "activity_edits": edits + rng.sample(edits, 20),
        "delete_requests": delete_requests,
        "point_feed": feed + rng.sample(feed, 100),
        "places": _generate_places(rng),
    }


def _generate_places(rng: random.Random) -> list[tuple]:
    places = []
    for place_id in range(40):
        centre = _offset_position(
            rng.choice(AREAS[:-1]), rng.uniform(0, 900), rng.uniform(0, 7)
        )
        size = rng.choice([80, 300, 300, 20_000])
        vertices = [
            _offset_position(centre, size * rng.random(), rng.uniform(0, 7))
            for _ in range(rng.choice([0, 2, 3, 5, 30]))
        ]
        vertices += _maybe_inject_fault(rng, [], [None], [(NAN, 0.0)], [(None, 0.0)])
        boundary = [vertex and dict(zip(("lat", "lon"), vertex)) for vertex in vertices]
        radius = rng.choice([size] * 8 + [None, NAN, 0.0, -1.0, 9e6, INF])
        lat = _maybe_inject_fault(rng, centre[0], None, NAN, 91.0)
        places.append(
            (
                place_id,
                "spot",
                lat,
                centre[1],
                radius,
                _maybe_inject_fault(rng, boundary, None),
            )
        )
    return places + [(-place[0], *place[1:]) for place in places[1:6]]
