"""End-to-end example from raw files to report, using a small dataset with hand-computed results."""

from datetime import datetime

import pytest

from tests.building import time_at, format_data_line, format_label_line
from trailmill.maintenance.deletion import delete_with_cascade
from trailmill.plans import reports

# Points per file: (latitude, longitude, altitude, seconds since the file name's timestamp).
FILES = {
    ("000", "20081023025304"): [
        (39.9161, 116.3968, 100, 0),
        (39.9162, 116.3971, 102.5, 299),
        (39.92, 116.4, -777, 599),
        (39.92, 116.4, 110, 1199),
        (39.92, 116.4, 113.5, 1199),
    ],
    ("001", "20081024000000"): [(39.916, 116.397, 50, n) for n in range(2_501)],
    ("002", "20081025000000"): [(39.9166, 116.397, 50, n) for n in range(2_500)],
    ("010", "20090101000000"): [(30, 110, 0, 0), (31, 110, 1000, 90_000)],
    ("010", "20090301080000"): [(30, 110, 20, 0), (30, 110, 10, 60)],
    ("112", "20080601100000"): [(40, 116, 10, 0), (40.01, 116, 30, 7_200)],
    ("112", "20080701100000"): [(40, 116, -20, 0), (40.1, 116, -10, 60)],
    ("112", "20080801100000"): [(40, 116, 0, 0), (40.1, 116, 0, 60)],
    ("112", "20090601100000"): [(41, 116, 5, 0), (41.02, 116, 5, 60)],
}

# Labels per user: (start, duration in seconds, mode). Only 010 and 112 are in labeled_ids.txt.
LABELS = {
    "000": [("20081023025304", 1_199, "taxi")],
    "010": [
        ("20090101000000", 90_000, "bus"),
        ("20090101000000", 90_000, "taxi"),
        ("20090301080000", 60, "bike"),
        ("20090301080000", 61, "car"),
    ],
    "112": [
        ("20080601100000", 7_200, "walk"),
        ("20080701100000", 60, "bus"),
        ("20080801100000", 60, "bus"),
        ("20090601100000", 60, "walk"),
    ],
}


def parse_file_stem(stem: str) -> datetime:
    return datetime.strptime(stem, "%Y%m%d%H%M%S")


@pytest.fixture(scope="module")
def tree(tmp_path_factory):
    root = tmp_path_factory.mktemp("tree")
    for (user, stem), points in FILES.items():
        lines = ["header"] * 6 + [
            format_data_line(*fix, time_at(offset, parse_file_stem(stem)))
            for *fix, offset in points
        ]
        path = root / "Data" / user / "Trajectory" / f"{stem}.plt"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("".join(line + "\r\n" for line in lines).encode())
    for user, labels in LABELS.items():
        lines = [
            format_label_line(
                parse_file_stem(start), time_at(duration, parse_file_stem(start)), mode
            )
            for start, duration, mode in labels
        ]
        (root / "Data" / user / "labels.txt").write_text("\n".join(["header", *lines]))
    (root / "labeled_ids.txt").write_text("010\n112\n")
    return str(root)


def test_most_used_mode_is_sorted_by_user_id(spark, samples):
    users = [
        row.user_id
        for row in reports.most_used_mode(spark, str(samples / "sf0.1")).collect()
    ]
    assert users == sorted(users)
