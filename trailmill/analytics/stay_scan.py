"""Executor-side stay point detection, applied to a few pieces of a track at a time."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from trailmill.analytics.tracks import PIECE_KEY
from trailmill.functions.geo import EARTH_RADIUS_M, EPSILON_M
from trailmill.operators.batches import group_starts, rebatch_by_group

# Exceeds the difference in seconds between any two timestamps. Offsetting each group by a multiple
# of this value lets a single cumulative minimum or maximum cover all groups.
_TIME_RANGE = 1 << 39

_PAIR_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class StayScan:
    """Stay point detector. ``reach`` is the stay radius as a chord length in metres."""

    reach: float
    min_seconds: int

    @property
    def width(self) -> float:
        """The maximum distance between two points in the same run."""
        return 2 * self.reach + EPSILON_M

    def stays(
        self, batches: Iterable[pa.RecordBatch], keys: Sequence[str]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the stays that start at a row where ``may_anchor`` is true."""
        for points in rebatch_by_group(batches, keys):
            runs = list(
                self._long_runs(
                    *_to_arrays(points, keys), points["may_anchor"].to_numpy()
                )
            )
            if runs:
                first, last = np.array(runs).T
                endpoints = [
                    points.take(rows).to_struct_array() for rows in (first, last)
                ]
                table = pa.table(
                    [*endpoints, last - first + 1], names=["first", "last", "n_rows"]
                )
                yield from table.to_batches()

    def prepare(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Drop redundant stationary rows, number the rest and mark each piece's split point."""
        for points in rebatch_by_group(batches, PIECE_KEY):
            points = points.take(_prune_stationary_rows(*_to_arrays(points, PIECE_KEY)))
            coords, times, bounds = _to_arrays(points, PIECE_KEY)
            is_after_cut = points["piece"].to_numpy() == 0
            for start, stop in pairwise(bounds):
                if not is_after_cut[start]:
                    is_after_cut[self._cut(coords[:stop], times, start) : stop] = True
            row_numbers = np.arange(len(times)) - np.repeat(
                bounds[:-1], np.diff(bounds)
            )
            extra_columns = {"row": row_numbers, "is_after_cut": is_after_cut}
            yield from pa.table(
                dict(zip(points.column_names, points.columns)) | extra_columns
            ).to_batches()

    def exits(self, points: pa.Table) -> pa.Table:
        """Return ``may_anchor`` rows with ``exit``, the first non-anchor row outside their radius.

        Anchors without an exit are dropped.
        """
        points = points.sort_by("row")
        coords = _to_arrays(points, [])[0]
        may_anchor = points["may_anchor"].to_numpy()
        exits = np.full(len(points), -1)
        pending = [(np.flatnonzero(may_anchor), np.flatnonzero(~may_anchor))]
        while pending:
            anchors, rows = pending.pop()
            low = coords[anchors].min(axis=0)
            high = coords[anchors].max(axis=0)
            row_coords = coords[rows]
            ends_all_runs = (
                np.linalg.norm(row_coords - row_coords.clip(low, high), axis=1)
                > self.reach
            )
            may_end_run = (
                np.linalg.norm(np.maximum(row_coords - low, high - row_coords), axis=1)
                > self.reach
            )
            rows = rows[may_end_run & (np.cumsum(ends_all_runs) <= ends_all_runs)]
            if len(anchors) > 1 and len(anchors) * len(rows) > _PAIR_BATCH_SIZE:
                sorted_anchors = anchors[
                    np.argsort(coords[anchors, np.argmax(high - low)])
                ]
                pending += [(half, rows) for half in np.array_split(sorted_anchors, 2)]
            elif len(rows):
                is_outside = (
                    np.linalg.norm(coords[anchors, None] - coords[rows], axis=2)
                    > self.reach
                )
                exits[anchors] = np.where(
                    is_outside.any(axis=1), rows[is_outside.argmax(axis=1)], -1
                )
        has_exit = exits >= 0
        return points.filter(has_exit).append_column(
            "exit", points["row"].take(exits[has_exit])
        )

    def _long_runs(
        self,
        coords: np.ndarray,
        times: np.ndarray,
        bounds: np.ndarray,
        may_anchor: np.ndarray,
    ) -> Iterator[tuple[int, int]]:
        is_jump = np.linalg.norm(np.diff(coords, axis=0), axis=1) > self.width
        bounds = np.union1d(bounds, np.flatnonzero(is_jump) + 1)
        group_ends = np.repeat(bounds[1:], np.diff(bounds))
        candidates = self._hopeful_anchors(coords, times, group_ends)
        run_ends, next_start = np.full(len(times), -1), 0
        for anchor in candidates[may_anchor[candidates]].tolist():
            if anchor < next_start:
                continue
            if run_ends[anchor] < 0:
                self._follow_run(coords[: group_ends[anchor]], anchor, run_ends)
            if times[run_ends[anchor]] - times[anchor] >= self.min_seconds:
                yield anchor, run_ends[anchor]
                next_start = run_ends[anchor] + 1

    def _hopeful_anchors(
        self, coords: np.ndarray, times: np.ndarray, group_ends: np.ndarray
    ) -> np.ndarray:
        """Return candidate anchors using a vectorized prefilter.

        A point is excluded if the track is outside its radius when ``min_seconds`` first elapses.
        """
        offset_times = times + group_ends * _TIME_RANGE
        threshold_rows = np.searchsorted(
            np.maximum.accumulate(offset_times), offset_times + self.min_seconds
        )
        threshold_rows = np.maximum(threshold_rows, np.arange(len(times)))
        anchors = np.flatnonzero(threshold_rows < group_ends)
        return anchors[
            np.linalg.norm(coords[threshold_rows[anchors]] - coords[anchors], axis=1)
            <= self.reach
        ]

    def _follow_run(
        self, coords: np.ndarray, anchor: int, run_ends: np.ndarray
    ) -> None:
        """Cache the run end for the anchor and for rows in its run that must share the same end.

        Otherwise, a long stop ending in a bad timestamp would be rescanned for every point.
        """
        stop = anchor + _run_length(coords[anchor:], self.reach)
        run_coords = coords[anchor:stop]
        centroid_distances = np.linalg.norm(
            run_coords - run_coords.mean(axis=0), axis=1
        )
        has_same_end = (
            centroid_distances + centroid_distances.max() + EPSILON_M <= self.reach
        )
        if stop < len(coords):
            has_same_end &= (
                np.linalg.norm(run_coords - coords[stop], axis=1) > self.reach
            )
        run_ends[anchor] = run_ends[anchor + np.flatnonzero(has_same_end)] = stop - 1

    def _cut(self, coords: np.ndarray, times: np.ndarray, start: int) -> int:
        """Return a split index after ``start`` that no stay crosses, or else ``len(coords)``."""
        row = start + _run_length(coords[start:], self.width)
        while row < len(coords):
            first = row - _run_length(coords[row::-1], self.width) + 1
            stop = row + _run_length(coords[row:], self.width)
            if first == row or (
                stop < len(coords) and np.ptp(times[first:stop]) < self.min_seconds
            ):
                break
            row = stop
        return row


def _to_arrays(
    points: pa.Table, keys: Sequence[str]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return Cartesian coordinates in metres, timestamps and group boundaries as NumPy arrays."""
    lat = np.radians(points["lat"].to_numpy())
    lon = np.radians(points["lon"].to_numpy())
    cos_lat = np.cos(lat)
    coords = (
        np.column_stack([cos_lat * np.cos(lon), cos_lat * np.sin(lon), np.sin(lat)])
        * EARTH_RADIUS_M
    )
    return (
        coords,
        points["time"].to_numpy(),
        np.append(group_starts(points, keys), len(coords)),
    )


def _prune_stationary_rows(
    coords: np.ndarray, times: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return the row indices that remain after pruning consecutive duplicate positions.

    Among duplicates, keep the last row and each row that sets a new minimum timestamp. Their runs
    all end at the same point, so a pruned row can't start a stay if the retained rows don't.
    """
    is_first = np.append(True, (coords[1:] != coords[:-1]).any(axis=1))
    is_first[bounds[:-1]] = True
    running_min = np.minimum.accumulate(times - np.cumsum(is_first) * _TIME_RANGE)
    return np.flatnonzero(
        np.append(True, np.diff(running_min) < 0) | np.roll(is_first, -1)
    )


def _run_length(coords: np.ndarray, radius: float) -> int:
    """Count the leading rows that are within ``radius`` of row 0."""
    start, chunk_size = 0, 64
    while start < len(coords):
        is_outside = (
            np.linalg.norm(coords[start : start + chunk_size] - coords[0], axis=1)
            > radius
        )
        if is_outside.any():
            return start + int(is_outside.argmax())
        start = start + chunk_size
        chunk_size = chunk_size * 4
    return len(coords)
