"""Distributed Viterbi decoding of the most likely hidden state sequence for tracks of any length.

Long tracks are decoded in pieces, with exactly the same result as decoding them whole. Each piece
is first reduced to a matrix of best scores from every entry state to every exit state. A forward
pass over these matrices gives each piece its initial scores. Each piece is then backtracked from
every possible next state, and a final backward pass over the pieces selects the matching path.
Scores are fixed-point integers, so summation order can't affect tie-breaking.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from trailmill.analytics.tracks import PIECE_KEY
from trailmill.operators.batches import group_starts, rebatch_by_group
from trailmill.operators.joins import stack
from trailmill.operators.sequences import Sequences
from trailmill.sources.workspace import materialize

_FIXED_POINT_SCALE = 1 << 20
_IMPOSSIBLE_SCORE = -(1 << 60)

# Sentinel for the state after the end of a track.
_NO_STATE = -1

_PIECE_KEY_SCHEMA = "activity_id long, piece long"


@dataclass(frozen=True)
class Viterbi:
    """Viterbi decoder with a constant state transition penalty, ``switch_cost``.

    ``scores[band, state]`` is the emission log-likelihood per minute.
    """

    scores: np.ndarray
    switch_cost: float

    def decode_whole(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for steps in rebatch_by_group(batches, PIECE_KEY):
            starts = group_starts(steps, PIECE_KEY)
            path_scores = self._forward(
                steps, starts, np.zeros((1, self.scores.shape[1]), dtype=np.int64)
            )
            states = self._backward(path_scores[:, 0], starts, np.array([_NO_STATE]))[
                :, 0
            ]
            has_movement = np.add.reduceat(steps["minutes"].to_numpy(), starts) > 0
            null_mask = np.repeat(~has_movement, np.diff(starts, append=len(steps)))
            yield from steps.append_column(
                "state", pa.array(states, mask=null_mask)
            ).to_batches()

    def summarise(self, piece: pa.Table) -> pa.Table:
        initial_scores = np.where(np.eye(self.scores.shape[1]), 0, _IMPOSSIBLE_SCORE)
        matrix = self._forward(piece.sort_by("id"), np.array([0]), initial_scores)[-1]
        summary = {
            "moves": [bool(piece["minutes"].to_numpy().any())],
            "matrix": [matrix.ravel()],
        }
        return pa.table({name: piece[name][:1] for name in PIECE_KEY} | summary)

    def trace(self, piece: pa.Table, initial_scores: pa.Table) -> pa.Table:
        """Add ``traces``: each step's state if the track ends here, then for each next state."""
        piece, starts, (initial_row,) = (
            piece.sort_by("id"),
            np.array([0]),
            initial_scores.to_pylist(),
        )
        path_scores = self._forward(piece, starts, np.array([initial_row["before"]]))[
            :, 0
        ]
        states = self._backward(
            path_scores, starts, np.arange(_NO_STATE, self.scores.shape[1])
        )
        values = pa.array(
            states.ravel(), mask=np.full(states.size, not initial_row["moves"])
        )
        offsets = np.arange(0, states.size + 1, states.shape[1], dtype=np.int32)
        return piece.append_column("traces", pa.ListArray.from_arrays(offsets, values))

    def _after_a_switch(self, path_scores: np.ndarray) -> np.ndarray:
        return path_scores.max(axis=-1, keepdims=True) - round(
            self.switch_cost * _FIXED_POINT_SCALE
        )

    def _forward(
        self, steps: pa.Table, starts: np.ndarray, prev_scores: np.ndarray
    ) -> np.ndarray:
        """Return ``path_scores[step, n, state]``, starting each sequence from ``prev_scores[n]``."""
        emissions = (
            self.scores[steps["band"].to_numpy()] * steps["minutes"].to_numpy()[:, None]
        )
        path_scores = (
            np.rint(emissions * _FIXED_POINT_SCALE)
            .astype(np.int64)[:, None]
            .repeat(len(prev_scores), axis=1)
        )
        path_scores[starts] += np.maximum(
            prev_scores, self._after_a_switch(prev_scores)
        )
        for rows in _row_indices_by_step(starts, len(path_scores)):
            prev_scores = path_scores[rows - 1]
            path_scores[rows] += np.maximum(
                prev_scores, self._after_a_switch(prev_scores)
            )
        return path_scores

    def _backward(
        self, path_scores: np.ndarray, starts: np.ndarray, boundary_states: np.ndarray
    ) -> np.ndarray:
        """Return ``states[step, n]``, where each sequence is followed by ``boundary_states[n]``."""
        states = path_scores.argmax(axis=1)[:, None].repeat(
            len(boundary_states), axis=1
        )
        can_continue = np.pad(
            path_scores >= self._after_a_switch(path_scores), [(0, 0), (0, 1)]
        )

        def backtrack(rows: np.ndarray, next_states: np.ndarray) -> None:
            states[rows] = np.where(
                can_continue[rows[:, None], next_states], next_states, states[rows]
            )

        backtrack(np.append(starts[1:], len(path_scores)) - 1, boundary_states)
        for rows in reversed(_row_indices_by_step(starts, len(path_scores))):
            backtrack(rows - 1, states[rows])
        return states


def decode(model: Viterbi, steps: Sequences, *passthrough_columns: str) -> DataFrame:
    """Decode the ``state`` of each step from its ``band`` and ``minutes`` columns.

    The state is null for the entire track if ``minutes`` is zero in all of its steps.
    """
    columns = [*PIECE_KEY, "id", "band", "minutes", *passthrough_columns]
    short_tracks = steps.short_pieces().select(columns)
    output_schema = StructType([*short_tracks.schema]).add("state", "long")
    decoded_short = short_tracks.mapInArrow(model.decode_whole, output_schema)
    if steps.long is None:
        return decoded_short

    by_piece = materialize(steps.long_pieces().select(columns), "pieces").groupBy(
        *PIECE_KEY
    )
    initial_scores = (
        by_piece.applyInArrow(
            lambda piece: model.summarise(piece),
            f"{_PIECE_KEY_SCHEMA}, moves boolean, matrix array<long>",
        )
        .groupBy("activity_id")
        .applyInArrow(
            _chain_forward, f"{_PIECE_KEY_SCHEMA}, moves boolean, before array<long>"
        )
    )
    traced = by_piece.cogroup(initial_scores.groupBy(*PIECE_KEY)).applyInArrow(
        lambda piece, scores: model.trace(piece, scores),
        StructType([*short_tracks.schema]).add("traces", ArrayType(LongType())),
    )
    traced = materialize(traced, "traces")
    trace_indices = (
        traced.groupBy(*PIECE_KEY)
        .agg(F.min_by("traces", "id").alias("first_states"))
        .groupBy("activity_id")
        .applyInArrow(_chain_backward, f"{_PIECE_KEY_SCHEMA}, trace long")
    )
    decoded_long = traced.join(trace_indices, PIECE_KEY).withColumn(
        "state", F.col("traces")[F.col("trace")]
    )
    return stack(decoded_short, decoded_long.select(decoded_short.columns))


def _row_indices_by_step(starts: np.ndarray, n_rows: int) -> list[np.ndarray]:
    """Group row indices by offset in their sequence, from offset 1, to vectorize over sequences."""
    lengths = np.diff(starts, append=n_rows)
    return [starts[lengths > offset] + offset for offset in range(1, lengths.max())]


def _chain_forward(pieces: pa.Table) -> pa.Table:
    pieces = pieces.sort_by("piece")
    n_states = round(len(pieces["matrix"][0]) ** 0.5)
    matrices = pieces["matrix"].combine_chunks().flatten().to_numpy()
    initial_scores = [np.zeros(n_states, dtype=np.int64)]
    for matrix in matrices.reshape(-1, n_states, n_states)[:-1]:
        scores = (initial_scores[-1][:, None] + matrix).max(axis=0)
        initial_scores.append(scores - scores.max())
    has_movement = np.full(len(pieces), pieces["moves"].to_numpy().any())
    return pa.table(
        {name: pieces[name] for name in PIECE_KEY}
        | {"moves": has_movement, "before": initial_scores}
    )


def _chain_backward(pieces: pa.Table) -> pa.Table:
    pieces, trace_indices = pieces.sort_by([("piece", "descending")]), [0]
    for first_states in pieces["first_states"].to_pylist()[:-1]:
        trace_indices.append(1 + (first_states[trace_indices[-1]] or 0))
    return pa.table(
        {name: pieces[name] for name in PIECE_KEY} | {"trace": trace_indices}
    )
