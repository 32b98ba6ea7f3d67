"""Predict a traveller's next district with a variable-order Markov chain.

Prediction uses the most specific context with enough training support. It first tries the same
recent moves in the same district, then backs off to progressively shorter histories in any
district. Moves are encoded relative to the heading, as forward (``ahead``) and lateral (``aside``)
cell offsets, so patterns learned heading north also apply heading west and under reflection.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmill.analytics.tracks import rename_to_activity_id, get_cell_entries
from trailmill.functions.geo import CELL_COLUMNS, DISTRICT_DECIMALS, unpack_cell
from trailmill.models.features import is_training_period
from trailmill.operators.joins import join_salted
from trailmill.operators.ranking import first_per_group
from trailmill.operators.sequences import position, recent
from trailmill.sources.target import Target
from trailmill.sources.workspace import materialize

MODEL_TABLE = "likeliest_moves"

# Context lengths in moves, and the minimum number of occurrences of a (context, move) pair.
_CONTEXT_LENGTHS = (6, 4, 2, 1)
_MIN_SUPPORT = 4

_MOVE_COLUMNS = ["activity_id", "move_no", *CELL_COLUMNS, "next_lat", "next_lon"]
_HEADING_COLUMNS = ["goes_sideways", "ahead_sign", "aside_sign"]


def district_moves(activities: DataFrame, trackpoints: DataFrame) -> DataFrame:
    """Return district moves and their preceding ``history`` for activities with a start time."""
    dated = rename_to_activity_id(activities).where(
        F.col("start_date_time").isNotNull()
    )
    dated = dated.select("activity_id", is_training_period().alias("is_training"))
    endpoint_cols = [
        *unpack_cell(F.col("prev_cell")),
        *unpack_cell(F.col("cell"), "next_"),
    ]
    moves = (
        get_cell_entries(trackpoints, DISTRICT_DECIMALS)
        .where(F.col("prev_cell").isNotNull())
        .transform(lambda entries: entries.select("*", *endpoint_cols))
        .with_running(
            place=position(), history=recent(_move_offset(), max(_CONTEXT_LENGTHS))
        )
    )
    numbered = moves.rows.withColumn("move_no", (F.col("place") + 1).cast("int"))
    return numbered.select(*_MOVE_COLUMNS, "history").join(dated, "activity_id")


def fit(moves: DataFrame) -> DataFrame:
    """Return the most frequent next move (``ahead``, ``aside``) for each ``context``."""
    counts = (
        _with_heading_frame(moves)
        .withColumn("move", _to_heading_frame(_move_offset()))
        .withColumn("context", F.explode(F.array(*_context_hashes())))
        .groupBy("context", "move.ahead", "move.aside")
        .count()
        .where(F.col("count") >= _MIN_SUPPORT)
    )
    return first_per_group(counts, ["context"], F.desc("count"), "ahead", "aside")


def predict(model: DataFrame, moves: DataFrame) -> DataFrame:
    """Predict each move's next district, defaulting to one cell ahead if no context matches."""
    contexts = _with_heading_frame(moves).select(
        *_MOVE_COLUMNS,
        *_HEADING_COLUMNS,
        F.posexplode(F.array(*_context_hashes())).alias("generality", "context"),
    )
    candidate = F.when(
        F.col("ahead").isNotNull(), F.struct("generality", "ahead", "aside")
    )
    joined = join_salted(contexts, model, "context", ["activity_id", "move_no"])
    best_matches = joined.groupBy(*_MOVE_COLUMNS, *_HEADING_COLUMNS).agg(
        F.min(candidate).alias("guess")
    )

    prediction = F.col("guess")
    forward = F.coalesce(prediction["ahead"], F.lit(1)) * F.col("ahead_sign")
    lateral = F.coalesce(prediction["aside"], F.lit(0)) * F.col("aside_sign")
    north, east = _swap_if_east_west(forward, lateral)
    return best_matches.select(
        *_MOVE_COLUMNS,
        (F.col("cell_lat") + north).alias("predicted_lat"),
        (F.col("cell_lon") + east).alias("predicted_lon"),
    )


def train_and_predict(
    activities: DataFrame, trackpoints: DataFrame, target: Target
) -> DataFrame:
    """Fit on the training period, save the model as a table, and predict on the test period."""
    moves = materialize(district_moves(activities, trackpoints), "moves")
    model = target.save(MODEL_TABLE, fit(moves.where("is_training")))
    return predict(model, moves.where(~F.col("is_training")))


def _move_offset() -> Column:
    north, east = (
        F.col(f"next_{axis}") - F.col(f"cell_{axis}") for axis in ("lat", "lon")
    )
    return F.struct(north.alias("north"), east.alias("east"))


def _with_heading_frame(moves: DataFrame) -> DataFrame:
    """Orient the axes so the last move is mostly forward and the last lateral shift is positive."""
    last_move = F.get("history", 0)
    forward, _ = _swap_if_east_west(last_move["north"], last_move["east"])
    lateral = F.transform(
        "history", lambda move: _swap_if_east_west(move["north"], move["east"])[1]
    )
    last_nonzero_lateral = F.get(F.array_remove(lateral, 0), 0)
    return (
        moves.withColumn(
            "goes_sideways", F.abs(last_move["east"]) > F.abs(last_move["north"])
        )
        .withColumn("ahead_sign", F.when(forward < 0, -1).otherwise(1))
        .withColumn("aside_sign", F.when(last_nonzero_lateral < 0, -1).otherwise(1))
        .withColumn("seen", F.transform("history", _to_heading_frame))
    )


def _swap_if_east_west(first: Column, second: Column) -> tuple[Column, Column]:
    """Swap the two values if the heading is east or west."""
    is_east_west = F.col("goes_sideways")
    return (
        F.when(is_east_west, second).otherwise(first),
        F.when(is_east_west, first).otherwise(second),
    )


def _to_heading_frame(move: Column) -> Column:
    forward, lateral = _swap_if_east_west(move["north"], move["east"])
    return F.struct(
        (forward * F.col("ahead_sign")).alias("ahead"),
        (lateral * F.col("aside_sign")).alias("aside"),
    )


def _context_hashes() -> list[Column]:
    """Return a move's context hashes, ordered from most to least specific."""
    global_contexts = [
        F.xxhash64(F.lit(n), F.slice("seen", 1, n)) for n in _CONTEXT_LENGTHS
    ]
    return [F.xxhash64(*CELL_COLUMNS, "history"), *global_contexts]
