"""Verify the candidate lists of the size-aware join without exploding them into pairs.

Sets with the same leader are hashed into buckets of bounded size (the ``pack`` column). Two buckets
that share a candidate list form a tile, which is verified by matrix multiplication and emits one
row per linked set.

For a large group of near-duplicates, the number of tiles would be quadratic in its buckets. To
avoid this, each bucket is first compared with itself and with the leader. That connects most of the
group, and sets in the same connected component are not compared again unless links are counted.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailmill.llm.arrays import from_binary
from trailmill.llm.corpus import materialise_step
from trailmill.llm.overlap_join import PACK_SETS
from trailmill.operators.components import connected_components, smallest_reachable
from trailmill.operators.joins import join_lookup
from trailmill.sources.workspace import release

_LINKS = "src long, dst long, n_links long"

# Target sizes for a bucket (one side of a tile) and for the matrices used to compare buckets.
_PACK_TOKENS = 100_000
_MATRIX_CELLS = 1 << 21


def link_sets(
    sets: DataFrame, candidates: DataFrame, share: Fraction, count_links: bool
) -> DataFrame:
    """Return ``src``/``dst`` edges with the same connected components as the full similarity graph.

    Two sets are linked if their Jaccard similarity is at least ``share``. ``sets`` has the columns
    ``node``, ``weight``, ``size`` and ``shared`` (tokens). With ``count_links``, the sum of
    ``n_links`` per ``src`` is the total weight of the sets linked to that node.
    """
    priority = F.col("length") + F.col("scans").cast("long") * (1 << 48)
    node_leaders = candidates.groupBy("node").agg(
        F.max_by("leader", priority).alias("family")
    )
    assignments = _assign_buckets(
        node_leaders.join(sets.select("node", "size"), "node"), is_connected=False
    )
    large_groups = assignments.where("n_packs > 1")
    if count_links or large_groups.isEmpty():
        return compare_tiles(
            _candidate_bucket_pairs(candidates, assignments), assignments, sets, share
        )

    with_leaders = large_groups.select(
        "pack", F.explode(F.array("node", "family")).alias("node")
    )
    diagonal_tiles = (
        large_groups.select("pack", "pack").distinct().toDF("left", "right")
    )
    initial_edges = compare_tiles(diagonal_tiles, with_leaders.distinct(), sets, share)

    components = connected_components(initial_edges).toDF("node", "family")
    connected = _assign_buckets(
        components.join(assignments.select("node", "size"), "node"), is_connected=True
    )
    connected = connected.where("n_packs > 1")
    remaining = _assign_buckets(
        assignments.join(connected, "node", "left_anti"), is_connected=False
    )
    assignments = connected.union(remaining)
    return initial_edges.union(
        compare_tiles(
            _candidate_bucket_pairs(candidates, assignments), assignments, sets, share
        )
    )


def compare_tiles(
    tiles: DataFrame, seats: DataFrame, sets: DataFrame, share: Fraction
) -> DataFrame:
    """Compare each ``left``/``right`` bucket pair. ``seats`` maps nodes to buckets (``pack``)."""
    members = F.collect_list(F.struct("node", "weight", "size", "shared"))
    bucketed_sets = sets.join(seats.select("node", "pack"), "node")
    buckets = materialise_step(
        bucketed_sets.groupBy("pack").agg(members.alias("sets")), "packs"
    )
    for side in ("left", "right"):
        tiles = tiles.join(buckets.toDF(side, f"{side}_sets").hint("merge"), side)
    right_sets = F.when(F.col("left") != F.col("right"), F.col("right_sets"))
    tile_sets = tiles.select("left_sets", right_sets.alias("right_sets"))
    links = materialise_step(
        tile_sets.mapInArrow(partial(_compare_tiles, share), _LINKS), "set-links"
    )
    release(buckets)
    return links


def _assign_buckets(members: DataFrame, is_connected: bool) -> DataFrame:
    """Hash each ``family`` into its own ``n_packs`` buckets, setting ``component`` if connected."""
    required_buckets = F.greatest(
        F.count("*") / PACK_SETS, F.sum("size") / _PACK_TOKENS
    )
    bucket_counts = members.groupBy("family").agg(
        F.least(F.ceil(required_buckets), F.count("*")).alias("n_packs")
    )
    bucket_id = F.xxhash64(
        "family", F.lit(is_connected), F.pmod(F.xxhash64("node"), "n_packs")
    )
    assignments = join_lookup(
        members.select("family", "node", "size"), bucket_counts, "family"
    ).withColumns(
        {"pack": bucket_id, "component": F.when(F.lit(is_connected), F.col("family"))}
    )
    return materialise_step(assignments, "seats")


def _candidate_bucket_pairs(candidates: DataFrame, seats: DataFrame) -> DataFrame:
    """Pair buckets that share a list, including self-pairs, unless both are in one component."""
    list_buckets = (
        candidates.join(seats, "node")
        .groupBy("list_id", "pack", "component")
        .agg(F.max("scans").alias("scans"))
        .withColumn("host", F.max("component").over(Window.partitionBy("list_id")))
    )
    # Exclude one component per list from the left side, so the join never pairs its own buckets.
    left_buckets = list_buckets.where("component IS NULL OR component != host").alias(
        "guest"
    )
    pairs = left_buckets.join(list_buckets.hint("merge").alias("met"), "list_id").where(
        "(guest.scans OR met.scans) AND (guest.component = met.component) IS NOT TRUE"
    )
    bucket_cols = "guest.pack", "met.pack"
    return (
        pairs.select(F.least(*bucket_cols), F.greatest(*bucket_cols))
        .toDF("left", "right")
        .distinct()
    )


def _compare_tiles(
    share: Fraction, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tiles = zip(batch["left_sets"], batch["right_sets"])
        links = [
            _compare_tile(share, left.values, right.values) for left, right in tiles
        ]
        yield pa.record_batch(
            list(np.concatenate(links, axis=1)), ["src", "dst", "n_links"]
        )


def _compare_tile(
    share: Fraction, left: pa.StructArray, right: pa.StructArray | None
) -> np.ndarray:
    """Return each linked set's node, component root within the tile, and total neighbour weight."""
    all_sets = left if right is None else pa.concat_arrays([left, right])
    nodes, weights, sizes = (
        all_sets.field(name).to_numpy() for name in ("node", "weight", "size")
    )
    right_offset = 0 if right is None else len(left)
    intersections = _intersection_sizes(
        all_sets.field("shared"), len(left), right_offset
    )
    unions = sizes[: len(left), None] + sizes[right_offset:] - intersections
    is_linked = intersections * share.denominator >= unions * share.numerator

    src, dst = np.nonzero(np.triu(is_linked, 1) if right is None else is_linked)
    dst = dst + right_offset
    n_links = np.bincount(src, weights[dst], len(all_sets))
    n_links = (n_links + np.bincount(dst, weights[src], len(all_sets))).astype(np.int64)
    roots = nodes[smallest_reachable(len(all_sets), src, dst)]
    return np.stack([nodes, roots, n_links])[:, n_links > 0]


def _intersection_sizes(
    sets: pa.BinaryArray, n_left: int, right_offset: int
) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying set-token matrices in column chunks."""
    tokens, offsets = from_binary(sets.to_pylist(), np.int64)
    columns, vocabulary = pd.factorize(tokens)
    rows = np.repeat(np.arange(len(sets)), np.diff(offsets))

    width = min(len(vocabulary), _MATRIX_CELLS // len(sets))
    sizes = np.zeros((n_left, len(sets) - right_offset), dtype=np.int64)
    for start in range(0, len(vocabulary), width):
        chunk = np.zeros((len(sets), width), dtype=np.float32)
        in_chunk = (columns >= start) & (columns < start + width)
        chunk[rows[in_chunk], columns[in_chunk] - start] = 1
        sizes += (chunk[:n_left] @ chunk[right_offset:].T).astype(np.int64)
    return sizes
