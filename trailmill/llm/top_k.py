"""Exact top-k inner product search using the three-phase uniform threshold algorithm.

The dimensions are split into a few slices, and each slice gives every query a list of partial
scores that sum to the full score (Cao and Wang, "Efficient Top-K Query Calculation in Distributed
Networks", PODC 2004). The lists are ordered by descending candidate norm, which gives an upper
bound on the remaining scores. They are distributed across tiles, each pairing a block of queries
with a block of candidates.

1. Score the heads of the lists, i.e. the tiles with the highest-norm candidates. A query's k-th
   best score in these tiles is a safe cutoff.
2. Broadcast the cutoffs. Tiles that can't reach any cutoff are pruned, and in the others a list
   scan stops once it no longer can. Entries that reach cutoff / n_lists on at least one list are
   kept, since an entry below that threshold on every list is also below the cutoff in total.
3. Compute exact scores for those entries within their tile, which holds both vectors. Better scores
   raise the cutoff for the rest of the tile, and each tile emits at most k entries per query.

No pair is scored twice, and vectors and scores are never collected on a single node.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailmill.operators.sequences import assign_fixed_size_blocks
from trailmill.sources.workspace import materialize

_ENTRY_SCHEMA = (
    "query_block int, block long, query_id long, norm double, vec_id long, score long"
)

# Sentinel below any valid score, with headroom to add and divide without overflow.
_NO_SCORE = -(2**62)

# Cutoffs are 16 bytes each; above this count they are shuffled instead of broadcast.
_MAX_BROADCAST_CUTOFFS = 1_000_000

_HEAD_SHARE = 1 / 16

# Only queries are replicated per tile, so a tile has this many times more candidates than queries.
_STRIPS_PER_TILE = 8

# Norms are scaled up by this factor so that their products are safe upper bounds.
_MARGIN = 1 + 1e-9


def quantize(vector: Column, scale: int) -> Column:
    """Map each component x to floor(scale * x). Return null if any is null or non-finite."""
    components = vector.cast("array<double>")
    is_finite = F.forall(components, lambda x: F.abs(x) < math.inf)
    return F.when(is_finite, F.transform(components, lambda x: F.floor(x * scale)))


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    n_lists: int = 2,
    block_rows: int = 512,
) -> DataFrame:
    """Return each query's top ``k`` candidates: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. A query
    never matches its own id, ties go to the smaller id, and all candidates are returned if there
    are fewer than ``k``. Rows with a null id, vector or component are dropped, duplicate ids keep
    their greatest vector, and short vectors are zero-padded. Either input may be empty. Scores that
    could exceed 2**61 raise an error instead of overflowing.
    """
    scored_pairs = score_candidate_pairs(queries, candidates, k, n_lists, block_rows)
    return _rank_top_k(scored_pairs, k).select("query_id", "rank", "vec_id", "score")


def score_candidate_pairs(
    queries: DataFrame, candidates: DataFrame, k: int, n_lists: int, block_rows: int
) -> DataFrame:
    """Return the pairs emitted by each tile, with exact scores, ``query_block`` and ``block``."""
    if k < 1:
        raise ValueError("k must be at least 1")
    n_queries = queries.count()
    n_query_blocks = n_queries // block_rows + 1
    hash_bucket = F.pmod(F.hash("vec_id"), F.lit(n_query_blocks))
    query_blocks = _group_into_blocks(
        _prepare_vectors(queries).withColumn("block", hash_bucket)
    )
    query_blocks = query_blocks.drop("longest").toDF(
        "query_block", "n_queries", "queries"
    )
    sort_keys = [F.desc("norm"), "vec_id"]
    candidate_blocks = assign_fixed_size_blocks(
        _prepare_vectors(candidates), sort_keys, _STRIPS_PER_TILE * block_rows
    )
    candidate_blocks = _group_into_blocks(candidate_blocks)

    def search_tiles(tile_keys: DataFrame) -> DataFrame:
        def search_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_struct_array():
                    yield _TileSearch(row, k, n_lists).search(block_rows)

        tiles = tile_keys.join(
            query_blocks.drop("n_queries").hint("merge"), "query_block"
        )
        tiles = tiles.join(
            candidate_blocks.select("block", "members").hint("merge"), "block"
        )
        return tiles.mapInArrow(search_partition, _ENTRY_SCHEMA)

    query_block_id = F.explode(F.sequence(F.lit(0), F.lit(n_query_blocks - 1)))
    tile_keys = candidate_blocks.select(
        "block", "longest", query_block_id.alias("query_block")
    )
    last_head_block = (
        candidate_blocks.agg(F.percentile_approx("block", _HEAD_SHARE)).first()[0] or 0
    )
    head_scores = materialize(
        search_tiles(tile_keys.where(F.col("block") <= last_head_block)), "list-heads"
    )

    cutoffs = _cutoffs(head_scores, query_blocks, k)
    cutoffs = cutoffs.hint(
        "broadcast" if n_queries <= _MAX_BROADCAST_CUTOFFS else "merge"
    )
    remaining_tiles = tile_keys.where(F.col("block") > last_head_block).join(
        cutoffs, "query_block"
    )
    return head_scores.union(
        search_tiles(remaining_tiles.where("longest >= least_norm"))
    )


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    """Return one null-free integer ``vector`` per ``vec_id``, with its ``norm``."""
    vector = F.col("vector").cast("array<long>")
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return (
        vectors.select(
            F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")
        )
        .where(
            F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
        )
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
        .withColumn("norm", F.sqrt(squared_norm) * _MARGIN)
    )


def _group_into_blocks(vectors: DataFrame) -> DataFrame:
    members = F.sort_array(
        F.collect_list(F.struct("norm", "vec_id", "vector")), asc=False
    )
    blocks = vectors.groupBy("block").agg(
        F.count("*").alias("n_members"),
        members.alias("members"),
        F.max("norm").alias("longest"),
    )
    return materialize(blocks, "vector-blocks")


def _rank_top_k(scored_pairs: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scored_pairs.withColumn("rank", F.row_number().over(window)).where(
        F.col("rank") <= k
    )


def _cutoffs(head_scores: DataFrame, query_blocks: DataFrame, k: int) -> DataFrame:
    """Return each query block's ``cutoffs`` and ``least_norm``, the minimum norm to reach one."""
    cutoffs = (
        _rank_top_k(head_scores, k)
        .where(F.col("rank") == k)
        .groupBy("query_block")
        .agg(
            F.collect_list(F.struct("query_id", "score")).alias("cutoffs"),
            F.min(F.expr("if(score > 0, score / norm, 0)")).alias("least_norm"),
        )
    )
    min_norm = F.expr("if(size(cutoffs) = n_queries, least_norm, 0) AS least_norm")
    return query_blocks.join(cutoffs, "query_block", "left").select(
        "query_block", "cutoffs", min_norm
    )


class _VectorBlock:
    """A block of vectors sorted by descending norm."""

    def __init__(self, members: pa.StructArray):
        self.ids, self.norms = (
            members.field(name).to_numpy() for name in ("vec_id", "norm")
        )
        lengths = members.field("vector").value_lengths().to_numpy()
        has_value = np.arange(lengths.max()) < lengths[:, None]
        self.matrix = np.zeros(has_value.shape, dtype=np.int64)
        self.matrix[has_value] = members.field("vector").flatten().to_numpy()


class _TileSearch:
    """Top-k search of one query block against one candidate block."""

    def __init__(self, row: pa.StructScalar, k: int, n_lists: int):
        self._row, self._k = row, k
        self._queries = _VectorBlock(row["queries"].values)
        self._candidates = _VectorBlock(row["members"].values)
        blocks = self._queries, self._candidates
        max_score = math.prod(block.norms[0] for block in blocks)
        if max_score > 2**61:
            raise OverflowError("the inner products may not fit in 64 bits")
        # Floating-point products are much faster, and are exact below this bound.
        dtype = np.float64 if max_score < 2**52 else np.int64
        n_dimensions = min(block.matrix.shape[1] for block in blocks)
        matrices = (block.matrix[:, :n_dimensions].astype(dtype) for block in blocks)
        self._slices = list(
            zip(*(np.array_split(matrix, n_lists, axis=1) for matrix in matrices))
        )

        self._cutoffs = np.full(len(self._queries.ids), _NO_SCORE)
        if "cutoffs" in row and (cutoffs := row["cutoffs"].values):
            id_order = np.argsort(self._queries.ids)
            positions = np.searchsorted(
                self._queries.ids, cutoffs.field("query_id"), sorter=id_order
            )
            self._cutoffs[id_order[positions]] = cutoffs.field("score")
        # Query index, candidate id and score of the current top-k entries.
        self._best = np.empty((3, 0), dtype=np.int64)

    def search(self, strip_rows: int) -> pa.RecordBatch:
        """Scan ``strip_rows`` candidates at a time and return each query's top-k entries."""
        for start in range(0, len(self._candidates.ids), strip_rows):
            upper_bounds = self._queries.norms * self._candidates.norms[start]
            active_queries = np.flatnonzero(upper_bounds >= self._cutoffs)
            if not len(active_queries):
                break
            self._read(active_queries, slice(start, start + strip_rows))
        query_idx, vec_ids, scores = self._best
        tile_columns = {
            name: pa.repeat(self._row[name], len(query_idx))
            for name in ("query_block", "block")
        }
        query_columns = {
            "query_id": self._queries.ids[query_idx],
            "norm": self._queries.norms[query_idx],
        }
        return pa.record_batch(
            {**tile_columns, **query_columns, "vec_id": vec_ids, "score": scores}
        )

    def _read(self, active_queries: np.ndarray, strip: slice) -> None:
        partial_scores = [
            left[active_queries] @ right[strip].T for left, right in self._slices
        ]
        thresholds = -(-self._cutoffs[active_queries, None] // len(partial_scores))
        rows, columns = np.nonzero(
            np.any([scores >= thresholds for scores in partial_scores], axis=0)
        )

        totals = sum(scores[rows, columns] for scores in partial_scores).astype(
            np.int64
        )
        query_idx = active_queries[rows]
        vec_ids = self._candidates.ids[strip][columns]
        is_eligible = (totals >= self._cutoffs[query_idx]) & (
            vec_ids != self._queries.ids[query_idx]
        )
        self._keep_best(
            np.stack(
                [query_idx[is_eligible], vec_ids[is_eligible], totals[is_eligible]]
            )
        )

    def _keep_best(self, new_entries: np.ndarray) -> None:
        entries = np.concatenate([self._best, new_entries], axis=1)
        query_idx, vec_ids, scores = entries
        entries = entries[:, np.lexsort((vec_ids, -scores, query_idx))]
        query_idx, _, scores = entries
        ranks = np.arange(1, len(query_idx) + 1) - np.searchsorted(query_idx, query_idx)
        self._best = entries[:, ranks <= self._k]
        self._cutoffs[query_idx[ranks == self._k]] = scores[ranks == self._k]
