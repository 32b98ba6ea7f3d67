"""Set similarity join that finds one match per set, using MinHash LSH with exact verification."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmill.operators.joins import join_lookup, stack, with_prefix
from trailmill.operators.ranking import first_per_group
from trailmill.operators.sequences import Sequences, position
from trailmill.sources.workspace import materialize

# Two sets of similarity 0.7 share at least one bucket with probability 0.996.
BANDS = 20
HASHES_PER_BAND = 4

# Each pass multiplies the number of bucket leaders compared with unmatched sets by this factor.
_WIDENING = 16


def find_similar_pairs(
    pieces: DataFrame, threshold: float, min_size: int = 1
) -> DataFrame:
    """Return ``id``, ``partner`` and their Jaccard ``similarity`` of at least ``threshold``.

    Each set is stored as rows of ``id``, ``piece`` and ``items``, an array of distinct values. An
    item belongs to the same piece in every set, and pieces are small, so a set may be of any size.
    Sets with fewer than ``min_size`` items are excluded.

    Comparing all members of a hot bucket would be quadratic. Each set is first compared with one
    leader per bucket, which matches nearly all members of a bucket of near-duplicates. Buckets are
    then split by their members' rarest items (prefix filtering), which separates sets that share
    only frequent items without losing matches. Unmatched sets are compared with progressively more
    leaders, and finally with every set that shares both a bucket and a prefix item.
    """
    pieces = materialize(pieces, "pieces")
    signatures = materialize(
        _compute_signatures(pieces).where(F.col("size") >= min_size), "signatures"
    )
    sizes = signatures.select("id", "size")
    members = _drop_singleton_buckets(
        signatures.select("id", F.explode("buckets").alias("bucket"))
    )

    matches, pending, n_leaders = [], members, 1
    while not pending.isEmpty():
        pairs = pending.join(_sample_bucket_leaders(members, n_leaders), "bucket")
        matches.append(
            materialize(_verified(pairs, pieces, sizes, threshold), "partners")
        )
        unmatched = pending.join(matches[-1], "id", "left_anti")
        pending = unmatched.where(~_is_small_bucket(n_leaders))
        if n_leaders == 1 and not pending.isEmpty():
            active_members = members.join(
                pending.select("bucket").distinct(), "bucket", "left_semi"
            )
            member_prefixes = active_members.join(
                prefix_items(pieces, sizes, threshold), "id"
            )
            members = _drop_singleton_buckets(
                member_prefixes.withColumn("bucket", F.xxhash64("bucket", "item"))
            )
            pending = members.join(matches[-1], "id", "left_anti")
        n_leaders *= _WIDENING
    if not matches:
        return members.select(
            "id", F.col("id").alias("partner"), F.lit(1.0).alias("similarity")
        )
    return first_per_group(stack(*matches), ["id"], F.desc("similarity"), "partner")


def prefix_items(pieces: DataFrame, sizes: DataFrame, threshold: float) -> DataFrame:
    """Return each ``id`` with every prefix ``item`` that could produce a match.

    With items sorted by ascending frequency, two similar sets share an item in the first 1 - t of
    the larger and the first (1 - t) / (1 + t) of the smaller (Xiao et al., "Efficient Similarity
    Joins for Near Duplicate Detection", WWW 2008).
    """
    items = pieces.join(sizes, "id").select(
        "id", "size", F.explode("items").alias("item")
    )
    items_with_counts = materialize(
        join_lookup(items, items.groupBy("item").count(), "item"), "items"
    )
    ranked = (
        Sequences.of(items_with_counts, ["id"], ["count", "item"])
        .with_running(place=position())
        .rows
    )
    relative_rank = F.col("place") / F.col("size") - 1e-12
    in_index_prefix = (relative_rank <= (1 - threshold) / (1 + threshold)).alias(
        "is_early"
    )
    prefixes = ranked.where(relative_rank <= 1 - threshold).select(
        "id", "item", in_index_prefix
    )

    item_stats = prefixes.groupBy("item").agg(
        F.count("*").alias("n_sets"), F.bool_or("is_early").alias("has_early")
    )
    candidate_items = item_stats.where((F.col("n_sets") > 1) & F.col("has_early"))
    return join_lookup(prefixes, candidate_items, "item", "left_semi").select(
        "id", "item"
    )


def _drop_singleton_buckets(members: DataFrame) -> DataFrame:
    """Drop buckets with a single member, and add the bucket size as ``crowd``."""
    bucket_sizes = (
        members.groupBy("bucket")
        .agg(F.count("*").alias("crowd"))
        .where(F.col("crowd") > 1)
    )
    return materialize(
        join_lookup(members.select("id", "bucket"), bucket_sizes, "bucket"), "buckets"
    )


def _compute_signatures(pieces: DataFrame) -> DataFrame:
    """Return each set's ``size`` and its LSH ``buckets``, one per band."""
    hash_cols = [f"hash_{n}" for n in range(BANDS * HASHES_PER_BAND)]
    items = pieces.select("id", F.explode("items").alias("item"))
    minhashes = items.groupBy("id").agg(
        F.count("*").alias("size"),
        *[
            F.expr(f"min(xxhash64({n}, item)) AS {name}")
            for n, name in enumerate(hash_cols)
        ],
    )
    buckets = [F.xxhash64(*hash_cols[band::BANDS]) for band in range(BANDS)]
    return minhashes.select("id", "size", F.array(*buckets).alias("buckets"))


def _is_small_bucket(n_leaders: int) -> Column:
    return F.col("crowd") <= 4 * n_leaders


def _sample_bucket_leaders(members: DataFrame, n_leaders: int) -> DataFrame:
    """Sample about ``n_leaders`` members of each large bucket, and all members of a small one."""
    sample_hash = F.xxhash64("id", F.lit(n_leaders))
    slot = F.when(_is_small_bucket(n_leaders), F.col("id")).otherwise(
        F.pmod(sample_hash, F.lit(n_leaders))
    )
    grouped = members.groupBy("bucket", slot.alias("seat"))
    return grouped.agg(F.min_by("id", sample_hash).alias("leader")).drop("seat")


def _verified(
    pairs: DataFrame, pieces: DataFrame, sizes: DataFrame, threshold: float
) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity meets ``threshold``, in both directions."""
    a_size, b_size = F.col("a_size"), F.col("b_size")
    candidates = (
        pairs.where(F.col("id") != F.col("leader"))
        .select(
            F.least("id", "leader").alias("a_id"),
            F.greatest("id", "leader").alias("b_id"),
        )
        .distinct()
        .join(with_prefix(sizes, "a_"), "a_id")
        .join(with_prefix(sizes, "b_"), "b_id")
        .where(F.least(a_size, b_size) / F.greatest(a_size, b_size) >= threshold)
    )
    intersection_size = F.sum(F.size(F.array_intersect("a_items", "b_items")))
    matches = (
        candidates.join(with_prefix(pieces, "a_", "piece"), "a_id")
        .join(with_prefix(pieces, "b_", "piece"), ["b_id", "piece"])
        .groupBy("a_id", "b_id", a_size, b_size)
        .agg(
            (intersection_size / (a_size + b_size - intersection_size)).alias(
                "similarity"
            )
        )
        .where(F.col("similarity") >= threshold)
    )
    directions = [
        F.struct(F.col(id_col).alias("id"), F.col(partner_col).alias("partner"))
        for id_col, partner_col in (("a_id", "b_id"), ("b_id", "a_id"))
    ]
    return matches.select(F.inline(F.array(*directions)), "similarity")
