"""Size-aware set similarity join that groups potentially similar sets into candidate lists.

Under a global token order, two sufficiently similar sets share two tokens within short prefixes.
Light sets enumerate the two-token subsets of their prefixes and match on those, which avoids
scanning long inverted lists. Heavy sets have too many subsets, so they scan their tokens' inverted
lists instead. The size boundary minimises the combined estimated cost (Deng, Tao and Li, "Overlap
Set Similarity Joins with Theoretical Guarantees", SIGMOD 2018).

A pair only needs to be found at its first common token. A list is therefore pruned if all its sets
have the same preceding token, and a set is pruned from a list if too few of its tokens remain (the
positional filter of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection",
WWW 2008). The lists are never expanded into pairs.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmill.llm.corpus import materialise_step
from trailmill.operators.joins import join_lookup
from trailmill.sources.workspace import release

SUBSET_SIZE = 2

# Lists are scanned in batches of this many sets. One batch costs as much as one subset.
PACK_SETS = 384

# Prefix length limit n for a light set, which is stored in one row and has up to n^2 / 2 subsets.
_MAX_LIGHT_PREFIX = 256


def candidate_lists(
    sets: DataFrame, threshold: Fraction, boundary: int | None = None
) -> DataFrame:
    """Return one row per ``node`` and candidate list, with the list's ``list_id`` and ``length``.

    Any two sets with a Jaccard similarity of at least ``threshold`` share a list on which one of
    them has ``scans`` set. A list's ``leader`` is the set that can match the largest partner.

    Each row of ``sets`` has a ``node``, its ``size``, the number of its tokens that may occur in
    other sets (``n_shared``), and the ``prefix`` of those tokens. Sets with a prefix longer than
    ``boundary`` are heavy.
    """
    prefixes = materialise_step(_with_prefix_costs(sets, threshold), "set-openings")
    is_light = F.size("prefix") <= (
        choose_size_boundary(prefixes) if boundary is None else boundary
    )
    postings = prefixes.withColumns(
        {"place": F.explode("places"), "is_light": is_light}
    )
    postings = postings.withColumn("token", F.col("prefix")[F.col("place")])

    token_entries = postings.select(
        "node",
        "size",
        F.col("token").alias("list_id"),
        _max_partner_size(F.col("place"), threshold).alias("reach"),
        (~F.col("is_light")).alias("scans"),
    )
    remaining_tokens = F.slice("prefix", F.col("place") + 1, F.size("prefix"))
    subset_entries = (
        postings.where("is_light")
        .select("*", F.posexplode(remaining_tokens).alias("gap", "second"))
        .where((F.col("gap") > 0) | _can_match_on_single_token(threshold))
        .select(
            "node",
            "size",
            F.xxhash64("token", "second").alias("list_id"),
            _max_partner_size(
                F.col("place") + F.greatest(F.col("gap") - 1, F.lit(0)), threshold
            ).alias("reach"),
            F.lit(True).alias("scans"),
        )
    )
    entries = token_entries.union(subset_entries)
    # Add a hash-based fraction to break ties consistently across lists.
    leader_score = F.col("reach") + F.pmod(F.xxhash64("node"), F.lit(1 << 30)) / (
        1 << 30
    )
    list_stats = entries.groupBy("list_id").agg(
        F.count("*").alias("length"),
        F.max("scans").alias("is_scanned"),
        F.max_by("node", leader_score).alias("leader"),
        *_size_bound_aggregates("size", "reach"),
    )
    candidates = _filter_by_size_bounds(
        entries, list_stats.where("is_scanned AND length > 1")
    )
    candidates = materialise_step(
        candidates.select("list_id", "length", "leader", "node", "scans"), "lists"
    )
    release(prefixes)
    return candidates


def choose_size_boundary(sets: DataFrame) -> int:
    """Return the light ``prefix`` length limit that minimises total subset and scan cost."""
    by_size = sets.where(F.size("prefix") <= _MAX_LIGHT_PREFIX).groupBy(
        F.size("prefix")
    )
    cost, costs = 0, [(0, 0)]
    for size, cost_delta in sorted(
        by_size.agg(F.sum(F.expr("subset_cost - scan_cost"))).collect()
    ):
        cost += cost_delta
        costs.append((cost, size))
    return min(costs)[1]


def _with_prefix_costs(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Add the possible first-match prefix positions (``places``) and the subset and scan costs."""
    postings = (
        sets.select("*", F.posexplode("prefix").alias("place", "list_id"))
        .withColumn("reach", _max_partner_size(F.col("place"), threshold))
        .where(
            F.col("reach") * threshold.denominator
            >= F.col("size") * threshold.numerator
        )
        .withColumn("previous", F.coalesce(F.get("prefix", F.col("place") - 1), "node"))
        .withColumn("n_subsets", F.size("prefix") - F.col("place") - 1)
    )
    by_previous_token = postings.groupBy("list_id", "previous").agg(
        F.count("*").cast("double").alias("n"), *_size_bound_aggregates("size", "reach")
    )
    # Mean number of new candidates per set on this list.
    n_new = F.sum("n") - F.sum(F.col("n") * F.col("n")) / F.sum("n")
    list_stats = by_previous_token.groupBy("list_id").agg(
        F.count("*").alias("n_kinds"),
        n_new.alias("n_new"),
        *_size_bound_aggregates("smallest", "farthest"),
    )
    costs = (
        _filter_by_size_bounds(postings, list_stats.where("n_kinds > 1"))
        .groupBy("node")
        .agg(
            F.collect_list("place").alias("places"),
            F.sum("n_subsets").alias("subset_cost"),
            F.sum(1 + F.col("n_new") / PACK_SETS).alias("scan_cost"),
        )
    )
    return sets.select("node", "size", "n_shared", "prefix").join(costs, "node")


def _max_partner_size(n_unmatched: Column, threshold: Fraction) -> Column:
    """Return the maximum size of a matching set that lacks ``n_unmatched`` of the shared tokens."""
    scaled_overlap = (F.col("n_shared") - n_unmatched) * (
        threshold.numerator + threshold.denominator
    )
    return F.call_function("div", scaled_overlap, F.lit(threshold.numerator)) - F.col(
        "size"
    )


def _can_match_on_single_token(threshold: Fraction) -> Column:
    """Check whether a set can match on one token, so (token, token) must count as a subset."""
    return F.col("size") * threshold.numerator <= threshold.denominator


def _size_bound_aggregates(size_col: str, partner_size_col: str) -> list[Column]:
    return [
        F.min(size_col).alias("smallest"),
        F.max(partner_size_col).alias("farthest"),
    ]


def _filter_by_size_bounds(entries: DataFrame, bounds: DataFrame) -> DataFrame:
    return join_lookup(entries, bounds, "list_id").where(
        "reach >= smallest AND size <= farthest"
    )
