"""Near-duplicate detection using an exact Jaccard similarity join on word shingles.

1. Deduplicate identical texts.
2. Sort each text's shingles by ascending frequency. Prune texts that have too many unique shingles
   to reach the threshold.
3. Group texts that have the same set size and differ only in unique shingles into an equivalence
   class. They are equally similar to any other text, so each class is processed as one set.
4. Generate candidate classes with the size-aware join in ``overlap_join``, verify them with
   ``set_links``, and compute connected components from the resulting links.
"""

import hashlib
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmill.llm.arrays import as_binary, lengths_to_offsets, ranges, run_starts
from trailmill.llm.corpus import (
    DIGEST_BYTES,
    WHITE_SPACE,
    partition_into_blocks,
    digest,
    materialise_step,
    select_texts,
    text_or_empty,
)
from trailmill.llm.frequencies import Shingles, map_with_frequencies
from trailmill.llm.overlap_join import SUBSET_SIZE, candidate_lists
from trailmill.llm.set_links import link_sets
from trailmill.llm.words import Words
from trailmill.operators.components import connected_components
from trailmill.operators.joins import join_lookup
from trailmill.operators.ranking import first_per_group
from trailmill.sources.workspace import release

_SETS = (
    "node long, digest binary, first_id long, copies long, class_key binary,"
    " size long, n_shared long, shared binary, prefix array<long>"
)


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
    boundary: int | None = None,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns each document's ``doc_id``, its number of distinct shingles (``n_shingles``), and the
    smallest id in its connected component (``component_id``). Texts are lower-cased (ASCII only).
    A text with fewer than ``shingle_words`` words forms a single shingle. A text that is null or
    has no words has an empty set and no links. The threshold is inclusive.

    ``count_links`` adds ``n_links`` per document, at a cost quadratic in the number of equivalence
    classes in a group. ``boundary`` overrides the join's light/heavy size boundary and does not
    affect the result.

    Every input row produces an output row, and duplicate rows link to each other. Null ids sort
    last. Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    groups = _group_texts(docs, shingle_words, threshold, count_links, boundary)
    members = select_texts(docs).select("doc_id", _text_digest()).join(groups, "digest")
    has_words = F.col("size") > 0
    result = members.select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.when(has_words, F.col("component_id"))
        .otherwise(F.col("doc_id"))
        .alias("component_id"),
        F.when(has_words, F.col("n_links")).otherwise(0).alias("n_links"),
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate to one row per ``jaccard_join`` component, preserving all columns.

    Keeps the row with the smallest id, breaking ties by hash and collapsing exact duplicates.
    Documents without words have no links and are all kept. Empty input returns no rows.
    """
    leaders = _group_texts(docs, shingle_words, threshold).where("is_leader")
    leader_keys = leaders.select(
        F.struct(F.col("component_id").alias("id"), "digest").alias("key")
    )

    has_words = text_or_empty().rlike(f"[^{WHITE_SPACE}]")
    join_key = F.struct(F.col("doc_id").cast("long").alias("id"), _text_digest())
    keyed = docs.where(has_words).select(
        join_key.alias("key"), F.struct("*").alias("row")
    )
    tie_breaker = F.col("row").withField("text", F.lit("")).cast("string")
    deduped = first_per_group(
        keyed.join(leader_keys, "key", "left_semi"), ["key"], tie_breaker
    )
    return deduped.select("row.*").union(docs.where(~has_words))


def _text_digest() -> Column:
    return digest(text_or_empty()).alias("digest")


def _group_texts(
    docs: DataFrame,
    shingle_words: int,
    threshold: float,
    count_links: bool = False,
    boundary: int | None = None,
) -> DataFrame:
    """Return one row per distinct text; ``is_leader`` flags each component's representative."""
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need a word, and the threshold must be above 0 and at most 1"
        )
    min_jaccard = Fraction(threshold).limit_denominator(1_000_000)
    sets = _build_shingle_sets(docs, shingle_words, min_jaccard)
    set_aggs = [
        F.first(name).alias(name) for name in ("size", "n_shared", "shared", "prefix")
    ]
    classes = sets.where("n_shared > 0").groupBy("class_key")
    classes = classes.agg(
        F.min("node").alias("node"), F.sum("copies").alias("weight"), *set_aggs
    )
    classes = materialise_step(classes, "classes")
    links = link_sets(
        classes,
        candidate_lists(classes, min_jaccard, boundary),
        min_jaccard,
        count_links,
    )

    texts = join_lookup(
        sets, _assign_class_components(classes, links, min_jaccard), "class_key", "left"
    ).select(
        "digest",
        "first_id",
        "size",
        F.coalesce("component", "node").alias("component"),
        F.expr("coalesce(clique_weight, copies) - 1 + coalesce(n_links, 0) AS n_links"),
    )
    texts = materialise_step(texts, "linked-texts")
    release(sets, classes)

    sort_key = F.struct(F.col("first_id").isNull(), "first_id", "digest")
    leaders = texts.groupBy("component").agg(F.min(sort_key).alias("leader"))
    return join_lookup(texts, leaders, "component").select(
        "digest",
        "size",
        "n_links",
        F.col("leader.first_id").alias("component_id"),
        (F.col("leader.digest") == F.col("digest")).alias("is_leader"),
    )


def _assign_class_components(
    classes: DataFrame, links: DataFrame, share: Fraction
) -> DataFrame:
    """Assign a ``component`` to each class whose texts link to each other or to another class."""
    union_size = 2 * F.col("size") - F.col("n_shared")
    is_clique = F.col("n_shared") * share.denominator >= union_size * share.numerator
    attrs = classes.select(
        "node", "class_key", F.when(is_clique, F.col("weight")).alias("weight")
    )
    for extra_attrs in (
        links.withColumnRenamed("src", "node"),
        connected_components(links),
    ):
        attrs = attrs.unionByName(extra_attrs, allowMissingColumns=True)
    fallback_component = F.when(F.max("weight").isNotNull(), F.col("node"))
    by_class = attrs.groupBy("node").agg(
        F.max("class_key").alias("class_key"),
        F.coalesce(F.max("component"), fallback_component).alias("component"),
        F.max("weight").alias("clique_weight"),
        F.sum("n_links").alias("n_links"),
    )
    return by_class.drop("node")


def _build_shingle_sets(
    docs: DataFrame, shingle_words: int, share: Fraction
) -> DataFrame:
    by_text = select_texts(docs).groupBy("text")
    distinct_texts = by_text.agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
    )
    distinct_texts = materialise_step(
        distinct_texts.select("*", _text_digest()), "distinct-texts"
    )
    sets = map_with_frequencies(
        partition_into_blocks(distinct_texts, "digest"),
        lambda texts: Words(pc.ascii_lower(texts)),
        shingle_words,
        partial(_sort_shingles_by_frequency, share),
        _SETS,
    )
    sets = materialise_step(sets, "shingle-sets")
    release(distinct_texts)
    return sets


def _sort_shingles_by_frequency(
    share: Fraction, block: pa.Table, shingles: Shingles
) -> pa.Table:
    """Return each text's set size and its ``shared`` shingles in ascending frequency order.

    ``shared`` is empty for texts that cannot reach the Jaccard threshold ``share``.
    """
    pairs = np.sort(
        shingles.words.rows[shingles.starts].astype(np.int64) << 32 | shingles.codes
    )
    pairs = pairs[run_starts(pairs)]
    rows, codes = pairs >> 32, pairs & 0xFFFFFFFF
    is_shared = shingles.levels[codes] > 0
    sizes = np.bincount(rows, minlength=len(block))
    min_overlaps = -(-sizes * share.numerator // share.denominator)
    n_shared = np.bincount(rows[is_shared], minlength=len(block))
    n_shared[n_shared < min_overlaps] = 0

    keep_mask = is_shared & (n_shared > 0)[rows]
    rows, codes = rows[keep_mask], codes[keep_mask]
    sort_order = np.argsort(rows << 8 | shingles.levels[codes], kind="stable")
    tokens = shingles.hashes[codes[sort_order]].view(np.int64)
    offsets = lengths_to_offsets(n_shared)
    shared = as_binary(tokens, offsets)

    class_keys = block["digest"].to_pylist()
    for row in np.flatnonzero(n_shared):
        signature = sizes[row].tobytes() + shared[row].as_py()
        class_keys[row] = hashlib.blake2b(signature, digest_size=DIGEST_BYTES).digest()
    prefix_sizes = np.clip(n_shared - min_overlaps + SUBSET_SIZE, 0, n_shared)
    prefixes = tokens[ranges(offsets[:-1], prefix_sizes)]
    return pa.table(
        {
            "node": (block["block"][0].as_py() << 32) + np.arange(len(block)),
            **{name: block[name] for name in ("digest", "first_id", "copies")},
            "class_key": class_keys,
            "size": sizes,
            "n_shared": n_shared,
            "shared": shared,
            "prefix": pa.ListArray.from_arrays(
                lengths_to_offsets(prefix_sizes).astype(np.int32), prefixes
            ),
        }
    )
