"""A Merkle tree over a corpus, with one publishable root and a short inclusion proof per document.

All digests are lower-case hex SHA-256 strings, and are hashed in that form. A document's leaf is
the digest of its fields, each encoded as ``-`` if null and as ``<byte length>:<value>`` otherwise.
Each source has a tree over its leaves ordered by ``doc_id``, in which every ``arity`` consecutive
nodes share a parent (the last group may be smaller). The roots of these trees, the subroots, are
the leaves of a top-level tree, ordered by source with nulls first.

Texts are hashed map-side, so only digests are shuffled. Each source's tree is built from subtrees
of bounded size, however large the source is.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trailmill.llm.corpus import materialise_step, with_results
from trailmill.llm.multiproof import TOP_TREE, Multiproof
from trailmill.operators.batches import iter_rows
from trailmill.operators.joins import join_lookup, stack, with_membership
from trailmill.operators.ranking import with_running_totals
from trailmill.sources.workspace import release

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_NODE_KEY_COLUMNS = ["tree", "level", "position"]
_PROOF_STEP_TYPE = pa.struct({"before": pa.string(), "after": pa.string()})
_PROOF_SCHEMA = "subroot string, proof array<struct<before string, after string>>"

# Maximum number of leaves per subtree or per batch of proofs.
_LEAVES_PER_PARTITION = 8192


@dataclass(frozen=True)
class Manifest:
    """All Merkle tree digests of a corpus. ``root`` is None for an empty corpus.

    ``leaves`` holds each document's ``doc_id``, ``source``, ``leaf`` digest, global ``rank``, and
    ``position`` in a ``tree`` of ``tree_size`` leaves. ``inner`` holds the ``digest`` of every other
    node.
    """

    leaves: DataFrame
    inner: DataFrame
    root: str | None
    n_trees: int
    arity: int
    fields: Sequence[str]


def leaf_digest(fields: Sequence[str] = LEAF_FIELDS) -> Column:
    def encode_field(value: Column) -> Column:
        n_bytes = F.octet_length(value).cast("string")
        return F.coalesce(F.concat(n_bytes, F.lit(":"), value), F.lit("-"))

    return F.sha2(
        F.concat(*[encode_field(F.col(name).cast("string")) for name in fields]), 256
    )


def build_manifest(
    docs: DataFrame,
    arity: int = 3,
    fields: Sequence[str] = LEAF_FIELDS,
    partition_leaves: int = _LEAVES_PER_PARTITION,
) -> Manifest:
    """Hash the documents into a manifest. ``partition_leaves`` does not affect the digests.

    Every row becomes a leaf, including duplicates. Null ids sort first, and ties are broken by leaf
    digest. Null and empty texts hash differently, and texts are never truncated. Columns other than
    ``fields``, ``doc_id`` and ``source`` are ignored. Empty input returns an empty manifest.
    """
    if arity < 2:
        raise ValueError("a node needs room for at least two children")
    hashed_df = docs.select("doc_id", "source", leaf_digest(fields).alias("leaf"))
    hashed_df = materialise_step(hashed_df, "leaf-digests")
    sources_df = hashed_df.groupBy("source").agg(F.count("*").alias("tree_size"))
    sources_df = with_running_totals(
        sources_df, ["source"], number=F.lit(1), end=F.col("tree_size")
    )
    sources_df = materialise_step(
        sources_df.withColumnRenamed("source", "name"), "manifest-sources"
    )
    n_trees, max_tree_size = sources_df.agg(F.count("*"), F.max("tree_size")).first()

    ranked_df = with_running_totals(
        hashed_df, ["source", "doc_id", "leaf"], rank=F.lit(1)
    )
    leaves = ranked_df.join(
        sources_df, F.col("source").eqNullSafe(F.col("name"))
    ).select(
        *hashed_df.columns,
        (F.col("rank") - 1).alias("rank"),
        (F.col("number") - 1).alias("tree"),
        "tree_size",
        (F.col("rank") - 1 - F.col("end") + F.col("tree_size")).alias("position"),
    )
    leaves = materialise_step(leaves, "manifest-leaves")
    release(hashed_df, sources_df)

    build_levels = partial(
        _build_tree_levels, arity, max(1, int(math.log(partition_leaves, arity)))
    )
    is_root = F.col("tree_size") <= F.pow(F.lit(arity), "level")
    source_tiers = build_levels(_leaves_to_nodes(leaves), max_tree_size or 0)
    subroots_df = (
        stack(*source_tiers).where(is_root).withColumn("position", F.col("tree"))
    )
    top_tree_cols = {"tree": TOP_TREE, "tree_size": n_trees, "level": 0}
    top_tree_cols = {
        name: F.lit(value).cast("long") for name, value in top_tree_cols.items()
    }
    top_tiers = build_levels(
        materialise_step(subroots_df.withColumns(top_tree_cols), "subroots"), n_trees
    )
    root = stack(*top_tiers).where(is_root).agg(F.max("digest")).first()[0]
    return Manifest(
        leaves, stack(*source_tiers[1:], *top_tiers), root, n_trees, arity, list(fields)
    )


def write_manifest(manifest: Manifest, path: str) -> None:
    """Write a manifest as three new Parquet tables. The summary is written last to mark completion."""
    manifest.leaves.write.parquet(f"{path}/leaves")
    manifest.inner.write.parquet(f"{path}/inner")
    summary_df = manifest.leaves.sparkSession.range(1, numPartitions=1).select(
        F.lit(manifest.root).cast("string").alias("root"),
        *[
            F.lit(getattr(manifest, name)).alias(name)
            for name in ("n_trees", "arity", "fields")
        ],
    )
    summary_df.write.parquet(f"{path}/summary")


def read_manifest(spark: SparkSession, path: str) -> Manifest:
    tables = [
        spark.read.parquet(f"{path}/{name}") for name in ("leaves", "inner", "summary")
    ]
    return Manifest(*tables[:2], **tables[2].first().asDict())


def build_inclusion_proofs(
    manifest: Manifest,
    requested_df: DataFrame,
    partition_leaves: int = _LEAVES_PER_PARTITION,
) -> DataFrame:
    """Add ``subroot`` and ``proof`` to rows from ``manifest.leaves``, preserving extra columns.

    A proof has one step per level up to the root, holding the concatenated sibling digests
    ``before`` and ``after`` the path. Each partition of adjacent leaves fetches its missing nodes
    once, derives the rest, and expands the proof for each leaf. Duplicate rows get the same proof,
    existing ``subroot`` and ``proof`` columns are overwritten, and empty input returns no rows.
    """
    partition = F.call_function("div", F.col("rank"), F.lit(partition_leaves)).alias(
        "partition"
    )
    # Alias the columns to disambiguate them, as both sides of the cogroup come from the same table.
    leaf_cols = [
        F.col(name).alias(name) for name in ("tree", "tree_size", "position", "leaf")
    ]
    partitioned_df = requested_df.select(
        partition, *leaf_cols, F.struct("*").alias("row")
    )
    tree_shape = manifest.n_trees, manifest.arity

    request_schema = ", ".join(
        f"{name} long" for name in ["partition", *_NODE_KEY_COLUMNS]
    )
    grouped_positions = partitioned_df.drop("row", "leaf").groupBy("partition")
    missing_df = grouped_positions.applyInArrow(
        lambda leaves: _find_missing_nodes(*tree_shape, leaves), request_schema
    )
    missing_df = materialise_step(missing_df, "missing-nodes")
    fetched_df = missing_df.join(
        stack(manifest.inner, _leaves_to_nodes(manifest.leaves)), _NODE_KEY_COLUMNS
    )

    schema = StructType(
        [partitioned_df.schema["row"], *StructType.fromDDL(_PROOF_SCHEMA)]
    )
    by_partition = partitioned_df.groupBy("partition").cogroup(
        fetched_df.groupBy("partition")
    )
    proofs_df = by_partition.applyInArrow(partial(_expand_proofs, *tree_shape), schema)
    return with_results(proofs_df, "subroot", "proof")


def fold(leaf: Column, proof: Column) -> Column:
    """Compute the Merkle root from a leaf digest and its inclusion proof."""

    def hash_with_siblings(digest: Column, step: Column) -> Column:
        return F.sha2(F.concat(step["before"], digest, step["after"]), 256)

    return F.aggregate(proof, leaf, hash_with_siblings)


def audit_documents(
    manifest: Manifest, docs: DataFrame, join_key: str = "doc_id"
) -> DataFrame:
    """Verify a later copy of the corpus against the root, returning one row per manifest document.

    Each row has ``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof``, the ``folded_root`` computed
    from the proof and the current document, and a ``verified`` flag that is true if the roots match.

    A document that is still present and unchanged is verified. Otherwise, a null-safe join on
    ``join_key`` finds its current version, taking the smallest leaf digest if several rows match. If
    no row matches, ``folded_root`` is null. Rows that aren't in the manifest are ignored.
    """
    current_df = docs.select(
        F.col(join_key).alias("key"), leaf_digest(manifest.fields).alias("leaf")
    )
    current_df = materialise_step(current_df, "current-leaves")
    fallback_df = current_df.groupBy("key").agg(F.min("leaf").alias("stand_in"))
    flagged_df = with_membership(
        manifest.leaves, current_df.select("leaf"), "is_unchanged"
    )
    joined_df = join_lookup(
        flagged_df, fallback_df, [F.col(join_key).eqNullSafe(F.col("key"))], "left"
    )
    current_leaf = F.when(F.col("is_unchanged"), F.col("leaf")).otherwise(
        F.col("stand_in")
    )
    audit_df = joined_df.select(*manifest.leaves.columns, current_leaf.alias("current"))
    audit_df = materialise_step(audit_df, "audited-leaves")
    release(current_df)

    roots_df = build_inclusion_proofs(manifest, audit_df).select(
        "doc_id",
        "leaf",
        "subroot",
        F.lit(manifest.root).cast("string").alias("root"),
        "proof",
        fold(F.col("current"), F.col("proof")).alias("folded_root"),
    )
    return roots_df.withColumn(
        "verified", F.col("folded_root").eqNullSafe(F.col("root"))
    )


def _leaves_to_nodes(leaves: DataFrame) -> DataFrame:
    level = F.lit(0).cast("long").alias("level")
    return leaves.select(
        "tree", "tree_size", level, "position", F.col("leaf").alias("digest")
    )


def _build_tree_levels(
    arity: int, height: int, leaves: DataFrame, largest: int
) -> list[DataFrame]:
    """Build the trees bottom-up and return the leaves, then one DataFrame per ``height`` levels."""

    def hash_parent_level(child_col: str) -> Column:
        group_starts = F.sequence(F.lit(1), F.size(child_col), F.lit(arity))
        return F.transform(
            group_starts,
            lambda start: F.sha2(
                F.array_join(F.slice(child_col, start, arity), ""), 256
            ),
        )

    tiers, base_level = [leaves], 0
    while arity**base_level < largest:
        subtree = F.call_function("div", F.col("position"), F.lit(arity**height))
        ordered_digests = F.sort_array(F.collect_list(F.struct("position", "digest")))[
            "digest"
        ]
        subtrees_df = (
            tiers[-1]
            .where(
                (F.col("level") == base_level)
                & (F.col("tree_size") > arity**base_level)
            )
            .groupBy("tree", "tree_size", subtree.alias("subtree"))
            .agg(ordered_digests.alias("row_0"))
        )
        level_structs = []
        for step in range(1, height + 1):
            subtrees_df = subtrees_df.withColumn(
                f"row_{step}", hash_parent_level(f"row_{step - 1}")
            )
            level = F.lit(base_level + step).cast("long").alias("level")
            first_position = (F.col("subtree") * arity ** (height - step)).alias(
                "first"
            )
            level_structs.append(
                F.struct(level, first_position, F.col(f"row_{step}").alias("digests"))
            )
        nodes_df = (
            subtrees_df.select("tree", "tree_size", F.inline(F.array(*level_structs)))
            .where(F.col("tree_size") > F.pow(F.lit(arity), F.col("level") - 1))
            .select("*", F.posexplode("digests").alias("offset", "digest"))
            .withColumn("position", F.col("first") + F.col("offset"))
        )
        tiers.append(
            materialise_step(nodes_df.select(*leaves.columns), "manifest-nodes")
        )
        base_level += height
    return tiers


def _build_multiproof(n_trees: int, arity: int, leaves: pa.Table) -> Multiproof:
    trees, sizes, positions = (
        leaves.select(["tree", "tree_size", "position"]).to_pydict().values()
    )
    return Multiproof(
        zip(trees, positions), {TOP_TREE: n_trees, **dict(zip(trees, sizes))}, arity
    )


def _find_missing_nodes(n_trees: int, arity: int, leaves: pa.Table) -> pa.Table:
    missing = np.array(
        _build_multiproof(n_trees, arity, leaves).missing(), dtype=np.int64
    ).reshape(-1, 3)
    partition = pa.repeat(leaves["partition"][0], len(missing))
    return pa.table({"partition": partition, **dict(zip(_NODE_KEY_COLUMNS, missing.T))})


def _expand_proofs(
    n_trees: int, arity: int, leaves: pa.Table, fetched: pa.Table
) -> pa.Table:
    multiproof = _build_multiproof(n_trees, arity, leaves)
    leaf_digests = dict(zip(multiproof.leaves, leaves["leaf"].to_pylist()))
    node_keys = iter_rows(fetched.select(_NODE_KEY_COLUMNS).to_batches())
    digests = multiproof.derive(
        leaf_digests | dict(zip(node_keys, fetched["digest"].to_pylist()))
    )

    steps, paths = multiproof.expand(digests)
    paths = pa.array(paths, pa.list_(pa.int32()))
    proofs = pa.ListArray.from_arrays(
        paths.offsets, pa.array(steps, _PROOF_STEP_TYPE).take(paths.values)
    )
    subroots = [digests[TOP_TREE, 0, tree] for tree in leaves["tree"].to_pylist()]
    return pa.table({"row": leaves["row"], "subroot": subroots, "proof": proofs})
