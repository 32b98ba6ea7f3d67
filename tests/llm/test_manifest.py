"""Test the manifest and its inclusion proofs against a naive level-by-level Merkle tree."""

import hashlib
from collections import Counter
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.building import make_df
from tests.llm.corpora import collect_multiset, make_mixed_rows
from trailmill.llm.manifest import (
    audit_documents,
    build_manifest,
    fold,
    build_inclusion_proofs,
    read_manifest,
    write_manifest,
)
from trailmill.llm.multiproof import TOP_TREE, Multiproof

COLUMNS = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def reference_merkle_proof(
    leaves: list[str], position: int, arity: int
) -> tuple[str, tuple]:
    """Return the Merkle root and the left and right sibling hashes along a leaf's path."""
    level, steps = leaves, ()
    while len(level) > 1:
        groups = [level[start : start + arity] for start in range(0, len(level), arity)]
        position, offset = divmod(position, arity)
        steps += (
            (
                "".join(groups[position][:offset]),
                "".join(groups[position][offset + 1 :]),
            ),
        )
        level = [digest(*group) for group in groups]
    return level[0], steps


def brute_force(rows: list[tuple], arity: int) -> list[tuple]:
    """Return a (row, subroot, root, proof) tuple for each row."""
    by_id = sorted(rows, key=lambda row: (row[0] is not None, row[0], leaf_of(row)))
    ordered = sorted(by_id, key=lambda row: (row[1] is not None, row[1]))
    sources = [list(group) for _, group in groupby(ordered, lambda row: row[1])]
    trees = [list(map(leaf_of, source)) for source in sources]
    subroots = [reference_merkle_proof(tree, 0, arity)[0] for tree in trees]
    results = []
    for tree_index, (source, tree) in enumerate(zip(sources, trees)):
        root, top_proof = reference_merkle_proof(subroots, tree_index, arity)
        for position, row in enumerate(source):
            results.append(
                (
                    row,
                    subroots[tree_index],
                    root,
                    reference_merkle_proof(tree, position, arity)[1] + top_proof,
                )
            )
    return results


def make_corpus_rows() -> list[tuple]:
    """Build rows for one large source, a null source, and small sources down to a single row."""
    sources = ["big"] * 5 + [None, ""]
    rows = [
        (
            doc_id,
            sources[n % 7],
            "en" if n % 4 else None,
            text and len(text) or None,
            text,
        )
        for n, (doc_id, text) in enumerate(make_mixed_rows(110))
    ]
    for size, source in enumerate(
        ["Z", "é", "～", "🙂", "a", "b", "c", "d", "e", "f"], 1
    ):
        rows += [(2000 + 10 * size + n, source, "fr", 3, "a\nb") for n in range(size)]
    return rows + [(7, "big", "-", 1, "same id")] * 2


def table(spark, rows):
    conflicting_cols = {
        name: F.lit(name)
        for name in ("leaf", "tree", "position", "rank", "key", "proof")
    }
    return make_df(spark, COLUMNS, rows).coalesce(2).withColumns(conflicting_cols)


@pytest.mark.parametrize("arity, partition_leaves", [(3, 10), (2, 8192)])
def test_roots_and_proofs_match_brute_force(
    spark, small_blocks, arity, partition_leaves
):
    rows = make_corpus_rows()
    manifest = build_manifest(
        table(spark, rows), arity, partition_leaves=partition_leaves
    )
    expected = brute_force(rows, arity)
    assert manifest.root == expected[0][2]
    expected = [
        (row[0], leaf_of(row), subroot, proof) for row, subroot, _, proof in expected
    ]

    for step in (1, 7):
        selected_df = manifest.leaves.where(F.col("rank") % step == 0)
        proofs_df = build_inclusion_proofs(manifest, selected_df, partition_leaves)
        actual = proofs_df.withColumn(
            "folded", fold(F.col("leaf"), F.col("proof"))
        ).collect()
        proofs = Counter(
            (row.doc_id, row.leaf, row.subroot, tuple(row.proof)) for row in actual
        )
        assert proofs == Counter(expected[::step])
        assert {row.folded for row in actual} == {manifest.root}


def test_stored_manifest_detects_modified_and_missing_documents(
    spark, small_blocks, tmp_path
):
    rows = make_corpus_rows()
    write_manifest(build_manifest(table(spark, rows)), str(tmp_path))
    # Delete document 0, corrupt documents 1 and 2, and add a new one.
    modified_rows = [
        (*rows[1][:4], rows[1][4] + " "),
        (2, "moved", *rows[2][2:]),
        *rows[3:],
    ]
    modified_rows.append((9999, "big", "en", 3, "new"))

    audit_df = audit_documents(
        read_manifest(spark, str(tmp_path)), table(spark, modified_rows)
    )
    actual = collect_multiset(
        audit_df.select("doc_id", "verified", F.isnull("folded_root"))
    )
    assert actual == Counter(
        (row[0], row[0] not in (0, 1, 2), row[0] == 0) for row in rows
    )


@pytest.mark.parametrize("rows", [[], [(None,) * 5]])
def test_root_is_none_when_empty_and_leaf_hash_for_single_document(
    spark, small_blocks, rows
):
    manifest = build_manifest(table(spark, rows))
    leaf = digest("-----")
    assert manifest.root == (leaf if rows else None)
    actual = audit_documents(manifest, table(spark, rows)).collect()
    assert actual == [(None, leaf, leaf, leaf, [], leaf, True)] * len(rows)


@settings(deadline=None)
@given(st.integers(1, 90), st.integers(2, 4), st.data())
def test_multiproof_nodes_are_necessary_and_sufficient(size, arity, data):
    selected = data.draw(st.sets(st.integers(0, size - 1), min_size=1))
    leaves = [digest(str(n)) for n in range(size)]
    multiproof = Multiproof(
        [(0, position) for position in selected], {TOP_TREE: 1, 0: size}, arity
    )

    def leaf_range(level: int, position: int) -> range:
        return range(position * arity**level, min((position + 1) * arity**level, size))

    def hash_node(level: int, position: int) -> str:
        child_positions = [
            n for n in range(position * arity, (position + 1) * arity) if level
        ]
        children = [
            hash_node(level - 1, n) for n in child_positions if leaf_range(level - 1, n)
        ]
        return digest(*children) if level else leaves[position]

    covered = [
        leaf for _, *coords in multiproof.missing() for leaf in leaf_range(*coords)
    ]
    assert sorted([*covered, *selected]) == list(range(size))
    assert all(
        selected & {*leaf_range(level + 1, n // arity)}
        for _, level, n in multiproof.missing()
    )

    known_hashes = {coords: hash_node(*coords[1:]) for coords in multiproof.missing()}
    known_hashes |= dict(
        zip(multiproof.leaves, [leaves[position] for position in selected])
    )
    assert (
        multiproof.derive(known_hashes)[TOP_TREE, 0, 0]
        == reference_merkle_proof(leaves, 0, arity)[0]
    )
