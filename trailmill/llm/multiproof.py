"""Merkle multiproof for a batch of manifest leaves, expandable into per-leaf inclusion proofs.

The paths of nearby leaves merge quickly, so most sibling nodes can be computed from other paths.
Only the remaining siblings must be fetched (the Octopus algorithm of Aumasson and Endignoux,
"Improving Stateless Hash-Based Signatures", CT-RSA 2018).
"""

import hashlib
from collections.abc import Iterable, Mapping

# Id of the top-level tree, whose leaves are the roots of the per-source trees.
TOP_TREE = -1

# Node address: (tree, level counted from the leaves, position within the level).
Coordinate = tuple[int, int, int]


class Multiproof:
    """Merkle paths for ``leaves``, given as (tree, position), in trees of ``sizes`` leaves."""

    def __init__(
        self, leaves: Iterable[tuple[int, int]], sizes: Mapping[int, int], arity: int
    ):
        self._sizes, self._arity = sizes, arity
        self.leaves = [self._at(tree, 0, position) for tree, position in leaves]
        self._parents: dict[Coordinate, Coordinate] = {}
        self._children: dict[Coordinate, list[Coordinate]] = {}
        for node in self.leaves:
            while node not in self._parents and self._width(*node[:2]) > 1:
                tree, level, position = node
                parent = self._parents[node] = self._at(
                    tree, level + 1, position // arity
                )
                start = position - position % arity
                siblings = range(start, min(start + arity, self._width(tree, level)))
                self._children[parent] = [
                    (tree, level, sibling) for sibling in siblings
                ]
                node = parent

    def missing(self) -> list[Coordinate]:
        """Return the sibling nodes that are not on any path and therefore must be fetched."""
        sibling_groups = self._children.values()
        return [
            node
            for group in sibling_groups
            for node in group
            if node not in self._parents
        ]

    def derive(self, known_digests: Mapping[Coordinate, str]) -> dict[Coordinate, str]:
        """Return the given leaf and ``missing`` digests plus the computed internal node digests."""
        digests = dict(known_digests)
        for node in sorted(self._children, key=_level_sort_key):
            concatenated = "".join(digests[child] for child in self._children[node])
            digests[node] = hashlib.sha256(concatenated.encode()).hexdigest()
        return digests

    def expand(
        self, digests: Mapping[Coordinate, str]
    ) -> tuple[list[tuple], list[list[int]]]:
        """Return all proof steps as (left, right) sibling digests, and each leaf's step indices."""
        steps, paths = [], {}
        for node in sorted(self._parents, key=_level_sort_key, reverse=True):
            parent, index = self._parents[node], node[2] % self._arity
            child_digests = [digests[child] for child in self._children[parent]]
            paths[node] = [len(steps), *paths.get(parent, ())]
            steps.append(
                ("".join(child_digests[:index]), "".join(child_digests[index + 1 :]))
            )
        return steps, [paths.get(leaf, []) for leaf in self.leaves]

    def _width(self, tree: int, level: int) -> int:
        return -(-self._sizes[tree] // self._arity**level)

    def _at(self, tree: int, level: int, position: int) -> Coordinate:
        """Return a node's coordinate, addressing a source tree's root as a leaf of the top tree."""
        is_subtree_root = tree != TOP_TREE and self._width(tree, level) == 1
        return (TOP_TREE, 0, tree) if is_subtree_root else (tree, level, position)


def _level_sort_key(node: Coordinate) -> tuple[bool, int]:
    return node[0] == TOP_TREE, node[1]
