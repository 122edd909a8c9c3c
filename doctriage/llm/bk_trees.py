"""BK-trees over 64-bit fingerprints (Burkhard and Keller, 1973), built and searched breadth-first.

A node's children are keyed by their Hamming distance to it. By the triangle inequality, a query at
distance ``d`` from a node can only match in subtrees keyed from ``d - radius`` to ``d + radius``.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from doctriage.llm.arrays import concat_ranges

_MAX_DISTANCE = 64


class Forest(NamedTuple):
    """One BK-tree per key in the sorted ``names``. Nodes are indices into ``fingerprints``."""

    fingerprints: np.ndarray
    names: np.ndarray
    roots: np.ndarray
    edge_keys: np.ndarray
    children: np.ndarray


def build_forest(tree_keys: np.ndarray, fingerprints: np.ndarray) -> Forest:
    """Group the fingerprints by tree key and build one BK-tree per group."""
    unique_tree_keys, roots, tree_indices = np.unique(
        tree_keys, return_index=True, return_inverse=True
    )
    pending = np.arange(len(tree_keys))
    parents = roots[tree_indices]
    edges = [np.empty((2, 0), np.int64)]
    while (needs_insert := pending != parents).any():
        pending = pending[needs_insert]
        parents = parents[needs_insert]
        edge_keys = _edge_key(
            parents, _hamming_distances(fingerprints[pending], fingerprints[parents])
        )
        edge_keys, first_indices, inverse_indices = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        edges.append(np.stack([edge_keys, pending[first_indices]]))
        parents = pending[first_indices][inverse_indices]
    edge_keys, children = np.hstack(edges)
    order = np.argsort(edge_keys)
    return Forest(
        fingerprints, unique_tree_keys, roots, edge_keys[order], children[order]
    )


def search(
    forest: Forest, tree_keys: np.ndarray, fingerprints: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Search each query's tree and return all (query, node) index pairs within ``radius``."""
    query_indices = np.flatnonzero(np.isin(tree_keys, forest.names))
    nodes = forest.roots[np.searchsorted(forest.names, tree_keys[query_indices])]
    matches = [np.empty((2, 0), np.int64)]
    while len(query_indices):
        distances = _hamming_distances(
            fingerprints[query_indices], forest.fingerprints[nodes]
        )
        matches.append(np.stack([query_indices, nodes])[:, distances <= radius])
        starts = np.searchsorted(forest.edge_keys, _edge_key(nodes, distances - radius))
        ends = np.searchsorted(
            forest.edge_keys, _edge_key(nodes, distances + radius), "right"
        )
        query_indices = np.repeat(query_indices, ends - starts)
        nodes = forest.children[concat_ranges(starts, ends - starts)]
    return tuple(np.hstack(matches))


def _hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def _edge_key(parents: np.ndarray, distances: np.ndarray) -> np.ndarray:
    return parents * (_MAX_DISTANCE + 1) + np.clip(distances, 0, _MAX_DISTANCE)
