"""Connected components of a graph whose nodes are 64-bit ids.

Each iteration contracts the edges within every partition to stars and then points each node at its
grandparent (pointer jumping). This converges in few iterations even for long chains (Kiveris et
al., "Connected Components in MapReduce and Beyond", 2014). Edges are partitioned by their larger
endpoint, so a huge component never ends up in a single task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doctriage.operators.joins import lookup_join
from doctriage.sources.scratch import stage_to_parquet

EDGES = "node long, root long"

_EDGES_IN_MEMORY = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest id in its component.

    ``edges`` has the same two columns, with ``root`` less than ``node``.
    """
    while True:
        by_node = edges.repartition("node").sortWithinPartitions("node")
        forest = stage_to_parquet(by_node.mapInArrow(_contract_edges, EDGES))
        if _is_star_forest(forest):
            return forest.distinct()
        parents = forest.groupBy("node").agg(F.min("root")).toDF("root", "above")
        with_grandparents = lookup_join(
            forest, stage_to_parquet(parents), ["root"], "left"
        )
        edges = with_grandparents.select(
            "node", F.coalesce("above", "root").alias("root")
        )


def to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce each component to a star that links every other node to its smallest node.

    Input and output are arrays of shape ``(2, n_edges)``.
    """
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    left, right = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]


def to_edge_batch(edges: np.ndarray) -> pa.RecordBatch:
    """Convert an edge array to an Arrow record batch with the ``EDGES`` schema."""
    return pa.record_batch({"node": edges[0], "root": edges[1]})


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = [np.empty((2, 0), np.int64)]
    for batch in batches:
        buffer.append(np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()]))
        if sum(chunk.shape[1] for chunk in buffer) >= _EDGES_IN_MEMORY:
            stars = to_star_edges(np.hstack(buffer))
            # Keep the last node's edge buffered: the next batch may have more to merge with it.
            carry_over = stars[0] == buffer[-1][0, -1]
            yield to_edge_batch(stars[:, ~carry_over])
            buffer = [stars[:, carry_over]]
    yield to_edge_batch(to_star_edges(np.hstack(buffer)))


def _is_star_forest(forest: DataFrame) -> bool:
    """Return whether every node has exactly one root, treating each root as its own root."""
    assignments = forest.select(
        F.explode(F.array("node", "root")).alias("node"), "root"
    )
    conflict_flags = assignments.groupBy("node").agg(
        (F.min("root") < F.max("root")).alias("disputed")
    )
    return conflict_flags.filter("disputed").isEmpty()
