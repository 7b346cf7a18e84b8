"""Distributed union-find.

Each task runs union-find on a bounded partition of the edges and replaces them with one edge from each node to its
local root. Between rounds, a join redirects every edge to the smallest parent of its lower endpoint. Edges are
partitioned by their higher endpoint, which spreads the edges of a very large component across all tasks.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, greatest, least, lit, pmod, xxhash64

from fleetloom.operators.components import is_star_forest, large_star
from fleetloom.storage.workspace import iterate_until_converged, materialized

LINKS_PER_TASK = 500_000


def connected_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return each non-root ``id`` with its ``root``, the smallest id in its connected component.

    ``links`` is an edge list with two long columns.
    """
    oriented_edges = links.select(
        greatest(*links.columns).alias("high"), least(*links.columns).alias("low")
    )
    with materialized(oriented_edges, "links") as stored_edges:
        n_buckets = stored_edges.count() // links_per_task + 1

        def contract(edges: DataFrame) -> DataFrame:
            bucketed = edges.withColumn("share", pmod(xxhash64("high"), lit(n_buckets)))
            return bucketed.groupBy("share").applyInArrow(
                _build_local_spanning_forest, "high long, low long"
            )

        forest = iterate_until_converged(
            contract(stored_edges),
            lambda edges: contract(large_star(edges)),
            is_star_forest,
            "forest",
        )
    return forest.selectExpr("high AS id", "low AS root")


def with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the ``root`` of each ``id`` from the output of :func:`connected_components`, defaulting to the id itself."""
    return df.join(roots, "id", "left").withColumn("root", coalesce("root", "id"))


def find_component_roots(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an edge list and the smallest node in each one's component."""
    nodes, inverse = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = inverse[: len(left)], inverse[len(left) :]
    parent = np.arange(len(nodes))
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        left, right = parent[left], parent[right]
    return nodes, nodes[parent]


def _build_local_spanning_forest(edges: pa.Table) -> pa.Table:
    nodes, roots = find_component_roots(
        edges["high"].to_numpy(), edges["low"].to_numpy()
    )
    return pa.table({"high": nodes[nodes != roots], "low": roots[nodes != roots]})
