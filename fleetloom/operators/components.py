"""Connected components using the alternating large-star/small-star algorithm of Kiveris et al. (2014).

No step enumerates the pairs within a group or collects a node's neighbours, and the edge count never grows, so a hot
link shared by many members adds no extra cost per member. Path lengths shrink geometrically with each iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count

from fleetloom.operators.joins import join_null_safe
from fleetloom.storage.workspace import iterate_until_converged, materialize


def connected_components(memberships: DataFrame) -> DataFrame:
    """Group the ``member`` values that share a ``link``, directly or transitively.

    Returns one row per member with ``component`` (the smallest member of its component) and the component's counts of
    ``members`` and distinct ``links``. Null links create no edges, and null members are ignored.
    """
    memberships = materialize(
        memberships.select("member", "link").filter("member IS NOT NULL").distinct(),
        "links",
    )
    linked = memberships.filter("link IS NOT NULL")
    min_member_per_link = linked.groupBy("link").agg(F.min("member").alias("low"))
    edges = (
        join_null_safe(linked, min_member_per_link, ["link"])
        .selectExpr("member AS high", "low")
        .filter("high <> low")
    )
    edges = iterate_until_converged(
        _contract_edges(edges), _contract_edges, is_star_forest, "edges"
    )

    # Attribute each link to its smallest member so that it is counted only once.
    link_counts = memberships.selectExpr("member", "0 AS links").union(
        min_member_per_link.selectExpr("low", "1")
    )
    members = link_counts.groupBy("member").agg(F.sum("links").alias("links"))
    roots = edges.selectExpr("high AS member", "low")
    labelled = members.join(roots, "member", "left").withColumn(
        "component", coalesce("low", "member")
    )
    sizes = labelled.groupBy("component").agg(
        count("*").alias("members"), F.sum("links").alias("links")
    )
    return join_null_safe(labelled.select("member", "component"), sizes, ["component"])


def _contract_edges(edges: DataFrame) -> DataFrame:
    return _small_star(large_star(edges)).distinct()


def _with_min_neighbour(edges: DataFrame, endpoint_col: str) -> DataFrame:
    """Add ``least``, the minimum neighbour of the node in ``endpoint_col``, or null if no neighbour is smaller."""
    min_neighbours = edges.groupBy(col("high").alias(endpoint_col)).agg(
        F.min(edges["low"]).alias("least")
    )
    return join_null_safe(edges, min_neighbours, [endpoint_col], "left")


def large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour, or to the node itself if none is smaller."""
    return _with_min_neighbour(edges, "low").selectExpr(
        "high", "coalesce(least, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    return _with_min_neighbour(edges, "high").selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    )


def is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, points)")
    nodes = endpoints.groupBy("node").agg(
        bool_or("points").alias("points"), count("*").alias("degree")
    )
    return nodes.filter("points AND degree > 1").isEmpty()
