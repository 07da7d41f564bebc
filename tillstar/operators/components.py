"""Connected components for records that are transitively linked by shared values."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.joins import lookup_join
from tillstar.sources.scratch import Materializer, ScratchSpace, materialize

_ORDERED_STEPS = 2


def _edges(links: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Connect nodes that share a link to the lowest of them, giving n - 1 edges instead of O(n^2) for all pairs."""
    link_stats = links.groupBy("link").agg(
        F.min("node").alias("other"), F.count("*").alias("holders")
    )
    hubs = scratch.keep(link_stats.filter("holders > 1").drop("holders"))
    return (
        lookup_join(links, hubs, ["link"], spread_by=["node"])
        .filter("node != other")
        .select("node", "other")
    )


def _select_leaders(edges: DataFrame, step: int) -> DataFrame:
    """Select each node's leader: the first of itself and its neighbours in a pseudorandom order that changes each step.

    The initial steps order by node id instead. This immediately contracts stars centred on their lowest
    node, and then merges the centres of overlapping stars.
    """
    symmetric_edges = edges.selectExpr(
        "inline(array(struct(node, other), struct(other as node, node as other)))"
    )
    neighbourhoods = symmetric_edges.selectExpr(
        "node", "explode(array(node, other)) as other"
    )
    sort_key = F.struct(
        F.xxhash64("other", F.lit(step)) if step >= _ORDERED_STEPS else F.lit(0),
        "other",
    )
    return neighbourhoods.groupBy("node").agg(F.min(sort_key)["other"].alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, dropping self-loops and duplicate edges."""
    with_node_leader = lookup_join(edges, leaders, ["node"], spread_by=["other"])
    other_leaders = leaders.toDF("other", "other_leader")
    cross_edges = lookup_join(
        with_node_leader, other_leaders, ["other"], spread_by=["node"], hot_in=edges
    ).filter("leader != other_leader")
    return cross_edges.selectExpr(
        "least(leader, other_leader) as node", "greatest(leader, other_leader) as other"
    ).distinct()


def find_component_leaders(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each ``node`` that has an edge to a ``leader``, an arbitrary node that represents its whole component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each step merges every node into a
    leader among its neighbours, removing a constant fraction of the nodes, so a chain of any length
    takes a logarithmic number of steps over progressively smaller tables.
    """
    leaders_by_step = []
    for step in count():
        leaders_by_step.append(scratch.keep(_select_leaders(edges, step)))
        edges = scratch.keep(_contract_edges(edges, leaders_by_step[-1]))
        if edges.isEmpty():
            break

    labels = leaders_by_step.pop()
    for leaders in reversed(leaders_by_step):
        joined = lookup_join(
            leaders,
            labels.toDF("leader", "last"),
            ["leader"],
            spread_by=["node"],
            how="left",
        )
        labels = scratch.keep(
            joined.selectExpr("node", "coalesce(last, leader) as leader")
        )
    return labels


def connected_components_from_edges(
    edges: DataFrame, keep: Materializer = materialize
) -> DataFrame:
    """Compute connected components from an edge list.

    Args:
        edges: ``node`` and ``other`` (bigint). Must already be materialized, as it is read several times.

    Returns:
        ``node``, ``component`` (its lowest node id) and ``members`` (its size), for nodes that have an edge.
    """
    with ScratchSpace(edges.sparkSession) as scratch:
        labels = find_component_leaders(edges, scratch)
        components = labels.groupBy("leader").agg(
            F.min("node").alias("component"), F.count("*").alias("members")
        )
        return keep(
            lookup_join(
                labels, scratch.keep(components), ["leader"], spread_by=["node"]
            ).drop("leader")
        )


def connected_components(links: DataFrame) -> DataFrame:
    """Group the nodes that are connected through shared links.

    Args:
        links: ``node`` (bigint) and ``link``; nodes with the same non-null link are connected.

    Returns:
        ``node``, ``component`` (its lowest node id) and ``members`` (its size), excluding isolated nodes.
    """
    with ScratchSpace(links.sparkSession) as scratch:
        return connected_components_from_edges(
            scratch.keep(_edges(links.filter("link is not null"), scratch))
        )
