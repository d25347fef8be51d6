"""Connected components and shortest paths in an undirected graph, stored as ``node`` and ``neighbour`` columns.

Both algorithms shorten long chains geometrically instead of traversing one edge per iteration, aggregate each
node's edges so that high-degree nodes are spread across tasks, and checkpoint every iteration.
"""

from itertools import count

from pyspark.sql import DataFrame

from roadworthy.operators.frames import aggregate, skew_join, union_by_name
from roadworthy.sources.workspace import checkpoint_to_workspace


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge with its ``component``, identified by one of the component's nodes.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis").
    Each node is merged into the node with the smallest hash among itself and its neighbours, which shrinks the
    graph by a constant factor. Components contracted to a single node drop out of later iterations.
    """
    remaining_edges = checkpoint_to_workspace(_symmetrise_edges(edges))
    contractions = []
    for iteration in count():
        node_key, neighbour_key = (
            f"struct(xxhash64({iteration}, {endpoint}) AS draw, {endpoint} AS node)"
            for endpoint in ("node", "neighbour")
        )
        representatives = aggregate(
            remaining_edges,
            ["node"],
            component=f"min(least({node_key}, {neighbour_key})).node",
        )
        contractions.append(representatives)
        # Each pass relabels one endpoint and reverses the edge, so two passes relabel both endpoints.
        for _ in range(2):
            relabelled = skew_join(remaining_edges, representatives, ["node"])
            remaining_edges = relabelled.selectExpr(
                "neighbour AS node", "component AS neighbour"
            )
        remaining_edges = checkpoint_to_workspace(
            remaining_edges.filter("node <> neighbour").distinct()
        )
        if remaining_edges.isEmpty():
            break

    components = contractions.pop()
    for representatives in reversed(contractions):
        members = representatives.selectExpr("node AS member", "component AS node")
        components = skew_join(members, components, ["node"], "left").selectExpr(
            "member AS node", "coalesce(component, node) AS component"
        )
    return components


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the nearest ``source`` and its ``distance`` in edges for each ``node`` reachable from ``sources``.

    ``sources`` has a ``node`` column and its label, ``source``. Ties go to the smallest label. Each iteration
    relaxes the edges of the frontier: the nodes whose distance or label just improved. Nodes at or below the
    frontier's minimum distance are settled, so they and their edges leave the loop and are not checkpointed again.
    """
    weighted_edges = _add_shortcut_edges(
        _symmetrise_edges(edges).selectExpr("*", "1L AS length")
    )
    distances = checkpoint_to_workspace(
        sources.selectExpr("node", "0L AS distance", "source", "true AS improved")
    )
    settled_dfs = []
    while (
        min_distance := distances.filter("improved")
        .selectExpr("min(distance)")
        .first()[0]
    ) is not None:
        settled = distances.filter(f"distance <= {min_distance}")
        settled_dfs.append(settled)
        active_edges = skew_join(
            weighted_edges,
            settled.selectExpr("node AS neighbour"),
            ["neighbour"],
            "left_anti",
        )
        candidates = skew_join(
            active_edges, distances.filter("improved"), ["node"]
        ).selectExpr(
            "neighbour AS node", "distance + length AS distance", "source", "improved"
        )
        unsettled = distances.filter(f"distance > {min_distance}").selectExpr(
            "node", "distance", "source", "false AS improved"
        )
        shortest = aggregate(
            unsettled.unionByName(candidates),
            ["node"],
            chosen="min(struct(distance, source, improved))",
        )
        distances = checkpoint_to_workspace(shortest.select("node", "chosen.*"))
        weighted_edges = checkpoint_to_workspace(
            skew_join(active_edges, settled, ["node"], "left_anti")
        )
    return union_by_name([*settled_dfs, distances]).drop("improved")


def _add_shortcut_edges(edges: DataFrame) -> DataFrame:
    """Add shortcuts spanning 2, 4, 8... edges of a chain by connecting the neighbours of each degree-2 node.

    Parallel edges are deduplicated at every level, so chains with parallel paths shorten like simple chains.
    """
    levels = [checkpoint_to_workspace(_keep_shortest_edges(edges))]
    # Cap the levels: a cycle would yield shortcuts forever, and no shortest path exceeds the edge count.
    for _ in range(levels[0].count().bit_length()):
        edge_expr = "struct(neighbour, length)"
        adjacency = aggregate(
            levels[-1],
            ["node"],
            routes="count(*)",
            one=f"min({edge_expr})",
            other=f"max({edge_expr})",
        )
        shortcuts = adjacency.filter("routes = 2").selectExpr(
            "one.neighbour AS node",
            "other.neighbour AS neighbour",
            "one.length + other.length AS length",
        )
        level = checkpoint_to_workspace(
            _keep_shortest_edges(_symmetrise_edges(shortcuts))
        )
        if level.isEmpty():
            break
        levels.append(level)
    return union_by_name(levels)


def _keep_shortest_edges(edges: DataFrame) -> DataFrame:
    return aggregate(edges, ["node", "neighbour"], length="min(length)")


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    directions = (
        "array(struct(node, neighbour), struct(neighbour AS node, node AS neighbour))"
    )
    return edges.selectExpr(f"inline({directions})", "* EXCEPT (node, neighbour)")
