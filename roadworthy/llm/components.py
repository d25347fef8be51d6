"""Connected components for the star-shaped graphs formed by duplicates, where hooking converges in one or two rounds.

These graphs are far smaller than the corpus and shrink every round, so each step is partitioned by its own row count.
"""

from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadworthy.operators.frames import aggregate, skew_join, with_exprs
from roadworthy.sources.workspace import resolve_job_folder, write_run_table

# Link tables with up to this many rows are broadcast; larger ones use a shuffle join.
BROADCAST_LINKS = 500_000

_LINKS_PER_TASK = 50_000


@dataclass(frozen=True)
class Links:
    """A materialized table of links from ``node`` to ``parent``, with its row count."""

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, rows: DataFrame) -> "Links":
        # Write a table: a checkpoint would inherit the plan's size estimate, whose digit count doubles per self-join.
        materialized = write_run_table(
            rows, resolve_job_folder(rows.sparkSession, None, "links"), "links"
        )
        count = materialized.count()
        return cls(materialized.coalesce(max(ceil(count / _LINKS_PER_TASK), 1)), count)

    def relabel(self, rows: DataFrame, column: str) -> DataFrame:
        """Replace each value in ``column`` that matches a node with its parent. Each node must have only one parent."""
        return with_exprs(
            self.attach(rows, column), **{column: f"coalesce(link.parent, {column})"}
        ).select(*rows.columns)

    def attach(self, rows: DataFrame, column: str) -> DataFrame:
        """Left join the links on ``column`` = ``node``, adding the match as a ``link`` struct (null if unmatched)."""
        lookup = self.rows.select(
            F.col("node").alias(column), F.struct("*").alias("link")
        )
        if self.count <= BROADCAST_LINKS:
            return rows.join(F.broadcast(lookup), column, "left")
        return skew_join(rows, lookup, [column], "left")


def find_roots(parents: DataFrame) -> Links:
    """Link each ``node`` in a forest to the root of its tree, given its single ``parent``.

    Pointer jumping doubles the distance covered each round. A node has converged once its parent has converged or
    is a root.
    """
    current = Links.of(parents.selectExpr("node", "parent", "true AS moving"))
    while not current.rows.filter("moving").isEmpty():
        next_links = current.attach(current.rows, "parent").selectExpr(
            "node",
            "coalesce(link.parent, parent) AS parent",
            "coalesce(link.moving, false) AS moving",
        )
        current = Links.of(next_links)
    return Links(current.rows.drop("moving"), current.count)


def find_connected_components(edges: DataFrame) -> Links:
    """Given ``node``-``parent`` edges, link each node to the smallest in its component, omitting self-links."""
    links = Links.of(edges.filter("node <> parent"))
    components = Links(links.rows.limit(0), 0)
    while links.count:
        oriented_edges = links.rows.selectExpr(
            "greatest(node, parent) AS node", "least(node, parent) AS parent"
        )
        roots = find_roots(aggregate(oriented_edges, ["node"], parent="min(parent)"))
        components = Links.of(
            roots.relabel(components.rows, "parent").unionByName(roots.rows)
        )
        links = Links.of(
            roots.relabel(roots.relabel(links.rows, "node"), "parent")
            .filter("node <> parent")
            .distinct()
        )
    return components
