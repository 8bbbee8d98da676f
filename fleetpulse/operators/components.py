"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges never
grows, and long chains shrink geometrically.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from fleetpulse.operators.groups import (
    join_group_aggregates,
    salt_column,
    aggregate_salted,
)
from fleetpulse.sources.scratch import materialize, work_folder


def with_min_member(df: DataFrame, group_key: str, member_column: str) -> DataFrame:
    """Add ``least``, the minimum ``member_column`` per ``group_key``, salting to avoid skew."""
    salted = df.select("*", salt_column(member_column))
    return join_group_aggregates(
        salted,
        aggregate_salted(salted, [group_key], least=F.min(member_column)),
        [group_key],
    ).drop("salt")


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` has two columns of the same orderable type. Direction, duplicates and self-loops are
    ignored. Each iteration is materialized, then deleted as soon as the next one is written.
    """
    endpoints = ", ".join(edges.columns)
    oriented_edges = edges.selectExpr(
        f"greatest({endpoints}) AS node", f"least({endpoints}) AS root"
    )
    next_edges = oriented_edges.filter("node != root").distinct()
    with ExitStack() as previous_stack:
        while True:
            with ExitStack() as current_stack:
                folder = current_stack.enter_context(
                    work_folder(edges.sparkSession, "stars")
                )
                oriented_edges = materialize(next_edges, folder)
                previous_stack.close()
                previous_stack.push(current_stack.pop_all())
            if _is_star_forest(oriented_edges):
                return materialize(oriented_edges)
            next_edges = _small_star(_large_star(oriented_edges))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has either a single, smaller neighbour or only larger neighbours."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, downward)")
    node_states = endpoints.groupBy("id").agg(
        expr("any(downward) AND count(*) > 1 AS unsettled")
    )
    return node_states.filter("unsettled").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    symmetric_edges = edges.selectExpr(
        "stack(2, node, root, root, node) AS (centre, neighbour)"
    )
    return (
        with_min_member(symmetric_edges, "centre", "neighbour")
        .filter("neighbour > centre")
        .selectExpr("neighbour AS node", "least(centre, least) AS root")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    with_min_root = with_min_member(edges, "node", "root")
    return with_min_root.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()
