"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step needs only a node's minimum neighbour, which supports partial aggregation, so adjacency
lists are never collected. Even a path graph converges in a logarithmic number of steps.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from loanlens.runtime import broadcast_if_small, checkpoint_table


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to the minimum id in its component, as `parent`.

    Component roots (the minimum ids) have no row of their own.
    """
    edges = _canonicalize_edges(edge_list)
    while True:
        endpoints = edges.selectExpr(
            "stack(2, node, parent, parent, NULL) AS (via, lower)"
        )
        min_neighbours = broadcast_if_small(
            endpoints.groupBy("via")
            .agg(F.min("lower").alias("least"), count("*").alias("degree"))
            .filter("least IS NOT NULL")
        )
        if not min_neighbours.filter("degree > 1").count():
            return edges
        large_star = edges.join(
            min_neighbours, col("parent") == col("via"), "left"
        ).select("node", coalesce("least", "parent").alias("parent"))
        min_parents = broadcast_if_small(
            large_star.groupBy("node").agg(F.min("parent").alias("least"))
        )
        edges = _canonicalize_edges(
            large_star.join(min_parents, "node").selectExpr(
                "IF(parent = least, node, parent)", "least"
            )
        )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.toDF("one", "other").filter("one != other")
    return checkpoint_table(
        non_loop_edges.selectExpr(
            "greatest(one, other) AS node", "least(one, other) AS parent"
        ).distinct()
    )
