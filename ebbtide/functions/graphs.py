"""Distributed connected components for graphs too large for a single task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.functions.skew import with_group_totals
from ebbtide.sources.storage import ensure_checkpoint_dir


def connected_components(edges: DataFrame, node_column: str) -> DataFrame:
    """Map each node to its component's minimum node, given edges from a node to a smaller ``root``.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which converge in few iterations even on long chains and never
    increase the edge count. The minimum node of a component has no row of its own.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    node = F.col(node_column)
    root = F.col("root")
    min_neighbour = F.col("smallest")
    min_neighbour_agg = {"smallest": (F.min, root)}
    while True:
        edges = edges.distinct().checkpoint()
        neighbours = edges.unionByName(
            edges.select(root.alias(node_column), node.alias("root"))
        )

        # Converged when every node that has a smaller neighbour has no other neighbour.
        unconverged_nodes = (
            neighbours.groupBy(node_column)
            .agg(
                F.count("*").alias("degree"), F.bool_or(root < node).alias("is_member")
            )
            .filter(F.col("is_member") & (F.col("degree") > 1))
        )
        if unconverged_nodes.isEmpty():
            return edges

        large_star = (
            with_group_totals(neighbours, [node_column], "root", min_neighbour_agg)
            .filter(root > node)
            .select(root.alias(node_column), F.least(node, min_neighbour).alias("root"))
            .checkpoint()
        )
        edges = with_group_totals(
            large_star, [node_column], "root", min_neighbour_agg
        ).select(
            F.when(root == min_neighbour, node).otherwise(root).alias(node_column),
            min_neighbour.alias("root"),
        )
