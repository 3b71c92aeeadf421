"""Distributed connected components for graphs that may not fit on a single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegrid.llm.corpus import reduce_partitions, pin_with_fewer_partitions
from ridegrid.plans.joins import fits_broadcast, skew_safe_join
from ridegrid.plans.lineage import checkpoint_with_stats


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``node`` of an edge list (two id columns) to ``root``, its component's smallest id.

    Root nodes are omitted from the result. In each iteration, a node takes its smallest neighbour
    as its parent. The edge to that parent is redirected to the grandparent, and its other edges to
    the parents of both endpoints, so a chain converges in a logarithmic number of iterations.
    """
    node, root = F.col("node"), F.col("root")
    edges_df = pairs_df.select(
        F.greatest(*pairs_df.columns), F.least(*pairs_df.columns)
    ).toDF("node", "root")
    edges_df = edges_df.filter(node != root)
    while True:
        parents_df = pin_with_fewer_partitions(
            edges_df.groupBy("node").agg(F.min("root").alias("parent"))
        )
        can_broadcast = fits_broadcast(parents_df)
        joined_df = skew_safe_join(edges_df, parents_df, ["node"], small=can_broadcast)
        joined_df = skew_safe_join(
            joined_df, parents_df.toDF("root", "above"), ["root"], "left", can_broadcast
        )
        new_src = F.when(root == F.col("parent"), node).otherwise(F.col("parent"))
        new_dst = F.coalesce("above", "root")
        updated_df = checkpoint_with_stats(
            reduce_partitions(joined_df).select(
                F.greatest(new_src, new_dst).alias("node"),
                F.least(new_src, new_dst).alias("root"),
                ((new_src != node) | (new_dst != root)).alias("moved"),
            )
        )
        edges_df = updated_df.filter(node != root).drop("moved")
        if updated_df.filter("moved").isEmpty():
            return parents_df.toDF("node", "root")
