"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame

from gaugecast.relational import aggregate, project
from gaugecast.sources.scratch import Materializer


def connected_components(pairs_df: DataFrame, checkpoint: Materializer) -> DataFrame:
    """Given edges ``(one, other)``, map each node (``child``) to the smallest node in its component (``parent``).

    The smallest node gets no row of its own. Each iteration is materialized, and a chain of n nodes takes about
    log n iterations. No step collects a node's adjacency list.
    """
    directed_df = project(
        pairs_df.filter("one != other"),
        child="greatest(one, other)",
        parent="least(one, other)",
    )
    edges_df = checkpoint(directed_df.distinct())
    while not _has_converged(edges_df):
        edges_df = checkpoint(_small_star(_large_star(edges_df)))
    return edges_df


def _large_star(edges_df: DataFrame) -> DataFrame:
    min_parent_df = aggregate(
        edges_df, ["child"], lowest="min(parent)"
    ).withColumnRenamed("child", "parent")
    return project(
        edges_df.join(min_parent_df, "parent", "left"),
        "child",
        parent="coalesce(lowest, parent)",
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    joined_df = edges_df.join(
        aggregate(edges_df, ["child"], lowest="min(parent)"), "child"
    )
    return project(
        joined_df, child="IF(parent = lowest, child, parent)", parent="lowest"
    ).distinct()


def _has_converged(edges_df: DataFrame) -> bool:
    nodes_df = edges_df.selectExpr(
        "stack(2, child, true, parent, false) AS (node, is_child)"
    )
    return (
        aggregate(nodes_df, ["node"], unsettled="any(is_child) AND count(*) > 1")
        .filter("unsettled")
        .count()
        == 0
    )
