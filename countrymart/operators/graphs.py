"""Traverse name graphs of arbitrary depth in a logarithmic number of iterations.

Each iteration is materialized to shared storage, which keeps query plans small and limits
recomputation after an executor failure to one iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    isnull,
    least,
    lit,
    struct,
    when,
)

from countrymart.operators.joins import lookup
from countrymart.sources.scratch import materialize, materialize_with_metrics


def follow_links(edges_df: DataFrame) -> DataFrame:
    """Resolve each ``source`` to its terminal node. Each source must have exactly one ``target``.

    Returns ``source``, the last ``target``, the number of ``hops``, and whether the path ``ended``.
    Paths that did not end lead into a cycle. Pointer jumping doubles the distance covered in each
    iteration. A path that terminates after n hops contains one that terminates after n - 1, so once
    an iteration resolves no new paths, all remaining paths lead into cycles.
    """
    non_terminal_df = edges_df.select(
        col("source").alias("target"), lit(False).alias("ended")
    )
    paths_df = lookup(edges_df, non_terminal_df, ["target"]).select(
        "source",
        "target",
        lit(1).cast("bigint").alias("hops"),
        isnull("ended").alias("ended"),
    )
    prev_unresolved_count = None
    while True:
        paths_df, (unresolved_count,) = materialize_with_metrics(
            paths_df, "paths", count_if(~col("ended"))
        )
        if unresolved_count in (0, prev_unresolved_count):
            return paths_df
        prev_unresolved_count = unresolved_count
        next_paths_df = paths_df.toDF(
            "target", "next_target", "next_hops", "next_ended"
        )
        extended_df = lookup(
            paths_df.filter(~col("ended")), next_paths_df, ["target"]
        ).select("source", "next_target", col("hops") + col("next_hops"), "next_ended")
        paths_df = paths_df.filter("ended").union(extended_df)


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of an undirected graph to its component's minimum node (``root``).

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until every component is a star around its minimum node.
    """
    src_col, dst_col = edges_df.columns
    directed_edges_df = edges_df.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    while True:
        directed_edges_df = materialize(directed_edges_df.distinct(), "links")
        if _is_star_forest(directed_edges_df):
            return directed_edges_df
        directed_edges_df = _small_star(_large_star(directed_edges_df))


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    bidirectional_edges = array(
        struct(col("node"), col("root").alias("neighbour")),
        struct(col("root").alias("node"), col("node").alias("neighbour")),
    )
    return edges_df.select(inline(bidirectional_edges))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbour_df = edges_df.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    return lookup(edges_df, min_neighbour_df, ["root"]).select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    min_neighbour_df = edges_df.groupBy("node").agg(F.min("root").alias("least"))
    relinked_node = when(col("root") == col("least"), col("node")).otherwise(
        col("root")
    )
    return lookup(edges_df, min_neighbour_df, ["node"]).select(
        relinked_node.alias("node"), col("least").alias("root")
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return True if every node with a smaller neighbour has degree 1."""
    degrees_df = (
        _symmetrize_edges(edges_df)
        .groupBy("node")
        .agg(
            count("*").alias("degree"),
            bool_or(col("neighbour") < col("node")).alias("is_leaf"),
        )
    )
    return degrees_df.filter(col("is_leaf") & (col("degree") > 1)).isEmpty()
