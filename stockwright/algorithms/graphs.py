"""Graph algorithms that converge in O(log n) iterations regardless of graph depth.

Each iteration is staged as a table, so losing an executor only reruns its tasks for that iteration.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from stockwright.algorithms.lookups import lookup_join
from stockwright.algorithms.tiles import tiled_join
from stockwright.storage.workspace import staged


def _distinct_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return staged(ordered.filter(col("a") != col("b")).distinct(), "links")


def _select_representatives(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to a representative within two hops, preferring a low per-iteration hash."""

    def rank_key(col_name: str) -> Column:
        rank = xxhash64(lit(f"step {iteration}"), col_name)
        return struct(rank.alias("rank"), col(col_name).alias("id"))

    adjacency = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    one_hop = adjacency.groupBy("node").agg(
        F.min(rank_key("neighbour"))["id"].alias("pick")
    )
    two_hop = lookup_join(one_hop, one_hop.toDF("pick", "its_pick"), "pick")
    representative = least(rank_key("pick"), rank_key("its_pick"))["id"]
    return two_hop.select("node", representative.alias("leader"))


def _relabel(df: DataFrame, col_name: str, mapping: DataFrame) -> DataFrame:
    joined = lookup_join(df, mapping.toDF(col_name, "_leader"), col_name)
    return joined.withColumn(col_name, coalesce("_leader", col_name)).drop("_leader")


def with_connected_components(
    df: DataFrame, node_col: str, edges: DataFrame
) -> DataFrame:
    """Add ``component``, the label of each node's connected component.

    ``edges`` has two node columns. Each iteration contracts every node into a nearby representative
    and keeps only edges between different representatives, so the graph shrinks geometrically and
    a star collapses in one iteration. The label is an arbitrary node of the component; an isolated
    node is labelled with itself.
    """
    edges = _distinct_edges(edges.toDF("a", "b"))
    mappings: list[DataFrame] = []
    while not edges.isEmpty():
        mapping = _select_representatives(edges, len(mappings))
        mappings.append(mapping)
        edges = _distinct_edges(_relabel(_relabel(edges, "a", mapping), "b", mapping))
    labelled = df.withColumn("component", col(node_col))
    if not mappings:
        return labelled
    final_mapping = mappings.pop()
    for mapping in reversed(mappings):
        final_mapping = _relabel(mapping, "leader", final_mapping)
    return _relabel(labelled, "component", final_mapping)


def find_roots(parents: DataFrame) -> DataFrame:
    """Return the ``root`` of each ``node``, given two columns: a node and its single parent.

    The root is the first ancestor without a parent. A path that enters a cycle resolves to the
    smallest node in the cycle. Each iteration doubles every unresolved path (pointer jumping) and
    tracks its smallest node; a cycle is detected when two consecutive segments share that minimum.
    """
    paths = parents.toDF("node", "ahead").withColumns(
        {"lowest": col("ahead"), "root": when(lit(False), col("ahead"))}
    )
    is_unresolved = col("root").isNull()
    paths = staged(paths, "walks")
    while not paths.filter(is_unresolved).isEmpty():
        next_segments = paths.toDF("ahead", "next_ahead", "next_lowest", "next_root")
        root = coalesce(
            col("next_root"),
            when(col("next_ahead").isNull(), col("ahead")),
            when(col("next_lowest") == col("lowest"), col("lowest")),
        )
        extended = lookup_join(
            paths.filter(is_unresolved), next_segments, "ahead"
        ).select("node", "next_ahead", least("lowest", "next_lowest"), root)
        paths = staged(paths.filter(~is_unresolved).union(extended), "walks")
    return paths.select("node", "root")


def find_shortest_paths(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Find the shortest path from each ``source`` to each other reachable ``target``, per ``keys``.

    ``hops`` is the shortest path length, and ``factor`` is the smallest product of the positive
    edge factors among paths of that length. Each iteration doubles the maximum length covered.
    """
    path_keys = [*keys, "source", "target"]
    metric_cols = ["hops", "factor"]
    not_self_loop = col("source") != col("target")
    paths = edges.filter(not_self_loop).select(
        *path_keys, lit(1).alias("hops"), "factor"
    )
    paths = frontier = staged(paths, "chains")
    max_hops = 1
    while not frontier.isEmpty():
        frontier = frontier.withColumn(
            "via", struct(*keys, col("target").alias("node"))
        )
        tails = paths.select(
            struct(*keys, col("source").alias("node")), "target", *metric_cols
        )
        tails = tails.toDF("via", "target", "tail_hops", "tail_factor")
        joined = tiled_join(frontier.drop("target"), tails, "via").select(
            *path_keys,
            col("hops") + col("tail_hops"),
            col("factor") * col("tail_factor"),
        )
        shortest = (
            paths.union(joined.filter(not_self_loop))
            .groupBy(*path_keys)
            .agg(F.min(struct(*metric_cols)).alias("best"))
        )
        paths = staged(shortest.select(*path_keys, "best.*"), "chains")
        max_hops *= 2
        frontier = paths.filter(col("hops") == max_hops)
    return paths
