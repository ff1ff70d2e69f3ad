"""Reachability and connected components over edge DataFrames.

Both algorithms iterate joins until convergence. Each iteration is materialized to truncate lineage, so
losing an executor recomputes at most one iteration. A node's neighbours are never collected into a list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from dockledger.operators.columns import pick
from dockledger.operators.joins import join_many, prepare_for_skew_join
from dockledger.sources.workspace import materialize

# Maximum row count of a path-doubling join, as a multiple of the single-hop join's row count.
_DOUBLING_COST_LIMIT = 32


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return every reachable (source, target) pair with its shortest path length as depth.

    Self-pairs are excluded. Once all paths up to a given depth are known, any longer path starts with
    one of exactly that depth. Extending this frontier by all known paths doubles the search depth. If
    high-degree nodes make that join too large, the frontier is extended by shorter paths only.
    """
    distinct_edges = (
        edges.filter(col("source") != col("target"))
        .select("source", "target")
        .distinct()
    )
    paths = materialize(distinct_edges.withColumn("depth", lit(1)))
    current_depth = 1
    while True:
        frontier = pick(
            paths.filter(col("depth") == current_depth), "source", via="target"
        )
        extensions = paths.withColumnRenamed("source", "via")
        stride = _choose_stride(frontier, extensions)
        if not stride:
            return paths
        new_paths = (
            join_many(
                frontier, extensions.filter(col("depth") <= stride), ["via"], "inner"
            )
            .filter(col("source") != col("target"))
            .groupBy("source", "target")
            .agg((F.min("depth") + current_depth).alias("depth"))
            .join(paths, ["source", "target"], "left_anti")
        )
        paths = paths.unionByName(materialize(new_paths))
        current_depth += stride


def _choose_stride(frontier: DataFrame, extensions: DataFrame) -> int:
    """Return the next iteration's hop count, based on the exact join size at each depth, or 0 when done."""
    incoming = frontier.groupBy("via").agg(count("*").alias("arriving"))
    outgoing = extensions.groupBy("via", "depth").agg(
        count("*").cast("double").alias("leaving")
    )
    join_sizes = (
        incoming.join(outgoing, "via")
        .groupBy("depth")
        .agg(F.sum(col("arriving") * col("leaving")))
    )
    rows_by_depth = dict(join_sizes.collect())
    stride, total_rows = 0, 0.0
    for depth in sorted(rows_by_depth):
        total_rows += rows_by_depth[depth]
        if total_rows > _DOUBLING_COST_LIMIT * rows_by_depth[1]:
            break
        stride = depth
    return stride


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for undirected (source, target) edges, using the minimum node as component ID.

    The minimum node itself has no output row. Uses the alternating large-star/small-star algorithm
    (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014): the edge count never grows,
    and a long chain converges in a logarithmic number of iterations.
    """
    endpoints = ("source", "target")
    oriented_edges = edges.filter(col("source") != col("target")).select(
        greatest(*endpoints).alias("high"), least(*endpoints).alias("low")
    )
    current_edges = materialize(oriented_edges.distinct())
    while not _is_star_forest(current_edges):
        current_edges = materialize(_small_star(_large_star(current_edges)))
    return pick(current_edges, node="high", component="low")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = prepare_for_skew_join(
        _min_neighbours(edges).withColumnRenamed("high", "low")
    )
    return edges.join(min_neighbours, "low", "left").select(
        "high", coalesce("smallest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum among them."""
    new_high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return (
        edges.join(prepare_for_skew_join(_min_neighbours(edges)), "high")
        .select(new_high.alias("high"), col("smallest").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("links"), F.max("is_high").alias("is_high")
    )
    return degrees.filter((col("is_high") == 1) & (col("links") > 1)).isEmpty()
