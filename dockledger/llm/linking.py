"""Group bucketed candidates into connected components, splitting large buckets across tasks to avoid skew."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from dockledger.llm.frames import store
from dockledger.operators.graphs import connected_components
from dockledger.operators.joins import prepare_for_skew_join

TILE_KEYS = ("bucket", "low_block", "high_block")


def assign_tiles(members: DataFrame, block_rows: int) -> DataFrame:
    """Assign (bucket, node, ...) rows to bounded-size tiles so that every pair of nodes in a bucket shares a tile.

    Each bucket is hash-partitioned into blocks of about `block_rows` rows, and each pair of blocks forms a tile.
    Adds the `TILE_KEYS` columns and the row's own `block`. Buckets with a single node are dropped.
    """
    bucket_sizes = members.groupBy("bucket").count().filter(col("count") > 1)
    n_blocks = ceil(col("count") / block_rows)
    return (
        members.join(prepare_for_skew_join(bucket_sizes), "bucket")
        .withColumn("block", pmod(xxhash64("node"), n_blocks))
        .withColumn("partner", explode(sequence(lit(0), n_blocks - 1)))
        .withColumns(
            {
                "low_block": least("block", "partner"),
                "high_block": greatest("block", "partner"),
            }
        )
        .drop("count", "partner")
    )


def local_connected_components(
    n_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, so a tile can emit one row per node instead of per pair."""
    parents = np.arange(n_nodes)
    while len(sources):
        np.minimum.at(
            parents, np.maximum(sources, targets), np.minimum(sources, targets)
        )
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
        is_unmerged = parents[sources] != parents[targets]
        sources = parents[sources[is_unmerged]]
        targets = parents[targets[is_unmerged]]
    return parents


def assign_groups(rows: DataFrame, edges: DataFrame) -> DataFrame:
    """Label (node, id, ...) rows with their connected component over the (source, target) edges.

    Adds the component as `group` and its smallest id as `component_id`.
    """
    labelled = rows.join(connected_components(edges), "node", "left")
    grouped = store(
        labelled.select(*rows.columns, coalesce("component", "node").alias("group"))
    )
    return grouped.join(
        prepare_for_skew_join(
            grouped.groupBy("group").agg(F.min("id").alias("component_id"))
        ),
        "group",
    )
