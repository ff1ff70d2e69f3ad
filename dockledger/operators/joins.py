"""Join helpers for skewed keys.

Jobs do not use broadcast hints on tables: Spark chooses between a broadcast and a shuffle based on table
size. Adaptive query execution (AQE) then splits the skewed partitions of a shuffle join, except in the two
cases that this module handles.
"""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from dockledger.session import run_concurrently, get_shuffle_partitions
from dockledger.sources.workspace import materialize

PAIRS_PER_TILE = 1_000_000

# Up to this many matches per row, a task's output size stays proportional to its input size.
LOW_FANOUT_THRESHOLD = 16

# Large enough that coalesce never merges any partitions.
_ALL_PARTITIONS = 2**31 - 1


def prepare_for_skew_join(df: DataFrame, *, rebalance: bool = True) -> DataFrame:
    """Enable AQE skew handling for a join input that was already grouped or joined on the join key.

    Spark would reuse the existing partitioning, but AQE splits a skewed partition only when both sides
    come directly from a shuffle. Rebalancing this side allows the other side to be split.

    An evenly distributed input does not need `rebalance`. Without it, rows stay in their partitions and Spark
    only discards the partitioning information, so they are shuffled once instead of twice.
    """
    return df.hint("rebalance") if rebalance else df.coalesce(_ALL_PARTITIONS)


def join_many(
    rows: DataFrame,
    matches: DataFrame,
    keys: Sequence[str],
    how: str,
    pairs_per_tile: int = PAIRS_PER_TILE,
) -> DataFrame:
    """Perform a many-to-many inner or left join on keys that may be heavily skewed on both sides.

    AQE detects skew by input size, so it misses 5,000 rows that each have 5,000 matches, and it never
    splits the nullable side of an outer join. Matches per key are therefore counted eagerly.
    Low-fanout keys use a regular join, and hot keys are joined in tiles of bounded output size.
    """
    keys = list(keys)
    match_counts = (
        matches.dropna(subset=keys).groupBy(keys).agg(count("*").alias("_matches"))
    )
    hot_keys = materialize(match_counts.filter(col("_matches") > LOW_FANOUT_THRESHOLD))
    if hot_keys.isEmpty():
        return rows.join(matches, keys, how)

    low_fanout_rows, low_fanout_matches = (
        df.join(hot_keys, keys, "left_anti") for df in (rows, matches)
    )
    materialize_jobs = (
        partial(materialize, df.join(hot_keys, keys, "left_semi"))
        for df in (rows, matches)
    )
    tiled = _join_in_tiles(
        *run_concurrently(rows.sparkSession, *materialize_jobs),
        hot_keys,
        keys,
        pairs_per_tile,
    )
    return low_fanout_rows.join(low_fanout_matches, keys, how).union(tiled)


def _join_in_tiles(
    rows: DataFrame,
    matches: DataFrame,
    match_counts: DataFrame,
    keys: list[str],
    pairs_per_tile: int,
) -> DataFrame:
    """Salt both sides of each key into buckets, then join every left/right bucket pair (a tile).

    Both inputs are materialized, so row IDs are stable on retry. Salting by row ID spreads even identical rows.
    """

    def count_buckets(size: str, other_size: str) -> Column:
        return ceil(
            col(size)
            / greatest(lit(math.sqrt(pairs_per_tile)), pairs_per_tile / col(other_size))
        )

    bucket_counts = (
        rows.groupBy(keys)
        .agg(count("*").alias("_rows"))
        .join(match_counts, keys)
        .select(
            *keys,
            count_buckets("_rows", "_matches").alias("_row_parts"),
            count_buckets("_matches", "_rows").alias("_match_parts"),
        )
    )
    tile_keys = [*keys, "_row_part", "_match_part"]

    def salt(df: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        return (
            df.withColumn(salt_col, xxhash64(monotonically_increasing_id()))
            .join(prepare_for_skew_join(bucket_counts), keys)
            .withColumn(salt_col, pmod(salt_col, f"{salt_col}s"))
            .withColumn(
                other_salt_col, explode(sequence(lit(0), col(f"{other_salt_col}s") - 1))
            )
            .drop("_row_parts", "_match_parts")
            # An explicit partition count stops AQE from coalescing tiles based on their small input size.
            .repartition(get_shuffle_partitions(rows.sparkSession), *tile_keys)
        )

    joined = salt(rows, "_row_part", "_match_part").join(
        salt(matches, "_match_part", "_row_part"), tile_keys
    )
    return joined.drop("_row_part", "_match_part")
