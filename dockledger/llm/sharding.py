"""Shuffle a corpus into training shards with a two-pass external shuffle (Rao, 1961; Sandelius, 1962).

The first pass partitions the rows by a seeded hash into buckets that fit in memory. The second applies a
Fisher-Yates shuffle to each bucket. Concatenating the buckets gives a uniformly random permutation of all
rows, which is then split into shards with balanced row counts.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import LongType, StructField, StructType

from dockledger.llm.frames import to_keyed_rows, deduplicate_by_key, row_key, store
from dockledger.operators.columns import named
from dockledger.operators.ordering import with_running_total
from dockledger.session import get_shuffle_partitions

BUCKET_BYTES = 8 << 20

_BYTES_PER_VALUE = 8


def shuffle_into_shards(
    df: DataFrame, n_shards: int, *, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Assign each row a `shard` and a zero-based `slot` within it. Shard row counts differ by at most one.

    Rows are preserved intact, including null, empty and long values, and duplicate rows are shuffled
    independently. Existing `shard` and `slot` columns are replaced. The result is deterministic for given rows
    and seed, regardless of partitioning. Empty input returns an empty result.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    row_sizes = df.select(
        row_key(df).alias("key"), _estimate_row_bytes(df).alias("size")
    )
    key_stats = store(
        row_sizes.groupBy("key").agg(
            count("*").alias("copies"), F.sum("size").alias("size")
        )
    )
    n_distinct, n_rows, total_bytes = (
        n or 0
        for n in key_stats.agg(count("*"), F.sum("copies"), F.sum("size")).first()
    )

    def explode_into_buckets(counted: DataFrame) -> DataFrame:
        copies = counted.withColumn("copy", explode(sequence(lit(1), col("copies"))))
        hashed = copies.withColumn("draw", xxhash64(lit(seed), "key", "copy")).drop(
            "key", "copy", "copies"
        )
        return hashed.withColumn(
            "bucket", pmod("draw", lit(total_bytes // bucket_bytes + 1))
        )

    def shuffle_bucket(bucket: pa.Table) -> pa.Table:
        # Sort first so that the result does not depend on input row order.
        order = np.argsort(bucket["draw"].to_numpy())
        np.random.default_rng([seed, bucket["bucket"][0].as_py()]).shuffle(order)
        return pa.table(
            {
                "row": bucket["row"].take(order),
                "place": bucket["first"][0].as_py() + np.arange(len(order)),
            }
        )

    bucket_sizes = with_running_total(
        explode_into_buckets(key_stats).groupBy("bucket").count(), ["bucket"], "count"
    )
    bucket_offsets = bucket_sizes.select(
        "bucket", (col("running_total") - col("count")).alias("first")
    )
    keyed = to_keyed_rows(df)
    if n_distinct == n_rows:
        counted = keyed.withColumn("copies", lit(1).cast("bigint"))
    else:
        counted = deduplicate_by_key(keyed).join(key_stats.drop("size"), "key")
    schema = StructType([keyed.schema["row"], StructField("place", LongType())])
    # Assign buckets round-robin. Hash partitioning would give some tasks several times the average load.
    n_partitions = get_shuffle_partitions(df.sparkSession)
    bucketed = (
        explode_into_buckets(counted)
        .join(bucket_offsets, "bucket")
        .withColumn("task", (col("bucket") % n_partitions).cast("int"))
    )
    shuffled = (
        bucketed.repartitionById(n_partitions, "task")
        .groupBy("task", "bucket")
        .applyInArrow(shuffle_bucket, schema)
    )

    shard = call_function("div", col("place") * n_shards, lit(n_rows))
    slot = col("place") - call_function(
        "div", shard * n_rows + n_shards - 1, lit(n_shards)
    )
    input_columns = (
        col("row")[name].alias(name) for name in df.drop("shard", "slot").columns
    )
    return shuffled.select(
        *input_columns, shard.cast("int").alias("shard"), slot.alias("slot")
    )


def write_shards(
    df: DataFrame,
    path: str,
    n_shards: int,
    *,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Write the output of `shuffle_into_shards` to `path`, partitioned by `shard`, and return the written rows.

    `path` must not exist. Each shard is written by many tasks, so it has many files, each sorted by `slot`.
    """
    sharded = shuffle_into_shards(df, n_shards, seed=seed, bucket_bytes=bucket_bytes)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path, compression="zstd"
    )
    return df.sparkSession.read.schema(sharded.schema).parquet(path)


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate each row's in-memory size in bytes."""
    size = lit(_BYTES_PER_VALUE * len(df.columns)).cast("bigint")
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary") or "<" in dtype:
            size += zeroifnull(octet_length(named(name).cast("string")))
    return size
