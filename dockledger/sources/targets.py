"""Partitioned Parquet tables that are updated incrementally by loads.

Writes use dynamic partition overwrite: Spark stages the new files and commits them only when every
task has succeeded, so a failed load leaves the target unchanged and is safe to retry.
"""

from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, floor, lit, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from dockledger.functions.filters import TimeWindow
from dockledger.operators.columns import named, reorder_columns
from dockledger.operators.joins import prepare_for_skew_join
from dockledger.session import create_local_df, run_concurrently
from dockledger.sources.files import (
    VERSION_COLUMN,
    PARQUET_OPTIONS,
    get_current_version_path,
    overwrite_partitions,
    write_version,
)
from dockledger.sources.folders import list_folder, get_last_write_id
from dockledger.sources.workspace import materialize

# Columns added by a load: the row's partition day, and the window start of the run that wrote it.
LOAD_DAY = "load_day"
WINDOW_START = "window_start"
METADATA_COLUMNS = (LOAD_DAY, WINDOW_START, VERSION_COLUMN)


def read_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the table at `path`, or return an empty DataFrame if nothing has been written yet."""
    if not any(list_folder(spark, path)):
        return create_local_df(spark, [], schema)
    return reorder_columns(spark.read.schema(schema).parquet(path), schema.names)


def rebalance_for_write(df: DataFrame, partition_column: str) -> DataFrame:
    """Rebalance by the partition column to avoid small files, splitting partitions too large for one task."""
    return df.hint("rebalance", partition_column)


def overwrite_snapshot(df: DataFrame, path: str, *, skip_if_empty: bool = True) -> bool:
    """Overwrite the snapshot with `df`. If `df` is empty, return False and by default keep the old snapshot."""
    return write_version(df, path, skip_if_empty=skip_if_empty, **PARQUET_OPTIONS)


def read_snapshot(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return read_stored(spark, get_current_version_path(path), schema)


def overwrite_days(
    df: DataFrame, path: str, days: Iterable[date], *, skip_if_empty: bool = True
) -> bool:
    """Overwrite the partitions for `days` with `df`, whose load_day values must all be in `days`.

    An existing partition with no new rows is truncated. If `df` is empty, by default leave the target
    unchanged and return False: an empty extract more likely means an outage than a purge.
    """
    spark = df.sparkSession
    partitions = {f"{LOAD_DAY}={day.isoformat()}" for day in days}
    previous_write_ids = {
        day: get_last_write_id(spark, f"{path}/{day}")
        for day in partitions.intersection(list_folder(spark, path))
    }
    overwrite_partitions(
        rebalance_for_write(df, LOAD_DAY), path, LOAD_DAY, **PARQUET_OPTIONS
    )

    # File names show which partitions were overwritten, which avoids a second scan of the data.
    stale = {
        day
        for day, write_id in previous_write_ids.items()
        if get_last_write_id(spark, f"{path}/{day}") == write_id
    }
    if skip_if_empty and (partitions - stale).isdisjoint(list_folder(spark, path)):
        return False
    empty_df = df.drop(LOAD_DAY).filter(lit(False))
    run_concurrently(
        spark,
        *(
            partial(empty_df.write.parquet, f"{path}/{day}", mode="overwrite")
            for day in stale
        ),
    )
    return True


def overwrite_days_by_key(
    df: DataFrame, path: str, window: TimeWindow, keys: Sequence[str]
) -> bool:
    """Like `overwrite_days`, but also delete rows with matching keys from all other day partitions.

    Use this for tables loaded by last update time, whose rows move to a new partition when they change.
    Outside the window, only key columns are scanned and only partitions with superseded rows are rewritten.
    """
    updates = materialize(df)
    if updates.isEmpty():
        return False
    existing = read_stored(df.sparkSession, path, updates.schema)
    key = struct(*map(named, keys))
    in_window = window.touches(LOAD_DAY)
    update_keys = prepare_for_skew_join(updates.select(key.alias("_key")).distinct())
    outside_window = existing.filter(~in_window)
    is_superseded = key == col("_key")
    replaced = existing.filter(in_window).union(
        outside_window.join(update_keys, is_superseded, "left_semi")
    )
    affected_days = [day for (day,) in replaced.select(LOAD_DAY).distinct().collect()]
    unchanged = outside_window.filter(col(LOAD_DAY).isin(affected_days)).join(
        update_keys, is_superseded, "left_anti"
    )
    return overwrite_days(
        updates.union(unchanged), path, affected_days, skip_if_empty=False
    )


class KeyedTable:
    """A table with one row per key, bucketed so that a merge rewrites only the affected buckets.

    Numeric keys are bucketed by range. Ids are assigned sequentially, so a load of
    recent documents affects few buckets regardless of how much history the table holds.
    """

    BUCKET = "key_bucket"

    # Up to this many buckets are written directly from the merge tasks, which avoids a second shuffle.
    FILES_PER_TASK = 8

    def __init__(
        self,
        path: str,
        key: str,
        *,
        buckets: int = 256,
        ids_per_stretch: int = 10_000_000,
    ):
        self.path = path
        self.key = key
        self.buckets = buckets
        self.ids_per_stretch = ids_per_stretch

    def merge(
        self, updates: DataFrame, deduplicate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Upsert `updates` and return the table. `deduplicate` reduces a key's existing and new rows to one."""
        bucketed = updates.withColumn(self.BUCKET, self._bucket())
        read_table = partial(
            read_stored, updates.sparkSession, self.path, bucketed.schema
        )
        # At most one row per bucket is collected to the driver.
        affected_buckets = [
            bucket for (bucket,) in bucketed.select(self.BUCKET).distinct().collect()
        ]
        existing = (
            read_table()
            .filter(col(self.BUCKET).isin(affected_buckets))
            .drop(self.BUCKET)
        )
        merged = deduplicate(existing.unionByName(updates)).withColumn(
            self.BUCKET, self._bucket()
        )
        if len(affected_buckets) > self.FILES_PER_TASK:
            merged = rebalance_for_write(merged, self.BUCKET)
        overwrite_partitions(merged, self.path, self.BUCKET, **PARQUET_OPTIONS)
        return read_table().drop(self.BUCKET)

    def _bucket(self) -> Column:
        range_index = floor(col(self.key).try_cast("bigint") / self.ids_per_stretch)
        return pmod(coalesce(range_index, xxhash64(self.key)), self.buckets).cast("int")
