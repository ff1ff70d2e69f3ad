"""Parquet sink tables with exactly-once semantics for streaming jobs.

Each micro-batch writes its own partition. A batch retried after a restart overwrites that partition,
so no rows are duplicated, and no batch ever modifies the output of an earlier one.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import StructType

from dockledger.operators.groups import first_per_group
from dockledger.sources.folders import (
    SUCCESS_MARKER_OPTIONS,
    is_write_complete,
    list_partition_values,
)

BATCH_ID = "batch_id"


class AppendTable:
    """An append-only table partitioned by batch id."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def write(
        self, df: DataFrame, batch_id: int, partition_by: str | None = None
    ) -> None:
        writer = df.write.options(**SUCCESS_MARKER_OPTIONS)
        writer.parquet(
            self._partition(batch_id),
            mode="overwrite",
            partitionBy=partition_by,
            compression="snappy",
        )

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read all rows, including the batch_id partition column."""
        return self.spark.read.load(self.path, "parquet", schema)

    def _partition(self, batch_id: int) -> str:
        return f"{self.path}/{BATCH_ID}={batch_id}"


class UpsertTable(AppendTable):
    """A merge-on-read table with one current row per key. Each batch writes only the keys it changed.

    A full snapshot is written every `batches_per_snapshot` batches. Reads start from the latest complete
    snapshot, so they do not slow down as batches accumulate.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        batches_per_snapshot: int = 100,
    ):
        super().__init__(spark, path)
        self.keys = list(keys)
        self.batches_per_snapshot = batches_per_snapshot

    def update(self, updates: DataFrame, batch_id: int) -> None:
        if batch_id > 0 and self._holds_all_keys(batch_id):
            new_versions = updates.withColumn(BATCH_ID, lit(batch_id))
            updates = self._newest(new_versions.unionByName(self._versions(batch_id)))
        self.write(updates, batch_id)

    def current(self, before_batch: int | None = None) -> DataFrame:
        """Return the latest row for each key, considering only batches before `before_batch` if given."""
        return self._newest(self._versions(before_batch))

    def _versions(self, before_batch: int | None) -> DataFrame:
        all_batch_ids = list_partition_values(self.spark, self.path, BATCH_ID)
        batch_ids = [
            batch_id
            for batch_id in all_batch_ids
            if before_batch is None or batch_id < before_batch
        ]
        snapshot_ids = filter(self._holds_all_keys, reversed(batch_ids))
        start_id = next(
            (
                batch_id
                for batch_id in snapshot_ids
                if is_write_complete(self.spark, self._partition(batch_id))
            ),
            0,
        )
        partition_paths = [
            self._partition(batch_id) for batch_id in batch_ids if batch_id >= start_id
        ]
        return self.spark.read.option("basePath", self.path).parquet(*partition_paths)

    def _newest(self, versions: DataFrame) -> DataFrame:
        return first_per_group(versions, self.keys, [desc(BATCH_ID)]).drop(BATCH_ID)

    def _holds_all_keys(self, batch_id: int) -> bool:
        return batch_id % self.batches_per_snapshot == 0
