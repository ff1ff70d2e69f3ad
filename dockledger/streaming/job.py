"""Base class for streaming jobs, with checkpoint recovery and replay of historical data."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import date
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from dockledger import defaults
from dockledger.functions.times import time_literal
from dockledger.operators.groups import drop_duplicates_within_batches
from dockledger.session import session_settings, get_shuffle_partitions
from dockledger.sources.folders import list_folder
from dockledger.sources.workspace import resolve_output_folder
from dockledger.streaming.tables import AppendTable, UpsertTable

STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count adds a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Stream-stream joins use one state store per partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

LANDING_OPTIONS = {
    # Process a backlog in batches of this size, so that a restart reprocesses at most one batch.
    "maxBytesPerTrigger": 256 * 1024**3,
    # By default Spark ignores files over a week older than the newest, which could drop late-arriving files.
    "maxFileAge": "36500d",
}

_CHECKPOINT = "checkpoint"

# A query copies the session config on startup, so queries must start one at a time.
_START_LOCK = Lock()


class StreamJob(ABC):
    """Streams from a landing folder into tables under `<output>/<name>`, which also holds the checkpoint."""

    name: str
    output_mode = "append"

    # Timestamp column that determines arrival order during a replay.
    arrival_column: str

    def __init__(self, spark: SparkSession, output: str | None = None):
        self.spark = spark
        self.folder = f"{resolve_output_folder(spark, output)}/{self.name}"

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's transformations to the input stream."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current result from its output tables."""

    def table(self, name: str) -> AppendTable:
        return AppendTable(self.spark, f"{self.folder}/{name}")

    def updated_table(self, name: str, keys: Sequence[str]) -> UpsertTable:
        return UpsertTable(self.spark, f"{self.folder}/{name}", keys)

    def once(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Deduplicate by `keys`, assuming that rows with equal keys are identical.

        Streaming deduplication has no map-side combine, so most duplicates are dropped before the shuffle.
        """
        return drop_duplicates_within_batches(df).dropDuplicates(list(keys))

    def start(
        self, landing: str, schema: StructType, every: str | None = None
    ) -> StreamingQuery:
        """Start or resume from the checkpoint. The first start fixes the state's shuffle partition count."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        stream_df = (
            self.spark.readStream.schema(schema)
            .options(**LANDING_OPTIONS)
            .parquet(landing)
        )
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.write_batch)
            .trigger(**trigger)
            .option("checkpointLocation", f"{self.folder}/{_CHECKPOINT}")
        )
        with _START_LOCK, session_settings(self.spark, STATE_STORE_SETTINGS):
            return writer.start()

    def replay(
        self, history: DataFrame, restart_at: date = defaults.REPLAY_RESTART
    ) -> None:
        """Replay `history` through a landing folder in two multi-file chunks, restarting the query between them.

        A checkpoint is tied to its source folder, so use `<output>/<name>/landing` to continue with live data.
        """
        if self._has_run():
            raise FileExistsError(
                f"{self.folder} already holds a stream, whose rows a replay would deliver again"
            )
        landing = f"{self.folder}/landing"
        is_before_restart = (
            col(self.arrival_column) < time_literal(restart_at)
        ).eqNullSafe(True)
        for chunk in (
            history.filter(is_before_restart),
            history.filter(~is_before_restart),
        ):
            chunk.repartition(get_shuffle_partitions(self.spark)).write.parquet(
                landing, mode="append"
            )
            self.start(landing, history.schema).awaitTermination()

    def run(
        self, history: DataFrame, landing: str | None = None, every: str | None = None
    ) -> DataFrame:
        """Stream from `landing` using the schema of `history`, or replay `history` if `landing` is not set."""
        if landing:
            self.start(landing, history.schema, every).awaitTermination()
            if not self._has_run():
                raise FileNotFoundError(f"nothing has landed in {landing} yet")
        elif every:
            raise ValueError("a recurring stream needs a landing folder to follow")
        else:
            self.replay(history)
        return self.result()

    def _has_run(self) -> bool:
        return any(
            entry != _CHECKPOINT for entry in list_folder(self.spark, self.folder)
        )
