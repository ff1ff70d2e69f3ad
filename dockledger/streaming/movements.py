"""Streaming jobs for stock movements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from dockledger import defaults
from dockledger.functions.numbers import total
from dockledger.functions.times import day_of, local_time
from dockledger.sources.catalog import SourceTables
from dockledger.streaming.job import StreamJob
from dockledger.streaming.tables import BATCH_ID


class MovementLog(StreamJob):
    """Appends deduplicated movements. The state holds only the transaction ids seen so far."""

    name = "movement_log"
    arrival_column = "creation_date"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return self.once(stream_df, ["transaction_id"])

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table("movements").write(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.table("movements").read().drop(BATCH_ID)


class DailyMovementTotals(StreamJob):
    """Maintains totals per organisation, type and local day. Each batch upserts the totals it changed."""

    name = "daily_movement_totals"
    output_mode = "update"
    arrival_column = "creation_date"
    keys = ("organization_id", "transaction_type_id", "local_day")

    def __init__(
        self, spark: SparkSession, output: str | None = None, zone: str = defaults.ZONE
    ):
        super().__init__(spark, output)
        self.zone = zone

    def transform(self, stream_df: DataFrame) -> DataFrame:
        movements = (
            stream_df.dropna(subset="transaction_date")
            .withColumn("local_day", day_of(local_time("transaction_date", self.zone)))
            .select("transaction_id", "transaction_quantity", *self.keys)
        )
        return (
            self.once(movements, ["transaction_id"])
            .groupBy(*self.keys)
            .agg(
                count("*").alias("movement_count"),
                total("transaction_quantity").alias("net_quantity"),
            )
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.updated_table("totals", self.keys).update(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.updated_table("totals", self.keys).current()


def stream_movement_dedup(
    spark: SparkSession,
    data_dir: str,
    *,
    landing: str | None = None,
    every: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Deduplicate stock movements from overlapping extracts and append them to a table."""
    return MovementLog(spark, output).run(
        SourceTables(spark, data_dir)["inv_material_txns"], landing, every
    )


def stream_daily_movement_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    zone: str = defaults.ZONE,
    landing: str | None = None,
    every: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Keep daily movement totals per organisation and type up to date as back-dated movements arrive."""
    movements = SourceTables(spark, data_dir)["inv_material_txns"]
    return DailyMovementTotals(spark, output, zone).run(movements, landing, every)
