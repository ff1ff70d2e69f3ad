"""Incrementally refresh a table from incoming sales order extracts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, substring

from dockledger.functions.times import day_of, parse_day
from dockledger.loads.extract_runs import (
    get_latest_covering_runs,
    get_latest_run_per_day,
    overwrite_day_partitions,
    with_load_day,
)
from dockledger.operators.cleansing import cleanse
from dockledger.session import run_concurrently
from dockledger.sources.catalog import SourceTables
from dockledger.sources.schemas import EXTRACTS, EXTRACT_COLUMNS, EXTRACT_RUN_COLUMNS
from dockledger.sources.targets import LOAD_DAY, read_stored
from dockledger.streaming.job import StreamJob
from dockledger.streaming.tables import BATCH_ID

REPORT = "sales_orders"

# Landing files may also contain other reports and their columns.
LANDING_COLUMNS = {"report": "string", **EXTRACT_RUN_COLUMNS, **EXTRACT_COLUMNS[REPORT]}

_OUTPUT_COLUMNS = (
    "order_number",
    "line_number",
    "customer_po_number",
    "customer_name",
    "item_code",
    "item_description",
    "quantity",
    "line_status",
)


class SalesExtractRefresh(StreamJob):
    """Applies each extract run as a rolling refresh, even if it spans batches or arrives out of order.

    Each batch is first appended to a log of cleansed rows. The affected day partitions are then rebuilt
    from that log, never from the target, so the rebuild is idempotent.
    """

    name = "sales_extract_refresh"
    arrival_column = "extracted_at"

    @property
    def target(self) -> str:
        return f"{self.folder}/{REPORT}"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        sales = stream_df.filter(col("report") == REPORT).drop("report")
        return with_load_day(
            sales, parse_day(substring("creation_date2", 1, len("yyyy-MM-dd")))
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df = batch_df.dropna(subset=LOAD_DAY)
        cleansed_df = cleanse(valid_df, keep=("record_id", "extracted_at", LOAD_DAY))
        run_concurrently(
            batch_df.sparkSession,
            partial(self.table("cleansed").write, cleansed_df, batch_id),
            partial(
                self.table("quarantine").write,
                batch_df.filter(isnull(LOAD_DAY)).drop(LOAD_DAY),
                batch_id,
            ),
            partial(
                self.table("runs").write, get_latest_run_per_day(valid_df), batch_id
            ),
        )
        self._rebuild_days(batch_id)

    def result(self) -> DataFrame:
        return read_stored(
            self.spark, self.target, self.table("cleansed").read().drop(BATCH_ID).schema
        )

    def _rebuild_days(self, batch_id: int) -> None:
        """Overwrite the days whose latest covering run has rows in this batch, skipping batches before those runs.

        One run per calendar day is collected to the driver to determine the affected days.
        """
        latest_daily_runs = (
            self.table("runs")
            .read()
            .groupBy("run")
            .agg(
                F.min(BATCH_ID).alias("first_batch"),
                F.max(BATCH_ID).alias("last_batch"),
            )
            .groupBy(day_of("run"))
            .agg(F.max(struct("run", "first_batch", "last_batch")).alias("last"))
            .select("last.*")
            .collect()
        )
        updated_runs = {
            row.run: row.first_batch
            for row in latest_daily_runs
            if row.last_batch == batch_id
        }
        if updated_runs:
            run_by_day = get_latest_covering_runs(row.run for row in latest_daily_runs)
            cleansed_df = (
                self.table("cleansed")
                .read()
                .filter(col(BATCH_ID) >= min(updated_runs.values()))
            )
            overwrite_day_partitions(
                cleansed_df.drop(BATCH_ID),
                {day: run for day, run in run_by_day.items() if run in updated_runs},
                self.target,
            )


def stream_extract_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    landing: str | None = None,
    every: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Cleanse incoming sales order extracts and apply them to a table as a rolling 30-day refresh."""
    extracts = SourceTables(spark, data_dir).bundle(EXTRACTS, LANDING_COLUMNS)
    sales_orders = SalesExtractRefresh(spark, output).run(extracts, landing, every)
    return sales_orders.select("record_id", LOAD_DAY, "extracted_at", *_OUTPUT_COLUMNS)
