"""Track work orders from streams of status events and movements.

Each order's state consists of min, max and count aggregates. These are partially aggregated before the
shuffle and independent of arrival order, so a late event corrects the state without overwriting newer data.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from dockledger.sources import events
from dockledger.sources.catalog import SourceTables, Tables
from dockledger.streaming.job import StreamJob

RAISED = "raised"
CHANGED = "changed"
WITHDRAWN = "withdrawn"


class _WorkOrderStream(StreamJob):
    output_mode = "update"
    arrival_column = "creation_date"
    keys = ("work_order_id",)

    def __init__(self, spark: SparkSession, tables: Tables, output: str | None = None):
        super().__init__(spark, output)
        self.tables = tables


class WorkOrderState(_WorkOrderStream):
    """Maintains each work order's current status, close times and reopen count."""

    name = "work_order_state"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        status_events = events.get_dated_status_events(stream_df)
        latest_event = F.max(struct(*events.EVENT_SORT_COLUMNS))
        return (
            events.flag_status_events(
                self.once(status_events, status_events.columns), self.tables
            )
            .groupBy("work_order_id")
            .agg(
                latest_event["new_status_id"].alias("status_id"),
                latest_event["status_change_date"].alias("status_since"),
                *events.close_time_aggs(),
                count_if("reopens").alias("reopen_count"),
                count("*").alias("event_count"),
            )
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.updated_table("orders", self.keys).update(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.updated_table("orders", self.keys).current()


class EarlyCompletionAlerts(_WorkOrderStream):
    """Logs each change to a work order's early completion alert as raised, changed or withdrawn."""

    name = "early_completion_alerts"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return events.get_first_movement_times(stream_df, self.tables).withColumn(
            "days_early", events.days_early()
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        movement_times = struct("first_completion", "first_issue")
        previous_times = col("before")
        is_early = col("days_early") > 0
        if batch_id == 0:
            with_previous = batch_df.withColumn(
                "before", when(lit(False), movement_times)
            )
        else:
            active_alerts = self._standing(batch_id).select(
                "work_order_id", movement_times.alias("before")
            )
            with_previous = batch_df.join(active_alerts, "work_order_id", "left")
        change_type = (
            when(is_early & previous_times.isNull(), RAISED)
            .when(is_early & (previous_times != movement_times), CHANGED)
            .when(~is_early & previous_times.isNotNull(), WITHDRAWN)
        )
        changes = with_previous.select(
            *batch_df.columns,
            change_type.alias("change"),
            lit(batch_id).alias("changed_in_batch"),
        )
        self.updated_table("alerts", self.keys).update(
            changes.dropna(subset="change"), batch_id
        )

    def result(self) -> DataFrame:
        return self._standing()

    def _standing(self, before_batch: int | None = None) -> DataFrame:
        alerts = self.updated_table("alerts", self.keys).current(before_batch)
        return alerts.filter(col("change") != WITHDRAWN).drop(
            "change", "changed_in_batch"
        )


def stream_work_order_state(
    spark: SparkSession,
    data_dir: str,
    *,
    landing: str | None = None,
    every: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Stream the status log and maintain each work order's current status, close times and reopen count."""
    tables = SourceTables(spark, data_dir)
    return WorkOrderState(spark, tables, output).run(
        tables["wie_wo_status_history"], landing, every
    )


def stream_completion_before_issue(
    spark: SparkSession,
    data_dir: str,
    *,
    landing: str | None = None,
    every: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Alert when a completion precedes an order's first material issue; withdraw if a late issue resolves it."""
    tables = SourceTables(spark, data_dir)
    return EarlyCompletionAlerts(spark, tables, output).run(
        tables["inv_material_txns"], landing, every
    )
