"""Report on work orders that recorded a product completion before any material issue."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, concat_ws, flatten

from dockledger import defaults
from dockledger.functions.filters import TimeWindow
from dockledger.functions.text import join_sorted_values
from dockledger.functions.times import day_text, second_text
from dockledger.operators.columns import pick, transform_columns
from dockledger.reports.publish import publish
from dockledger.sources import events
from dockledger.sources.catalog import SourceTables, Tables, read_table_in_window

_DATE_COLUMNS = (
    "creation_date",
    "start_date",
    "release_date",
    "actual_completion_date",
    "closed_date",
)


def early_completion_rows(tables: Tables, window: TimeWindow) -> DataFrame:
    """Return work orders whose first completion is on an earlier day than their first material issue.

    Only transactions in the window are read, so a narrow window can produce false positives. Orders that
    match on every reported attribute are merged into one row with their combined transaction history.
    """
    items = tables["egp_system_items"].select(
        "inventory_item_id", "organization_id", "item_number"
    )
    statuses = pick(
        tables["wie_wo_statuses_vl"],
        work_order_status_id="wo_status_id",
        status="wo_status_name",
    )
    return (
        _find_early_completions(tables, window)
        .join(tables["wie_work_orders_b"], "work_order_id")
        .join(items, ["inventory_item_id", "organization_id"])
        .join(tables["wis_work_definitions"], "work_definition_id", "left")
        .join(tables["inv_organization_definitions_v"], "organization_id")
        .join(statuses, "work_order_status_id")
        .groupBy(
            col("organization_name").alias("org_name"),
            col("work_order_number").alias("work_order_name"),
            col("work_definition_name_id").alias("process_name"),
            col("item_number").alias("item"),
            col("planned_start_quantity").alias("planned_quantity"),
            col("completed_quantity").alias("actual_quantity"),
            col("uom_code").alias("uom"),
            "creation_date",
            col("planned_start_date").alias("start_date"),
            col("released_date").alias("release_date"),
            "actual_completion_date",
            "closed_date",
            "status",
        )
        .agg(
            join_sorted_values(flatten(collect_list("history")), ";").alias(
                "transaction_history"
            )
        )
        .transform(transform_columns, dict.fromkeys(_DATE_COLUMNS, day_text))
    )


def _find_early_completions(tables: Tables, window: TimeWindow) -> DataFrame:
    """Find orders with an early completion and list each one's earliest movement per transaction type name.

    Movements are scanned once and pre-aggregated to one row per order and type name before the shuffle, so
    the list stays short even when the data is heavily skewed towards one order.
    """
    type_name = col("transaction_type_name")
    type_flags = {
        "is_issue": type_name.contains(events.MATERIAL_ISSUE),
        "is_completion": type_name.contains(events.PRODUCT_COMPLETION),
    }
    transaction_types = tables["inv_transaction_types_vl"].filter(
        type_flags["is_issue"] | type_flags["is_completion"]
    )
    history_entry = concat_ws("|", second_text("transaction_date"), type_name)
    return (
        events.filter_work_order_movements(
            read_table_in_window(
                tables, "inv_material_txns", "transaction_date", window
            )
        )
        .join(transaction_types, "transaction_type_id")
        .groupBy("work_order_id", type_name)
        .agg(F.min("transaction_date").alias("transaction_date"))
        .withColumns(type_flags)
        .groupBy("work_order_id")
        .agg(
            *events.first_movement_aggs(), collect_list(history_entry).alias("history")
        )
        .filter(events.days_early() > 0)
    )


def completion_before_issue(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = defaults.FIRST_DAY,
    last_day: date = defaults.LAST_DAY,
    output: str | None = None,
) -> DataFrame:
    """Report work orders that recorded a product completion on an earlier day than any material issue."""
    report_df = early_completion_rows(
        SourceTables(spark, data_dir), TimeWindow.closed(first_day, last_day)
    )
    return publish(report_df, output, "completion_before_issue", ["work_order_name"])
