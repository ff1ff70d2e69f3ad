"""Work order status reports: transitions, close history and cross-month reopenings."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from dockledger import defaults
from dockledger.functions.filters import TimeWindow, is_different_month
from dockledger.functions.text import upper_trim
from dockledger.functions.times import day_of
from dockledger.operators.columns import pick
from dockledger.operators.joins import join_many, prepare_for_skew_join
from dockledger.reports.publish import WINDOW_DAY, local_time_column, publish
from dockledger.sources.catalog import SourceTables, Tables, read_table_in_window
from dockledger.sources.events import CLOSED, COMPLETED, get_close_times, status_names

# Output column headers for the reopening report.
REOPENING_LABELS = {
    "inventory_organization_name": "inventory organization name",
    "work_order_name": "work order name",
    "process_name": "process name",
    "item": "Item",
    "planned_quantity": "planned quantity",
    "actual_output_quantity": "actual output quantity",
    "start_date": "Start date",
    "close_date_system": "Close date (System)",
    "canceled_date": "Canceled date",
    "first_close_date": "First Close Date",
    "last_close_date": "Last Close Date",
    "status_change_date": "Status change date",
    "from_status": "from status",
    "to_status": "to status",
    "date_change": "date change",
}

# Work order timestamps for each report layout, as output column -> source column.
_ORDER_TIMES = {
    "start_date": "planned_start_date",
    "close_date": "closed_date",
    "canceled_date": "canceled_date",
}
_ORDER_AND_CLOSE_TIMES = {
    "start_date": "planned_start_date",
    "close_date_system": "closed_date",
    "canceled_date": "canceled_date",
    "first_close_date": "first_close",
    "last_close_date": "last_close",
}


def transition_rows(tables: Tables, window: TimeWindow) -> DataFrame:
    """Return status changes in the window whose old, new and current statuses are all in the status lookup."""
    return _select_report_columns(
        _join_status_changes(tables, window, _get_orders_with_named_status(tables)),
        _ORDER_TIMES,
    )


def close_history_rows(tables: Tables, window: TimeWindow) -> DataFrame:
    """Return the same changes as `transition_rows`, with each order's first and last close times.

    Close times are computed over the full history, regardless of the window.
    """
    orders = _get_orders_with_named_status(tables).join(
        get_close_times(tables), "work_order_id", "left"
    )
    return _select_report_columns(
        _join_status_changes(tables, window, orders), _ORDER_AND_CLOSE_TIMES
    )


def reopening_rows(tables: Tables, window: TimeWindow) -> DataFrame:
    """Return closed-to-completed transitions for orders last closed outside their planned start month.

    Months are compared in UTC, so a reported order's timestamps may fall in the same month in local time.
    """
    orders = (
        tables["wie_work_orders_b"]
        .join(get_close_times(tables), "work_order_id")
        .filter(is_different_month("planned_start_date", "last_close"))
    )
    is_reopening = (upper_trim("from_status") == CLOSED) & (
        upper_trim("to_status") == COMPLETED
    )
    return _select_report_columns(
        _join_status_changes(tables, window, orders).filter(is_reopening),
        _ORDER_AND_CLOSE_TIMES,
    )


def _get_orders_with_named_status(tables: Tables) -> DataFrame:
    status_ids = pick(status_names(tables), work_order_status_id="wo_status_id")
    return tables["wie_work_orders_b"].join(status_ids, "work_order_status_id")


def _join_status_changes(
    tables: Tables, window: TimeWindow, orders: DataFrame
) -> DataFrame:
    """Join status events in the window to `orders`. Orders are enriched first, so events shuffle only once."""
    statuses = status_names(tables)
    items = tables["egp_system_items"].select(
        "inventory_item_id", "organization_id", "item_number"
    )
    enriched_orders = (
        orders.join(items, ["inventory_item_id", "organization_id"])
        .transform(
            join_many,
            tables["wis_work_definitions_int"],
            ["work_definition_id"],
            "left",
        )
        .drop("organization_id", "creation_date")
    )
    return (
        read_table_in_window(
            tables, "wie_wo_status_history", "status_change_date", window
        )
        .join(
            pick(statuses, old_status_id="wo_status_id", from_status="wo_status_name"),
            "old_status_id",
        )
        .join(
            pick(statuses, new_status_id="wo_status_id", to_status="wo_status_name"),
            "new_status_id",
        )
        .join(prepare_for_skew_join(enriched_orders), "work_order_id")
        .join(tables["inv_organization_definitions_v"], "organization_id")
    )


def _select_report_columns(
    status_changes: DataFrame, time_columns: dict[str, str]
) -> DataFrame:
    return status_changes.select(
        col("organization_name").alias("inventory_organization_name"),
        col("work_order_number").alias("work_order_name"),
        col("work_definition_header_name").alias("process_name"),
        col("item_number").alias("item"),
        col("planned_start_quantity").alias("planned_quantity"),
        col("completed_quantity").alias("actual_output_quantity"),
        col("uom_code").alias("uom"),
        *(local_time_column(source, alias) for alias, source in time_columns.items()),
        local_time_column("status_change_date", "status_change_date"),
        "from_status",
        "to_status",
        "reason",
        col("creation_date").alias("date_change"),
        day_of("status_change_date").alias(WINDOW_DAY),
    )


def work_order_transitions(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = defaults.FIRST_DAY,
    last_day: date = defaults.LAST_DAY,
    zone: str = defaults.ZONE,
    output: str | None = None,
) -> DataFrame:
    """Report work order status changes with the old and new status, in local time."""
    report_df = transition_rows(
        SourceTables(spark, data_dir), TimeWindow.closed(first_day, last_day)
    )
    return publish(
        report_df, output, "work_order_transitions", ["work_order_name"], zone
    )


def work_order_close_history(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = defaults.FIRST_DAY,
    last_day: date = defaults.LAST_DAY,
    zone: str = defaults.ZONE,
    output: str | None = None,
) -> DataFrame:
    """Report work order status changes together with each order's first and last close time."""
    report_df = close_history_rows(
        SourceTables(spark, data_dir), TimeWindow.closed(first_day, last_day)
    )
    return publish(
        report_df, output, "work_order_close_history", ["work_order_name"], zone
    )


def reopened_cross_month(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = defaults.FIRST_DAY,
    last_day: date = defaults.LAST_DAY,
    zone: str = defaults.ZONE,
    where: str | Column | None = None,
    output: str | None = None,
) -> DataFrame:
    """Find reopened work orders whose costs moved out of their planned month.

    `where` is an optional additional filter on the report's columns.
    """
    report_df = reopening_rows(
        SourceTables(spark, data_dir), TimeWindow.closed(first_day, last_day)
    )
    if isinstance(where, Column) or where:
        report_df = report_df.filter(where)
    return publish(
        report_df,
        output,
        "reopened_cross_month",
        ["work_order_name"],
        zone,
        REOPENING_LABELS,
    )
