"""Job wrappers with fixed arguments for reproducible results.

The underlying jobs depend on the current time or on caller-supplied SQL and filters. These wrappers run
them for the default reporting period, as of the period close.
"""

from pyspark.sql import DataFrame, SparkSession

from dockledger.analytics import approvals, fifo, logistics, manufacturing, sales
from dockledger.defaults import CLOSING_DAY, CLOSING_TIME, FIRST_DAY
from dockledger.exports.csv_delivery import export_item_search, export_query
from dockledger.functions.times import as_datetime
from dockledger.loads import scheduled
from dockledger.marts import from_extracts, from_responses
from dockledger.models import usage
from dockledger.plans import windows

PLANNERS_ITEM_SEARCH = {
    "item_like": "_M-%",
    "item_class": "",
    "description_like": "% m%",
    "description_not_like": "%OBSOLETE%",
    "organizations": (
        "Fentovnol Plant",
        "Dovnolbra Plant",
        "Celgriruv Plant",
        "Silsilkav Warehouse",
    ),
    "organization": None,
}

STATUS_REASONS_STATEMENT = """
SELECT change.work_order_id, work_order_number, status_change_date, reason
FROM WIE_WO_STATUS_HISTORY AS change
LEFT JOIN wie_work_orders_b AS work_order ON work_order.WORK_ORDER_ID = change.work_order_id
WHERE status_change_date >= :start AND status_change_date < :end AND reason <> :skip
"""


def item_search_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_item_search(spark, data_dir, **PLANNERS_ITEM_SEARCH)


def adhoc_sql_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the period's status change reasons. `skip` resembles SQL injection but is bound as a literal."""
    parameters = {
        "start": as_datetime(FIRST_DAY),
        "end": as_datetime(CLOSING_DAY),
        "skip": "x' OR '1'='1",
    }
    return export_query(
        spark, data_dir, statement=STATUS_REASONS_STATEMENT, parameters=parameters
    )


def mart_sales_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return from_extracts.mart_sales_orders(spark, data_dir, today=CLOSING_DAY)


def mart_approval_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    return from_extracts.mart_approval_aging(spark, data_dir, as_of=CLOSING_TIME)


def approval_mart_from_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return from_responses.approval_mart_from_responses(
        spark, data_dir, as_of=CLOSING_TIME
    )


def refresh_all_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    return from_responses.refresh_all_marts(spark, data_dir, as_of=CLOSING_TIME)


def load_window_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.load_window_plan(spark, data_dir, today=CLOSING_DAY)


def registry_load_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return scheduled.registry_load_all(spark, data_dir, today=CLOSING_DAY)


def reports_load_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return scheduled.reports_load_all(spark, data_dir, today=CLOSING_DAY)


def work_orders_at_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    return manufacturing.work_orders_at_month_end(spark, data_dir, today=CLOSING_DAY)


def open_work_order_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    return manufacturing.open_work_order_aging(spark, data_dir, as_of=CLOSING_TIME)


def in_transit_by_lane(spark: SparkSession, data_dir: str) -> DataFrame:
    return logistics.in_transit_by_lane(spark, data_dir, today=CLOSING_DAY)


def sales_backlog_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.sales_backlog_aging(spark, data_dir, as_of=CLOSING_TIME)


def approval_backlog_by_assignee(spark: SparkSession, data_dir: str) -> DataFrame:
    return approvals.approval_backlog_by_assignee(spark, data_dir, as_of=CLOSING_TIME)


def stock_fifo_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    return fifo.stock_fifo_aging(spark, data_dir, today=CLOSING_DAY)


def item_usage_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.item_usage_forecast(spark, data_dir, today=CLOSING_DAY)
