"""Pick slip report with print status and associated order numbers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    sha2,
    sort_array,
    unhex,
    when,
)

from dockledger import defaults
from dockledger.functions.filters import TimeWindow
from dockledger.functions.rules import print_label
from dockledger.functions.text import join_sorted_values
from dockledger.functions.times import day_of
from dockledger.operators.columns import pick
from dockledger.operators.joins import prepare_for_skew_join
from dockledger.reports.publish import WINDOW_DAY, local_time_column, publish
from dockledger.sources.catalog import SourceTables, Tables, read_table_in_window


def pick_slip_rows(tables: Tables, window: TimeWindow) -> DataFrame:
    """Return pick slips updated in the window, with one row per organisation that has deliveries in their batches.

    Slips with the same batches have the same orders, so slips are grouped first, while the rows are narrow.
    The order number lists are then aggregated once per batch set and joined last.
    """
    slips = (
        read_table_in_window(
            tables, "inv_pick_slip_numbers", "last_update_date", window
        )
        .groupBy("pick_slip_number", "status", "last_update_date")
        .agg(sort_array(collect_set("pick_slip_batch_id")).alias("batches"))
        .withColumn("batch_set", unhex(sha2(col("batches").cast("string"), 256)))
    )
    batch_set_members = slips.select(
        "batch_set", explode("batches").alias("batch_id")
    ).distinct()
    return slips.join(
        prepare_for_skew_join(_collect_order_numbers(tables, batch_set_members)),
        "batch_set",
    ).select(
        "pick_slip_number",
        print_label("status").alias("is_printed"),
        local_time_column("last_update_date", "last_update_date"),
        col("organization_name").alias("inventory_organization_name"),
        col("organization_code").alias("inventory_organization_code"),
        "to_order_numbers",
        "so_order_numbers",
        day_of("last_update_date").alias(WINDOW_DAY),
    )


def _collect_order_numbers(tables: Tables, batch_set_members: DataFrame) -> DataFrame:
    """Collect the distinct transfer and sales order numbers per batch set and organisation.

    `batch_set_members` holds (batch_set, batch_id) rows. Deliveries without a matching sales order are
    dropped. A delivery that also has a transfer order number is listed only under that number.
    """
    fulfillment_lines = pick(
        tables["doo_fulfill_lines_all"],
        "header_id",
        source_shipment_id="fulfill_line_id",
    )
    transfers = pick(
        tables["inv_transfer_order_headers"],
        "header_number",
        source_header_id="header_id",
    )
    sales_order_number = when(col("header_number").isNull(), col("order_number"))
    return (
        tables["wsh_delivery_details"]
        .join(batch_set_members, "batch_id")
        .join(tables["inv_organization_definitions_v"], "organization_id")
        .join(fulfillment_lines, "source_shipment_id")
        .join(
            tables["doo_headers_all"].select("header_id", "order_number"), "header_id"
        )
        .join(transfers, "source_header_id", "left")
        .groupBy("batch_set", "organization_name", "organization_code")
        .agg(
            join_sorted_values(collect_set("header_number"), ", ").alias(
                "to_order_numbers"
            ),
            join_sorted_values(collect_set(sales_order_number), ", ").alias(
                "so_order_numbers"
            ),
        )
    )


def pick_slip_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = defaults.FIRST_DAY,
    last_day: date = defaults.LAST_DAY,
    zone: str = defaults.ZONE,
    output: str | None = None,
) -> DataFrame:
    """Report each pick slip's print status with its transfer and sales order numbers."""
    report_df = pick_slip_rows(
        SourceTables(spark, data_dir), TimeWindow.closed(first_day, last_day)
    )
    return publish(report_df, output, "pick_slip_orders", ["pick_slip_number"], zone)
