"""Reports on inventory transfers between organisations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dockledger import defaults
from dockledger.functions.filters import TimeWindow
from dockledger.functions.numbers import QUANTITY
from dockledger.functions.rules import (
    fulfillment_status,
    interface_label,
    release_label,
)
from dockledger.functions.times import day_of, format_local_minute
from dockledger.operators.columns import pick
from dockledger.operators.joins import join_many
from dockledger.reports.publish import WINDOW_DAY, local_time_column, publish
from dockledger.sources.catalog import SourceTables, Tables, read_table_in_window


def inbound_transfer_rows(tables: Tables, window: TimeWindow) -> DataFrame:
    """Return transfer lines created in the window, joined to their shipments and deliveries.

    The join keys are order and item, not line, so a line with m shipments and n deliveries fans out to
    m * n rows. `transfer_fan_out_audit` lists the affected transfers.
    """
    headers = tables["inv_transfer_order_headers"].withColumnRenamed(
        "creation_date", "header_created"
    )
    organizations = tables["inv_organization_definitions_v"]
    source_orgs = pick(
        organizations,
        source_organization_id="organization_id",
        to_source_org="organization_name",
    )
    destination_orgs = pick(
        organizations,
        destination_organization_id="organization_id",
        to_destination_org="organization_name",
    )
    items = pick(
        tables["egp_system_items"],
        "inventory_item_id",
        "item_number",
        destination_organization_id="organization_id",
    )
    shipment_lines = tables["rcv_shipment_lines"].withColumnsRenamed(
        {
            "transfer_order_header_id": "header_id",
            "item_id": "inventory_item_id",
            "shipment_header_id": "shipment",
        }
    )
    shipments = tables["rcv_shipment_headers"].withColumn(
        "shipment", col("shipment_header_id")
    )
    deliveries = tables["wsh_delivery_details"].withColumnRenamed(
        "sales_order_number", "header_number"
    )
    return (
        read_table_in_window(
            tables, "inv_transfer_order_lines", "creation_date", window
        )
        .join(source_orgs, "source_organization_id")
        .join(destination_orgs, "destination_organization_id")
        .join(headers, "header_id")
        .join(items, ["inventory_item_id", "destination_organization_id"], "left")
        .transform(
            join_many, shipment_lines, ["header_id", "inventory_item_id"], "left"
        )
        .join(shipments, "shipment", "left")
        .transform(
            join_many, deliveries, ["header_number", "inventory_item_id"], "left"
        )
        .select(
            "receipt_source_code",
            col("ordered_date").alias("order_date"),
            col("status_lookup").alias("to_status"),
            "to_source_org",
            "to_destination_org",
            col("header_number").alias("to_number"),
            "created_by",
            interface_label("interface_status_lookup").alias("to_interface_status"),
            fulfillment_status().alias("to_fulfillment_status"),
            col("need_by_date").alias("to_rq_dlv_date"),
            local_time_column("header_created", "to_sch_ship_date"),
            local_time_column("last_update_date", "to_last_update"),
            "shipment_header_id",
            col("shipment_num").alias("shipment_number"),
            "gl_date",
            "expected_receipt_date",
            col("shipped_date").alias("act_shipped_date"),
            col("attribute1").alias("rcv_input_by"),
            release_label("released_status").alias("reserve_status"),
            col("batch_id").alias("no_pickwave"),
            col("source_line_number").alias("to_lines"),
            col("line_num").alias("rcv_lines"),
            "item_number",
            col("item_description").alias("item_desc"),
            "lot_number",
            "requested_amount",
            col("quantity_shipped").alias("shipped_qty"),
            col("quantity_received").alias("received_qty"),
            (col("quantity_shipped") - col("quantity_received"))
            .cast(QUANTITY)
            .alias("intransit_exp_qty"),
            "uom_code",
            col("shipment_line_status_code").alias("status"),
            col("header_id").alias("itol_header"),
            col("requested_qty").alias("itol_rq_qty"),
            "interface_status_lookup",
            "delivered_qty",
            col("received_qty").alias("itol_rcv_qty"),
            local_time_column("creation_date", "to_creation_date"),
            col("source_line_id").alias("_delivery_line"),
            day_of("creation_date").alias(WINDOW_DAY),
        )
    )


def inbound_transfer_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = defaults.FIRST_DAY,
    last_day: date = defaults.LAST_DAY,
    zone: str = defaults.ZONE,
    output: str | None = None,
) -> DataFrame:
    """Report transfer lines with shipments, deliveries, fulfilment status and quantity in transit."""
    window = TimeWindow.through_next_midnight(first_day, last_day)
    report_df = inbound_transfer_rows(SourceTables(spark, data_dir), window)
    return publish(
        report_df,
        output,
        "inbound_transfer_orders",
        ["_delivery_line", "to_source_org"],
        zone,
    )


def transfer_fulfillment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fulfilment status and interface status label for each transfer line."""
    return SourceTables(spark, data_dir)["inv_transfer_order_lines"].select(
        "record_id",
        "header_id",
        "inventory_item_id",
        fulfillment_status().alias("to_fulfillment_status"),
        interface_label("interface_status_lookup").alias("to_interface_status"),
    )


def delivery_release_status(
    spark: SparkSession, data_dir: str, *, zone: str = defaults.ZONE
) -> DataFrame:
    """Return each delivery's release status label and last update timestamp in local time."""
    return SourceTables(spark, data_dir)["wsh_delivery_details"].select(
        "delivery_detail_id",
        "organization_id",
        "batch_id",
        "sales_order_number",
        release_label("released_status").alias("reserve_status"),
        format_local_minute("last_update_date", zone).alias("last_update_local"),
    )
