"""Report on return-to-vendor transactions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dockledger import defaults
from dockledger.functions.filters import TimeWindow
from dockledger.functions.times import day_of, second_text
from dockledger.operators.columns import pick
from dockledger.reports.publish import WINDOW_DAY, publish
from dockledger.sources.catalog import SourceTables, Tables, read_table_in_window

# Types of receiving transactions.
RECEIPT_TRANSACTION_TYPE = "RECEIVE"
RETURN = "RETURN TO VENDOR"


def vendor_return_rows(tables: Tables, window: TimeWindow) -> DataFrame:
    """Select vendor returns in the window that have a matching receipt, purchase order and supplier.

    Rows are deduplicated on all columns, so returns for an organisation with two recorded names appear twice.
    """
    shipment_lines = tables["rcv_shipment_lines"].select(
        "shipment_line_id", "item_id", "item_description"
    )
    items = pick(
        tables["egp_system_items"],
        "organization_id",
        "item_number",
        item_id="inventory_item_id",
    )
    business_units = pick(
        tables["fun_all_business_units_v"], "bu_name", business_unit_id="bu_id"
    )
    return (
        read_table_in_window(tables, "rcv_transactions", "transaction_date", window)
        .filter(col("transaction_type") == RETURN)
        .join(
            tables["rcv_shipment_headers"].select("shipment_header_id", "receipt_num"),
            "shipment_header_id",
        )
        .join(tables["po_headers_all"], "po_header_id")
        .join(tables["poz_suppliers"], "vendor_id")
        .join(tables["hz_parties"], "party_id")
        .join(shipment_lines, "shipment_line_id")
        .join(items, ["item_id", "organization_id"], "left")
        .join(tables["poz_supplier_sites_all_m"], "vendor_site_id", "left")
        .join(tables["inv_org_parameters_v"], "organization_id", "left")
        .join(business_units, "business_unit_id", "left")
        .join(tables["hr_all_organization_units_f_vl"], "organization_id", "left")
        .select(
            "transaction_id",
            second_text("transaction_date").alias("transaction_date"),
            col("segment1").alias("po_number"),
            "receipt_num",
            "item_number",
            "item_description",
            "quantity",
            col("uom_code").alias("unit_of_measure"),
            col("party_name").alias("vendor_name"),
            "vendor_site_code",
            col("organization_code").alias("inv_org_code"),
            col("name").alias("inv_org_name"),
            col("bu_name").alias("business_unit_name"),
            day_of("transaction_date").alias(WINDOW_DAY),
        )
        .distinct()
    )


def vendor_returns(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = defaults.FIRST_DAY,
    last_day: date = defaults.LAST_DAY,
    output: str | None = None,
) -> DataFrame:
    """Report returns to suppliers with purchase order, receipt, item, supplier and organisation."""
    report_df = vendor_return_rows(
        SourceTables(spark, data_dir), TimeWindow.closed(first_day, last_day)
    )
    return publish(
        report_df, output, "vendor_returns", ["-transaction_date", "po_number"]
    )
