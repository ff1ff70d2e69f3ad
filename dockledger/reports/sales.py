"""Report on open sales order lines."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dockledger import defaults
from dockledger.functions.filters import TimeWindow
from dockledger.functions.times import day_of
from dockledger.operators.columns import pick
from dockledger.operators.joins import prepare_for_skew_join
from dockledger.reports.publish import WINDOW_DAY, publish
from dockledger.sources.catalog import SourceTables, Tables, read_table_in_window

# Terminal line status names, and the header status code of superseded order versions.
FINISHED_LINE_STATUSES = ("CANCELED", "Canceled", "Closed")
SUPERSEDED_ORDER_STATUS = "doo_reference"

# Filter values used to look up an order's entry clerk and order type name.
CLERK_CONTEXT = "Global"
ORDER_TYPE_LOOKUP = "ORA_DOO_ORDER_TYPES"
ORDER_TYPE_APPLICATION = 0

DISPLAY_ORDER = ("-order_number", "creation_date", "line_number")


def open_sales_rows(
    tables: Tables,
    window: TimeWindow,
    language: str = defaults.LANGUAGE,
    superseded_status: str = SUPERSEDED_ORDER_STATUS,
) -> DataFrame:
    """Return the open fulfilment lines of orders created in the window, with labels in `language`.

    Orders without a clerk row are dropped, as are lines whose status has no translation in that language.
    """
    order_types = tables["fnd_lookup_values_vl"].filter(
        (col("lookup_type") == ORDER_TYPE_LOOKUP)
        & (col("view_application_id") == ORDER_TYPE_APPLICATION)
    )
    warehouses = pick(
        tables["inv_organization_definitions_v"],
        fulfill_org_id="organization_id",
        io_name="organization_name",
    )
    orders = (
        read_table_in_window(tables, "doo_headers_all", "creation_date", window)
        .filter(col("status_code") != superseded_status)
        .join(
            tables["hz_parties"].withColumnRenamed("party_id", "sold_to_party_id"),
            "sold_to_party_id",
            "left",
        )
        .join(
            tables["doo_headers_eff_b"].filter(col("context_code") == CLERK_CONTEXT),
            "header_id",
        )
    )
    return (
        tables["doo_fulfill_lines_all"]
        .drop("header_id")
        .transform(_with_status_name, tables, language, "line_status")
        .filter(~col("line_status").isin(*FINISHED_LINE_STATUSES))
        .join(tables["doo_lines_all"], "line_id")
        .join(
            _get_items_with_descriptions(tables, language),
            ["inventory_item_id", "inventory_organization_id"],
            "left",
        )
        # Orders have the widest rows, so join them late to keep them out of the other joins' shuffles.
        .join(prepare_for_skew_join(orders, rebalance=False), "header_id")
        .transform(_with_status_name, tables, language, "order_status")
        .join(warehouses, "fulfill_org_id", "left")
        .join(
            pick(tables["fun_all_business_units_v"], "bu_name", org_id="bu_id"),
            "org_id",
            "left",
        )
        .join(
            pick(order_types, order_type_code="lookup_code", order_type="meaning"),
            "order_type_code",
            "left",
        )
        .select(
            "bu_name",
            "creation_date",
            day_of("creation_date").alias("creation_date2"),
            "ordered_date",
            "order_number",
            "order_status",
            "customer_po_number",
            col("party_name").alias("customer_name"),
            "order_type",
            col("attribute_char1").alias("input_by"),
            "line_number",
            col("item_number").alias("item_code"),
            col("description").alias("item_description"),
            col("ordered_qty").alias("quantity"),
            col("ordered_uom").alias("uom"),
            "request_ship_date",
            "actual_ship_date",
            "line_status",
            "io_name",
            day_of("creation_date").alias(WINDOW_DAY),
        )
    )


def _with_status_name(
    rows: DataFrame, tables: Tables, language: str, name: str
) -> DataFrame:
    """Replace status_code with its translated display name, in a column called `name`."""
    translations = tables["doo_statuses_tl"].filter(col("language") == language)
    return (
        rows.join(tables["doo_statuses_b"], "status_code", "left")
        .join(
            translations.select("status_id", col("display_name").alias(name)),
            "status_id",
            "left",
        )
        .drop("status_code", "status_id")
    )


def _get_items_with_descriptions(tables: Tables, language: str) -> DataFrame:
    join_keys = ["inventory_item_id", "organization_id"]
    descriptions = (
        tables["egp_system_items_tl"]
        .filter(col("language") == language)
        .drop("language")
    )
    items = (
        tables["egp_system_items"]
        .select(*join_keys, "item_number")
        .join(descriptions, join_keys, "left")
    )
    return prepare_for_skew_join(
        items.withColumnRenamed("organization_id", "inventory_organization_id"),
        rebalance=False,
    )


def open_sales_order_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = defaults.FIRST_DAY,
    last_day: date = defaults.LAST_DAY,
    language: str = defaults.LANGUAGE,
    output: str | None = None,
) -> DataFrame:
    """Report sales order lines that are neither cancelled nor closed, with customer, item and labels."""
    window = TimeWindow.whole_days(first_day, last_day)
    report_df = open_sales_rows(SourceTables(spark, data_dir), window, language)
    return publish(report_df, output, "open_sales_order_lines", DISPLAY_ORDER)
