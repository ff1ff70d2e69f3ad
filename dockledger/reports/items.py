"""Item master report: items per organisation, with units of measure, class, categories and sales account."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from dockledger import defaults
from dockledger.functions.filters import ONE_DAY, TimeWindow
from dockledger.functions.rules import lot_control_label
from dockledger.functions.times import as_datetime, day_of
from dockledger.operators.columns import pick
from dockledger.operators.joins import join_many
from dockledger.reports.publish import WINDOW_DAY, publish
from dockledger.sources.catalog import SourceTables, Tables, read_table_in_window

UPDATED_FROM = as_datetime(defaults.FIRST_DAY)
UPDATED_BEFORE = as_datetime(defaults.LAST_DAY + ONE_DAY)

DISPLAY_ORDER = ("item_code", "organization_code", "category_name")


def item_rows(tables: Tables, window: TimeWindow) -> DataFrame:
    """Return items updated in the window, with one row per combination of UOM conversion and category.

    Items without a matching class, primary UOM or organisation are dropped. Class conversions are joined
    through the UOM conversion, so they are null for items that have no UOM conversion.
    """
    classes = pick(
        tables["egp_item_classes_vl"],
        "item_class_name",
        item_catalog_group_id="item_class_id",
    )
    units = pick(
        tables["inv_units_of_measure_vl"],
        primary_uom_code="uom_code",
        primary_uom="unit_of_measure",
    )
    accounts = pick(
        tables["gl_code_combinations"],
        "concatenated_segments",
        sales_account="code_combination_id",
    )
    uom_conversions = tables["inv_uom_conversions"].withColumnRenamed(
        "uom_code", "primary_uom_code"
    )
    class_conversions = tables["inv_uom_class_conversions"].withColumnsRenamed(
        {"from_uom_class": "uom_class", "conversion_rate": "intraclass_conv"}
    )
    null_placeholder = lit(None).cast("string")
    return (
        read_table_in_window(tables, "egp_system_items", "last_update_date", window)
        .join(classes, "item_catalog_group_id")
        .join(units, "primary_uom_code")
        .join(tables["inv_organization_definitions_v"], "organization_id")
        .transform(
            join_many,
            uom_conversions,
            ["inventory_item_id", "primary_uom_code"],
            "left",
        )
        .transform(
            join_many, class_conversions, ["inventory_item_id", "uom_class"], "left"
        )
        .transform(
            join_many,
            tables["egp_item_cat_assignments"],
            ["inventory_item_id", "organization_id"],
            "left",
        )
        .join(tables["egp_categories_vl"], "category_id", "left")
        .join(accounts, "sales_account", "left")
        .select(
            "inventory_item_id",
            col("item_number").alias("item_code"),
            col("description").alias("item_description"),
            "primary_uom",
            "conversion_rate",
            col("secondary_uom_code").alias("secondary_uom"),
            "to_uom_code",
            "intraclass_conv",
            col("secondary_uom_code").alias("secondary_uom2"),
            "item_class_name",
            "category_code",
            "category_name",
            "organization_code",
            "organization_name",
            col("concatenated_segments").alias("sales_account"),
            "planner_code",
            col("qty_rcv_exception_code").alias("overreceipt_action"),
            col("qty_rcv_tolerance").alias("overreceipt_tolerance"),
            "qty_rcv_tolerance",
            "created_by",
            "creation_date",
            "last_update_date",
            "enabled_flag",
            lot_control_label("lot_control_code").alias("lot_control_status"),
            "lot_status_enabled",
            "lot_split_enabled",
            null_placeholder.alias("item_template"),
            null_placeholder.alias("assigned_category_ids"),
            col("inventory_item_status_code").alias("item_status"),
            col("customer_order_enabled_flag").alias("orderable"),
            day_of("last_update_date").alias(WINDOW_DAY),
        )
    )


def item_master(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = UPDATED_FROM,
    end: datetime = UPDATED_BEFORE,
    output: str | None = None,
) -> DataFrame:
    """Report items updated in [`start`, `end`), with units of measure, class, categories and sales account."""
    report_df = item_rows(
        SourceTables(spark, data_dir), TimeWindow.half_open(start, end)
    )
    return publish(report_df, output, "item_master", DISPLAY_ORDER)
