"""Audits of master data gaps and join fan-out that affect the item and transfer reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit

from dockledger.operators.columns import pick
from dockledger.operators.joins import prepare_for_skew_join
from dockledger.sources.catalog import SourceTables, Tables
from dockledger.sources.events import distinct_movements


def find_setup_gaps(tables: Tables) -> DataFrame:
    """Find items with movements in an organisation that lack an item row, category, description or UOM conversion."""
    item_org_keys = ["inventory_item_id", "organization_id"]
    item_uom_keys = ["inventory_item_id", "primary_uom_code"]

    def flag_unmatched(
        df: DataFrame, lookup_df: DataFrame, join_keys: list[str], flag: str
    ) -> DataFrame:
        return df.join(
            lookup_df.distinct().withColumn(flag, lit(False)), join_keys, "left"
        ).fillna({flag: True})

    categories = tables["egp_item_cat_assignments"].dropna(subset="category_id")
    descriptions = (
        tables["egp_system_items_tl"]
        .filter(col("language") == "US")
        .dropna(subset="description")
    )
    conversions = pick(
        tables["inv_uom_conversions"], "inventory_item_id", primary_uom_code="uom_code"
    )
    flags = ["no_item", "no_category", "no_description", "no_conversion"]
    return (
        distinct_movements(
            tables["inv_material_txns"].dropna(subset=item_org_keys),
            *item_org_keys,
            "transaction_date"
        )
        .groupBy(item_org_keys)
        .agg(
            count("*").alias("movement_count"),
            F.max("transaction_date").alias("last_movement"),
        )
        .transform(
            flag_unmatched,
            tables["egp_system_items"].select(*item_org_keys, "primary_uom_code"),
            item_org_keys,
            "no_item",
        )
        .transform(
            flag_unmatched,
            categories.select(item_org_keys),
            item_org_keys,
            "no_category",
        )
        .transform(
            flag_unmatched,
            descriptions.select(item_org_keys),
            item_org_keys,
            "no_description",
        )
        .transform(flag_unmatched, conversions, item_uom_keys, "no_conversion")
        .filter(greatest(*flags))
        .select(*item_org_keys, "movement_count", "last_movement", *flags)
    )


def compute_transfer_fan_out(tables: Tables) -> DataFrame:
    """Compute the inbound report's join fan-out per transfer order and item, keeping factors above one.

    Shipments and deliveries are aggregated before the join, so the duplicate rows are never materialized.
    """
    header_item_keys = ["header_id", "inventory_item_id"]
    shipment_counts = (
        pick(
            tables["rcv_shipment_lines"],
            header_id="transfer_order_header_id",
            inventory_item_id="item_id",
        )
        .groupBy(header_item_keys)
        .agg(count("*").alias("shipment_count"))
    )
    order_numbers = pick(
        tables["inv_transfer_order_headers"],
        "header_id",
        sales_order_number="header_number",
    )
    delivery_keys = ["sales_order_number", "inventory_item_id"]
    lines = tables["inv_transfer_order_lines"].dropna(subset=header_item_keys)
    delivery_counts = (
        lines.select(header_item_keys)
        .distinct()
        .join(order_numbers.distinct(), "header_id")
        .join(
            prepare_for_skew_join(
                tables["wsh_delivery_details"].groupBy(delivery_keys).count()
            ),
            delivery_keys,
        )
        .groupBy(header_item_keys)
        .agg(F.sum("count").alias("delivery_count"))
    )
    return (
        lines.groupBy(header_item_keys)
        .agg(
            count("*").alias("line_count"),
            F.sum("requested_qty").alias("requested_qty"),
        )
        .join(shipment_counts, header_item_keys, "left")
        .join(delivery_counts, header_item_keys, "left")
        .fillna(0, subset=["shipment_count", "delivery_count"])
        .withColumn(
            "copies",
            greatest("shipment_count", lit(1)) * greatest("delivery_count", lit(1)),
        )
        .filter(col("copies") > 1)
    )


def item_setup_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List items with movements in an organisation where their master data is incomplete."""
    return find_setup_gaps(SourceTables(spark, data_dir))


def transfer_fan_out_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List transfers whose quantities are duplicated in the inbound report, with the fan-out factor."""
    return compute_transfer_fan_out(SourceTables(spark, data_dir))
