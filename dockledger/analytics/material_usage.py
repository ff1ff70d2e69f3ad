"""Material usage variance of work orders against the median for the same product and component."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull

from dockledger.functions.numbers import total
from dockledger.operators.columns import pick
from dockledger.operators.joins import prepare_for_skew_join
from dockledger.operators.ordering import with_neighbours
from dockledger.sources import events
from dockledger.sources.catalog import SourceTables, Tables
from dockledger.sources.workspace import materialize

PEER_GROUP_COLUMNS = ["product_id", "component_id"]


def compute_unit_usage(tables: Tables) -> DataFrame:
    """Compute total and per-unit component usage, net of returns, for each work order with completed output."""
    orders = pick(
        tables["wie_work_orders_b"],
        "work_order_id",
        "completed_quantity",
        product_id="inventory_item_id",
    )
    used_qty = col("used_qty")
    completed_qty = col("completed_quantity")
    return (
        events.filter_work_order_movements(tables["inv_material_txns"])
        .dropna(subset="inventory_item_id")
        .join(
            events.classify_movement_types(tables).filter("is_usage"),
            "transaction_type_id",
            "left_semi",
        )
        .transform(
            events.distinct_movements,
            "work_order_id",
            "inventory_item_id",
            "transaction_quantity",
        )
        .groupBy("work_order_id", col("inventory_item_id").alias("component_id"))
        .agg(total(-col("transaction_quantity")).alias("used_qty"))
        .filter(used_qty > 0)
        .join(
            orders.filter(isnotnull("product_id") & (completed_qty > 0)),
            "work_order_id",
        )
        .withColumn(
            "unit_usage", used_qty.cast("double") / completed_qty.cast("double")
        )
        .select("work_order_id", "component_id", "product_id", "used_qty", "unit_usage")
    )


def compare_to_peer_median(usages: DataFrame) -> DataFrame:
    """Add the row count and exact median unit usage per product and component, and each row's ratio to that median.

    The median rows are found by position in a range-partitioned sort, so no task holds all of a product's rows.
    """
    usages = materialize(usages)
    peer_counts = usages.groupBy(PEER_GROUP_COLUMNS).agg(count("*").alias("peer_count"))
    peer_medians = (
        with_neighbours(usages, PEER_GROUP_COLUMNS, ["unit_usage", "work_order_id"])
        .join(prepare_for_skew_join(peer_counts), PEER_GROUP_COLUMNS)
        .filter(F.abs(2 * col("position") - col("peer_count") - 1) <= 1)
        .groupBy(*PEER_GROUP_COLUMNS, "peer_count")
        .agg(avg("unit_usage").alias("usual_usage"))
    )
    usage_ratio = col("unit_usage") / col("usual_usage")
    return usages.join(prepare_for_skew_join(peer_medians), PEER_GROUP_COLUMNS).select(
        *usages.columns, "peer_count", "usual_usage", usage_ratio.alias("usage_ratio")
    )


def work_order_material_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each work order's component usage per unit of output with the median for its product."""
    return compare_to_peer_median(compute_unit_usage(SourceTables(spark, data_dir)))
