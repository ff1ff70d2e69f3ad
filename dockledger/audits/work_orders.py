"""Audits of work orders whose stock movements are inconsistent with their status or recorded output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    struct,
    when,
)

from dockledger.functions.filters import is_different_month
from dockledger.functions.numbers import total
from dockledger.functions.times import month_of
from dockledger.operators.groups import aggregate_with_subtotals
from dockledger.operators.joins import prepare_for_skew_join
from dockledger.operators.ordering import with_neighbours
from dockledger.sources import events
from dockledger.sources.catalog import SourceTables, Tables


def find_closed_order_movements(tables: Tables) -> DataFrame:
    """Find movements whose order's latest status events as of the transaction time are all close events.

    Movements are unioned with their order's status changes and look up the previous and next change, which avoids
    joining each one to all of the order's events. Only movements at or after the first close need to be checked.
    """
    status_changes = (
        events.flag_status_events(
            tables["wie_wo_status_history"].dropna(subset="status_change_date"), tables
        )
        .groupBy("work_order_id", col("status_change_date").alias("at"))
        .agg(bool_and("closes").alias("closed"))
        .select("work_order_id", "at", struct("at", "closed").alias("change"))
    )
    detail_columns = ["transaction_type_id", "transaction_quantity"]
    post_close_movements = (
        events.filter_work_order_movements(tables["inv_material_txns"])
        .withColumnRenamed("transaction_date", "at")
        .join(prepare_for_skew_join(events.get_close_times(tables)), "work_order_id")
        .filter(col("at") >= col("first_close"))
        .transform(events.distinct_movements, "work_order_id", "at", *detail_columns)
    )
    # Status changes have a null transaction_id, so they sort before movements with the same timestamp.
    sort_order = ["at", asc_nulls_first("transaction_id")]
    return (
        status_changes.unionByName(post_close_movements, allowMissingColumns=True)
        .transform(with_neighbours, ["work_order_id"], sort_order, ["change"])
        .filter(isnull("change") & col("previous_change.closed"))
        .select(
            "transaction_id",
            "work_order_id",
            col("at").alias("transaction_date"),
            *detail_columns,
            col("previous_change.at").alias("closed_at"),
            col("following_change.at").alias("next_change_at"),
        )
    )


def find_output_mismatches(tables: Tables) -> DataFrame:
    """Find orders whose completed quantity differs from their booked output, and booked output with no order.

    Both sides are unioned and aggregated instead of joined, which preserves all ten decimal places of the difference.
    """
    output_types = events.classify_movement_types(tables).filter("is_output")
    output_movements = (
        events.filter_work_order_movements(tables["inv_material_txns"])
        .join(output_types, "transaction_type_id", "left_semi")
        .transform(events.distinct_movements, "work_order_id", "transaction_quantity")
    )
    orders = tables["wie_work_orders_b"].select(
        "work_order_id",
        "work_order_number",
        "completed_quantity",
        lit(True).alias("is_order"),
    )
    difference = col("difference")
    finding = (
        when(isnull("is_order"), "no_order")
        .when(col("movement_count") == 0, "no_movements")
        .when(difference > 0, "over_booked")
        .otherwise("under_booked")
    )
    return (
        output_movements.unionByName(orders, allowMissingColumns=True)
        .groupBy("work_order_id")
        .agg(
            F.max("work_order_number").alias("work_order_number"),
            total("completed_quantity").alias("completed_quantity"),
            total("transaction_quantity").alias("booked_quantity"),
            total(coalesce("transaction_quantity", -col("completed_quantity"))).alias(
                "difference"
            ),
            count("transaction_id").alias("movement_count"),
            F.max("is_order").alias("is_order"),
        )
        .filter(difference != 0)
        .withColumn("finding", finding)
        .drop("is_order")
    )


def add_order_audit_flags(tables: Tables) -> DataFrame:
    """Return all work orders with `reopened`, `cross_month` and `early` flags computed over their full history."""
    reopened_orders = (
        events.flag_status_events(tables["wie_wo_status_history"], tables)
        .filter(col("closes") | col("reopens"))
        .groupBy("work_order_id")
        .agg(bool_or("reopens").alias("reopened"), *events.close_time_aggs())
        .filter("reopened")
    )
    early_orders = events.get_first_movement_times(
        tables["inv_material_txns"], tables
    ).filter(events.days_early() > 0)
    orders = tables["wie_work_orders_b"]
    flags = ["reopened", "cross_month", "early"]
    return (
        orders.join(reopened_orders, "work_order_id", "left")
        .join(
            early_orders.select("work_order_id", lit(True).alias("early")),
            "work_order_id",
            "left",
        )
        .withColumn(
            "cross_month", is_different_month("last_close", "planned_start_date")
        )
        .select(*orders.columns, *flags)
        .fillna(False, subset=flags)
    )


def movements_while_closed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stock movements whose work order was closed at the transaction time."""
    return find_closed_order_movements(SourceTables(spark, data_dir))


def work_order_output_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List work orders whose completed quantity differs from the output booked in stock movements."""
    return find_output_mismatches(SourceTables(spark, data_dir))


def work_order_audit_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reopened and early-completed orders by organisation and planned month, with subtotals."""
    orders = add_order_audit_flags(SourceTables(spark, data_dir))
    return aggregate_with_subtotals(
        orders.withColumn("month_start", month_of("planned_start_date")),
        {
            "month": ["organization_id", "month_start"],
            "organization": ["organization_id"],
            "total": [],
        },
        count("work_order_id").alias("order_count"),
        *(
            count_if(flag).alias(f"{flag}_count")
            for flag in ("reopened", "cross_month", "early")
        ),
    )
