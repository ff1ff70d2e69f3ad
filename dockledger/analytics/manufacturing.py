"""Work order status history and component where-used analysis."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    lead,
    lit,
    sequence,
    struct,
)

from dockledger import defaults
from dockledger.functions.numbers import total
from dockledger.functions.rules import age_band
from dockledger.functions.text import upper_trim
from dockledger.functions.times import (
    hours_between,
    local_now,
    local_to_utc,
    local_today,
    month_start,
    months_since,
    time_literal,
)
from dockledger.operators.columns import pick
from dockledger.operators.graphs import shortest_paths
from dockledger.operators.ordering import with_neighbours
from dockledger.sources import events
from dockledger.sources.catalog import SourceTables, Tables

# Statuses in which a work order still accrues costs.
OPEN_STATUSES = ("RELEASED", events.COMPLETED)


def build_status_periods(history: DataFrame) -> DataFrame:
    """Build one status period per distinct dated event, valid until the work order's next event.

    chain_break flags events whose old status differs from the previous event's new status.
    """
    is_chain_break = isnotnull("previous_event") & ~col("old_status_id").eqNullSafe(
        col("previous_event.new_status_id")
    )
    return (
        events.get_dated_status_events(history)
        .distinct()
        .withColumn("event", struct("status_change_date", "new_status_id"))
        .transform(
            with_neighbours, ["work_order_id"], events.EVENT_SORT_COLUMNS, ["event"]
        )
        .select(
            "work_order_id",
            col("position").cast("int").alias("period_no"),
            col("new_status_id").alias("status_id"),
            col("status_change_date").alias("valid_from"),
            col("following_event.status_change_date").alias("valid_to"),
            hours_between(
                "status_change_date", "following_event.status_change_date"
            ).alias("hours"),
            is_chain_break.alias("chain_break"),
        )
    )


def count_month_end_statuses(
    tables: Tables, first_month: date, months: int
) -> DataFrame:
    """Count work orders by month-end status for `months` months starting at `first_month`.

    Only an order's latest event in each month matters, and all history before `first_month` shares one bucket.
    Each order is therefore reduced to at most `months` + 1 rows before the window function runs.
    """
    month = col("month")
    next_change = lead(month, default=months).over(
        Window.partitionBy("work_order_id").orderBy(month)
    )
    return (
        tables["wie_wo_status_history"]
        .filter(
            col("status_change_date") < time_literal(month_start(first_month, months))
        )
        .withColumn(
            "month", greatest(months_since("status_change_date", first_month), lit(-1))
        )
        .groupBy("work_order_id", month)
        .agg(F.max(struct(*events.EVENT_SORT_COLUMNS)).alias("last"))
        .withColumn("next_change", next_change)
        .join(
            tables["wie_work_orders_b"].select("work_order_id", "organization_id"),
            "work_order_id",
        )
        .withColumn("standing_in", explode(sequence(month, col("next_change") - 1)))
        .filter(col("standing_in") >= 0)
        .groupBy(
            add_months(lit(month_start(first_month)), "standing_in").alias(
                "month_start"
            ),
            "organization_id",
            col("last.new_status_id").alias("status_id"),
        )
        .agg(
            count("*").alias("order_count"),
            count_if(month < col("standing_in")).alias("carried_count"),
            F.min("last.status_change_date").alias("oldest_since"),
        )
    )


def count_open_orders_by_age(
    tables: Tables, statuses: Sequence[str], as_of: datetime
) -> DataFrame:
    """Count orders currently in `statuses` by time since their last status change, falling back to creation date."""
    open_statuses = (
        events.status_names(tables)
        .select(
            col("wo_status_id").alias("work_order_status_id"),
            upper_trim("wo_status_name").alias("status"),
        )
        .filter(col("status").isin([status.upper() for status in statuses]))
        .groupBy("work_order_status_id")
        .agg(F.min("status").alias("status"))
    )
    last_changes = (
        tables["wie_wo_status_history"]
        .groupBy("work_order_id")
        .agg(F.max("status_change_date").alias("last_change"))
    )
    return (
        tables["wie_work_orders_b"]
        .join(open_statuses, "work_order_status_id")
        .join(last_changes, "work_order_id", "left")
        .withColumn("since", coalesce("last_change", "creation_date"))
        .withColumn("hours", hours_between("since", time_literal(as_of)))
        .groupBy("organization_id", "status", age_band("hours").alias("age_band"))
        .agg(
            count("*").alias("order_count"),
            total("planned_start_quantity").alias("planned_quantity"),
            F.min("since").alias("oldest_since"),
        )
    )


def trace_component_paths(tables: Tables) -> DataFrame:
    """Map each component to every product that uses it, directly or transitively, based on actual material issues."""
    issue_types = events.classify_movement_types(tables).filter("is_issue")
    components = (
        events.filter_work_order_movements(tables["inv_material_txns"])
        .join(issue_types, "transaction_type_id", "left_semi")
        .transform(pick, "work_order_id", source="inventory_item_id")
        .distinct()
    )
    products = pick(
        tables["wie_work_orders_b"], "work_order_id", target="inventory_item_id"
    )
    paths = shortest_paths(components.join(products, "work_order_id"))
    return paths.withColumnsRenamed({"source": "component_id", "target": "product_id"})


def work_order_status_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the status history into periods with their durations, and flag inconsistent transitions."""
    return build_status_periods(SourceTables(spark, data_dir)["wie_wo_status_history"])


def work_orders_at_month_end(
    spark: SparkSession, data_dir: str, *, today: date | None = None, months: int = 12
) -> DataFrame:
    """Reconstruct month-end work order counts by status for the most recent complete months."""
    return count_month_end_statuses(
        SourceTables(spark, data_dir),
        month_start(today or local_today(), -months),
        months,
    )


def open_work_order_aging(
    spark: SparkSession,
    data_dir: str,
    *,
    statuses: Sequence[str] = OPEN_STATUSES,
    as_of: datetime | None = None,
    zone: str = defaults.ZONE,
) -> DataFrame:
    """Count open (released or completed) work orders by organisation, status and age band."""
    return count_open_orders_by_age(
        SourceTables(spark, data_dir),
        statuses,
        local_to_utc(as_of or local_now(zone), zone),
    )


def component_where_used(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each component through the work orders that consumed it to all downstream products."""
    return trace_component_paths(SourceTables(spark, data_dir))
