"""Codes and transformations for the stock movement and work order status event logs.

Functions that take an event log accept both batch and streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, when

from dockledger.functions.text import upper_trim
from dockledger.functions.times import days_between
from dockledger.operators.columns import pick
from dockledger.sources.catalog import Tables

# The transaction_source_type_id of work order movements.
WORK_ORDER_SOURCE = 5

# Substrings of movement type names, matched case-sensitively.
MATERIAL_ISSUE = "Material Issue"
MATERIAL_RETURN = "Material Return"
PRODUCT_COMPLETION = "Product Completion"
PRODUCT_RETURN = "Product Return"

# Normalized status names (upper-cased and trimmed) and the language used to look them up.
CLOSED = "CLOSED"
COMPLETED = "COMPLETED"
STATUS_LANGUAGE = "US"

# Deduplication and sort key for a work order's status events. The status ids break timestamp ties.
EVENT_SORT_COLUMNS = ("status_change_date", "old_status_id", "new_status_id")


def distinct_movements(
    movements: DataFrame, *columns: str, by_sorting: bool = False
) -> DataFrame:
    """Deduplicate movements. Rows that share an id are identical, so only the needed columns are shuffled.

    If duplicates are already in the same partition, `by_sorting` uses one local sort instead of two
    hash aggregations.
    """
    df = movements.select("transaction_id", *columns)
    if not by_sorting:
        return df.distinct()
    row_number = F.row_number().over(
        Window.partitionBy(df.columns).orderBy("transaction_id")
    )
    return df.withColumn("_copy", row_number).filter(col("_copy") == 1).drop("_copy")


def filter_work_order_movements(movements: DataFrame) -> DataFrame:
    """Keep movements that reference a work order, renaming transaction_source_id to work_order_id."""
    order_movements = movements.filter(
        col("transaction_source_type_id") == WORK_ORDER_SOURCE
    )
    return order_movements.withColumnRenamed(
        "transaction_source_id", "work_order_id"
    ).dropna(subset="work_order_id")


def classify_movement_types(tables: Tables) -> DataFrame:
    """Return one row per movement type with is_issue, is_usage, is_completion and is_output flags."""
    type_name = col("transaction_type_name")
    return (
        tables["inv_transaction_types_vl"]
        .groupBy("transaction_type_id")
        .agg(
            bool_or(type_name.contains(MATERIAL_ISSUE)).alias("is_issue"),
            bool_or(
                type_name.contains(MATERIAL_ISSUE) | type_name.contains(MATERIAL_RETURN)
            ).alias("is_usage"),
            bool_or(type_name.contains(PRODUCT_COMPLETION)).alias("is_completion"),
            bool_or(
                type_name.contains(PRODUCT_COMPLETION)
                | type_name.contains(PRODUCT_RETURN)
            ).alias("is_output"),
        )
    )


def first_movement_aggs() -> list[Column]:
    """Return the first_completion and first_issue aggregate expressions for flagged movements."""
    return [
        F.min(when(col(f"is_{category}"), col("transaction_date"))).alias(
            f"first_{category}"
        )
        for category in ("completion", "issue")
    ]


def get_first_movement_times(movements: DataFrame, tables: Tables) -> DataFrame:
    """Return the first_completion and first_issue timestamps for each work order."""
    movement_types = classify_movement_types(tables).filter(
        col("is_issue") | col("is_completion")
    )
    flagged_movements = filter_work_order_movements(movements).join(
        movement_types, "transaction_type_id"
    )
    return flagged_movements.groupBy("work_order_id").agg(*first_movement_aggs())


def days_early() -> Column:
    """Return the days by which the first completion precedes the first material issue, or null if either is null."""
    return days_between("first_completion", "first_issue")


def status_names(tables: Tables) -> DataFrame:
    return tables["wie_wo_statuses_tl"].filter(col("language") == STATUS_LANGUAGE)


def get_dated_status_events(history: DataFrame) -> DataFrame:
    """Drop status events with a null timestamp and select only the event key columns."""
    return history.dropna(subset="status_change_date").select(
        "work_order_id", *EVENT_SORT_COLUMNS
    )


def flag_status_events(history: DataFrame, tables: Tables) -> DataFrame:
    """Add non-null flags: `closes` for transitions to closed, `reopens` for those from closed to completed."""
    status_name = upper_trim("wo_status_name")
    status_flags = (
        status_names(tables)
        .groupBy("wo_status_id")
        .agg(
            bool_or(status_name == CLOSED).alias("closed"),
            bool_or(status_name == COMPLETED).alias("completed"),
        )
    )
    old_status_flags = pick(
        status_flags, old_status_id="wo_status_id", was_closed="closed"
    )
    new_status_flags = pick(
        status_flags,
        new_status_id="wo_status_id",
        now_closed="closed",
        now_completed="completed",
    )
    return (
        history.join(old_status_flags, "old_status_id", "left")
        .join(new_status_flags, "new_status_id", "left")
        .select(
            *history.columns,
            coalesce("now_closed", lit(False)).alias("closes"),
            coalesce(col("was_closed") & col("now_completed"), lit(False)).alias(
                "reopens"
            ),
        )
    )


def close_time_aggs() -> list[Column]:
    """Return the first_close and last_close aggregate expressions for flagged status events."""
    closed_at = when(col("closes"), col("status_change_date"))
    return [F.min(closed_at).alias("first_close"), F.max(closed_at).alias("last_close")]


def get_close_times(tables: Tables) -> DataFrame:
    """Return first_close and last_close over the full history for each order that was ever closed."""
    closed_statuses = status_names(tables).filter(
        upper_trim("wo_status_name") == CLOSED
    )
    return (
        tables["wie_wo_status_history"]
        .join(
            pick(closed_statuses, new_status_id="wo_status_id"),
            "new_status_id",
            "left_semi",
        )
        .groupBy("work_order_id")
        .agg(
            F.min("status_change_date").alias("first_close"),
            F.max("status_change_date").alias("last_close"),
        )
    )
