"""FIFO matching of stock issues to receipts for inventory aging.

An item's receipts map to consecutive intervals of cumulative quantity, as do its issues. The endpoints of both
split that range into segments, each belonging to at most one receipt and one issue. Matching therefore needs two
sorts and no join, and it tolerates skew: an item with a third of all movements spreads over a third of the tasks.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, lit, struct, when, zeroifnull

from dockledger.functions.numbers import ADDABLE_TOTAL_TYPE
from dockledger.functions.times import day_of, local_today
from dockledger.operators.ordering import with_neighbours, with_running_quantity
from dockledger.sources.catalog import SourceTables
from dockledger.sources.events import distinct_movements

STOCK_KEY_COLUMNS = ["inventory_item_id", "organization_id"]
FIFO_ORDER_COLUMNS = ["transaction_date", "transaction_id"]


def match_issues_to_receipts(
    movements: DataFrame, today: date, slices: int | None = None
) -> DataFrame:
    """Return one row per matched receipt and issue, remaining on-hand quantity, or shortage.

    An issue with no available stock is matched to later receipts, which makes its days_held negative.
    """
    required_cols = [*STOCK_KEY_COLUMNS, "transaction_date", "transaction_quantity"]
    signed_qty = col("transaction_quantity")
    movement = struct(
        col("transaction_id").alias("id"), day_of("transaction_date").alias("day")
    )
    endpoints = (
        distinct_movements(
            movements.dropna(subset=required_cols).filter(signed_qty != 0),
            *required_cols,
        )
        .withColumns({"is_issue": signed_qty < 0, "amount": F.abs(signed_qty)})
        .transform(
            with_running_quantity,
            [*STOCK_KEY_COLUMNS, "is_issue"],
            FIFO_ORDER_COLUMNS,
            "amount",
            slices,
        )
        .select(
            *STOCK_KEY_COLUMNS,
            col("running_quantity").cast(ADDABLE_TOTAL_TYPE).alias("end"),
            when(~col("is_issue"), movement).alias("receipt"),
            when(col("is_issue"), movement).alias("issue"),
        )
    )

    receipt, issue = (
        coalesce(side, f"following_{side}") for side in ("receipt", "issue")
    )
    segments = with_neighbours(
        endpoints, STOCK_KEY_COLUMNS, ["end"], ["end", "receipt", "issue"], slices
    ).select(
        *STOCK_KEY_COLUMNS,
        receipt["id"].alias("receipt_id"),
        issue["id"].alias("issue_id"),
        when(issue.isNull(), "on_hand")
        .when(receipt.isNull(), "short")
        .otherwise("issued")
        .alias("state"),
        (col("end") - zeroifnull("previous_end")).alias("quantity"),
        datediff(coalesce(issue["day"], lit(today)), receipt["day"]).alias("days_held"),
    )
    return segments.filter(col("quantity") > 0)


def stock_fifo_aging(
    spark: SparkSession, data_dir: str, *, today: date | None = None
) -> DataFrame:
    """Match issues to receipts in FIFO order and report the days held and the age of the remaining stock."""
    return match_issues_to_receipts(
        SourceTables(spark, data_dir)["inv_material_txns"], today or local_today()
    )
