"""Stock balances, ABC classification and item activity."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lag,
    lit,
    pmod,
    struct,
    when,
    zeroifnull,
)

from dockledger.functions.numbers import ADDABLE_TOTAL_TYPE, total
from dockledger.functions.times import day_of, month_of
from dockledger.operators.groups import aggregate_with_subtotals
from dockledger.operators.ordering import with_running_total
from dockledger.session import get_shuffle_partitions
from dockledger.sources.catalog import SourceTables
from dockledger.sources.events import WORK_ORDER_SOURCE, distinct_movements

ITEM_ID_COLUMN = "inventory_item_id"

# An item gets the first class whose threshold exceeds the cumulative percentage of all higher-ranked items.
ABC_PERCENTAGES = {"A": 80, "B": 95, "C": 100}

# 2^14 HyperLogLog buckets give distinct counts with a standard error of 0.8 percent.
SKETCH_BITS = 14


def compute_daily_balances(movements: DataFrame) -> DataFrame:
    """Compute the daily inflow, outflow and closing balance per item and organisation.

    The running sum is over daily aggregates, not movements, so each window partition has at most one row per day.
    """
    key_cols = [ITEM_ID_COLUMN, "organization_id"]
    quantity = col("transaction_quantity")
    balance = col("balance")
    net_qty = col("quantity_in").cast(ADDABLE_TOTAL_TYPE) - col("quantity_out").cast(
        ADDABLE_TOTAL_TYPE
    )
    daily_window = Window.partitionBy(key_cols).orderBy("movement_day")
    return (
        _deduplicate_daily_movements(movements, key_cols)
        .groupBy(*key_cols, "movement_day")
        .agg(
            total(when(quantity > 0, quantity)).alias("quantity_in"),
            total(when(quantity < 0, -quantity)).alias("quantity_out"),
        )
        # Repartition for the window here so that the net quantity is not included in the shuffle.
        .repartition(*key_cols)
        .withColumn("balance", F.sum(net_qty).over(daily_window))
        .withColumn(
            "turned_negative",
            (balance < 0) & (lag(balance, default=0).over(daily_window) >= 0),
        )
    )


def _deduplicate_daily_movements(
    movements: DataFrame, key_cols: list[str]
) -> DataFrame:
    """Drop movements with nulls in required columns, deduplicate the rest and add movement_day.

    Duplicates share the same key and day, so one shuffle serves both deduplication and the daily aggregation.
    Partition sizes are counted eagerly to detect skew. If high-volume days would overload a partition,
    deduplication uses a separate, evenly distributed shuffle.
    """
    required_cols = [*key_cols, "transaction_date", "transaction_quantity"]
    day = day_of("transaction_date")
    valid_movements = movements.dropna(subset=required_cols)
    # With twice the partitions, a task that runs both steps averages half the usual row count and never exceeds
    # the usual count.
    num_partitions = 2 * get_shuffle_partitions(movements.sparkSession)
    partition_sizes = valid_movements.groupBy(
        pmod(F.hash(*key_cols, day), lit(num_partitions))
    ).count()
    (is_skewed,) = partition_sizes.agg(
        F.max("count") > 2 * F.sum("count") / num_partitions
    ).first()
    if is_skewed:
        return distinct_movements(valid_movements, *required_cols).withColumn(
            "movement_day", day
        )
    repartitioned = valid_movements.repartition(
        num_partitions, *key_cols, day
    ).withColumn("movement_day", day)
    return distinct_movements(
        repartitioned, *required_cols, "movement_day", by_sorting=True
    )


def assign_abc_classes(movements: DataFrame) -> DataFrame:
    """Rank items by their number of outbound movements and add the cumulative share and ABC class."""
    issues = movements.filter(
        isnotnull(ITEM_ID_COLUMN) & (col("transaction_quantity") < 0)
    )
    counts = (
        distinct_movements(issues, ITEM_ID_COLUMN)
        .groupBy(ITEM_ID_COLUMN)
        .agg(count("*").alias("issue_count"))
    )
    prior_total = col("running_total") - col("issue_count")
    grand_total = col("grand_total")
    classes = (
        when(prior_total * 100 < grand_total * percent, name)
        for name, percent in ABC_PERCENTAGES.items()
    )
    return with_running_total(
        counts, [desc("issue_count"), ITEM_ID_COLUMN], "issue_count"
    ).select(
        ITEM_ID_COLUMN,
        "issue_count",
        col("position").alias("item_rank"),
        (col("running_total") / grand_total).alias("cumulative_share"),
        coalesce(*classes).alias("abc_class"),
    )


def estimate_active_items(movements: DataFrame) -> DataFrame:
    """Estimate distinct item and work order counts, merging monthly HyperLogLog sketches for the subtotals."""
    work_order = when(
        col("transaction_source_type_id") == WORK_ORDER_SOURCE,
        col("transaction_source_id"),
    )
    sketch_cols = {
        "approx_items": col(ITEM_ID_COLUMN),
        "approx_work_orders": work_order,
    }
    monthly_sketches = (
        movements.dropna(subset=["organization_id", "transaction_date"])
        .groupBy("organization_id", month_of("transaction_date").alias("month_start"))
        .agg(
            count("*").alias("rows"),
            *(hll_sketch_agg(c, SKETCH_BITS).alias(n) for n, c in sketch_cols.items()),
        )
    )
    return aggregate_with_subtotals(
        monthly_sketches,
        {
            "month": ["organization_id", "month_start"],
            "organization": ["organization_id"],
            "total": [],
        },
        zeroifnull(F.sum("rows")).alias("row_count"),
        *(hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in sketch_cols),
    )


def find_frequent_items(movements: DataFrame, percent: float = 1.0) -> DataFrame:
    """Return the items that account for at least `percent` percent of the rows with a non-null item id.

    A fixed-size Misra-Gries summary yields at most 200 / percent candidates with no false negatives. A
    second scan counts only those candidates, so the shuffle size does not grow with the number of items.
    """
    items = movements.select(ITEM_ID_COLUMN).dropna()
    (candidates,) = items.freqItems([ITEM_ID_COLUMN], percent / 200).first()
    return (
        items.groupBy(
            when(col(ITEM_ID_COLUMN).isin(candidates), col(ITEM_ID_COLUMN)).alias(
                ITEM_ID_COLUMN
            )
        )
        .agg(count("*").alias("approx_rows"))
        .agg(
            collect_list(struct(ITEM_ID_COLUMN, "approx_rows")).alias("counts"),
            F.sum("approx_rows").alias("total_rows"),
        )
        .select(inline("counts"), "total_rows")
        .filter(
            isnotnull(ITEM_ID_COLUMN)
            & (col("approx_rows") * 100 >= col("total_rows") * percent)
        )
    )


def stock_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running stock balance per item and organisation, and flag the days it turns negative."""
    return compute_daily_balances(SourceTables(spark, data_dir)["inv_material_txns"])


def item_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank items by issue frequency and assign ABC classes."""
    return assign_abc_classes(SourceTables(spark, data_dir)["inv_material_txns"])


def approx_active_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct items and work orders with movements per organisation and month, and in total."""
    return estimate_active_items(SourceTables(spark, data_dir)["inv_material_txns"])


def approx_frequent_items(
    spark: SparkSession, data_dir: str, *, percent: float = 1.0
) -> DataFrame:
    """Find the items that account for a large share of all stock movements (heavy hitters)."""
    return find_frequent_items(
        SourceTables(spark, data_dir)["inv_material_txns"], percent
    )
