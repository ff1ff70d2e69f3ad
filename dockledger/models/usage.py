"""Linear trend forecast of each item's monthly usage."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, greatest, lit

from dockledger.functions.filters import TimeWindow
from dockledger.functions.times import local_today, month_start, months_since
from dockledger.sources.catalog import SourceTables, Tables, read_table_in_window
from dockledger.sources.events import distinct_movements


def fit_usage_trends(tables: Tables, first_month: date, months: int) -> DataFrame:
    """Fit a least-squares trend to monthly usage per item and organization, and forecast the next month.

    Because months are evenly spaced, the mean, slope and forecast each reduce to a weighted sum of
    quantities with an integer weight per month. One exact aggregation therefore fits every series,
    with no need to zero-fill months without movements.
    """
    if months < 2:
        raise ValueError("a trend takes at least two months")
    group_keys = ["inventory_item_id", "organization_id"]
    window = TimeWindow.half_open(
        month_start(first_month), month_start(first_month, months)
    )
    movements = read_table_in_window(
        tables, "inv_material_txns", "transaction_date", window
    )
    stock_issues = movements.dropna(subset=group_keys).filter(
        col("transaction_quantity") < 0
    )
    month_index = col("month")
    last_index = months - 1

    def sum_weighted_usage(weight: Column) -> Column:
        return F.sum(-col("transaction_quantity") * weight.cast("decimal(9,0)")).cast(
            "double"
        )

    forecast = sum_weighted_usage(month_index * 6 - 2 * last_index) / (
        months * last_index
    )
    return (
        distinct_movements(
            stock_issues, *group_keys, "transaction_date", "transaction_quantity"
        )
        .withColumn("month", months_since("transaction_date", first_month))
        .groupBy(group_keys)
        .agg(
            count_distinct(month_index).cast("int").alias("active_months"),
            (sum_weighted_usage(lit(1)) / months).alias("mean_usage"),
            (
                sum_weighted_usage(month_index * 2 - last_index)
                * 6
                / (months * (months**2 - 1))
            ).alias("monthly_trend"),
            greatest(forecast, lit(0.0)).alias("forecast_usage"),
        )
    )


def item_usage_forecast(
    spark: SparkSession, data_dir: str, *, today: date | None = None, months: int = 12
) -> DataFrame:
    """Fit a trend to each item's usage over the last `months` complete months and forecast the current month."""
    return fit_usage_trends(
        SourceTables(spark, data_dir),
        month_start(today or local_today(), -months),
        months,
    )
