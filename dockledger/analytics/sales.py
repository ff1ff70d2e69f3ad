"""Sales order fulfillment metrics: backlog aging and on-time shipping."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    unix_date,
)

from dockledger import defaults
from dockledger.functions.filters import TimeWindow
from dockledger.functions.rules import AGE_BANDS, age_band
from dockledger.functions.times import (
    day_of,
    days_between,
    hours_between,
    local_now,
    local_to_utc,
    time_literal,
)
from dockledger.reports.sales import open_sales_rows
from dockledger.sources.catalog import SourceTables

# Maps each age band to the name of its count column.
BAND_COLUMNS = dict(
    zip(
        AGE_BANDS,
        ("days_0", "days_1", "days_2", "days_3_5", "days_5_30", "days_over_30"),
    )
)

TRAILING_DAYS = 30


def is_shipped_late() -> Column:
    """Return whether a line shipped on a later UTC date than requested, or null if it has not shipped."""
    return days_between("request_ship_date", "actual_ship_date") > 0


def aggregate_backlog_by_age(open_lines: DataFrame, as_of: datetime) -> DataFrame:
    """Count unshipped lines per customer and warehouse, banded by time since the requested ship date."""
    band = col("band")
    return (
        open_lines.filter(isnull("actual_ship_date"))
        .withColumn("hours", hours_between("request_ship_date", time_literal(as_of)))
        .withColumn("band", age_band("hours"))
        .groupBy("customer_name", "io_name")
        .agg(
            count("*").alias("line_count"),
            count_distinct("order_number").alias("order_count"),
            count_if(band.isNull()).alias("no_date"),
            *(
                count_if(band == label).alias(name)
                for label, name in BAND_COLUMNS.items()
            ),
        )
    )


def compute_on_time_rates(fulfillment_lines: DataFrame) -> DataFrame:
    """Count shipped and on-time lines per warehouse and day, then compute trailing rates from the daily totals."""
    trailing_window = (
        Window.partitionBy("fulfill_org_id")
        .orderBy(unix_date("ship_day"))
        .rangeBetween(1 - TRAILING_DAYS, 0)
    )
    shipped_count = F.sum("shipped_lines").over(trailing_window)
    on_time_count = F.sum("on_time_lines").over(trailing_window)
    return (
        fulfillment_lines.dropna(subset=["request_ship_date", "actual_ship_date"])
        .groupBy("fulfill_org_id", day_of("actual_ship_date").alias("ship_day"))
        .agg(
            count("*").alias("shipped_lines"),
            count_if(~is_shipped_late()).alias("on_time_lines"),
        )
        .withColumns(
            {
                "shipped_lines_30d": shipped_count,
                "on_time_rate_30d": on_time_count / shipped_count,
            }
        )
    )


def sales_backlog_aging(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = defaults.FIRST_DAY,
    last_day: date = defaults.LAST_DAY,
    as_of: datetime | None = None,
    zone: str = defaults.ZONE,
) -> DataFrame:
    """Count unshipped lines in the open sales report by customer, warehouse and age band."""
    open_lines = open_sales_rows(
        SourceTables(spark, data_dir), TimeWindow.whole_days(first_day, last_day)
    )
    return aggregate_backlog_by_age(
        open_lines, local_to_utc(as_of or local_now(zone), zone)
    )


def on_time_shipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each warehouse's on-time shipping by day and over a trailing 30-day window."""
    return compute_on_time_rates(SourceTables(spark, data_dir)["doo_fulfill_lines_all"])
