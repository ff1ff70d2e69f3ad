"""Audits of how date window boundaries and late postings affect the movements included in reports and loads."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, col, date_sub, explode, when

from dockledger.functions.times import day_of, days_between, month_of
from dockledger.plans.windows import DEFAULT_LOAD_POLICY
from dockledger.sources.catalog import SourceTables
from dockledger.sources.events import distinct_movements


def count_by_window_rule(movements: DataFrame) -> DataFrame:
    """Count each month's movements under the four `TimeWindow` rules, using its first and last day as bounds.

    The rules depend only on the date and whether the time is exactly midnight, so counts are pre-aggregated by both.
    """
    timestamp = col("transaction_date")
    daily_counts = (
        distinct_movements(movements.filter(timestamp.isNotNull()), "transaction_date")
        .groupBy(
            day_of(timestamp).alias("day"),
            (timestamp == day_of(timestamp).cast("timestamp_ntz")).alias("at_midnight"),
        )
        .count()
    )
    day = col("day")
    last_day = F.last_day("month_start")
    is_midnight = col("at_midnight")
    rules = {
        "half_open_count": day < last_day,
        "closed_count": (day < last_day) | ((day == last_day) & is_midnight),
        "whole_days_count": day <= last_day,
        "next_midnight_count": (day <= last_day) | is_midnight,
    }
    # Also assign the first day of a month to the previous month, for the next-midnight rule.
    candidate_months = array_distinct(array(month_of(day), month_of(date_sub(day, 1))))
    return (
        daily_counts.withColumn("month_start", explode(candidate_months))
        .groupBy("month_start")
        .agg(
            *(
                F.sum(when(rule, col("count")).otherwise(0)).alias(name)
                for name, rule in rules.items()
            )
        )
        .filter(col("whole_days_count") > 0)
    )


def profile_posting_delays(
    movements: DataFrame, refresh_days: int = DEFAULT_LOAD_POLICY.rolling_days
) -> DataFrame:
    """Profile the delay in days from transaction date to creation date, per organisation and month.

    The 95th percentile is exact. It is computed from a histogram with one row per whole day of delay, so
    window partitions stay small regardless of the number of movements in a group.
    """
    time_columns = ["transaction_date", "creation_date"]
    group_keys = ["organization_id", "month_start"]
    delay, row_count = col("delay"), col("count")
    group_window = Window.partitionBy(group_keys)
    reaches_p95 = (
        F.sum(row_count).over(group_window.orderBy(delay)) * 100
        >= F.sum(row_count).over(group_window) * 95
    )
    return (
        distinct_movements(
            movements.dropna(subset=time_columns), "organization_id", *time_columns
        )
        .withColumns(
            {
                "month_start": month_of("transaction_date"),
                "delay": days_between(*time_columns),
            }
        )
        .groupBy(*group_keys, delay)
        .count()
        .withColumn("reaches_p95", reaches_p95)
        .groupBy(group_keys)
        .agg(
            F.sum(row_count).alias("movement_count"),
            F.sum(when(delay >= 1, row_count).otherwise(0)).alias("late_count"),
            F.sum(when(delay > refresh_days, row_count).otherwise(0)).alias(
                "beyond_refresh_count"
            ),
            F.min(when(col("reaches_p95"), delay)).alias("p95_delay_days"),
            F.max(delay).alias("max_delay_days"),
        )
    )


def date_window_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly row counts under the four date window rules used by the reports."""
    return count_by_window_rule(SourceTables(spark, data_dir)["inv_material_txns"])


def late_posting_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    refresh_days: int = DEFAULT_LOAD_POLICY.rolling_days
) -> DataFrame:
    """Measure movement posting delays to check whether the rolling refresh window is long enough."""
    return profile_posting_delays(
        SourceTables(spark, data_dir)["inv_material_txns"], refresh_days
    )
