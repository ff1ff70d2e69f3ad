"""Plan the next load window for each table.

By default, a table that is far behind is backfilled 14 days at a time. An up-to-date table reloads its last
30 days on every run, which captures late-arriving, updated and deleted rows without a source change log.
"""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    greatest,
    least,
    lit,
    rint,
    when,
)

from dockledger.functions.filters import TimeWindow
from dockledger.functions.numbers import parse_number
from dockledger.functions.text import is_non_empty
from dockledger.functions.times import local_today, parse_day
from dockledger.plans.registry import parse_entries
from dockledger.sources.catalog import SourceTables

SNAPSHOT = "snapshot"
ROLLING = "rolling"
CATCH_UP = "catch_up"
INVALID = "invalid"


@dataclass(frozen=True)
class LoadPolicy:
    """Load window lengths in days. Each catch-up window starts `overlap_days` before its cursor."""

    rolling_days: int = 30
    catch_up_days: int = 14
    default_lookback_days: int = 30
    overlap_days: int = 0

    def __post_init__(self):
        if not 0 <= self.overlap_days < self.catch_up_days <= self.rolling_days + 1:
            raise ValueError(
                "a catch-up must be longer than its overlap and must not pass today"
            )

    def rolling_window(self, today: date) -> TimeWindow:
        return TimeWindow.whole_days(today - timedelta(days=self.rolling_days), today)


DEFAULT_LOAD_POLICY = LoadPolicy()


def plan_windows(
    registry: DataFrame, today: date, policy: LoadPolicy = DEFAULT_LOAD_POLICY
) -> DataFrame:
    """Return each parsed registry entry with its load_mode and [window_start, window_end) date range."""
    lookback = parse_number(coalesce("lookback_days", lit("0")))
    # Clamping is safe: any future start date results in a rolling load, and no row predates date.min.
    clamped_lookback = least(greatest(lookback, lit(0)), lit((today - date.min).days))
    days_back = when(lookback == 0, policy.default_lookback_days).otherwise(
        clamped_lookback
    )
    start = when(
        is_non_empty("cursor_date"),
        date_sub(parse_day("cursor_date"), policy.overlap_days),
    ).when(lookback == rint(lookback), date_sub(lit(today), days_back.cast("int")))

    rolling_window = policy.rolling_window(today)
    rolling_start = lit(rolling_window.start.date())
    rolling_end = lit(rolling_window.end.date())
    load_start = col("_start")
    mode = (
        when(~is_non_empty("date_column"), SNAPSHOT)
        .when(load_start.isNull(), INVALID)
        .when(load_start >= rolling_start, ROLLING)
        .otherwise(CATCH_UP)
    )
    is_rolling = col("load_mode") == ROLLING
    is_catch_up = col("load_mode") == CATCH_UP
    window_bounds = {
        "window_start": when(is_rolling, rolling_start).when(is_catch_up, load_start),
        "window_end": when(is_rolling, rolling_end).when(
            is_catch_up, date_add(load_start, policy.catch_up_days)
        ),
    }
    plan = (
        parse_entries(registry)
        .withColumn("_start", start)
        .withColumn("load_mode", mode)
    )
    return plan.withColumns(window_bounds).drop("_start")


def load_window_plan(
    spark: SparkSession, data_dir: str, *, today: date | None = None
) -> DataFrame:
    """Return the next load window for each active table in the registry."""
    return (
        plan_windows(
            SourceTables(spark, data_dir)["etl_registry"], today or local_today()
        )
        .filter("is_active")
        .select(
            "record_id",
            "target_table",
            "source_name",
            "load_mode",
            "window_start",
            "window_end",
        )
    )
