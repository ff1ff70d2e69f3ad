"""Apply overlapping extract runs of a stored report as rolling refreshes.

A run contains the documents for its run date and the previous 30 days. Each day partition is overwritten by
the latest run that covers it, so changed lines are replaced and lines missing from that run are deleted.
"""

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, datediff, percentile_approx, when

from dockledger.functions.times import day_of, parse_day, time_literal
from dockledger.plans.windows import DEFAULT_LOAD_POLICY
from dockledger.session import create_local_df
from dockledger.sources.catalog import SourceTables
from dockledger.sources.targets import LOAD_DAY, read_stored, overwrite_days
from dockledger.sources.workspace import resolve_output_folder


def with_load_day(extract_df: DataFrame, day: Column) -> DataFrame:
    """Add load_day, set to `day` if it falls within the rolling window of the row's run and null otherwise."""
    age_days = datediff(day_of("extracted_at"), day)
    return extract_df.withColumn(
        LOAD_DAY, when(age_days.between(0, DEFAULT_LOAD_POLICY.rolling_days), day)
    )


def get_latest_run_per_day(df: DataFrame) -> DataFrame:
    """Return the latest run per calendar day. Runs on the same day share a window, so only the latest is needed."""
    return (
        df.groupBy(day_of("extracted_at"))
        .agg(F.max("extracted_at").alias("run"))
        .select("run")
    )


def get_latest_covering_runs(runs: Iterable[datetime]) -> dict[date, datetime]:
    """Map each day in the runs' windows to the latest run that covers it."""
    return {
        day: run
        for run in sorted(runs)
        for day in DEFAULT_LOAD_POLICY.rolling_window(run.date()).days()
    }


def overwrite_day_partitions(
    df: DataFrame, run_by_day: Mapping[date, datetime], path: str
) -> None:
    """Overwrite each day partition in `run_by_day` with its run's rows, clearing it if there are none.

    The broadcast lookup has only one row per day.
    """
    if run_by_day:
        lookup_df = create_local_df(
            df.sparkSession,
            run_by_day.items(),
            f"{LOAD_DAY} date, extracted_at timestamp_ntz",
        )
        matched_df = df.join(
            broadcast(lookup_df), lookup_df.columns, "left_semi"
        ).select(df.columns)
        overwrite_days(matched_df, path, run_by_day, skip_if_empty=False)


def apply_runs(df: DataFrame, path: str) -> None:
    """Apply extract runs in a single write.

    `df` must have a load_day column and contain complete runs, none older than those already applied.
    """
    loadable_df = df.dropna(subset=LOAD_DAY)
    overwrite_day_partitions(
        loadable_df,
        get_latest_covering_runs(
            run for (run,) in get_latest_run_per_day(loadable_df).collect()
        ),
        path,
    )


def split_into_loads(extract_df: DataFrame, num_loads: int) -> list[DataFrame]:
    """Split an extract into chronological batches of roughly equal size, keeping each run in one batch."""
    percentiles = [n / num_loads for n in range(1, num_loads + 1)]
    split_points = extract_df.select(
        percentile_approx("extracted_at", percentiles)
    ).first()[0] or [None]
    bounds = map(time_literal, [datetime.min, *split_points[:-1], datetime.max])
    extracted_at = col("extracted_at")
    return [
        extract_df.filter((extracted_at > lower) & (extracted_at <= upper))
        for lower, upper in pairwise(bounds)
    ]


def refresh_transfers(extract_df: DataFrame, folder: str) -> DataFrame:
    """Apply runs of the inbound transfer report to `<folder>/inbound_transfers`, and return that table."""
    path = f"{folder}/inbound_transfers"
    df = with_load_day(extract_df, parse_day("order_date"))
    apply_runs(df, path)
    return read_stored(extract_df.sparkSession, path, df.schema)


def apply_transfer_extracts(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Apply the inbound transfer extracts in a single write, replacing changed lines and removing deleted ones."""
    return refresh_transfers(
        SourceTables(spark, data_dir).extract("inbound_transfers"),
        resolve_output_folder(spark, output),
    )
