"""Drills that run the loaders through production failure scenarios and return the resulting target contents.

Each simulates a rerun, an interrupted run or late-arriving data on fixed dates before the default period closes.
Run them against a new folder to validate a storage system before using it for scheduled loads.
"""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnull,
    lit,
    when,
)

from dockledger.defaults import CLOSING_DAY
from dockledger.functions.filters import TimeWindow
from dockledger.functions.numbers import QUANTITY, total
from dockledger.functions.times import day_of
from dockledger.loads import purchase_lines
from dockledger.loads.extract_runs import refresh_transfers, split_into_loads
from dockledger.loads.loader import Loader
from dockledger.loads.single_table import completed, create_loader
from dockledger.loads.slices import (
    REPORT_DATE,
    report_sources,
    table_source,
    table_sources,
)
from dockledger.plans.windows import DEFAULT_LOAD_POLICY
from dockledger.sources.catalog import SourceTables
from dockledger.sources.targets import LOAD_DAY, WINDOW_START
from dockledger.sources.workspace import resolve_output_folder

CATCH_UP_CURSOR = date(2025, 5, 9)
BACKFILL_CURSOR = date(2025, 4, 1)
FORTNIGHTLY_RUN_DAYS = [CLOSING_DAY - timedelta(weeks=weeks) for weeks in (6, 4, 2, 0)]
EXTRACT_LOADS = 3


def report_load_cleansed(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load the transfer report's due window as cleansed text, then rerun the load to exercise idempotency."""
    sources = report_sources(SourceTables(spark, data_dir))
    loader = create_loader(
        spark,
        resolve_output_folder(spark, output),
        sources,
        "inbound_transfer_orders",
        REPORT_DATE,
    )
    completed(loader.run(CLOSING_DAY))
    return loader.stored(completed(loader.run(CLOSING_DAY))).drop(
        LOAD_DAY, WINDOW_START
    )


def catch_up_load(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load two 14-day catch-up windows of deliveries, then replay the second run from its original cursor."""
    sources = table_sources(SourceTables(spark, data_dir))
    folder = resolve_output_folder(spark, output)
    loader = create_loader(
        spark,
        folder,
        sources,
        "wsh_delivery_details",
        "last_update_date",
        CATCH_UP_CURSOR,
    )
    completed(loader.run(CLOSING_DAY))
    second_load = completed(loader.run(CLOSING_DAY))
    loader.write(second_load)
    return loader.stored(second_load)


def backfill_with_restart(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Backfill the status history until it is current, and return row and work order counts per stored day.

    The third run simulates a crash by writing its data without committing its cursor. A new loader then
    resumes from the persisted state alone.
    """
    sources = table_sources(SourceTables(spark, data_dir))
    folder = resolve_output_folder(spark, output)
    initial_loader = create_loader(
        spark,
        folder,
        sources,
        "wie_wo_status_history",
        "status_change_date",
        BACKFILL_CURSOR,
    )
    for _ in range(2):
        completed(initial_loader.run(CLOSING_DAY))
    initial_loader.write(*initial_loader.plan(CLOSING_DAY))
    restarted_loader = Loader(spark, initial_loader.folder, sources)
    return (
        restarted_loader.stored(
            completed(restarted_loader.run_until_current(CLOSING_DAY))
        )
        .groupBy(LOAD_DAY, WINDOW_START)
        .agg(
            count("*").alias("row_count"),
            count_distinct("work_order_id").alias("work_order_count"),
        )
    )


def rolling_refresh_late_rows(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Refresh inventory movements as of four run dates, and count the rows that arrived too late to be loaded."""
    table_name = "inv_material_txns"
    event_date_column = "transaction_date"
    created_on = day_of("creation_date")
    read_movements = table_source(SourceTables(spark, data_dir), table_name)
    folder = resolve_output_folder(spark, output)

    def read_as_of(run_date: date, date_column: str, window: TimeWindow) -> DataFrame:
        return read_movements(date_column, window).filter(
            created_on.isNull() | (created_on <= lit(run_date))
        )

    windows = {}
    for run_date in FORTNIGHTLY_RUN_DAYS:
        loader = create_loader(
            spark,
            folder,
            {table_name: partial(read_as_of, run_date)},
            table_name,
            event_date_column,
        )
        load, windows[run_date] = completed(
            loader.run(run_date)
        ), DEFAULT_LOAD_POLICY.rolling_window(run_date)

    refreshed_on = greatest(
        *(
            when(window.covers(LOAD_DAY), lit(run_date))
            for run_date, window in windows.items()
        )
    )
    loaded_df = loader.stored(load).select(
        LOAD_DAY, lit(True).alias("stored"), col("transaction_quantity").cast(QUANTITY)
    )
    full_window = TimeWindow.half_open(windows[min(windows)].start, load.window.end)
    missed_df = (
        read_movements(event_date_column, full_window)
        .filter(created_on > refreshed_on)
        .select(LOAD_DAY)
    )
    return (
        loaded_df.unionByName(missed_df, allowMissingColumns=True)
        .groupBy(LOAD_DAY, refreshed_on.alias("refreshed_on"))
        .agg(
            count("stored").alias("row_count"),
            total("transaction_quantity").alias("net_quantity"),
            count_if(isnull("stored")).alias("missed_count"),
        )
    )


def rolling_refresh_changed_rows(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Apply the inbound transfer extracts in three loads, then replay the last one."""
    folder = resolve_output_folder(spark, output)
    loads = split_into_loads(
        SourceTables(spark, data_dir).extract("inbound_transfers"), EXTRACT_LOADS
    )
    for load in loads:
        refresh_transfers(load, folder)
    return refresh_transfers(loads[-1], folder).select(
        "record_id",
        LOAD_DAY,
        "extracted_at",
        "to_number",
        "item_number",
        "to_status",
        "shipped_qty",
        "received_qty",
    )


def purchase_order_upsert(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert the purchase order extracts in three loads, then replay the oldest, which overwrites nothing."""
    folder = resolve_output_folder(spark, output)
    versions = purchase_lines.validate_lines(
        SourceTables(spark, data_dir).extract("purchase_orders"), folder
    )
    loads = split_into_loads(versions, EXTRACT_LOADS)
    for load in loads:
        purchase_lines.upsert_lines(load, folder)
    return purchase_lines.upsert_lines(loads[0], folder)
