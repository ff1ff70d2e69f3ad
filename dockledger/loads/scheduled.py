"""Scheduled loads for all tables in the registry."""

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from dockledger.functions.times import local_today
from dockledger.loads.loader import LoadResult, Loader
from dockledger.loads.slices import (
    REPORTS,
    REPORT_DATE,
    registry_sources,
    report_sources,
)
from dockledger.plans.registry import read_registry_file, create_registry
from dockledger.session import create_local_df
from dockledger.sources.catalog import SourceTables
from dockledger.sources.workspace import resolve_output_folder

# Incrementally loaded reports, with key columns where an update moves a row to a new day partition. The rest are
# snapshots, because rows of any age can change without getting a new date (e.g. when a sales line closes).
WINDOWED_REPORTS = {
    "item_master": ("inventory_item_id", "organization_code"),
    "work_order_transitions": (),
    "vendor_returns": (),
}


def build_run_summary(loader: Loader, results: list[LoadResult]) -> DataFrame:
    """Return one row per registry entry with its outcome, saved cursor and current target row count."""
    outcomes_df = create_local_df(
        loader.spark,
        [
            (
                r.load.record_id,
                r.load.target_table,
                r.load.mode,
                r.outcome,
                r.saved_cursor,
            )
            for r in results
        ],
        "record_id bigint, target_table string, load_mode string, outcome string, cursor_date string",
    )
    count_dfs = (
        loader.stored(result.load).select(lit(result.load.record_id), count("*"))
        for result in results
        if not result.error
    )
    empty_counts_df = create_local_df(
        loader.spark, [], "record_id bigint, row_count bigint"
    )
    return outcomes_df.join(
        reduce(DataFrame.union, count_dfs, empty_counts_df), "record_id", "left"
    ).select(
        "record_id", "target_table", "load_mode", "outcome", "row_count", "cursor_date"
    )


def registry_load_all(
    spark: SparkSession,
    data_dir: str,
    *,
    registry: str | DataFrame | None = None,
    today: date | None = None,
    with_reports: bool = False,
    statements: str | None = None,
    database_statements: str | None = None,
    until_current: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Read, cleanse and write every active table in the registry, and advance its cursor.

    `registry`, a JSON file path or a DataFrame, replaces the registry saved in `output`. If omitted, the run
    resumes from the saved registry, which the first run initializes from the etl_registry table. Besides source
    tables, entries may reference the reports if `with_reports` is set, and the .sql files in the `statements`
    (Spark SQL) and `database_statements` folders. `until_current` repeats the run until all tables have caught up.
    """
    tables = SourceTables(spark, data_dir)
    today = today or local_today()
    sources = registry_sources(
        spark, tables, with_reports, statements, database_statements
    )
    loader = Loader(spark, resolve_output_folder(spark, output), sources)
    if registry is not None:
        loader.control.save(
            read_registry_file(spark, registry)
            if isinstance(registry, str)
            else registry
        )
    elif not loader.control.exists():
        loader.control.save(tables["etl_registry"])
    return build_run_summary(
        loader, loader.run_until_current(today) if until_current else loader.run(today)
    )


def reports_load_all(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date | None = None,
    lookback_days: int = 30,
    output: str | None = None,
) -> DataFrame:
    """Refresh a cleansed copy of every report, using an automatically generated registry.

    The first run initializes the cursor of each of the WINDOWED_REPORTS to `lookback_days` before `today`.
    Later runs resume from the cursors in `output`, so they catch up after an outage of any length.
    """
    sources = report_sources(SourceTables(spark, data_dir))
    today = today or local_today()
    loader = Loader(
        spark,
        f"{resolve_output_folder(spark, output)}/loaded_reports",
        sources,
        empty_snapshots=True,
    )
    if not loader.control.exists():
        entries = {
            report: {"target_table": report, "source": report, "is_active": True}
            for report in REPORTS
        }
        cursor = today - timedelta(days=lookback_days)
        for report, key_columns in WINDOWED_REPORTS.items():
            entries[report] |= {
                "date_column": REPORT_DATE,
                "cursor_date": cursor,
                "key_columns": key_columns,
            }
        loader.control.save(create_registry(spark, list(entries.values())))
    return build_run_summary(loader, loader.run_until_current(today))
