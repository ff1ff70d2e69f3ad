"""Load a single table or report without supplying a registry."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from dockledger.functions.filters import TimeWindow
from dockledger.functions.times import local_today
from dockledger.loads.loader import Loader, LoadResult, PlannedLoad
from dockledger.loads.slices import (
    LoadSource,
    database_source,
    registry_sources,
    table_source,
)
from dockledger.operators.cleansing import clean_name, cleanse
from dockledger.operators.columns import named
from dockledger.operators.groups import first_per_group
from dockledger.plans.registry import create_registry
from dockledger.plans.windows import DEFAULT_LOAD_POLICY
from dockledger.sources.catalog import SourceTables
from dockledger.sources.folders import to_safe_folder_name
from dockledger.sources.jdbc import Connection
from dockledger.sources.targets import LOAD_DAY, read_stored, overwrite_days_by_key
from dockledger.sources.workspace import resolve_output_folder

LOADED_ON = "loaded_on"


def create_loader(
    spark: SparkSession,
    folder: str,
    sources: Mapping[str, LoadSource],
    source: str,
    date_column: str | None,
    cursor: date | None = None,
) -> Loader:
    """Create a single-source loader in `<folder>/<source>`. `cursor` is ignored if a registry is already saved there."""
    loader = Loader(spark, f"{folder}/{to_safe_folder_name(source)}", sources)
    if not loader.control.exists():
        entry = {
            "target_table": source,
            "source": source,
            "date_column": date_column,
            "cursor_date": cursor,
        }
        loader.control.save(create_registry(spark, [{**entry, "is_active": True}]))
    return loader


def completed(results: list[LoadResult]) -> PlannedLoad:
    """Return the run's only load, re-raising any error since there are no other tables to continue with."""
    (result,) = results
    if result.error:
        raise result.error
    return result.load


def load_table(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str,
    date_column: str | None = None,
    cursor: date | None = None,
    today: date | None = None,
    until_current: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Load the next window of a table or report (a full snapshot without `date_column`), and return the target."""
    sources = registry_sources(spark, SourceTables(spark, data_dir), with_reports=True)
    loader = create_loader(
        spark,
        resolve_output_folder(spark, output),
        sources,
        source,
        date_column,
        cursor,
    )
    run = loader.run_until_current if until_current else loader.run
    return loader.stored(completed(run(today or local_today())))


def upsert_by_key(
    source: LoadSource,
    key_columns: Sequence[str],
    date_column: str,
    today: date,
    path: str,
    since: date | None = None,
) -> DataFrame:
    """Upsert one window of source rows and return the target, which has at most one row per key.

    The window covers `today` and the previous 30 days, or all days from `since`. Its rows overwrite those day
    partitions and replace any older rows with the same keys. Source deletes propagate only while the stored row's
    day is in the window; older deletes, and updates that leave `date_column` unchanged, go undetected.
    """
    window = (
        TimeWindow.whole_days(since, today)
        if since
        else DEFAULT_LOAD_POLICY.rolling_window(today)
    )
    cleansed_df = cleanse(
        source(date_column, window).withColumn(LOADED_ON, lit(today)),
        keep=(LOAD_DAY, LOADED_ON),
    )
    normalized_keys = list(map(clean_name, key_columns))
    latest_df = first_per_group(
        cleansed_df,
        normalized_keys,
        [named(clean_name(date_column)).desc(), *map(named, cleansed_df.columns)],
    )
    overwrite_days_by_key(latest_df, path, window, normalized_keys)
    return read_stored(cleansed_df.sparkSession, path, cleansed_df.schema)


def load_table_by_key(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str,
    key_columns: Sequence[str],
    date_column: str = "last_update_date",
    today: date | None = None,
    since: date | None = None,
    database_query: str | None = None,
    connection: Connection | None = None,
    output: str | None = None,
) -> DataFrame:
    """Incrementally load a mutable table by its last update time, keeping the latest row per key.

    Pass `since` on the first run to backfill history. With `database_query`, rows are read from a database
    (by default the one configured in the environment) and `source` is used only to name the target.
    """
    if database_query:
        load_source = database_source(
            spark, connection or Connection.from_environment(), database_query
        )
    else:
        load_source = table_source(SourceTables(spark, data_dir), source)
    path = f"{resolve_output_folder(spark, output)}/keyed/{to_safe_folder_name(source)}"
    return upsert_by_key(
        load_source, key_columns, date_column, today or local_today(), path, since
    )
