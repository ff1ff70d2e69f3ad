"""Detect and repair daily partitions that have drifted from their source.

A rolling refresh never revisits a day once it has left the window, so later inserts, updates and deletes
are missed. Comparing daily checksums finds the affected partitions without shuffling the underlying rows.
"""

from dataclasses import dataclass, field, replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnull, xxhash64

from dockledger.functions.filters import TimeWindow
from dockledger.loads.loader import Loader, PlannedLoad
from dockledger.loads.slices import registry_sources
from dockledger.operators.columns import named
from dockledger.session import create_local_df
from dockledger.sources.catalog import SourceTables
from dockledger.sources.targets import LOAD_DAY, WINDOW_START, overwrite_days


@dataclass(frozen=True)
class Fingerprint:
    rows: int = 0
    checksum: int = 0
    window_start: date | None = field(default=None, compare=False)


class DriftedDay(NamedTuple):
    target_table: str
    load_day: date
    stored_rows: int
    source_rows: int
    repaired: bool


def compute_daily_fingerprints(df: DataFrame) -> dict[date, Fingerprint]:
    """Compute each day's row count and sum of row hashes. Both are sensitive to duplicates but not to row order."""
    columns = [
        named(name) for name in df.columns if name not in (LOAD_DAY, WINDOW_START)
    ]
    # xxhash64 skips nulls, so hash each column's null flag as well.
    row_hash = xxhash64(*columns, *map(isnull, columns)).cast("decimal(20,0)")
    daily_stats = (
        df.groupBy(LOAD_DAY)
        .agg(F.count("*"), F.sum(row_hash), F.max(WINDOW_START))
        .collect()
    )
    return {
        day: Fingerprint(count, int(checksum), start)
        for day, count, checksum, start in daily_stats
    }


def reconcile(loader: Loader, load: PlannedLoad, repair: bool) -> list[DriftedDay]:
    """Return the days in any loaded window that differ from the source, and reload them if `repair` is set.

    Days that were empty when loaded are also checked. A reloaded day keeps its window_start. If the source has
    no rows for any loaded day, it is assumed to be unavailable and nothing is reloaded.
    """
    window_starts = loader.window_starts(load)
    if not window_starts:
        return []
    stored_by_day = compute_daily_fingerprints(loader.stored(load))
    window_starts |= {
        day: fingerprint.window_start for day, fingerprint in stored_by_day.items()
    }
    full_range_df = loader.cleansed(
        replace(
            load, window=TimeWindow.whole_days(min(window_starts), max(window_starts))
        )
    )
    loaded_days_df = create_local_df(
        loader.spark, window_starts.items(), f"{LOAD_DAY} date, {WINDOW_START} date"
    )
    source_df = full_range_df.drop(WINDOW_START).join(
        broadcast(loaded_days_df), LOAD_DAY
    )
    source_by_day = compute_daily_fingerprints(source_df)
    drifted_days = sorted(
        day for day in window_starts if stored_by_day.get(day) != source_by_day.get(day)
    )

    repair = repair and bool(source_by_day)
    if repair and drifted_days:
        overwrite_days(
            source_df.filter(col(LOAD_DAY).isin(drifted_days)),
            load.target_path,
            drifted_days,
            skip_if_empty=False,
        )
    empty = Fingerprint()
    return [
        DriftedDay(
            load.target_table,
            day,
            stored_by_day.get(day, empty).rows,
            source_by_day.get(day, empty).rows,
            repair,
        )
        for day in drifted_days
    ]


def repair_drifted_days(
    spark: SparkSession,
    data_dir: str,
    *,
    loaded: str,
    statements: str | None = None,
    database_statements: str | None = None,
    repair: bool = True,
) -> DataFrame:
    """Report the days on which tables under `loaded` differ from their sources, and reload them if `repair` is set."""
    folders = {"statements": statements, "database_statements": database_statements}
    loader = Loader(
        spark,
        loaded,
        registry_sources(
            spark, SourceTables(spark, data_dir), with_reports=True, **folders
        ),
    )
    drifted_days = []
    # Only the registry entries and their targets are needed, and those do not depend on the run date.
    for load in loader.plan(date.today()):
        if load.window and load.target_path:
            drifted_days += reconcile(loader, load, repair)
    schema = "target_table string, load_day date, stored_rows bigint, source_rows bigint, repaired boolean"
    return create_local_df(spark, drifted_days, schema)
