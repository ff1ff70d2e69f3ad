"""Registry-driven loader: read each source's window, cleanse it, write it, then advance its cursor.

Each write overwrites its window, and the cursor advances only after the write succeeds, so the next run
recovers from an interruption at any point. All loader state is persisted in the loader's folder.
"""

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from dockledger.functions.filters import TimeWindow
from dockledger.loads.slices import LoadSource
from dockledger.operators.cleansing import clean_name, cleanse
from dockledger.plans.registry import ControlTable, WindowLog
from dockledger.plans.windows import (
    CATCH_UP,
    INVALID,
    DEFAULT_LOAD_POLICY,
    LoadPolicy,
    plan_windows,
)
from dockledger.session import run_isolated
from dockledger.sources.folders import to_safe_folder_name
from dockledger.sources.targets import (
    LOAD_DAY,
    WINDOW_START,
    read_snapshot,
    read_stored,
    overwrite_days,
    overwrite_days_by_key,
    overwrite_snapshot,
)

log = logging.getLogger(__name__)

LOADED = "loaded"
EMPTY = "empty"
FAILED = "failed"


@dataclass(frozen=True)
class PlannedLoad:
    """An active registry entry and the next window to load for it."""

    record_id: int
    entry_json: str
    target_table: str | None
    target_path: str | None
    source_name: str | None
    date_column: str | None
    key_columns: tuple[str, ...]
    cursor_date: str | None
    mode: str
    window: TimeWindow | None

    @property
    def next_cursor(self) -> str | None:
        """The cursor after a successful load. Rolling loads don't advance it, so a long outage triggers a catch-up.

        This requires a cursor. An entry without one never gets one if its lookback fits within the rolling window.
        """
        return (
            self.window.end.date().isoformat()
            if self.mode == CATCH_UP
            else self.cursor_date
        )

    def __str__(self) -> str:
        return f"{self.mode} load of {self.target_table} (entry {self.record_id})"


@dataclass(frozen=True)
class LoadResult:
    load: PlannedLoad
    outcome: str
    error: Exception | None = None

    @property
    def saved_cursor(self) -> str | None:
        return self.load.cursor_date if self.error else self.load.next_cursor


class Loader:
    """Loads sources into `<folder>/tables`, as configured by the registry in `<folder>/registry`.

    An empty snapshot is treated as a source outage and skipped, unless `empty_snapshots` is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        sources: Mapping[str, LoadSource],
        policy: LoadPolicy = DEFAULT_LOAD_POLICY,
        empty_snapshots: bool = False,
    ):
        self.spark = spark
        self.folder = folder
        self.sources = sources
        self.policy = policy
        self.empty_snapshots = empty_snapshots
        self.control = ControlTable(spark, f"{folder}/registry")
        self._windows = WindowLog(spark, f"{folder}/registry/windows")
        self._written_schemas: dict[PlannedLoad, StructType] = {}

    def run(self, today: date) -> list[LoadResult]:
        """Load every active entry once, concurrently. A failed load does not stop the others."""
        return self._execute(self.plan(today))

    def run_until_current(self, today: date) -> list[LoadResult]:
        """Load every active entry, repeating catch-up loads until current, and return each entry's latest result."""
        latest_results = {result.load.record_id: result for result in self.run(today)}
        while catch_up_ids := {
            record_id
            for record_id, r in latest_results.items()
            if r.load.mode == CATCH_UP and not r.error
        }:
            pending_loads = [
                load for load in self.plan(today) if load.record_id in catch_up_ids
            ]
            latest_results.update(
                {
                    result.load.record_id: result
                    for result in self._execute(pending_loads)
                }
            )
        return list(latest_results.values())

    def plan(self, today: date) -> list[PlannedLoad]:
        """Plan the loads due today. The registry has one row per table, so it is safe to collect to the driver."""
        entries = plan_windows(self.control.read(), today, self.policy).collect()
        loads, seen_targets = [], set()
        for entry in sorted(entries, key=lambda row: row.record_id):
            target = entry.target_table
            # Suffix duplicate target names with the record id so that entries never share a target folder.
            suffix = f".{entry.record_id}" if target in seen_targets else ""
            seen_targets.add(target)
            if entry.is_active:
                loads.append(
                    PlannedLoad(
                        record_id=entry.record_id,
                        entry_json=entry.entry_json,
                        target_table=target,
                        target_path=(
                            f"{self.folder}/tables/{to_safe_folder_name(target)}{suffix}"
                            if target
                            else None
                        ),
                        source_name=entry.source_name,
                        date_column=entry.date_column,
                        key_columns=tuple(entry.key_columns or ()),
                        cursor_date=entry.cursor_date,
                        mode=entry.load_mode,
                        window=entry.window_start
                        and TimeWindow.half_open(entry.window_start, entry.window_end),
                    )
                )
        return loads

    def cleansed(self, load: PlannedLoad) -> DataFrame:
        """Validate the load and return its source rows, cleansed and ready to write."""
        if load.mode == INVALID:
            raise ValueError(
                "cursor_date is no yyyy-MM-dd day, or lookback_days no whole number"
            )
        if load.target_path is None:
            raise ValueError("target_table is missing")
        if load.source_name not in self.sources:
            raise ValueError(f"unknown source {load.source_name!r}")
        source_df = self.sources[load.source_name](load.date_column, load.window)
        if load.window is None:
            return cleanse(source_df)
        with_metadata_df = source_df.withColumn(
            WINDOW_START, lit(load.window.start.date())
        )
        return cleanse(with_metadata_df, keep=(LOAD_DAY, WINDOW_START))

    def write(self, load: PlannedLoad) -> bool:
        """Write the load's rows to its target idempotently. Return False if there are no rows."""
        df = self.cleansed(load)
        self._written_schemas[load] = df.schema
        if load.window is None:
            return overwrite_snapshot(
                df, load.target_path, skip_if_empty=not self.empty_snapshots
            )
        if load.key_columns:
            return overwrite_days_by_key(
                df,
                load.target_path,
                load.window,
                list(map(clean_name, load.key_columns)),
            )
        return overwrite_days(df, load.target_path, load.window.days())

    def save_progress(self, completed_loads: Sequence[PlannedLoad]) -> None:
        self._windows.add(
            {
                self._target_name(load): load.window
                for load in completed_loads
                if load.window
            }
        )
        updated_entries = {
            load.record_id: json.dumps(
                {**json.loads(load.entry_json), "cursor_date": load.next_cursor}
            )
            for load in completed_loads
            if load.next_cursor != load.cursor_date
        }
        if updated_entries:
            self.control.update(updated_entries)

    def stored(self, load: PlannedLoad) -> DataFrame:
        """Read the load's entire target table."""
        read_target = read_stored if load.window else read_snapshot
        return read_target(
            self.spark,
            load.target_path,
            self._written_schemas.get(load) or self.cleansed(load).schema,
        )

    def window_starts(self, load: PlannedLoad) -> dict[date, date]:
        """Map each day loaded into the target to the start date of a load window that covers it."""
        return self._windows.window_starts(self._target_name(load))

    def _target_name(self, load: PlannedLoad) -> str:
        return load.target_path.removeprefix(f"{self.folder}/")

    def _execute(self, loads: list[PlannedLoad]) -> list[LoadResult]:
        write_results = run_isolated(
            self.spark, {load: partial(self.write, load) for load in loads}
        )
        results = [
            (
                LoadResult(load, FAILED, result)
                if isinstance(result, Exception)
                else LoadResult(load, LOADED if result else EMPTY)
            )
            for load, result in write_results.items()
        ]
        self.save_progress([result.load for result in results if not result.error])
        for result in results:
            log.info(
                "%s: %s, cursor %s", result.load, result.outcome, result.saved_cursor
            )
        return results
