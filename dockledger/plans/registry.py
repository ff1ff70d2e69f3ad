"""The load registry: rows of record_id and entry_json, one JSON object per table to load."""

import json
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    from_json,
    lit,
    nullif,
    posexplode,
    to_json,
    try_element_at,
)

from dockledger.functions.filters import TimeWindow
from dockledger.functions.text import parse_json_object
from dockledger.session import create_local_df
from dockledger.sources.folders import (
    SUCCESS_MARKER_OPTIONS,
    list_folder,
    is_write_complete,
    list_partition_values,
)

REGISTRY_SCHEMA = "record_id bigint, entry_json string"

# Variant fields preserve the JSON type, distinguishing true from "true" and 30 from "30".
ENTRY_SCHEMA = """
    target_table string, source string, is_active variant,
    date_column string, lookback_days variant, cursor_date string, key_columns array<string>
"""


def parse_entries(registry: DataFrame) -> DataFrame:
    """Parse each registry entry's JSON fields into columns. lookback_days remains a JSON string."""
    return (
        registry.withColumn("entry", parse_json_object("entry_json", ENTRY_SCHEMA))
        .select("record_id", "entry_json", "entry.*")
        .withColumnRenamed("source", "source_name")
        .withColumns(
            {
                "is_active": to_json("is_active").eqNullSafe("true"),
                "lookback_days": nullif(to_json("lookback_days"), lit("null")),
            }
        )
    )


def read_registry_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a registry from a single file containing a JSON array. Entries are numbered from 1."""
    return _explode_entries(spark.read.text(path, wholetext=True), col("value"))


def create_registry(spark: SparkSession, entries: Sequence[Mapping]) -> DataFrame:
    """Create a registry DataFrame from the given entries, numbered from 1."""
    return _explode_entries(
        spark.range(1, numPartitions=1), lit(json.dumps(entries, default=str))
    )


def _explode_entries(df: DataFrame, json_array: Column) -> DataFrame:
    entries = df.select(
        posexplode(from_json(json_array, "array<string>", {"mode": "FAILFAST"}))
    )
    return entries.select(
        (col("pos") + 1).cast("bigint").alias("record_id"),
        col("col").alias("entry_json"),
    )


class ControlTable:
    """Versioned storage for the registry and its load cursors.

    Each save writes a new numbered version that becomes visible only once the write completes. An interrupted
    save therefore leaves the previous version current, and the cursor history is retained.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def exists(self) -> bool:
        return self._current() is not None

    def read(self) -> DataFrame:
        current_path = self._current()
        if current_path is None:
            raise FileNotFoundError(f"no registry has been saved in {self.path}")
        return self.spark.read.schema(REGISTRY_SCHEMA).parquet(current_path)

    def save(self, registry: DataFrame) -> None:
        registry.write.options(**SUCCESS_MARKER_OPTIONS).parquet(
            self._folder(max(self._versions(), default=0) + 1)
        )

    def update(self, entries: Mapping[int, str]) -> None:
        """Save a new version with entry_json replaced for the given record IDs. Other entries are unchanged."""
        updates = create_map(*(lit(item) for pair in entries.items() for item in pair))
        updated_json = try_element_at(updates.cast("map<bigint,string>"), "record_id")
        self.save(
            self.read().withColumn("entry_json", coalesce(updated_json, "entry_json"))
        )

    def _versions(self) -> list[int]:
        return list_partition_values(self.spark, self.path, "version")

    def _folder(self, version: int) -> str:
        return f"{self.path}/version={version}"

    def _current(self) -> str | None:
        paths_newest_first = map(self._folder, reversed(self._versions()))
        return next(
            (
                path
                for path in paths_newest_first
                if is_write_complete(self.spark, path)
            ),
            None,
        )


class WindowLog:
    """Log of the windows loaded for each target, since days with no rows cannot be inferred from the target itself."""

    SCHEMA = "target string, window_start date, window_end date"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def add(self, windows: Mapping[str, TimeWindow]) -> None:
        if rows := [
            (target, window.start.date(), window.end.date())
            for target, window in windows.items()
        ]:
            create_local_df(self.spark, rows, self.SCHEMA).coalesce(1).write.parquet(
                self.path, mode="append"
            )

    def window_starts(self, target: str) -> dict[date, date]:
        """Map each day loaded for the target to the latest start date among the windows that cover it."""
        if not any(list_folder(self.spark, self.path)):
            return {}
        windows = (
            self.spark.read.schema(self.SCHEMA)
            .parquet(self.path)
            .filter(col("target") == target)
            .distinct()
        )
        return {
            day: start
            for _, start, end in sorted(windows.collect())
            for day in TimeWindow.half_open(start, end).days()
        }
