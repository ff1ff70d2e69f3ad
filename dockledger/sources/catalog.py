"""Catalog of the ERP tables in a data folder, validated against their declared schemas."""

from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from dockledger.functions.filters import TimeWindow
from dockledger.functions.times import instant_as_utc
from dockledger.operators.columns import (
    SchemaMismatch,
    lowercase_names,
    require_columns,
)
from dockledger.sources import schemas
from dockledger.sources.folders import list_folder

Tables = Mapping[str, DataFrame]


def conform_to_schema(
    df: DataFrame, schema: schemas.Columns, name: str, condition: Column | None = None
) -> DataFrame:
    """Select the columns in `schema`, failing before any data is read if one is missing or has the wrong type.

    Two lossless conversions are allowed: int to bigint, and timestamp to timestamp_ntz in UTC.
    """
    require_columns(df, schema, name)
    actual_types = dict(df.dtypes)
    casts, mismatches = {}, []
    for column, expected_type in schema.items():
        if (actual_types[column], expected_type) == ("int", "bigint"):
            casts[column] = col(column).cast(expected_type)
        elif (actual_types[column], expected_type) == ("timestamp", "timestamp_ntz"):
            casts[column] = instant_as_utc(column)
        elif actual_types[column] != expected_type:
            mismatches.append(
                f"{column} is {actual_types[column]}, not {expected_type}"
            )
    if mismatches:
        raise SchemaMismatch(f"{name}: {'; '.join(mismatches)}")
    filtered_df = df if condition is None else df.filter(condition)
    return filtered_df.select(*(casts[c].alias(c) if c in casts else c for c in schema))


class SourceTables(Mapping[str, DataFrame]):
    """Lazy, case-insensitive mapping from table name to DataFrame.

    A declared table is read from `<folder>/<table>.parquet`, falling back to its bundle. Any other dataset
    in the folder, such as a whole bundle, is exposed without schema validation. Jobs accept any mapping in
    place of this one, so tables can also come from a metastore or a database.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = str(folder)
        files = (
            name
            for name in list_folder(spark, self._folder)
            if name.endswith(".parquet")
        )
        self._files = {name.removesuffix(".parquet").lower(): name for name in files}
        self._names = dict.fromkeys(
            [*schemas.TABLES, *schemas.TABLE_SYNONYMS, *self._files]
        )
        self._datasets: dict[str, DataFrame] = {}
        self._tables: dict[str, DataFrame] = {}

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)

    def __contains__(self, name: object) -> bool:
        return isinstance(name, str) and name.lower() in self._names

    def __getitem__(self, name: str) -> DataFrame:
        table = _resolve_table_name(name)
        if table not in self._names:
            raise KeyError(name)
        if table not in self._tables:
            self._tables[table] = (
                self._declared(table)
                if table in schemas.TABLES
                else self._dataset(table)
            )
        return self._tables[table]

    def within(self, name: str, time_column: str, window: TimeWindow) -> DataFrame:
        """Read a declared table's rows in a time window, filtering before any casts to allow predicate pushdown."""
        table = _resolve_table_name(name)
        raw_df = self._dataset(self._dataset_of(table))
        require_columns(raw_df, [time_column], table)
        return self._declared(table, _build_window_filter(raw_df, time_column, window))

    def extract(self, report: str) -> DataFrame:
        """Read all runs of a stored report, with record_id, extracted_at and the report's string columns."""
        schema = {**schemas.EXTRACT_RUN_COLUMNS, **schemas.EXTRACT_COLUMNS[report]}
        return conform_to_schema(
            self._dataset(schemas.EXTRACTS),
            schema,
            f"extract {report}",
            col("report") == report,
        )

    def bundle(self, dataset: str, schema: schemas.Columns) -> DataFrame:
        """Read the columns in `schema` from a dataset without filtering by source table or report."""
        return conform_to_schema(self._dataset(dataset), schema, dataset)

    def _declared(self, table: str, condition: Column | None = None) -> DataFrame:
        dataset = self._dataset_of(table)
        raw_df = self._dataset(dataset)
        table_df = (
            raw_df if dataset == table else raw_df.filter(col("source_table") == table)
        )
        return conform_to_schema(table_df, schemas.TABLES[table], table, condition)

    def _dataset_of(self, table: str) -> str:
        return (
            table if table in self._files else schemas.BUNDLE_BY_TABLE.get(table, table)
        )

    def _dataset(self, name: str) -> DataFrame:
        if name not in self._datasets:
            file_name = self._files.get(name, f"{name}.parquet")
            self._datasets[name] = lowercase_names(
                self._spark.read.parquet(f"{self._folder}/{file_name}")
            )
        return self._datasets[name]


def _resolve_table_name(name: str) -> str:
    return schemas.TABLE_SYNONYMS.get(name.lower(), name.lower())


def get_day_partition_column(time_column: str) -> str:
    """Return the name of the optional partition column that holds the UTC date of `time_column`."""
    return f"{time_column}_day"


def read_table_in_window(
    tables: Tables, name: str, time_column: str, window: TimeWindow
) -> DataFrame:
    """Read a table's rows in a time window, pruning partitions if the table is partitioned by day.

    Spark does not skip Parquet row groups for timestamp_ntz filters, so only partition pruning reduces the scan.
    """
    if isinstance(tables, SourceTables) and _resolve_table_name(name) in schemas.TABLES:
        return tables.within(name, time_column, window)
    return tables[name].filter(_build_window_filter(tables[name], time_column, window))


def _build_window_filter(df: DataFrame, time_column: str, window: TimeWindow) -> Column:
    dtypes = dict(df.dtypes)
    partition_column = get_day_partition_column(time_column)
    in_window = window.covers(time_column, zoned=dtypes.get(time_column) == "timestamp")
    return (
        in_window & window.touches(partition_column)
        if dtypes.get(partition_column) == "date"
        else in_window
    )
