"""Helpers for building small test tables and comparing results."""

import math
import os
from collections.abc import Iterable, Mapping
from datetime import datetime
from decimal import Decimal
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession

from dockledger.session import create_local_df
from dockledger.sources import schemas
from dockledger.sources.files import get_current_version_path
from dockledger.sources.workspace import materialize

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(28,10)": pa.decimal128(28, 10),
}

DATASETS = [
    *schemas.STANDALONE_TABLES,
    *schemas.BUNDLES,
    schemas.EXTRACTS,
    schemas.RESPONSES,
]

LARGE_TABLE_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

at = datetime.fromisoformat


def get_data_folder(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def table(columns: str, *rows: tuple, **defaults) -> list[dict]:
    """Build row dicts keyed by the space-separated `columns`, adding `defaults` to each row."""
    return [
        {**defaults, **dict(zip(columns.split(), row, strict=True))} for row in rows
    ]


def movements(columns: str, *rows: tuple, **defaults) -> list[dict]:
    """Build rows like `table`, adding a unique transaction_id to each."""
    return [
        {"transaction_id": txn_id, **row}
        for txn_id, row in enumerate(table(columns, *rows, **defaults), 1)
    ]


def make_arrow_table(columns: schemas.Columns, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from partial row dicts. Timestamps may be ISO strings and decimals any numeric type."""

    def coerce_value(name: str, raw):
        data_type = columns[name]
        if data_type == "timestamp_ntz" and isinstance(raw, str):
            return at(raw)
        return (
            Decimal(str(raw))
            if data_type.startswith("decimal") and raw is not None
            else raw
        )

    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in columns.items()}
    )
    return pa.Table.from_pylist(
        [{name: coerce_value(name, raw) for name, raw in row.items()} for row in rows],
        schema,
    )


def write_tables(folder: Path, **tables: list[Mapping]) -> str:
    """Write the given tables to `folder` as Parquet, write all other tables empty, and return the path."""
    extract_columns = {**schemas.EXTRACT_RUN_COLUMNS, "report": "string"}
    for columns in schemas.EXTRACT_COLUMNS.values():
        extract_columns.update(columns)
    table_schemas = {**schemas.TABLES, schemas.EXTRACTS: extract_columns}
    assert set(tables) <= set(table_schemas)
    folder.mkdir(parents=True, exist_ok=True)
    for name, columns in table_schemas.items():
        rows = tables.get(name, [])
        if "record_id" in columns:
            rows = [
                {"record_id": record_id, **row} for record_id, row in enumerate(rows, 1)
            ]
        pq.write_table(make_arrow_table(columns, rows), folder / f"{name}.parquet")
    return str(folder)


@cache
def database(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for file in Path(folder).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {file.stem} AS FROM '{file}'")
    return connection


def _sort_key(row: tuple) -> tuple:
    non_float_keys = tuple(
        (0,) if value is None else (1, value)
        for value in row
        if not isinstance(value, float)
    )
    return tuple(map(repr, non_float_keys)), tuple(
        value for value in row if isinstance(value, float)
    )


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def evaluate_expression(
    spark: SparkSession, expression: Column, kind: str, inputs: Iterable
) -> list:
    """Evaluate `expression` with each input as column `x`. Inputs are materialized to exercise Spark's codegen."""
    df = materialize(
        create_local_df(spark, enumerate(inputs), f"n int, x {kind}").coalesce(1)
    )
    return [
        value
        for _, value in sorted(
            collect_tuples(df.select("n", expression)), key=lambda row: row[0]
        )
    ]


def assert_expression_results(
    spark: SparkSession, expression: Column, kind: str, cases: Mapping
) -> None:
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, kind, cases))) == cases
    )


def assert_same_rows(
    actual: Iterable[tuple] | DataFrame, expected: Iterable[tuple]
) -> None:
    """Assert that both sides contain the same rows, including duplicates, in any order."""
    actual = sorted(
        collect_tuples(actual) if isinstance(actual, DataFrame) else actual,
        key=_sort_key,
    )
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_equal, got, wanted)
        ), f"\ngot    {got}\nwanted {wanted}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> int:
    """Assert that column names, types and rows match the DuckDB query result, and return the row count."""
    actual = df.toArrow()
    expected = database(folder).sql(sql).to_arrow_table()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(
        *(
            [tuple(row.values()) for row in result.to_pylist()]
            for result in (actual, expected)
        )
    )
    return len(actual)


def list_output_files(output_dir: Path) -> list[Path]:
    return sorted(Path(get_current_version_path(str(output_dir))).glob("part-*"))


def read_rows_in_file_order(output_dir: Path) -> list[dict]:
    return [
        row
        for file in list_output_files(output_dir)
        for row in pq.ParquetFile(file).read().to_pylist()
    ]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
