"""Helpers to validate, select, rename and transform columns.

Spark's built-in drop and rename silently ignore missing columns. These helpers raise instead, so schema
drift in an extract fails the job before it publishes a table with the wrong schema.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, struct


class SchemaMismatch(ValueError):
    """Raised when a column is missing or does not have its declared type."""


def named(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def pick(table: DataFrame, /, *kept: str, **renamed: str) -> DataFrame:
    """Select and alias columns for a join: `pick(items, "a", b="c")` is `SELECT a, c AS b`."""
    return table.select(*kept, *(col(old).alias(new) for new, old in renamed.items()))


def require_columns(
    rows: DataFrame, names: Iterable[str], table_label: str = "the table"
) -> None:
    existing = set(rows.columns)
    missing = [name for name in names if name not in existing]
    if missing:
        raise SchemaMismatch(f"{table_label} lacks columns: {', '.join(missing)}")


def lowercase_names(rows: DataFrame) -> DataFrame:
    lowercased = [name.lower() for name in rows.columns]
    return rows if lowercased == rows.columns else rows.toDF(*lowercased)


def drop_columns(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    require_columns(rows, names)
    return rows.drop(*names)


def rename_columns(rows: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    require_columns(rows, new_names)
    return (
        rows.toDF(*(new_names.get(name, name) for name in rows.columns))
        if new_names
        else rows
    )


def reorder_columns(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Put the named columns in the given order. Other columns keep their positions."""
    require_columns(rows, names)
    names_iter = iter(names)
    column_order = [
        next(names_iter) if name in names else name for name in rows.columns
    ]
    return (
        rows if column_order == rows.columns else rows.select(*map(named, column_order))
    )


def transform_columns(
    rows: DataFrame, changes: Mapping[str, Callable[[Column], Column]]
) -> DataFrame:
    """Replace each named column with its transformed value in a single projection."""
    require_columns(rows, changes)
    return rows.withColumns(
        {name: transform(named(name)) for name, transform in changes.items()}
    )


def prevent_filter_pushdown(**expensive_columns: Column) -> Column:
    """Wrap columns for a select so they are evaluated once, even if a downstream filter references them.

    Spark pushes a filter below a projection by duplicating the projected expression. It cannot push one below
    a generator, so these columns are emitted by a single-row generator.
    """
    return inline(
        array(
            struct(*(column.alias(name) for name, column in expensive_columns.items()))
        )
    )
