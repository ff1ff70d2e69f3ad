"""Sources for the loader. Each source returns the rows in a time window, with a load_day column.

Without a window, it returns all rows for a snapshot load.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dockledger.functions.filters import ALL_TIME, TimeWindow
from dockledger.functions.times import day_of
from dockledger.operators.cleansing import clean_name, deduplicate_names
from dockledger.operators.columns import SchemaMismatch, named, rename_columns
from dockledger.reports import (
    early_completions,
    items,
    picking,
    returns,
    sales,
    transfers,
    work_orders,
)
from dockledger.reports.publish import WINDOW_DAY, format_for_display
from dockledger.sources.catalog import Tables, read_table_in_window
from dockledger.sources.jdbc import CONNECTIONS, Connection, read_jdbc, split_by_time
from dockledger.sources.schemas import STANDALONE_TABLES
from dockledger.sources.statements import (
    strip_trailing_semicolon,
    read_statements,
    run_sql,
)
from dockledger.sources.targets import METADATA_COLUMNS, LOAD_DAY

# Called with a registry entry's date column and the window to load.
LoadSource = Callable[[str | None, TimeWindow | None], DataFrame]
ReportRows = Callable[[Tables, TimeWindow], DataFrame]

REPORTS: dict[str, ReportRows] = {
    "item_master": items.item_rows,
    "inbound_transfer_orders": transfers.inbound_transfer_rows,
    "open_sales_order_lines": sales.open_sales_rows,
    "work_order_transitions": work_orders.transition_rows,
    "work_order_close_history": work_orders.close_history_rows,
    "reopened_cross_month": work_orders.reopening_rows,
    "completion_before_issue": early_completions.early_completion_rows,
    "pick_slip_orders": picking.pick_slip_rows,
    "vendor_returns": returns.vendor_return_rows,
}

# Placeholder date column for registry entries that load a report incrementally. completion_before_issue is
# evaluated over a whole window at once, so its rows have no date and it can only be loaded as a snapshot.
REPORT_DATE = "report_date"


def table_source(tables: Tables, name: str) -> LoadSource:
    """Create a source that filters a table on the registry entry's date column."""
    return partial(_slice_table, tables, name)


def database_source(
    spark: SparkSession,
    connection: Connection,
    query: str,
    connections: int = CONNECTIONS,
) -> LoadSource:
    """Create a source that filters a JDBC query's result on the registry entry's date column.

    The window filter is pushed down to the database and split into one time range per connection.
    """
    return partial(
        _slice_database, partial(read_jdbc, spark, connection, query), connections
    )


def table_sources(tables: Tables) -> dict[str, LoadSource]:
    return {name: table_source(tables, name) for name in STANDALONE_TABLES}


def report_sources(tables: Tables) -> dict[str, LoadSource]:
    """Create a source per report. Each filters on its own time column, ignoring the registry entry's date column."""
    return {
        name: partial(_slice_report, tables, report) for name, report in REPORTS.items()
    }


def statement_sources(
    spark: SparkSession, tables: Tables, statements: Mapping[str, str]
) -> dict[str, LoadSource]:
    """Create a source per named SQL query, filtering its result on the registry entry's date column.

    A query may also reference the window through the :start (inclusive) and :end (exclusive) parameters.
    """
    return {
        name: partial(_slice_statement, spark, tables, statement)
        for name, statement in statements.items()
    }


def registry_sources(
    spark: SparkSession,
    tables: Tables,
    with_reports: bool,
    statements: str | None = None,
    database_statements: str | None = None,
) -> dict[str, LoadSource]:
    """Return the sources a registry can reference: standalone tables and, optionally, reports and SQL files.

    Files in the `statements` folder run on Spark; those in `database_statements` run on the database
    configured in the environment.
    """
    sources = table_sources(tables)
    if with_reports:
        sources |= report_sources(tables)
    if statements:
        sources |= statement_sources(spark, tables, read_statements(spark, statements))
    if database_statements:
        connection = Connection.from_environment()
        queries = read_statements(spark, database_statements)
        sources |= {
            name: database_source(spark, connection, strip_trailing_semicolon(query))
            for name, query in queries.items()
        }
    return sources


def _require_time_column(df: DataFrame, column: str, source: str) -> None:
    if dict(df.dtypes).get(column) not in ("timestamp_ntz", "date"):
        raise SchemaMismatch(f"{source} has no time column {column!r}")


def _slice_table(
    tables: Tables, name: str, date_column: str | None, window: TimeWindow | None
) -> DataFrame:
    if window is None:
        return tables[name]
    _require_time_column(tables[name], date_column, name)
    return read_table_in_window(tables, name, date_column, window).withColumn(
        LOAD_DAY, day_of(date_column)
    )


def _slice_report(
    tables: Tables,
    report: ReportRows,
    date_column: str | None,
    window: TimeWindow | None,
) -> DataFrame:
    if window is None:
        return format_for_display(report(tables, ALL_TIME))
    return format_for_display(
        rename_columns(report(tables, window), {WINDOW_DAY: LOAD_DAY})
    )


def _slice_statement(
    spark: SparkSession,
    tables: Tables,
    statement: str,
    date_column: str | None,
    window: TimeWindow | None,
) -> DataFrame:
    bounds = window or ALL_TIME
    result_df = run_sql(
        spark, tables, statement, {"start": bounds.start, "end": bounds.end}
    )
    return _slice_result(result_df, date_column, window)


def _slice_database(
    pull: Callable[[], DataFrame],
    connections: int,
    date_column: str | None,
    window: TimeWindow | None,
) -> DataFrame:
    df = _slice_result(pull(), date_column, window)
    return (
        split_by_time(
            df, clean_name(date_column), window.start, window.end, connections
        )
        if window
        else df
    )


def _slice_result(
    result_df: DataFrame, date_column: str | None, window: TimeWindow | None
) -> DataFrame:
    renamed_df = result_df.toDF(
        *deduplicate_names(map(clean_name, result_df.columns), taken=METADATA_COLUMNS)
    )
    if window is None:
        return renamed_df
    _require_time_column(renamed_df, clean_name(date_column), "the statement")
    timestamp = named(clean_name(date_column))
    return renamed_df.filter(window.covers(timestamp)).withColumn(
        LOAD_DAY, day_of(timestamp)
    )
