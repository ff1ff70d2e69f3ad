"""CSV exports of search results and ad hoc SQL queries."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from dockledger.functions.filters import (
    TimeWindow,
    equals,
    like,
    not_like,
    one_of,
    combine_optional_filters,
)
from dockledger.functions.times import second_text
from dockledger.operators.cleansing import cast_to_strings, deduplicate_names
from dockledger.reports import items
from dockledger.reports.publish import sort_and_format
from dockledger.sources.catalog import SourceTables
from dockledger.sources.files import write_csv
from dockledger.sources.statements import run_sql
from dockledger.sources.workspace import resolve_output_folder


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as CSV and return the output read back as string columns.

    Numbers use plain notation and timestamps are truncated to seconds. Duplicate column names get a suffix.
    """
    return write_csv(
        cast_to_strings(df.toDF(*deduplicate_names(df.columns)), second_text), path
    )


def export_query(
    spark: SparkSession,
    data_dir: str,
    *,
    statement: str,
    parameters: Mapping[str, Any] | None = None,
    output: str | None = None,
) -> DataFrame:
    """Run a SQL query against the source tables and export the result as CSV. Query errors propagate."""
    result_df = run_sql(spark, SourceTables(spark, data_dir), statement, parameters)
    return export_csv(result_df, f"{resolve_output_folder(spark, output)}/query_result")


def export_item_search(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = items.UPDATED_FROM,
    end: datetime = items.UPDATED_BEFORE,
    item_like: str | None = None,
    item_class: str | None = None,
    description_like: str | None = None,
    description_not_like: str | None = None,
    organizations: Sequence[str] | None = None,
    organization: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Export the item list as CSV, applying any optional filters that are provided."""
    predicate = combine_optional_filters(
        ("item_code", like, item_like),
        ("item_class_name", equals, item_class),
        ("item_description", like, description_like),
        ("item_description", not_like, description_not_like),
        ("organization_name", one_of, organizations),
        ("organization_name", equals, organization),
    )
    df = items.item_rows(
        SourceTables(spark, data_dir), TimeWindow.half_open(start, end)
    ).filter(predicate)
    return export_csv(
        sort_and_format(df, items.DISPLAY_ORDER),
        f"{resolve_output_folder(spark, output)}/item_search",
    )
