"""Helpers for sorting, formatting and writing reports."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last

from dockledger import defaults
from dockledger.functions.times import format_local_minute
from dockledger.operators.columns import rename_columns
from dockledger.operators.ordering import TIE_BREAKER, with_tie_breaker
from dockledger.sources.files import write_parquet
from dockledger.sources.workspace import resolve_output_folder

# Columns prefixed with an underscore are used for sorting or loading and are dropped before display.
# This one holds the UTC date that determines whether a row falls in the report window.
WINDOW_DAY = "_window_day"

_LOCAL_TIME_METADATA_KEY = "shown_in_local_time"


def local_time_column(utc_column: str, alias: str) -> Column:
    """Alias a UTC timestamp column and tag it for display as local yy/MM/dd HH:mm, leaving its type unchanged."""
    return col(utc_column).alias(alias, metadata={_LOCAL_TIME_METADATA_KEY: True})


def format_for_display(df: DataFrame, zone: str = defaults.ZONE) -> DataFrame:
    """Format tagged timestamp columns in local time and drop internal columns."""
    local_time_cols = [
        field.name
        for field in df.schema
        if field.metadata.get(_LOCAL_TIME_METADATA_KEY)
    ]
    internal_cols = [name for name in df.columns if name.startswith("_")]
    return df.withColumns(
        {name: format_local_minute(name, zone) for name in local_time_cols}
    ).drop(*internal_cols)


def parse_sort_keys(sort_keys: Sequence[str]) -> list[Column]:
    """Convert column names to sort expressions: ascending, or descending if prefixed with "-". Nulls sort last."""
    return [
        desc_nulls_last(key[1:]) if key.startswith("-") else asc_nulls_last(key)
        for key in sort_keys
    ]


def sort_and_format(
    df: DataFrame, sort_keys: Sequence[str], zone: str = defaults.ZONE
) -> DataFrame:
    """Sort the report, then format it for display.

    Formatting comes last because a sort evaluates its input twice and produces evenly sized partitions.
    """
    return format_for_display(
        with_tie_breaker(df).orderBy(*parse_sort_keys(sort_keys), TIE_BREAKER), zone
    )


def publish(
    df: DataFrame,
    output: str | None,
    report_name: str,
    sort_keys: Sequence[str],
    zone: str = defaults.ZONE,
    labels: Mapping[str, str] | None = None,
) -> DataFrame:
    """Overwrite `<output>/<report_name>` with the sorted report and return the written data.

    Reading the files in filename order preserves the sort order. The files use the display `labels`, if
    given, as column names; the returned DataFrame keeps the original names.
    """
    report_df = sort_and_format(df, sort_keys, zone)
    path = f"{resolve_output_folder(df.sparkSession, output)}/{report_name}"
    return write_parquet(rename_columns(report_df, labels or {}), path).toDF(
        *report_df.columns
    )
