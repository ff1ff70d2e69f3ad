"""Refresh individual marts from stored extracts, and audit the extracts before a refresh."""

from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
)

from dockledger import defaults
from dockledger.functions.rules import EXPORT_ORDER_TYPE
from dockledger.functions.text import is_non_empty
from dockledger.functions.times import as_datetime, day_of
from dockledger.marts import definitions
from dockledger.marts.mart import Mart, MartSettings
from dockledger.sources.catalog import SourceTables
from dockledger.sources.workspace import resolve_output_folder


def refresh_mart(
    spark: SparkSession,
    data_dir: str,
    mart: Mart,
    output: str | None = None,
    **settings,
) -> DataFrame:
    """Parse the mart's extract, overwrite the stored mart and quarantine, and return the mart.

    `settings` are passed to `MartSettings`, so `as_of` defaults to the current local time.
    """
    extract_df = SourceTables(spark, data_dir).extract(mart.report)
    mart_df, _ = mart.publish(
        extract_df, resolve_output_folder(spark, output), MartSettings(**settings)
    )
    return mart_df


def mart_inbound_transfers(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Refresh the inbound transfer mart, with IDs as strings, quantities as numbers and invalid dates as null."""
    return refresh_mart(spark, data_dir, definitions.INBOUND_TRANSFERS, output)


def mart_vendor_returns(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Refresh the vendor return mart, quarantining rows with invalid timestamps."""
    return refresh_mart(spark, data_dir, definitions.VENDOR_RETURNS, output)


def mart_sales_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date | None = None,
    zone: str = defaults.ZONE,
    exempt_order_type: str = EXPORT_ORDER_TYPE,
    output: str | None = None,
) -> DataFrame:
    """Refresh the sales order mart, marking manual reservations over a month old as cancelled."""
    settings = {
        "as_of": today and as_datetime(today),
        "zone": zone,
        "exempt_order_type": exempt_order_type,
    }
    return refresh_mart(spark, data_dir, definitions.SALES_ORDERS, output, **settings)


def mart_work_orders(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Refresh the work order mart, quarantining rows with invalid timestamps."""
    return refresh_mart(spark, data_dir, definitions.WORK_ORDERS, output)


def mart_completion_before_issue(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Refresh the mart of early-completed work orders, quarantining rows with invalid timestamps."""
    return refresh_mart(spark, data_dir, definitions.EARLY_COMPLETIONS, output)


def mart_approval_aging(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime | None = None,
    output: str | None = None,
) -> DataFrame:
    """Refresh the approval aging mart, adding each step's wait time in hours and its age band.

    Open steps are measured up to `as_of`, which defaults to the current local time.
    """
    return refresh_mart(spark, data_dir, definitions.APPROVALS, output, as_of=as_of)


def mart_purchase_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    zone: str = defaults.ZONE,
    output: str | None = None,
) -> DataFrame:
    """Refresh the purchase order mart, quarantining rows with invalid timestamps."""
    return refresh_mart(spark, data_dir, definitions.PURCHASE_ORDERS, output, zone=zone)


def mart_draft_purchase_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    zone: str = defaults.ZONE,
    output: str | None = None,
) -> DataFrame:
    """Refresh the draft purchase order mart, quarantining rows with invalid timestamps."""
    return refresh_mart(
        spark, data_dir, definitions.DRAFT_PURCHASE_ORDERS, output, zone=zone
    )


def validate_time_values(mart: Mart, extract_df: DataFrame, zone: str) -> DataFrame:
    """Unpivot date and timestamp columns to one row per value: column name, non-empty flag and parsed date."""
    value_structs = [
        struct(
            lit(name).alias("column_name"),
            is_non_empty(name).alias("filled"),
            day_of(col_type.read(col(name), zone)).alias("day"),
        )
        for name, col_type in mart.types.items()
        if col_type.temporal
    ]
    return extract_df.select(
        lit(mart.report).alias("report"), inline(array(*value_structs))
    )


def mart_parse_audit(
    spark: SparkSession, data_dir: str, *, zone: str = defaults.ZONE
) -> DataFrame:
    """Count missing and invalid values in every date and timestamp column, using the marts' parsing rules."""
    tables = SourceTables(spark, data_dir)
    audit_dfs = (
        validate_time_values(mart, tables.extract(name), zone)
        for name, mart in definitions.MARTS.items()
    )
    has_value = col("filled")
    return (
        reduce(DataFrame.unionByName, audit_dfs)
        .groupBy("report", "column_name")
        .agg(
            count("*").alias("row_count"),
            count_if(~has_value).alias("missing_count"),
            count("day").alias("valid_count"),
            count_if(has_value & isnull("day")).alias("invalid_count"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )
