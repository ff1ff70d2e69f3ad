"""Report exports with row numbers for client-side pagination."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dockledger import defaults
from dockledger.functions.filters import TimeWindow
from dockledger.operators.ordering import number_rows
from dockledger.reports import sales
from dockledger.reports.publish import parse_sort_keys
from dockledger.session import get_shuffle_partitions
from dockledger.sources.catalog import SourceTables
from dockledger.sources.files import write_parquet
from dockledger.sources.workspace import resolve_output_folder

MIN_FILES = 4
# Spark pads part file numbers to five digits, and file name order must match row order.
MAX_FILES = 100_000


def write_sorted_files(numbered_df: DataFrame, path: str) -> DataFrame:
    """Write range-partitioned Parquet files that are sorted by row_no when read in file name order."""
    num_files = min(
        max(get_shuffle_partitions(numbered_df.sparkSession), MIN_FILES), MAX_FILES
    )
    return write_parquet(
        numbered_df.repartitionByRange(num_files, "row_no").sortWithinPartitions(
            "row_no"
        ),
        path,
    )


def sales_orders_sorted_export(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = defaults.FIRST_DAY,
    last_day: date = defaults.LAST_DAY,
    language: str = defaults.LANGUAGE,
    output: str | None = None,
) -> DataFrame:
    """Export the open sales report globally sorted, with a row number for pagination."""
    columns = [
        "order_number",
        "creation_date",
        "line_number",
        "item_code",
        "quantity",
        "line_status",
    ]
    window = TimeWindow.whole_days(first_day, last_day)
    sales_df = sales.open_sales_rows(
        SourceTables(spark, data_dir), window, language
    ).select(columns)
    numbered_df = number_rows(
        sales_df, parse_sort_keys(sales.DISPLAY_ORDER), "row_no"
    ).select("row_no", *columns)
    return write_sorted_files(
        numbered_df, f"{resolve_output_folder(spark, output)}/sales_order_pages"
    )
