"""Deduplicate purchase order extracts and upsert the latest version of each line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct

from dockledger.functions.numbers import plain_number
from dockledger.functions.text import is_non_empty
from dockledger.sources.catalog import SourceTables
from dockledger.sources.files import write_parquet
from dockledger.sources.targets import KeyedTable
from dockledger.sources.workspace import resolve_output_folder

LINE_ID = "po_line_id"
FIRST_SEEN = "first_extracted_at"

_OUTPUT_COLUMNS = (
    "po_number",
    "po_version",
    "line_status",
    "supplier_name",
    "total_line_amount",
    "quantity_ordered",
    "quantity_delivered",
    "quantity_billed",
    "last_updated_date",
)


def get_line_versions(extract_df: DataFrame) -> DataFrame:
    """Return the rows that have a line id, normalizing the id so that '12' and '12.0' are the same key."""
    valid_df = extract_df.filter(is_non_empty(LINE_ID))
    return valid_df.withColumns(
        {LINE_ID: plain_number(LINE_ID), FIRST_SEEN: col("extracted_at")}
    )


def newest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest row for each line, with the time the line was first extracted.

    Both are simple max or min aggregates, so the result is unaffected by load order or replays.
    """
    row_struct = struct(
        *(name for name in versions.columns if name not in (LINE_ID, FIRST_SEEN))
    )
    return (
        versions.groupBy(LINE_ID)
        .agg(
            max_by(row_struct, struct("extracted_at", "record_id")).alias("row"),
            F.min(FIRST_SEEN).alias(FIRST_SEEN),
        )
        .select(LINE_ID, FIRST_SEEN, "row.*")
        .select(versions.columns)
    )


def get_latest_lines(extract_df: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns of each line's latest row. Unneeded columns are neither read nor shuffled."""
    return newest_versions(
        get_line_versions(
            extract_df.select(LINE_ID, "record_id", "extracted_at", *columns)
        )
    )


def validate_lines(extract_df: DataFrame, folder: str) -> DataFrame:
    """Quarantine the rows without a line id, and return the rest as normalized by `get_line_versions`."""
    write_parquet(
        extract_df.filter(~is_non_empty(LINE_ID)),
        f"{folder}/quarantine/purchase_order_lines",
    )
    return get_line_versions(extract_df)


def upsert_lines(versions: DataFrame, folder: str) -> DataFrame:
    """Merge `line_versions` into `<folder>/purchase_order_lines`, and return that table's main columns."""
    merged_df = KeyedTable(f"{folder}/purchase_order_lines", LINE_ID).merge(
        versions, newest_versions
    )
    return merged_df.select(
        LINE_ID, "record_id", "extracted_at", FIRST_SEEN, *_OUTPUT_COLUMNS
    )


def merge_purchase_extracts(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Merge the purchase order extracts into a target table holding the latest version of each line."""
    folder = resolve_output_folder(spark, output)
    return upsert_lines(
        validate_lines(
            SourceTables(spark, data_dir).extract("purchase_orders"), folder
        ),
        folder,
    )
