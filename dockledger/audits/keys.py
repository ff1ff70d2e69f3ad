"""Audits of join key uniqueness and referential integrity.

Each audit unions the key columns of all its tables and aggregates them together. This takes one shuffle
of a few columns and no join, and map-side partial aggregation handles skewed keys.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import starmap
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, isnotnull, lit, when

from dockledger.operators.groups import with_every_label
from dockledger.reports.sales import CLERK_CONTEXT
from dockledger.sources.catalog import SourceTables, Tables
from dockledger.sources.events import WORK_ORDER_SOURCE

# Join keys used by reports, and business keys by which users identify a document.
AUDITED_KEYS = {
    "inv_material_txns": ("transaction_id",),
    "inv_transfer_order_headers": ("header_number",),
    "inv_transfer_order_lines": ("header_id", "inventory_item_id"),
    "doo_headers_all": ("order_number",),
    "doo_headers_eff_b": ("header_id", "context_code"),
    "doo_fulfill_lines_all": ("fulfill_line_id",),
    "rcv_shipment_lines": ("transfer_order_header_id", "item_id"),
    "egp_item_cat_assignments": ("inventory_item_id", "organization_id"),
    "inv_uom_conversions": ("inventory_item_id", "uom_code"),
    "inv_uom_class_conversions": ("inventory_item_id", "from_uom_class"),
    "wis_work_definitions_int": ("work_definition_id",),
    "hr_all_organization_units_f_vl": ("organization_id",),
}

# The child table's foreign key columns and the parent table's referenced columns.
ForeignKey = tuple[DataFrame, DataFrame]


def get_required_foreign_keys(tables: Tables) -> dict[str, ForeignKey]:
    """Return the foreign keys that reports use in inner joins."""

    def select_keys(
        table: str, *columns: str, where: Column | None = None
    ) -> DataFrame:
        df = tables[table]
        return (df if where is None else df.filter(where)).select(*columns)

    item_org_keys = ("inventory_item_id", "organization_id")
    work_orders = select_keys("wie_work_orders_b", "work_order_id")
    is_order_movement = col("transaction_source_type_id") == WORK_ORDER_SOURCE
    return {
        "event_order": (
            select_keys("wie_wo_status_history", "work_order_id"),
            work_orders,
        ),
        "movement_order": (
            select_keys(
                "inv_material_txns", "transaction_source_id", where=is_order_movement
            ),
            work_orders,
        ),
        "order_item": (
            select_keys("wie_work_orders_b", *item_org_keys),
            select_keys("egp_system_items", *item_org_keys),
        ),
        "transfer_header": (
            select_keys("inv_transfer_order_lines", "header_id"),
            select_keys("inv_transfer_order_headers", "header_id"),
        ),
        "transfer_destination": (
            select_keys("inv_transfer_order_lines", "destination_organization_id"),
            select_keys("inv_organization_definitions_v", "organization_id"),
        ),
        "sales_attribute": (
            select_keys("doo_headers_all", "header_id"),
            select_keys(
                "doo_headers_eff_b",
                "header_id",
                where=col("context_code") == CLERK_CONTEXT,
            ),
        ),
        "fulfill_line": (
            select_keys("doo_fulfill_lines_all", "line_id"),
            select_keys("doo_lines_all", "line_id"),
        ),
        "delivery_fulfill": (
            select_keys("wsh_delivery_details", "source_shipment_id"),
            select_keys("doo_fulfill_lines_all", "fulfill_line_id"),
        ),
        "receipt_po": (
            select_keys("rcv_transactions", "po_header_id"),
            select_keys("po_headers_all", "po_header_id"),
        ),
        "receipt_supplier": (
            select_keys("rcv_transactions", "vendor_id"),
            select_keys("poz_suppliers", "vendor_id"),
        ),
    }


def _count_rows_by_key(key_sources: Iterable[tuple[str, bool, DataFrame]]) -> DataFrame:
    """Count rows per key across DataFrames of key columns, given as (label, is_counted, key_df) tuples.

    The result has `label`, `keyed` (no null key column), `rows` (from counted sources) and `found` (an uncounted
    source with that label has the key). Key columns are aligned by position and type, so IDs stay numeric.
    """

    def normalize_keys(label: str, is_counted: bool, key_df: DataFrame) -> DataFrame:
        key_columns = [
            f"{dtype}_{position}" for position, (_, dtype) in enumerate(key_df.dtypes)
        ]
        has_key = reduce(and_, map(isnotnull, key_columns))
        return key_df.toDF(*key_columns).withColumns(
            {"label": lit(label), "keyed": has_key, "counted": lit(is_counted)}
        )

    all_keys = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        starmap(normalize_keys, key_sources),
    )
    return all_keys.groupBy(all_keys.drop("counted").columns).agg(
        count_if("counted").alias("rows"), bool_or(~col("counted")).alias("found")
    )


def compute_key_statistics(
    tables: Tables, keys_by_table: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute row counts, null key counts and duplicate key statistics for each table."""
    row_count, has_key = col("rows"), col("keyed")
    return (
        _count_rows_by_key(
            (table, True, tables[table].select(*keys))
            for table, keys in keys_by_table.items()
        )
        .groupBy(col("label").alias("source_name"))
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(when(~has_key, row_count)).alias("null_key_rows"),
            count_if(has_key).alias("key_count"),
            count_if(has_key & (row_count > 1)).alias("repeated_keys"),
            F.max(when(has_key, row_count)).alias("max_rows_per_key"),
        )
        .transform(with_every_label, "source_name", list(keys_by_table))
    )


def compute_foreign_key_statistics(foreign_keys: Mapping[str, ForeignKey]) -> DataFrame:
    """Count the child rows of each foreign key, split into null, orphaned and matched rows."""
    key_sources = (
        (name, is_child, df)
        for name, foreign_key in foreign_keys.items()
        for is_child, df in zip((True, False), foreign_key)
    )
    row_count = col("rows")
    has_key = col("keyed")
    has_parent = col("found")
    return (
        _count_rows_by_key(key_sources)
        .groupBy(col("label").alias("link_name"))
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(when(~has_key, row_count)).alias("null_rows"),
            F.sum(when(has_key & ~has_parent, row_count)).alias("orphan_rows"),
            F.sum(when(has_key & has_parent, row_count)).alias("matched_rows"),
        )
        .transform(with_every_label, "link_name", list(foreign_keys))
    )


def source_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check source tables for duplicate or null join keys that would fan out or drop report rows."""
    return compute_key_statistics(SourceTables(spark, data_dir), AUDITED_KEYS)


def orphan_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that reports drop because a required foreign key is null or has no parent row."""
    return compute_foreign_key_statistics(
        get_required_foreign_keys(SourceTables(spark, data_dir))
    )
