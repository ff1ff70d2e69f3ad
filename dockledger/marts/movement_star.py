"""Star schema of stock movements for BI: one fact table and four dimensions.

Every dimension has unique keys and one unknown member for null and unmatched foreign keys, so joins never
drop or duplicate a movement. Keys are the source's natural keys cast to strings: they are stable across
refreshes, need no surrogate key generation, and cannot collide with the unknown member's key.
"""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    create_map,
    explode,
    isnull,
    lit,
    when,
)

from dockledger.functions import ColumnOrName, as_column
from dockledger.functions.numbers import total
from dockledger.functions.times import day_of, month_of
from dockledger.operators.joins import prepare_for_skew_join
from dockledger.session import create_local_df, run_concurrently
from dockledger.sources.catalog import SourceTables, Tables
from dockledger.sources.events import distinct_movements
from dockledger.sources.files import write_parquet
from dockledger.sources.workspace import resolve_output_folder

UNKNOWN = "unknown"

# Dimension tables by name. Each has the primary key `<name>_key`; the fact table's foreign key has the same name.
Dimensions = Mapping[str, DataFrame]


class ReferentialIntegrityError(ValueError):
    """Raised when a dimension key is duplicated or null, or the fact table has an orphaned foreign key."""


def build_movement_dimensions(tables: Tables) -> Dimensions:
    """Build the day, organization, movement_type and item dimensions. Duplicate lookup keys use the minimum name."""

    def deduplicate_lookup(table: str, key_col: str, name_col: str) -> DataFrame:
        return tables[table].groupBy(key_col).agg(F.min(name_col).alias(name_col))

    days = (
        tables["inv_material_txns"]
        .select(day_of("transaction_date").alias("transaction_date"))
        .distinct()
    )
    item_classes = prepare_for_skew_join(
        deduplicate_lookup("egp_item_classes_vl", "item_class_id", "item_class_name")
    )
    items = (
        tables["egp_system_items"]
        .join(
            item_classes, col("item_catalog_group_id") == col("item_class_id"), "left"
        )
        .groupBy("inventory_item_id", "organization_id")
        .agg(
            F.min("item_number").alias("item_number"),
            F.min("item_class_name").alias("item_class_name"),
        )
    )
    dimensions = {
        "day": days.withColumn("month_start", month_of("transaction_date")),
        "organization": deduplicate_lookup(
            "inv_organization_definitions_v", "organization_id", "organization_name"
        ),
        "movement_type": deduplicate_lookup(
            "inv_transaction_types_vl", "transaction_type_id", "transaction_type_name"
        ),
        "item": items,
    }
    return {
        name: _with_unknown_member(name, dim_df) for name, dim_df in dimensions.items()
    }


def build_movement_facts(movements: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return one row per movement, with its quantity and a non-null foreign key to each dimension."""
    natural_key_cols = [
        "transaction_date",
        "organization_id",
        "transaction_type_id",
        "inventory_item_id",
    ]
    fact_df = distinct_movements(movements, *natural_key_cols, "transaction_quantity")
    for name, dim_df in dimensions.items():
        fact_df = fact_df.join(
            dim_df.select(f"{name}_key"),
            _natural_key(name) == col(f"{name}_key"),
            "left",
        )
    foreign_keys = [f"{name}_key" for name in dimensions]
    return fact_df.select(
        "transaction_id", *foreign_keys, "transaction_quantity"
    ).fillna(UNKNOWN, foreign_keys)


def validate_star(fact_df: DataFrame, dimensions: Dimensions) -> None:
    """Raise unless every primary and foreign key matches exactly one dimension row. Scans each table once."""
    foreign_keys = create_map(
        *(expr for name in dimensions for expr in (lit(name), col(f"{name}_key")))
    )
    fact_keys = fact_df.select(
        explode(foreign_keys).alias("dimension", "key"), lit(0).alias("members")
    )
    dim_keys = (
        dim_df.select(lit(name), f"{name}_key", lit(1))
        for name, dim_df in dimensions.items()
    )
    keys = (
        reduce(DataFrame.union, dim_keys, fact_keys)
        .groupBy("dimension", "key")
        .agg(F.sum("members").alias("members"))
    )
    if invalid := keys.filter(isnull("key") | (col("members") != 1)).first():
        raise ReferentialIntegrityError(
            f"the {invalid.dimension} key {invalid.key!r} has {invalid.members} members"
        )


def aggregate_monthly_movements(
    fact_df: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Join the fact table to its dimensions and aggregate by month, organization, item class and movement type."""
    for name, dim_df in dimensions.items():
        fact_df = fact_df.join(dim_df, f"{name}_key")
    quantity = col("transaction_quantity")
    return fact_df.groupBy(
        "month_start", "organization_name", "item_class_name", "transaction_type_name"
    ).agg(
        count("*").alias("movement_count"),
        count_if(col("item_key") == UNKNOWN).alias("unknown_item_count"),
        total(when(quantity > 0, quantity)).alias("quantity_in"),
        total(when(quantity < 0, -quantity)).alias("quantity_out"),
    )


def movement_star_schema(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the stock movement star schema to `<output>/movement_star`, validate it, and return monthly totals."""
    tables = SourceTables(spark, data_dir)
    folder = f"{resolve_output_folder(spark, output)}/movement_star"
    dim_dfs = build_movement_dimensions(tables)
    write_tasks = (
        partial(write_parquet, dim_df, f"{folder}/dim_{name}")
        for name, dim_df in dim_dfs.items()
    )
    stored_dims = dict(zip(dim_dfs, run_concurrently(spark, *write_tasks)))
    fact_df = write_parquet(
        build_movement_facts(tables["inv_material_txns"], stored_dims),
        f"{folder}/fact_movement",
    )
    validate_star(fact_df, stored_dims)
    return aggregate_monthly_movements(fact_df, stored_dims)


def _natural_key(dimension_name: str) -> Column:
    """Build a dimension's natural key from the columns it shares with movements; null if any part is null."""
    key_parts: dict[str, list[ColumnOrName]] = {
        "day": [day_of("transaction_date")],
        "organization": ["organization_id"],
        "movement_type": ["transaction_type_id"],
        "item": ["inventory_item_id", lit("@"), "organization_id"],
    }
    return concat(
        *(as_column(part).cast("string") for part in key_parts[dimension_name])
    )


def _with_unknown_member(name: str, dim_df: DataFrame) -> DataFrame:
    known_df = dim_df.select(_natural_key(name).alias(f"{name}_key"), "*").dropna(
        subset=f"{name}_key"
    )
    unknown_df = create_local_df(
        dim_df.sparkSession, [(UNKNOWN,)], f"{name}_key string"
    )
    return known_df.unionByName(unknown_df, allowMissingColumns=True)
