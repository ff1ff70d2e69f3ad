"""Change detection between consecutive runs of an extract."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, struct, when

from dockledger.functions.numbers import plain_number
from dockledger.functions.text import is_non_empty
from dockledger.operators.columns import pick, transform_columns
from dockledger.operators.groups import first_per_group
from dockledger.operators.ordering import number_rows
from dockledger.sources.catalog import SourceTables
from dockledger.sources.workspace import materialize


def compare_runs(
    lines_df: DataFrame,
    runs_df: DataFrame,
    key_columns: Sequence[str],
    value_columns: Sequence[str],
) -> DataFrame:
    """Return the lines added, changed or deleted in each run, with `old` and `new` structs of `value_columns`.

    `lines_df` must have one row per extracted_at and key. Each row is exploded into the new state of its
    own run and the old state of the next run, so all runs are compared in a single shuffle.
    """
    numbered_runs_df = materialize(
        number_rows(
            runs_df.select("extracted_at").distinct(), ["extracted_at"], "run_no"
        )
    )
    state = struct(*value_columns)
    is_old = col("runs_later") == 1
    old, new = col("old"), col("new")
    change_kind = (
        when(old.isNull(), "added").when(new.isNull(), "gone").otherwise("changed")
    )
    return (
        lines_df.join(numbered_runs_df, "extracted_at")
        .withColumn("runs_later", explode(lit([0, 1])))
        .groupBy((col("run_no") + col("runs_later")).alias("run_no"), *key_columns)
        .agg(
            F.max(when(is_old, state)).alias("old"),
            F.max(when(~is_old, state)).alias("new"),
        )
        .filter(~old.eqNullSafe(new))
        .join(numbered_runs_df, "run_no")
        .select(
            "extracted_at", *key_columns, change_kind.alias("change_kind"), old, new
        )
    )


def sales_extract_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines added, changed or deleted in each sales order extract since the previous one."""
    extract_df = SourceTables(spark, data_dir).extract("sales_orders")
    key_columns = ["order_number", "line_number"]
    lines_df = (
        extract_df.filter(is_non_empty("order_number") & is_non_empty("line_number"))
        .transform(
            transform_columns, dict.fromkeys([*key_columns, "quantity"], plain_number)
        )
        .transform(first_per_group, ["extracted_at", *key_columns], [desc("record_id")])
    )
    return pick(
        compare_runs(lines_df, extract_df, key_columns, ["line_status", "quantity"]),
        "extracted_at",
        *key_columns,
        "change_kind",
        old_status="old.line_status",
        new_status="new.line_status",
        old_quantity="old.quantity",
        new_quantity="new.quantity",
    )
