"""Procurement analytics for purchases, receipts and supplier returns."""

import decimal
from datetime import date
from functools import partial, reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)

from dockledger import defaults
from dockledger.functions.filters import TimeWindow
from dockledger.functions.numbers import (
    QUANTITY,
    TOTAL_TYPE,
    is_number,
    parse_exact_decimal,
    parse_number,
    total,
)
from dockledger.functions.text import empty_to_null
from dockledger.functions.times import month_of
from dockledger.loads.purchase_lines import LINE_ID, get_latest_lines
from dockledger.operators.columns import prevent_filter_pushdown, transform_columns
from dockledger.operators.groups import aggregate_with_subtotals, top_per_group
from dockledger.reports.returns import (
    RECEIPT_TRANSACTION_TYPE,
    RETURN,
    vendor_return_rows,
)
from dockledger.sources.catalog import SourceTables, Tables

MATCH_QUANTITY_COLUMNS = (
    "quantity_ordered",
    "quantity_delivered",
    "quantity_billed",
    "qty_rcv_tolerance",
)

# Decimal types for the columns above, chosen so Spark multiplies a quantity by a percentage without precision loss.
_MATCH_DECIMAL_TYPES = (
    "decimal(24,10)",
    "decimal(24,10)",
    "decimal(24,10)",
    "decimal(12,6)",
)


def compute_return_rates(tables: Tables) -> DataFrame:
    """Compute receipts, returns and the return rate per supplier and month. Names are joined after aggregation."""
    party_names = (
        tables["hz_parties"]
        .groupBy("party_id")
        .agg(F.min("party_name").alias("party_name"))
    )
    vendor_names = (
        tables["poz_suppliers"]
        .join(party_names, "party_id")
        .groupBy("vendor_id")
        .agg(F.min("party_name").alias("vendor_name"))
    )
    is_receipt, is_return = (
        col("transaction_type") == txn_type
        for txn_type in (RECEIPT_TRANSACTION_TYPE, RETURN)
    )
    measures = {
        "receipt_count": count_if(is_receipt),
        "return_count": count_if(is_return),
        "received_qty": total(when(is_receipt, col("quantity"))),
        "returned_qty": total(when(is_return, col("quantity"))),
    }
    return_rate = try_divide(
        col("returned_qty").cast("double"), col("received_qty").cast("double")
    )
    return (
        tables["rcv_transactions"]
        .filter(is_receipt | is_return)
        .dropna(subset=["vendor_id", "transaction_date"])
        .groupBy("vendor_id", month_of("transaction_date").alias("month_start"))
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .join(vendor_names, "vendor_id", "left")
        .select(
            "vendor_id",
            "month_start",
            "vendor_name",
            *measures,
            return_rate.alias("return_rate"),
        )
    )


def rank_returned_items(returns: DataFrame, top_n: int) -> DataFrame:
    """Rank items in the vendor return report by return count and keep the top `top_n` per supplier."""
    return (
        returns.dropna(subset=["vendor_name", "item_number"])
        .groupBy("vendor_name", "item_number")
        .agg(
            count_distinct("transaction_id").alias("return_count"),
            F.max("transaction_date").alias("last_return"),
        )
        .transform(
            top_per_group,
            ["vendor_name"],
            [desc("return_count"), desc("last_return"), "item_number"],
            top_n,
            "item_rank",
        )
        .select(
            "vendor_name", "item_rank", "item_number", "return_count", "last_return"
        )
    )


def compute_spend_totals(extract: DataFrame) -> DataFrame:
    """Roll up spend on the latest lines by supplier, business unit and currency, never summing across currencies."""
    group_keys = ["currency_code", "bu", "supplier_name"]
    lines = get_latest_lines(extract, *group_keys, "po_number", "total_line_amount")
    return aggregate_with_subtotals(
        lines.withColumn("amount", parse_number("total_line_amount", TOTAL_TYPE)),
        {"supplier": group_keys, "bu": group_keys[:2], "currency": group_keys[:1]},
        F.count(LINE_ID).alias("line_count"),
        (F.count(LINE_ID) - F.count("amount")).alias("unpriced_lines"),
        count_distinct("po_number").alias("order_count"),
        total("amount").alias("spend"),
    )


def find_match_exceptions(extract: DataFrame) -> DataFrame:
    """Return one row per current purchase line and finding: unreadable, over_received or over_billed.

    Quantities are compared at full precision before being cast to the output type.
    The rare lines that exceed Spark's decimal precision fall back to a Python UDF.
    """
    ordered, delivered, billed, tolerance = (
        col("exact")[name] for name in MATCH_QUANTITY_COLUMNS
    )
    decimal_columns = (
        parse_exact_decimal(name, dtype).alias(name)
        for name, dtype in zip(MATCH_QUANTITY_COLUMNS, _MATCH_DECIMAL_TYPES)
    )
    lines = (
        get_latest_lines(extract, "po_number", "supplier_name", *MATCH_QUANTITY_COLUMNS)
        .withColumns(
            {
                name: coalesce(empty_to_null(name), lit("0"))
                for name in MATCH_QUANTITY_COLUMNS
            }
        )
        .select(
            "*",
            prevent_filter_pushdown(
                readable=reduce(and_, map(is_number, MATCH_QUANTITY_COLUMNS)),
                exact=struct(*decimal_columns),
            ),
        )
    )
    is_parseable = col("readable")
    exceeds_precision = is_parseable & isnull(ordered + delivered + billed + tolerance)
    native_overage_flags = array(
        delivered * 100 > ordered * (tolerance + 100), billed > delivered
    )
    checked_lines = (
        lines.filter(~exceeds_precision)
        .withColumn("over", native_overage_flags)
        .union(
            lines.filter(exceeds_precision).withColumn(
                "over", _check_high_precision_overages(array(*MATCH_QUANTITY_COLUMNS))
            )
        )
    )
    findings = array(
        when(~is_parseable, "unreadable"),
        when(is_parseable & col("over")[0], "over_received"),
        when(is_parseable & col("over")[1], "over_billed"),
    )
    return (
        checked_lines.select(
            LINE_ID,
            explode(findings).alias("finding"),
            "po_number",
            "supplier_name",
            *MATCH_QUANTITY_COLUMNS,
        )
        .dropna(subset="finding")
        .transform(
            transform_columns,
            dict.fromkeys(MATCH_QUANTITY_COLUMNS, partial(parse_number, kind=QUANTITY)),
        )
    )


def _check_high_precision_overages(quantities: Column) -> Column:
    """Return [over_received, over_billed] flags from an array of a line's MATCH_QUANTITY_COLUMNS strings."""

    def check_overages(raw_values: list[str]) -> list[bool]:
        # Rounding the limit down to at least the delivered quantity's precision cannot change the comparison.
        context = decimal.Context(
            max(map(len, raw_values)),
            decimal.ROUND_FLOOR,
            decimal.MIN_EMIN,
            decimal.MAX_EMAX,
        )
        context.clear_traps()
        ordered, delivered, billed, tolerance_pct = map(
            context.create_decimal, raw_values
        )
        return [
            delivered
            > context.fma(ordered, context.scaleb(tolerance_pct, -2), ordered),
            billed > delivered,
        ]

    @arrow_udf("array<boolean>")
    def check_overages_udf(batch: pa.Array) -> pa.Array:
        return pa.array(map(check_overages, batch.to_pylist()), pa.list_(pa.bool_()))

    return check_overages_udf(quantities)


def supplier_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare returned and received quantities for each supplier and month."""
    return compute_return_rates(SourceTables(spark, data_dir))


def top_returned_items(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = defaults.FIRST_DAY,
    last_day: date = defaults.LAST_DAY,
    count: int = 3,
) -> DataFrame:
    """List the most frequently returned items for each supplier in the vendor return report."""
    window = TimeWindow.closed(first_day, last_day)
    return rank_returned_items(
        vendor_return_rows(SourceTables(spark, data_dir), window), count
    )


def purchase_spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up spend on deduplicated purchase lines by currency, business unit and supplier."""
    return compute_spend_totals(
        SourceTables(spark, data_dir).extract("purchase_orders")
    )


def purchase_match_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a three-way match of ordered, delivered and billed quantities to find over-received or over-billed lines."""
    return find_match_exceptions(
        SourceTables(spark, data_dir).extract("purchase_orders")
    )
