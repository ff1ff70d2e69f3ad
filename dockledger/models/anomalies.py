"""Rank work orders by how anomalous their history is.

Each order has several signals, where higher values are more suspicious. A signal's surprisal is the
negative log of the fraction of orders at or above its value, and the anomaly score is the sum of the
surprisals (based on Li et al., "ECOD: Unsupervised Outlier Detection Using Empirical Cumulative
Distribution Functions", 2022). The method needs no labels or thresholds, and every score is explainable.
"""

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    ceil,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    from_json,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    log2,
    posexplode,
    when,
    zeroifnull,
)

from dockledger.functions.filters import is_different_month
from dockledger.functions.times import days_between, hours_between
from dockledger.operators.ordering import number_rows
from dockledger.sources import events
from dockledger.sources.catalog import SourceTables, Tables
from dockledger.sources.workspace import materialize

# Signal histograms use logarithmic bins; about 4,000 bins cover the full range of a double.
BINS_PER_DOUBLING = 4


def build_order_signals(tables: Tables) -> tuple[DataFrame, list[str]]:
    """Return all work orders with `flagged_by_rules` and signal columns, plus the signal column names."""
    planned_qty, completed_qty = (
        zeroifnull(c).cast("double")
        for c in ("planned_start_quantity", "completed_quantity")
    )
    booked_qty = zeroifnull("booked").cast("double")

    def percent_of_plan(quantity: Column) -> Column:
        return quantity * 100 / greatest(F.abs(planned_qty), lit(1.0))

    signals = {
        "status_changes": col("status_changes"),
        "reopenings": col("reopenings"),
        "organizations_in_history": col("organizations") - 1,
        "days_status_entered_late": col("status_delay"),
        "movements": col("movements"),
        "days_movement_entered_late": col("movement_delay"),
        "hours_output_before_material": hours_between(
            "first_completion", "first_issue"
        ),
        "output_without_material": isnotnull("first_completion")
        & isnull("first_issue"),
        "hours_booked_before_release": hours_between("first_movement", "released_date"),
        "hours_booked_after_close": hours_between("last_close", "last_movement"),
        "hours_booked_after_cancellation": hours_between(
            "canceled_date", "last_movement"
        ),
        "percent_output_unreconciled": percent_of_plan(
            F.abs(booked_qty - completed_qty)
        ),
        "percent_over_plan": percent_of_plan(completed_qty - planned_qty),
    }
    is_cross_month_reopen = (col("reopenings") > 0) & is_different_month(
        "last_close", "planned_start_date"
    )
    orders = (
        tables["wie_work_orders_b"]
        .join(_summarize_statuses(tables), "work_order_id", "left")
        .join(_summarize_movements(tables), "work_order_id", "left")
        .select(
            "work_order_id",
            "work_order_number",
            "organization_id",
            coalesce(
                is_cross_month_reopen | (events.days_early() > 0), lit(False)
            ).alias("flagged_by_rules"),
            *(
                greatest(signal.cast("double"), lit(0.0)).alias(name)
                for name, signal in signals.items()
            ),
        )
    )
    return orders, list(signals)


def _summarize_statuses(tables: Tables) -> DataFrame:
    return (
        tables["wie_wo_status_history"]
        .groupBy("work_order_id", *events.EVENT_SORT_COLUMNS)
        .agg(
            F.min("creation_date").alias("entered"),
            F.min("organization_id").alias("organization_id"),
        )
        .transform(events.flag_status_events, tables)
        .groupBy("work_order_id")
        .agg(
            F.count("*").alias("status_changes"),
            count_if("reopens").alias("reopenings"),
            count_distinct("organization_id").alias("organizations"),
            F.max(days_between("status_change_date", "entered")).alias("status_delay"),
            *events.close_time_aggs(),
        )
    )


def _summarize_movements(tables: Tables) -> DataFrame:
    columns = [
        "work_order_id",
        "transaction_type_id",
        "transaction_date",
        "transaction_quantity",
        "creation_date",
    ]
    return (
        events.distinct_movements(
            events.filter_work_order_movements(tables["inv_material_txns"]), *columns
        )
        .join(events.classify_movement_types(tables), "transaction_type_id", "left")
        .groupBy("work_order_id")
        .agg(
            F.count("*").alias("movements"),
            F.min("transaction_date").alias("first_movement"),
            F.max("transaction_date").alias("last_movement"),
            F.max(days_between("transaction_date", "creation_date")).alias(
                "movement_delay"
            ),
            F.sum(when(col("is_output"), col("transaction_quantity"))).alias("booked"),
            *events.first_movement_aggs(),
        )
    )


def score_signals(df: DataFrame, signals: list[str]) -> DataFrame:
    """Add `anomaly_score` and `main_signal`, the signal with the highest surprisal (null if all are zero)."""
    bins = {
        name: ceil(log2(col(name) + 1) * BINS_PER_DOUBLING).cast("int")
        for name in signals
    }
    histograms = defaultdict(dict)
    binned_df = df.select(posexplode(array(*bins.values())))
    for signal_index, bin_index, count in (
        binned_df.groupBy("pos", "col").count().collect()
    ):
        histograms[signals[signal_index]][bin_index] = count

    surprisals = array(
        *(get(_surprisal_by_bin(histograms[name]), bins[name]) for name in signals)
    )
    max_surprisal = array_max("surprises")
    main_signal = get(
        lit(signals), array_position("surprises", max_surprisal).cast("int") - 1
    )
    return (
        df.withColumn("surprises", surprisals)
        .withColumn(
            "anomaly_score", aggregate("surprises", lit(0.0), lambda acc, x: acc + x)
        )
        .withColumn("main_signal", when(max_surprisal > 0, main_signal))
        .drop("surprises")
    )


def _surprisal_by_bin(histogram: dict[int, int]) -> Column:
    """Return an array, indexed by bin, of log(total rows / rows in this bin or above)."""
    total_count = tail_count = sum(histogram.values())
    surprisals = []
    for bin_index in range(max(histogram, default=-1) + 1):
        surprisals.append(math.log(total_count / tail_count))
        tail_count -= histogram.get(bin_index, 0)
    return from_json(lit(str(surprisals)), "array<double>")


def work_order_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank work orders by how anomalous their status and movement histories are.

    `flagged_by_rules` marks orders that the two rule-based audits already detect.
    """
    orders, signals = build_order_signals(SourceTables(spark, data_dir))
    scored_df = score_signals(materialize(orders), signals)
    return number_rows(
        scored_df, [desc("anomaly_score"), "work_order_id"], "anomaly_rank"
    ).select(
        "work_order_id",
        "work_order_number",
        "organization_id",
        "anomaly_rank",
        "anomaly_score",
        "main_signal",
        "flagged_by_rules",
        *signals,
    )
