"""Tests of the physical query plans Spark produces for large tables."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from dockledger.analytics.inventory import compute_daily_balances
from dockledger.functions.filters import TimeWindow
from dockledger.ingest.records import report_payload_cells, report_schema_inference
from dockledger.loads.drills import rolling_refresh_late_rows
from dockledger.loads.layout import partition_source_by_day
from dockledger.loads.slices import REPORTS, table_sources
from dockledger.operators.joins import join_many, prepare_for_skew_join
from dockledger.reports.publish import sort_and_format
from dockledger.reports.sales import open_sales_rows
from dockledger.reports.work_orders import close_history_rows
from dockledger.saved_runs import item_usage_forecast
from dockledger.session import session_settings
from dockledger.sources.catalog import SourceTables, read_table_in_window
from tests.support import (
    assert_same_rows,
    at,
    movements,
    get_physical_plan,
    collect_tuples,
)

YEAR_WINDOW = TimeWindow.closed(date(2024, 8, 1), date(2025, 8, 1))

# AQE skew thresholds scaled down for test data. Skew join optimization is not forced when it would add a shuffle.
SKEW_JOIN_TEST_SETTINGS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def get_untruncated_plan(spark, df) -> str:
    with session_settings(
        spark,
        {
            "spark.sql.maxMetadataStringLength": "5000",
            "spark.sql.debug.maxToStringFields": "500",
        },
    ):
        return get_physical_plan(df)


@pytest.mark.parametrize("name", REPORTS)
def test_reports_push_down_time_filter_and_do_not_force_broadcast(
    spark, sample_data, as_if_large, name
):
    plan = get_untruncated_plan(
        spark, REPORTS[name](SourceTables(spark, sample_data), YEAR_WINDOW)
    )
    assert re.search(
        r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(\w+_date,2024-08-01", plan
    )
    assert not re.search("Cartesian|NestedLoop|Python|BroadcastExchange", plan)


def test_partitioned_source_prunes_partitions_outside_window(spark, make_data, out):
    timestamps = [
        "2025-01-01 23:59",
        "2025-01-02",
        "2025-01-03 23:59",
        "2025-01-04",
        None,
    ]
    data = make_data(inv_material_txns=movements("transaction_date", *zip(timestamps)))
    assert partition_source_by_day(spark, data, output=str(out)).count() == len(
        timestamps
    )
    source = table_sources(SourceTables(spark, str(out)))["inv_material_txns"]
    df = source(
        "transaction_date", TimeWindow.half_open(date(2025, 1, 2), date(2025, 1, 4))
    )

    # Now that the schema has been validated, corrupt the adjacent partitions so that scanning either would fail.
    adjacent_files = list(out.glob("inv_material_txns.parquet/*=2025-01-0[14]/part-*"))
    for file in adjacent_files:
        file.write_text("no Parquet")
    assert len(adjacent_files) == 2 and "transaction_date_day" not in df.columns
    assert_same_rows(collect_tuples(df, "transaction_id"), [(2,), (3,)])


@pytest.mark.parametrize("job", [rolling_refresh_late_rows, item_usage_forecast])
def test_jobs_on_recent_movements_prune_older_partitions(spark, make_data, out, job):
    issue_fields = {
        "inventory_item_id": 1,
        "organization_id": 1,
        "transaction_quantity": -1,
    }
    rows = movements(
        "transaction_date",
        ("2020-01-01",),
        ("2020-01-02",),
        ("2025-07-01",),
        **issue_fields,
    )
    partition_source_by_day(spark, make_data(inv_material_txns=rows), output=str(out))
    # Spark infers the schema from the first partition. Corrupt the second so that scanning it would fail.
    (file,) = out.glob("inv_material_txns.parquet/*=2020-01-02/part-*")
    file.write_text("no Parquet")
    assert len(job(spark, str(out)).collect()) == 1


def test_pick_slip_aggregation_excludes_order_number_lists(spark, sample_data):
    plan = get_untruncated_plan(
        spark,
        REPORTS["pick_slip_orders"](SourceTables(spark, sample_data), YEAR_WINDOW),
    )
    slip_aggregates = re.findall(
        r"Aggregate\(keys=\[pick_slip_number.*functions=\[(.*?)\]", plan
    )
    assert slip_aggregates and not any(
        "number" in functions for functions in slip_aggregates
    )


def test_time_filter_is_pushed_down_for_timestamp_ltz_column(spark, make_data, out):
    timestamps = [
        "2024-07-31 23:59:59",
        "2024-08-01",
        "2025-08-01",
        "2025-08-01 00:00:01",
    ]
    tables = SourceTables(
        spark,
        make_data(inv_material_txns=movements("transaction_date", *zip(timestamps))),
    )
    utc_ts = concat(col("transaction_date").cast("string"), lit("Z")).cast("timestamp")
    tables["inv_material_txns"].withColumn("transaction_date", utc_ts).write.parquet(
        f"{out}/inv_material_txns.parquet"
    )
    filtered_df = read_table_in_window(
        SourceTables(spark, str(out)),
        "inv_material_txns",
        "transaction_date",
        YEAR_WINDOW,
    )
    assert "GreaterThanOrEqual(transaction_date" in get_untruncated_plan(
        spark, filtered_df
    )
    assert_same_rows(
        collect_tuples(filtered_df, "transaction_date"),
        [(at(ts),) for ts in timestamps[1:3]],
    )


def test_early_completion_report_scans_four_movement_columns_once(spark, sample_data):
    plan = get_untruncated_plan(
        spark,
        REPORTS["completion_before_issue"](
            SourceTables(spark, sample_data), YEAR_WINDOW
        ),
    )
    (read_schema,) = re.findall(
        r"inv_material_txns\.parquet.*ReadSchema: struct<(.*)>", plan
    )
    assert read_schema.count(":") == 4


@pytest.mark.parametrize("job", [report_payload_cells, report_schema_inference])
def test_payloads_are_decoded_once_and_never_shuffled(
    spark, sample_data, as_if_large, job
):
    plan = get_untruncated_plan(spark, job(spark, sample_data))
    assert plan.count("unbase64") == 1 and "Python" not in plan
    assert "Exchange" not in plan.partition("Generate")[2]


@pytest.mark.parametrize("on_one_day, shuffles", [(0, 2), (400, 3)])
def test_daily_balances_avoid_extra_shuffle_unless_skewed(
    spark, make_data, on_one_day, shuffles
):
    items = [(max(n, on_one_day),) for n in range(2_000)]
    common_fields = {
        "organization_id": 1,
        "transaction_date": "2025-01-01",
        "transaction_quantity": 1,
    }
    tables = SourceTables(
        spark,
        make_data(
            inv_material_txns=movements("inventory_item_id", *items, **common_fields)
        ),
    )
    assert (
        get_untruncated_plan(
            spark, compute_daily_balances(tables["inv_material_txns"])
        ).count("Exchange")
        == shuffles
    )


def test_skewed_work_order_key_is_split_across_tasks(spark, sample_data, as_if_large):
    tables = dict(SourceTables(spark, sample_data))
    history_df = tables["wie_wo_status_history"]
    hot_key = when(
        F.hash("status_change_date") % 3 == 0, history_df.first().work_order_id
    )
    skewed_df = history_df.withColumn(
        "work_order_id", coalesce(hot_key, "work_order_id")
    )
    tables["wie_wo_status_history"] = skewed_df.repartition(8)
    with session_settings(spark, SKEW_JOIN_TEST_SETTINGS):
        report_df = close_history_rows(tables, YEAR_WINDOW)
        report_df.collect()
    assert re.search(r"Join\(skew=true\) \[work_order_id", get_physical_plan(report_df))


def test_sales_orders_join_last_and_hot_keys_are_split_without_an_extra_shuffle(
    spark, sample_data, as_if_large
):
    tables = dict(SourceTables(spark, sample_data))
    item_keys = ["inventory_item_id", "inventory_organization_id"]
    for name, keys in {
        "doo_lines_all": ["header_id"],
        "doo_fulfill_lines_all": item_keys,
    }.items():
        hot_keys = {
            key: when(xxhash64("line_id", lit(name)) % 2 == 0, 1).otherwise(col(key))
            for key in keys
        }
        tables[name] = tables[name].withColumns(hot_keys)
    with session_settings(
        spark,
        {
            **SKEW_JOIN_TEST_SETTINGS,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        report_df = open_sales_rows(tables, YEAR_WINDOW)
        report_df.collect()
    plan = get_physical_plan(report_df).partition("Initial Plan")[0]
    assert (
        re.findall(r"Join\(skew=true\) \[(header_id|inventory_item_id)", plan)[0]
        == "header_id"
    )
    assert re.search(
        r"Join\(skew=true\) \[inventory_item_id\S+ inventory_organization_id", plan
    )
    assert "RoundRobinPartitioning" not in plan


def test_join_to_aggregate_uses_skew_join_only_when_prepared(spark, as_if_large):
    facts_df = spark.range(30_000, numPartitions=8).withColumn(
        "k", when(col("id") % 3 == 0, 0).otherwise(col("id"))
    )
    counts_df = facts_df.groupBy("k").count()
    with session_settings(spark, SKEW_JOIN_TEST_SETTINGS):
        joined_dfs = [
            facts_df.join(right_df, "k")
            for right_df in (counts_df, prepare_for_skew_join(counts_df))
        ]
        assert [len(df.collect()) for df in joined_dfs] == [30_000] * 2
    assert ["skew=true" in get_physical_plan(df) for df in joined_dfs] == [False, True]


@pytest.mark.parametrize("columns", [["name", "id"], ["name"]])
def test_sort_distributes_equal_keys_and_duplicate_rows_across_partitions(
    spark, columns
):
    df = (
        spark.range(8_000, numPartitions=32)
        .withColumn("name", col("id") < 7_000)
        .select(columns)
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_ids = [
            pid
            for (pid,) in collect_tuples(
                sort_and_format(df, ["name"]).select(spark_partition_id())
            )
        ]
    assert max(map(partition_ids.count, set(partition_ids))) < 2_000


@pytest.mark.parametrize(
    "rows, matches, pairs_per_tile", [(1, 8_000, 1_000), (5_000, 5_000, 1_000_000)]
)
def test_join_many_distributes_hot_key_duplicates_from_one_file_across_tasks(
    spark, out, rows, matches, pairs_per_tile
):
    spark.range(matches, numPartitions=1).selectExpr(
        "0L AS k", "'same' AS v", "id AS unused"
    ).write.parquet(str(out))
    left_df = spark.range(rows + 1, numPartitions=1).selectExpr(f"id DIV {rows} AS k")
    joined_df = join_many(
        left_df, spark.read.parquet(str(out)), ["k"], "left", pairs_per_tile
    )
    partition_counts_df = (
        joined_df.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    row_counts = [count for _, count in partition_counts_df.collect()]
    assert (
        sum(row_counts) == rows * matches + 1
        and max(row_counts) <= rows * matches / 2 + 1
    )
    assert "unused" not in get_physical_plan(partition_counts_df)
