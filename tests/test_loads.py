import json
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from dockledger.loads.drift import repair_drifted_days
from dockledger.loads.drills import (
    backfill_with_restart,
    purchase_order_upsert,
    rolling_refresh_changed_rows,
    rolling_refresh_late_rows,
)
from dockledger.loads.extract_changes import sales_extract_changes
from dockledger.loads.extract_runs import apply_transfer_extracts
from dockledger.loads.purchase_lines import merge_purchase_extracts
from dockledger.loads.scheduled import registry_load_all, reports_load_all
from dockledger.loads.single_table import load_table, load_table_by_key, create_loader
from dockledger.loads.slices import REPORTS, table_sources
from dockledger.plans.registry import REGISTRY_SCHEMA, ControlTable, create_registry
from dockledger.plans.windows import LoadPolicy, plan_windows
from dockledger.reports.duckdb_sql import VENDOR_RETURNS
from dockledger.session import create_local_df
from dockledger.sources.catalog import SourceTables
from tests.support import (
    assert_same_rows,
    at,
    database,
    movements,
    table,
    collect_tuples,
)

TODAY = date(2024, 3, 31)
ROLLING_WINDOW = ("rolling", date(2024, 3, 1), date(2024, 4, 1))
INVALID_WINDOW = ("invalid", None, None)


def entry(target_table: str | None = "orders", **overrides) -> dict:
    return {
        "target_table": target_table,
        "source": "wie_work_orders_b",
        "is_active": True,
        "date_column": "creation_date",
        **overrides,
    }


def test_plan_windows(spark):
    cases = [
        (entry(cursor_date="2024-03-01"), ROLLING_WINDOW),
        (entry(cursor_date="2030-01-01"), ROLLING_WINDOW),
        (
            entry(cursor_date="2024-02-29", lookback_days="junk"),
            ("catch_up", date(2024, 2, 29), date(2024, 3, 14)),
        ),
        (
            entry(cursor_date="", lookback_days=31.0),
            ("catch_up", date(2024, 2, 29), date(2024, 3, 14)),
        ),
        *(
            (entry(lookback_days=days), ROLLING_WINDOW)
            for days in (None, 0, 30, -5, -(10**15))
        ),
        *((entry(lookback_days=days), INVALID_WINDOW) for days in (1.5, "30", True)),
        (entry(lookback_days=10**15), ("catch_up", date.min, date(1, 1, 15))),
        *(
            (entry(cursor_date=cursor), INVALID_WINDOW)
            for cursor in ("2024-02-30", "2024-2-1", 20240201)
        ),
        (entry(date_column="", cursor_date="junk"), ("snapshot", None, None)),
    ]
    plan_df = plan_windows(
        create_registry(spark, [config for config, _ in cases]), TODAY
    )
    assert collect_tuples(plan_df, "load_mode", "window_start", "window_end") == [
        expected for _, expected in cases
    ]


def test_active_entry_requires_json_object_with_boolean_true(spark):
    configs = [
        '{"is_active": true}',
        '{"is_active": "true"}',
        '{"is_active": 1}',
        "{}",
        '[{"is_active": true}]',
    ]
    registry_df = create_local_df(
        spark,
        enumerate(
            [*configs, '{"is_active": true', '{"is_active": true, "x": }', "", None]
        ),
        REGISTRY_SCHEMA,
    )
    assert collect_tuples(
        plan_windows(registry_df, TODAY).filter("is_active"), "record_id"
    ) == [(0,)]


def test_overlap_shifts_catch_up_window_earlier(spark):
    plan_df = plan_windows(
        create_registry(spark, [entry(cursor_date="2024-01-10")]),
        TODAY,
        LoadPolicy(overlap_days=2),
    )
    assert collect_tuples(plan_df, "window_start", "window_end") == [
        (date(2024, 1, 8), date(2024, 1, 22))
    ]
    with pytest.raises(ValueError, match="overlap"):
        LoadPolicy(overlap_days=14)


@pytest.fixture
def daily_orders(make_data):
    """Create one order per day for the 61 days ending on TODAY, plus one with a null creation date."""
    rows = [(n, f"{TODAY - timedelta(days=n)} 23:59:59") for n in range(61)]
    return make_data(
        wie_work_orders_b=table("work_order_id creation_date", *rows, (99, None))
    )


def test_scheduled_runs_resume_from_saved_registry(spark, daily_orders, tmp_path, out):
    paused_entry = entry("paused", is_active=False, cursor_date="2024-01-01")
    entries = [
        entry(cursor_date="2024-02-01", note="kept"),
        entry(date_column=None),
        entry("../escape", cursor_date="2020-01-01"),
        entry("text_column", date_column="uom_code", cursor_date="2024-02-01"),
        entry(None),
        paused_entry,
    ]
    (tmp_path / "registry.json").write_text(json.dumps(entries, indent=2))

    def run_loads(**options) -> list[tuple]:
        summary_df = registry_load_all(
            spark, daily_orders, today=TODAY, output=str(out), **options
        )
        return collect_tuples(
            summary_df.orderBy("record_id"), "outcome", "row_count", "cursor_date"
        )

    failures = [("failed", None, "2024-02-01"), ("failed", None, None)]
    first_run = run_loads(registry=str(tmp_path / "registry.json"))
    assert first_run == [
        ("loaded", 14, "2024-02-15"),
        ("loaded", 62, None),
        ("empty", 0, "2020-01-15"),
        *failures,
    ]
    assert run_loads() == [
        ("loaded", 28, "2024-02-29"),
        ("loaded", 62, None),
        ("empty", 0, "2020-01-29"),
        *failures,
    ]

    saved_entries = [
        json.loads(text)
        for _, text in sorted(
            collect_tuples(ControlTable(spark, f"{out}/registry").read())
        )
    ]
    assert (
        saved_entries[0] == entry(cursor_date="2024-02-29", note="kept")
        and saved_entries[-1] == paused_entry
    )
    assert sorted(path.name for path in out.iterdir()) == ["registry", "tables"]


def test_catch_up_then_rolling_load_matches_full_load(spark, daily_orders, out):
    registry_df = create_registry(spark, [entry(lookback_days=60)])
    summary_df = registry_load_all(
        spark,
        daily_orders,
        registry=registry_df,
        today=TODAY,
        until_current=True,
        output=str(out),
    )
    assert collect_tuples(summary_df, "load_mode", "cursor_date") == [
        ("rolling", "2024-03-13")
    ]
    assert_same_rows(
        collect_tuples(spark.read.parquet(f"{out}/tables/orders"), "work_order_id"),
        [(str(n),) for n in range(61)],
    )


def test_failed_write_does_not_advance_cursor(spark, daily_orders, out):
    orders_df = SourceTables(spark, daily_orders)["wie_work_orders_b"]
    failing_sources = table_sources(
        {
            "wie_work_orders_b": orders_df.withColumn(
                "uom_code", raise_error("lost").cast("string")
            )
        }
    )
    loader = create_loader(
        spark,
        str(out),
        failing_sources,
        "wie_work_orders_b",
        "creation_date",
        date(2024, 2, 1),
    )
    (result,) = loader.run(TODAY)
    assert result.outcome == "failed" and loader.plan(TODAY) == [result.load]


def test_incomplete_save_keeps_previous_registry_version_current(spark, out):
    control_table = ControlTable(spark, str(out))
    control_table.save(create_local_df(spark, [(1, "first")], REGISTRY_SCHEMA))
    (out / "version=2" / "_temporary").mkdir(parents=True)
    assert collect_tuples(control_table.read()) == [(1, "first")]
    control_table.update({1: "second"})
    assert collect_tuples(control_table.read()) == [(1, "second")]


def test_reports_can_be_registered_as_sources(spark, sample_data):
    entries = [
        entry("returns", source="vendor_returns", cursor_date="2025-03-01"),
        entry("early", source="completion_before_issue", date_column=None),
        entry("early_by_day", source="completion_before_issue"),
    ]
    summary_rows = sorted(
        registry_load_all(
            spark,
            sample_data,
            registry=create_registry(spark, entries),
            with_reports=True,
        ).collect()
    )
    expected_sql = f"FROM ({VENDOR_RETURNS}) WHERE transaction_date BETWEEN '2025-03-01' AND '2025-03-15'"
    assert [row.outcome for row in summary_rows] == ["loaded", "loaded", "failed"]
    assert summary_rows[0].row_count == len(database(sample_data).sql(expected_sql))


def test_sql_files_can_be_registered_as_sources(spark, daily_orders, tmp_path, out):
    (tmp_path / "by_day.sql").write_text(
        "SELECT DATE(creation_date) AS `Made On`, 1.50 AS Qty, 'nan' AS QTY, :end AS load_day FROM wie_work_orders_b"
    )
    (tmp_path / "total.sql").write_text(
        "SELECT count(*) AS n FROM wie_work_orders_b WHERE creation_date >= :start;\n"
    )
    entries = [
        entry("by_day", source="by_day", date_column="Made On"),
        entry("total", source="total", date_column=""),
    ]
    options = {
        "registry": create_registry(spark, entries),
        "statements": str(tmp_path),
        "today": TODAY,
    }
    registry_load_all(spark, daily_orders, **options, output=str(out))

    by_day_df = spark.read.parquet(f"{out}/tables/by_day").filter(
        "made_on = string(load_day)"
    )
    assert (
        collect_tuples(by_day_df, "qty", "qty_1", "load_day_1")
        == [("1.5", None, "2024-04-01 00:00:00")] * 31
    )
    assert collect_tuples(spark.read.parquet(f"{out}/tables/total"), "n") == [("61",)]


def test_all_reports_load_without_gaps_after_outage(spark, sample_data, out):
    for today in (date(2025, 5, 1), date(2025, 8, 1)):
        summary_df = reports_load_all(spark, sample_data, today=today, output=str(out))
    assert dict(collect_tuples(summary_df, "target_table", "outcome")) == dict.fromkeys(
        REPORTS, "loaded"
    )
    returns_df = spark.read.parquet(f"{out}/loaded_reports/tables/vendor_returns")
    expected_sql = f"SELECT transaction_date, transaction_date::DATE AS day FROM ({VENDOR_RETURNS})"
    assert_same_rows(
        collect_tuples(
            returns_df.filter("transaction_date <= '2025-07-31 00:00:00'"),
            "transaction_date",
            "load_day",
        ),
        database(sample_data)
        .sql(expected_sql)
        .filter("day >= '2025-04-01'")
        .fetchall(),
    )


def test_report_reload_removes_late_closed_lines_and_deduplicates_updated_items(
    spark, make_data, out
):
    def load_and_collect(today: date, line_status: str) -> list[list[tuple]]:
        data_dir = make_data(
            doo_headers_all=table(
                "header_id status_code creation_date", (1, "OPEN", "2024-03-01")
            ),
            doo_headers_eff_b=table("header_id context_code", (1, "Global")),
            doo_lines_all=table("line_id header_id", (1, 1)),
            doo_fulfill_lines_all=table("line_id status_code", (1, "ANY")),
            doo_statuses_b=table("status_id status_code", (1, "ANY")),
            doo_statuses_tl=table(
                "status_id language display_name", (1, "US", line_status)
            ),
            egp_system_items=table(
                "inventory_item_id organization_id item_catalog_group_id primary_uom_code last_update_date",
                (7, 1, 9, "EA", str(today)),
            ),
            egp_item_classes_vl=table("item_class_id", (9,)),
            inv_units_of_measure_vl=table("uom_code", ("EA",)),
            inv_organization_definitions_v=table("organization_id", (1,)),
        )
        reports_load_all(spark, data_dir, today=today, lookback_days=0, output=str(out))
        column_by_report = {
            "open_sales_order_lines": "line_status",
            "item_master": "load_day",
        }
        return [
            collect_tuples(
                spark.read.parquet(f"{out}/loaded_reports/tables/{name}"),
                column_by_report[name],
            )
            for name in column_by_report
        ]

    assert load_and_collect(date(2024, 3, 1), "Open") == [
        [("Open",)],
        [(date(2024, 3, 1),)],
    ]
    assert load_and_collect(date(2024, 4, 10), "Closed") == [[], [(date(2024, 4, 10),)]]


@pytest.fixture
def march_orders(make_data):
    def create_orders(*rows: tuple) -> str:
        march_rows = [(f"2024-03-{day:02}", *values) for day, *values in rows]
        row_before_window = ("2024-02-29", "never due", None)
        return make_data(
            wie_work_orders_b=table(
                "creation_date work_order_number uom_code",
                *march_rows,
                row_before_window,
            )
        )

    return create_orders


@pytest.fixture
def drift(spark, out):
    def run_drift_repair(data_dir: str, **options) -> list[tuple]:
        drift_df = repair_drifted_days(spark, data_dir, loaded=str(out), **options)
        return collect_tuples(
            drift_df.select(F.day("load_day"), "stored_rows", "source_rows", "repaired")
        )

    return run_drift_repair


def test_drifted_days_are_detected_and_reloaded_including_window_boundaries(
    spark, march_orders, drift, out
):
    unchanged_row = (10, "same", None)
    initial_dir = march_orders(
        unchanged_row, (11, "deleted", None), (13, "moves to the next column", None)
    )
    registry_load_all(
        spark,
        initial_dir,
        registry=create_registry(spark, [entry()]),
        today=TODAY,
        output=str(out),
    )
    assert drift(march_orders()) == [
        (10, 1, 0, False),
        (11, 1, 0, False),
        (13, 1, 0, False),
    ]

    late_rows = [(day, "entered late", None) for day in (1, 12, 31)]
    updated_dir = march_orders(
        unchanged_row, *late_rows, (13, None, "moves to the next column")
    )
    expected_drift = [(1, 0, 1), (11, 1, 0), (12, 0, 1), (13, 1, 1), (31, 0, 1)]
    assert drift(updated_dir, repair=False) == [(*row, False) for row in expected_drift]
    assert drift(updated_dir) == [(*row, True) for row in expected_drift]
    assert drift(updated_dir) == []
    assert (
        collect_tuples(spark.read.parquet(f"{out}/tables/orders"), "window_start")
        == [(date(2024, 3, 1),)] * 5
    )


def test_empty_load_can_be_repaired(spark, march_orders, drift, out):
    registry_load_all(
        spark,
        march_orders(),
        registry=create_registry(spark, [entry()]),
        today=TODAY,
        output=str(out),
    )
    assert drift(march_orders((5, "entered late", None))) == [(5, 0, 1, True)]


def test_keyed_registry_entry_replaces_row_in_older_partition(spark, make_data, out):
    registry_df = create_registry(spark, [entry(key_columns=["WORK_ORDER_ID"])])
    for today in (date(2024, 1, 1), TODAY):
        data_dir = make_data(
            wie_work_orders_b=table(
                "work_order_id creation_date", (1, str(today)), (2, "2024-01-01")
            )
        )
        registry_load_all(
            spark, data_dir, registry=registry_df, today=today, output=str(out)
        )
    stored_rows = collect_tuples(
        spark.read.parquet(f"{out}/tables/orders"), "work_order_id", "load_day"
    )
    assert_same_rows(stored_rows, [("1", TODAY), ("2", date(2024, 1, 1))])


def test_keyed_load_reads_only_its_window_and_deduplicates_by_key(
    spark, make_data, out
):
    def load_and_collect(today: date, *items: tuple, **options) -> list[tuple]:
        data_dir = make_data(
            egp_system_items=table(
                "inventory_item_id last_update_date description", *items
            )
        )
        options |= {
            "source": "egp_system_items",
            "key_columns": ["inventory_item_id"],
            "output": str(out),
        }
        target_df = load_table_by_key(spark, data_dir, today=today, **options)
        return collect_tuples(
            target_df, "inventory_item_id", "description", "loaded_on"
        )

    first_load_date = date(2024, 3, 10)
    initial_rows = [
        (1, "2020-01-01", "updated"),
        (2, "2020-01-01", "deleted unnoticed"),
        (3, "2021-01-01", "updated too"),
    ]
    load_and_collect(
        first_load_date,
        *initial_rows,
        (4, "2024-03-01", "deleted in the window"),
        (5, None, "never loaded"),
        since=date.min,
    )
    updated_rows = [
        (1, "2024-03-31 23:59", None),
        (3, "2024-03-20", "listed twice"),
        (3, "2024-03-21", "newest"),
    ]
    expected = [
        ("1", None, TODAY),
        ("2", "deleted unnoticed", first_load_date),
        ("3", "newest", TODAY),
    ]
    for source_rows in (updated_rows, updated_rows, []):
        assert_same_rows(load_and_collect(TODAY, *source_rows), expected)


def test_table_without_date_column_loads_as_cleansed_snapshot(spark, make_data, out):
    columns = (
        "inventory_item_id description item_number qty_rcv_tolerance creation_date"
    )
    items = table(columns, (2**62, "\u00a0", " nan", "2.50", "2025-01-02 03:04:05.6"))
    for source_rows in (items, items, []):
        target_df = load_table(
            spark,
            make_data(egp_system_items=source_rows),
            source="egp_system_items",
            output=str(out),
        )
        assert collect_tuples(target_df, *columns.split()) == [
            (str(2**62), None, " nan", "2.5", "2025-01-02 03:04:05.600000")
        ]


def test_restarted_backfill_has_no_gaps_or_duplicates(spark, make_data):
    timestamps = [
        "2025-03-31 23:59",
        "2025-04-29",
        "2025-04-29",
        "2025-07-01",
        "2025-07-02",
        "2025-08-02",
        None,
    ]
    data_dir = make_data(
        wie_wo_status_history=table(
            "status_change_date", *zip(timestamps), work_order_id=1
        )
    )
    assert_same_rows(
        backfill_with_restart(spark, data_dir),
        [
            (date(2025, 4, 29), date(2025, 4, 29), 2, 1),
            (date(2025, 7, 1), date(2025, 6, 24), 1, 1),
            (date(2025, 7, 2), date(2025, 7, 2), 1, 1),
        ],
    )


def test_rolling_refresh_misses_movements_arriving_after_last_covering_run(
    spark, make_data
):
    arrivals = [(None, 1), ("2025-07-04 23:59", 2), ("2025-07-05", 4)]
    rows = movements(
        "creation_date transaction_quantity", *arrivals, transaction_date="2025-06-04"
    )
    assert collect_tuples(
        rolling_refresh_late_rows(spark, make_data(inv_material_txns=rows))
    ) == [(date(2025, 6, 4), date(2025, 7, 4), 2, 3, 1)]


@pytest.mark.parametrize("job", [apply_transfer_extracts, rolling_refresh_changed_rows])
def test_later_run_replaces_changed_lines_and_removes_deleted_lines(
    spark, make_data, job
):
    extracts = table(
        "extracted_at order_date to_number",
        ("2025-01-31", "2025-01-01", "outside later windows"),
        ("2025-01-31", "2025-01-20", "deleted"),
        ("2025-01-31", "2025-01-21", "changed"),
        ("2025-02-14 01:00", "2025-02-10", "superseded the same day"),
        ("2025-02-14 09:00", "2025-01-21", "current"),
        ("2025-02-14 09:00", "2025-01-21", "current"),
        ("2025-02-14 09:00", "2025-01-14", "too old for its run"),
        ("2025-02-15", "TBD", "an empty slice"),
        report="inbound_transfers",
    )
    target_df = job(spark, make_data(report_extracts=extracts))
    assert_same_rows(
        collect_tuples(target_df, "to_number"),
        [("outside later windows",), ("current",), ("current",)],
    )


@pytest.mark.parametrize("job", [merge_purchase_extracts, purchase_order_upsert])
def test_upsert_keeps_latest_version_regardless_of_replays(spark, make_data, out, job):
    extracts = table(
        "extracted_at po_line_id line_status",
        ("2025-01-01", "12", "old"),
        ("2025-01-01", "13", "only in the first run"),
        ("2025-02-01", "12.0", "newer"),
        ("2025-02-01", "007", "code"),
        ("2025-03-01", "1.2E1", "tied"),
        ("2025-03-01", "12", None),
        ("2025-03-01", "", "no id"),
        ("2025-03-01", None, "no id"),
        report="purchase_orders",
    )
    merged_df = job(spark, make_data(report_extracts=extracts), output=str(out))
    assert_same_rows(
        collect_tuples(merged_df, "po_line_id", "first_extracted_at", "line_status"),
        [
            ("12", at("2025-01-01"), None),
            ("13", at("2025-01-01"), "only in the first run"),
            ("007", at("2025-02-01"), "code"),
        ],
    )
    assert (
        collect_tuples(
            spark.read.parquet(f"{out}/quarantine/purchase_order_lines"), "line_status"
        )
        == [("no id",)] * 2
    )


def test_change_detection_compares_consecutive_runs(spark, make_data):
    extracts = table(
        "extracted_at order_number quantity",
        ("2025-01-01", "1", "5"),
        ("2025-01-02", "1.0", "5.0"),
        ("2025-01-03", "1", "6"),
        ("2025-01-03", "1", None),
        ("2025-01-04", None, "ignored, but still a run"),
        ("2025-01-05", "1", None),
        report="sales_orders",
        line_number="1",
    )
    changes_df = sales_extract_changes(spark, make_data(report_extracts=extracts))
    assert_same_rows(
        changes_df.select(
            F.day("extracted_at"), "change_kind", "old_quantity", "new_quantity"
        ),
        [
            (1, "added", None, "5"),
            (3, "changed", "5", None),
            (4, "gone", None, None),
            (5, "added", None, None),
        ],
    )
