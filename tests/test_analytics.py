from collections import defaultdict
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, when

from dockledger.analytics.approvals import (
    approval_backlog_by_assignee,
    approx_approval_wait_percentiles,
)
from dockledger.analytics.fifo import match_issues_to_receipts
from dockledger.analytics.inventory import (
    approx_active_items,
    find_frequent_items,
    item_abc_classes,
    stock_daily_balance,
)
from dockledger.analytics.logistics import in_transit_by_lane, pick_wave_clusters
from dockledger.analytics.manufacturing import (
    component_where_used,
    open_work_order_aging,
    work_order_status_periods,
    work_orders_at_month_end,
)
from dockledger.analytics.material_usage import work_order_material_variance
from dockledger.analytics.procurement import (
    purchase_match_exceptions,
    purchase_spend_rollup,
    supplier_return_rates,
)
from dockledger.analytics.sales import on_time_shipping, sales_backlog_aging
from dockledger.marts.duckdb_sql import MART_APPROVAL_AGING
from dockledger.sources.catalog import SourceTables
from tests.support import (
    assert_same_rows,
    at,
    get_data_folder,
    database,
    movements,
    table,
    collect_tuples,
)

# Noon in the local time zone, which is 05:00 UTC.
NOON = at("2025-08-01 12:00")

ISSUE, RETURN, TRIAL = 1, 2, 3
MOVEMENT_TYPES = table(
    "transaction_type_id transaction_type_name",
    (ISSUE, "Backflush Material Issue"),
    (RETURN, "Material Return"),
    (TRIAL, "Trial material issue"),
)


def test_negative_balance_is_flagged_once_until_it_recovers(spark, make_data):
    quantities = ["-0.0000000001", -1, "1.0000000001", -1]
    rows = [(f"2025-01-0{day}", quantity) for day, quantity in enumerate(quantities, 1)]
    data = make_data(
        inv_material_txns=movements(
            "transaction_date transaction_quantity",
            *rows,
            inventory_item_id=1,
            organization_id=1,
        )
    )
    balances_df = stock_daily_balance(spark, data).orderBy("movement_day")
    assert collect_tuples(balances_df, "balance", "turned_negative") == [
        (Decimal("-0.0000000001"), True),
        (Decimal("-1.0000000001"), False),
        (0, False),
        (-1, True),
    ]


@pytest.mark.parametrize("other_items", [0, 10_000])
def test_daily_balance_drops_duplicate_and_incomplete_movements(
    spark, make_data, other_items
):
    columns = "transaction_id inventory_item_id organization_id transaction_date transaction_quantity"
    busy_day = [(n, 1, 1, "2025-01-01 23:59", 2 if n % 2 else -3) for n in range(200)]
    duplicate_ids = [
        (200, 1, 1, "2025-01-02 08:00", 50),
        (200, 1, 1, "2025-01-02 09:00", 50),
    ]
    edge_cases = [(None, 1, 1, "2025-01-03", -1), (201, 1, 2, "2025-01-03", 0)]
    incomplete = [
        (202, None, 1, "2025-01-04", 1),
        (203, 1, None, "2025-01-04", 1),
        (204, 1, 1, None, 1),
    ]
    rows = [
        *busy_day,
        *duplicate_ids,
        *edge_cases,
        *incomplete,
        (205, 1, 1, "2025-01-04", None),
    ]
    rows += [(1000 + item, item, 3, "2025-01-01", 1) for item in range(other_items)]
    assert_same_rows(
        stock_daily_balance(
            spark, make_data(inv_material_txns=table(columns, *rows, *rows))
        ),
        [
            (1, 1, date(2025, 1, 1), 200, 300, -100, True),
            (1, 1, date(2025, 1, 2), 100, 0, 0, False),
            (1, 1, date(2025, 1, 3), 0, 1, -1, True),
            (1, 2, date(2025, 1, 3), 0, 0, 0, False),
            *(
                (item, 3, date(2025, 1, 1), 1, 0, 1, False)
                for item in range(other_items)
            ),
        ],
    )
    assert stock_daily_balance(spark, make_data()).count() == 0


def test_abc_class_upper_bounds_are_inclusive(spark, make_data):
    issues = [(1,)] * 16 + [(2,)] * 3 + [(3,)]
    data = make_data(
        inv_material_txns=movements(
            "inventory_item_id", *issues, transaction_quantity=-1
        )
    )
    assert_same_rows(
        item_abc_classes(spark, data),
        [(1, 16, 1, 0.8, "A"), (2, 3, 2, 0.95, "B"), (3, 1, 3, 1.0, "C")],
    )


@pytest.fixture
def tied_history(make_data):
    events = table(
        "status_change_date old_status_id new_status_id",
        ("2020-01-01", None, 1),
        ("2025-07-01", 1, 3),
        ("2025-07-01", 1, 3),
        ("2025-07-01", 1, None),
        ("2025-08-01", 3, 4),
        (None, 4, 5),
        work_order_id=1,
    )
    return make_data(
        wie_wo_status_history=events, wie_work_orders_b=[{"work_order_id": 1}]
    )


def test_tied_events_produce_zero_length_periods(spark, tied_history):
    assert_same_rows(
        collect_tuples(
            work_order_status_periods(spark, tied_history),
            "period_no",
            "status_id",
            "hours",
            "chain_break",
        ),
        [
            (1, 1, 48192.0, False),
            (2, None, 0.0, False),
            (3, 3, 744.0, True),
            (4, 4, None, False),
        ],
    )


def test_status_is_forward_filled_until_month_of_next_event(spark, tied_history):
    month_end_df = work_orders_at_month_end(
        spark, tied_history, today=NOON.date(), months=3
    )
    assert_same_rows(
        collect_tuples(month_end_df, "month_start", "status_id", "carried_count"),
        [(date(2025, 5, 1), 1, 1), (date(2025, 6, 1), 1, 1), (date(2025, 7, 1), 3, 0)],
    )


def test_orders_sharing_batches_form_connected_components(spark, make_data):
    deliveries = table(
        "source_header_id batch_id",
        (3, 1),
        (2, 1),
        (2, 2),
        (1, 2),
        (1, 2),
        (3, 9),
        (4, 3),
        (5, None),
        (None, 3),
    )
    assert_same_rows(
        pick_wave_clusters(spark, make_data(wsh_delivery_details=deliveries)),
        [(1, 1, 3, 3), (2, 1, 3, 3), (3, 1, 3, 3), (4, 4, 1, 1)],
    )


def test_tolerances_are_compared_exactly(spark, make_data):
    lines = table(
        "po_line_id quantity_ordered qty_rcv_tolerance quantity_delivered quantity_billed",
        ("at the limit", "0.1234567", "10", "0.13580237", ""),
        ("just over", "0.1234567", "10", "0.1358023701", None),
        ("both", "1", None, "2", "2.5E0"),
        ("vast", "1E17", "50", "9E17", "0"),
        ("junk", "n/a", None, "2", "3"),
        ("finely billed", "1", None, "1", "1.00000000001"),
        ("vastly billed", "1", None, "1", "1E18"),
        ("at a fine limit", "3", "1E-40", f"3.{'0' * 41}3", None),
        ("over a fine limit", "3", "1E-40", f"3.{'0' * 41}31", None),
        report="purchase_orders",
        extracted_at="2025-01-01",
    )
    assert_same_rows(
        collect_tuples(
            purchase_match_exceptions(spark, make_data(report_extracts=lines)),
            "po_line_id",
            "finding",
        ),
        [
            ("just over", "over_received"),
            ("both", "over_received"),
            ("both", "over_billed"),
            ("vast", "over_received"),
            ("junk", "unreadable"),
            ("finely billed", "over_billed"),
            ("vastly billed", "over_billed"),
            ("over a fine limit", "over_received"),
        ],
    )


def test_approval_backlog_counts_step_once_per_distinct_assignee(spark, make_data):
    steps = table(
        "extracted_at document_number_id assignees action_date",
        ("2025-07-01", "1", "older run", None),
        ("2025-08-01", "2", "ann , ann,Ann,", "junk"),
        ("2025-08-01", "3", " , ", None),
        ("2025-08-01", "4", "acted on since", None),
        ("2025-08-01", "4.0", "acted on since", "01/08/2025 10:00"),
        report="approvals",
    )
    backlog_df = approval_backlog_by_assignee(spark, make_data(report_extracts=steps))
    assert_same_rows(
        collect_tuples(backlog_df, "assignee", "step_count"),
        [("ann", 1), ("Ann", 1), (None, 1)],
    )


def test_approx_distinct_counts_are_within_five_percent(spark):
    folder = get_data_folder("sf0.1")
    exact = database(folder).sql("""
        SELECT organization_id, month_start: date_trunc('month', transaction_date)::DATE, count(*),
            count(DISTINCT inventory_item_id),
            count(DISTINCT transaction_source_id) FILTER (transaction_source_type_id = 5)
        FROM inv_material_txns WHERE organization_id IS NOT NULL AND transaction_date IS NOT NULL
        GROUP BY ROLLUP (organization_id, month_start)""")
    estimates = {
        row[1:3]: row[3:] for row in collect_tuples(approx_active_items(spark, folder))
    }
    assert len(estimates) == len(exact)
    for org_id, month, expected_row_count, *exact_counts in exact.fetchall():
        row_count, *approx_counts = estimates[org_id, month]
        assert row_count == expected_row_count and approx_counts == pytest.approx(
            exact_counts, rel=0.05
        )


def test_finds_frequent_items_interleaved_with_rare_items(spark):
    row_id = col("id")
    item_id = (
        when(row_id % 100 == 0, -1)
        .when(row_id % 250 == 1, -2)
        .when(row_id % 3 == 0, -3)
        .otherwise(row_id)
    )
    df = spark.range(60_100, numPartitions=7).select(
        when(row_id < 60_000, item_id).alias("inventory_item_id")
    )
    assert_same_rows(find_frequent_items(df), [(-1, 600, 60_000), (-3, 19_720, 60_000)])


def test_wait_percentile_rank_error_is_within_one_percent(spark, rough_data):
    steps = database(rough_data).sql(f"""
        SELECT document_type, date_trunc('month', action_date)::DATE, duration_hours FROM ({MART_APPROVAL_AGING})
        QUALIFY 1 = row_number() OVER (
            PARTITION BY document_number_id, running_number ORDER BY extracted_at DESC, record_id DESC)
        ORDER BY duration_hours""")
    waits = defaultdict(list)
    for document_type, month, hours in steps.fetchall():
        if None not in (month, hours):
            waits[document_type, month].append(hours)
    result = collect_tuples(approx_approval_wait_percentiles(spark, rough_data))
    assert {row[:2]: row[2] for row in result} == {
        key: len(hours) for key, hours in waits.items()
    }
    for document_type, month, count, *estimates in result:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = [
                rank
                for rank, hours in enumerate(waits[document_type, month], 1)
                if hours == estimate
            ]
            assert any(
                abs(rank - quantile * count) <= 0.01 * count + 1 for rank in ranks
            )


def test_issues_consume_receipts_in_fifo_order(spark, make_data):
    rows = movements(
        "inventory_item_id transaction_date transaction_quantity",
        (1, "2025-01-01", -2),
        (1, "2025-01-03", 5),
        (1, "2025-01-03", 4),
        (1, "2025-01-10", -3),
        (1, "2025-01-11", "-0.0000000001"),
        (1, "2025-01-12", 0),
        (1, None, -9),
        (2, "2025-01-01", 1),
        (2, "2025-01-02", -3),
        organization_id=1,
    )
    txns_df = SourceTables(spark, make_data(inv_material_txns=rows * 2))[
        "inv_material_txns"
    ]
    assert_same_rows(
        match_issues_to_receipts(txns_df, date(2025, 2, 1), slices=5).drop(
            "inventory_item_id", "organization_id"
        ),
        [
            (2, 1, "issued", 2, -2),
            (2, 4, "issued", 3, 7),
            (3, 5, "issued", Decimal("0.0000000001"), 8),
            (3, None, "on_hand", Decimal("3.9999999999"), 29),
            (8, 9, "issued", 1, 1),
            (None, 9, "short", 2, None),
        ],
    )


def test_usage_is_net_of_returns_and_compared_with_peer_median(spark, make_data):
    rows = movements(
        "transaction_source_id transaction_type_id transaction_quantity",
        (1, ISSUE, -12),
        (1, RETURN, 2),
        (1, TRIAL, -50),
        (2, ISSUE, -20),
        (3, ISSUE, -30),
        (4, ISSUE, -100),
        (5, ISSUE, -5),
        (5, RETURN, 5),
        (6, ISSUE, -7),
        (7, ISSUE, -7),
        inventory_item_id=50,
        transaction_source_type_id=5,
    )
    orders = table(
        "work_order_id inventory_item_id completed_quantity",
        *((n, 9, 10) for n in range(1, 6)),
        (6, 8, 2),
        (7, 8, 0),
    )
    data = make_data(
        inv_material_txns=rows * 2,
        wie_work_orders_b=orders,
        inv_transaction_types_vl=MOVEMENT_TYPES,
    )
    assert_same_rows(
        work_order_material_variance(spark, data).drop("component_id", "product_id"),
        [
            (1, 10, 1.0, 4, 2.5, 0.4),
            (2, 20, 2.0, 4, 2.5, 0.8),
            (3, 30, 3.0, 4, 2.5, 1.2),
            (4, 100, 10.0, 4, 2.5, 4.0),
            (6, 7, 3.5, 1, 3.5, 1.0),
        ],
    )


def test_where_used_handles_rework_cycles(spark, make_data):
    issues = movements(
        "inventory_item_id transaction_source_id transaction_type_id",
        (1, 20, ISSUE),
        (2, 30, ISSUE),
        (3, 20, ISSUE),
        (3, 30, ISSUE),
        (4, 20, TRIAL),
        (5, 99, ISSUE),
        transaction_source_type_id=5,
    )
    orders = table("work_order_id inventory_item_id", (20, 2), (30, 3))
    data = make_data(
        inv_material_txns=issues,
        wie_work_orders_b=orders,
        inv_transaction_types_vl=MOVEMENT_TYPES,
    )
    assert_same_rows(
        component_where_used(spark, data), [(1, 2, 1), (1, 3, 2), (2, 3, 1), (3, 2, 1)]
    )


def test_only_lines_in_transit_can_be_overdue(spark, make_data):
    lines = table(
        "shipped_qty received_qty need_by_date",
        (5, None, "2025-07-31 23:59"),
        (2, None, "2025-08-01"),
        (1, None, None),
        (None, 3, "2020-01-01"),
        status_lookup="CLOSED",
    )
    assert_same_rows(
        in_transit_by_lane(
            spark, make_data(inv_transfer_order_lines=lines), today=NOON.date()
        ),
        [
            (None, None, "In Transit Shipped", 3, 3, 8, 1, at("2025-07-31 23:59")),
            (None, None, "CLOSED", 1, 0, 0, 0, None),
        ],
    )


def test_backlog_age_band_lower_bounds_are_inclusive(spark, make_data):
    due = [
        None,
        "2025-09-01",
        "2025-07-31 05:00:01",
        "2025-07-31 05:00",
        "2025-07-29 05:00",
        "2025-07-02 05:00",
    ]
    lines = table(
        "request_ship_date actual_ship_date",
        *((day, None) for day in due),
        ("2025-01-01", "2025-01-02"),
    )
    data = make_data(
        doo_headers_all=table(
            "header_id order_number status_code creation_date",
            (1, "S1", "OPEN", "2025-01-01"),
        ),
        doo_headers_eff_b=table("header_id context_code", (1, "Global")),
        doo_lines_all=table("line_id header_id", (1, 1)),
        doo_fulfill_lines_all=[
            {"line_id": 1, "status_code": "OPEN", **line} for line in lines
        ],
        doo_statuses_b=table("status_id status_code", (1, "OPEN")),
        doo_statuses_tl=table("status_id language display_name", (1, "US", "Open")),
    )
    assert collect_tuples(sales_backlog_aging(spark, data, as_of=NOON)) == [
        (None, None, 6, 1, 1, 2, 1, 0, 1, 0, 1)
    ]


def test_rolling_on_time_rate_covers_thirty_calendar_days(spark, make_data):
    lines = table(
        "request_ship_date actual_ship_date",
        ("2025-01-01 08:00", "2025-01-01 23:00"),
        ("2025-01-29 23:59", "2025-01-30"),
        ("2025-01-01", "2025-01-31"),
        ("2025-02-15", "2025-01-31"),
        (None, "2025-01-31"),
    )
    assert_same_rows(
        on_time_shipping(spark, make_data(doo_fulfill_lines_all=lines)).drop(
            "fulfill_org_id"
        ),
        [
            (date(2025, 1, 1), 1, 1, 1, 1.0),
            (date(2025, 1, 30), 1, 0, 2, 0.5),
            (date(2025, 1, 31), 2, 1, 3, 1 / 3),
        ],
    )


def test_return_rate_is_null_for_month_without_receipts(spark, make_data):
    transactions = table(
        "transaction_type transaction_date quantity",
        ("RECEIVE", "2025-01-01", 4),
        ("RECEIVE", "2025-01-02", None),
        ("CORRECT", "2025-01-03", 9),
        ("RETURN TO VENDOR", "2025-01-31 23:00", 6),
        ("RETURN TO VENDOR", "2025-02-01", 1),
        vendor_id=1,
    )
    suppliers = table("vendor_id party_id", (1, 8))
    parties = table("party_id party_name", (8, "b"), (8, "B"))
    data = make_data(
        rcv_transactions=transactions, poz_suppliers=suppliers, hz_parties=parties
    )
    assert_same_rows(
        supplier_return_rates(spark, data),
        [
            (1, date(2025, 1, 1), "B", 2, 1, 4, 6, 1.5),
            (1, date(2025, 2, 1), "B", 0, 1, 0, 1, None),
        ],
    )


def test_spend_rollup_deduplicates_lines_and_groups_by_currency(spark, make_data):
    lines = table(
        "extracted_at po_line_id currency_code supplier_name total_line_amount",
        ("2025-01-01", "1", "EUR", "a", "999"),
        ("2025-02-01", "1.0", "EUR", "a", "1.5E1"),
        ("2025-01-01", "2", "EUR", None, "n/a"),
        ("2025-01-01", "3", "USD", "a", "2"),
        report="purchase_orders",
        bu="North",
        po_number="P1",
    )
    assert_same_rows(
        purchase_spend_rollup(spark, make_data(report_extracts=lines)),
        [
            ("supplier", "EUR", "North", "a", 1, 0, 1, 15),
            ("supplier", "EUR", "North", None, 1, 1, 1, 0),
            ("bu", "EUR", "North", None, 2, 1, 1, 15),
            ("currency", "EUR", None, None, 2, 1, 1, 15),
            ("supplier", "USD", "North", "a", 1, 0, 1, 2),
            ("bu", "USD", "North", None, 1, 0, 1, 2),
            ("currency", "USD", None, None, 1, 0, 1, 2),
        ],
    )


def test_open_order_age_uses_last_status_change_or_creation_date(spark, make_data):
    data = make_data(
        wie_work_orders_b=table(
            "work_order_id work_order_status_id",
            (1, 1),
            (2, 1),
            (3, 2),
            creation_date="2025-01-01",
            organization_id=1,
        ),
        wie_wo_status_history=table(
            "work_order_id status_change_date",
            (1, "2025-02-01"),
            (1, "2025-07-31 05:00"),
        ),
        wie_wo_statuses_tl=table(
            "wo_status_id wo_status_name",
            (1, "released "),
            (2, "Closed"),
            language="US",
        ),
    )
    assert_same_rows(
        collect_tuples(
            open_work_order_aging(spark, data, as_of=NOON),
            "status",
            "age_band",
            "order_count",
            "oldest_since",
        ),
        [
            ("RELEASED", "1 Day", 1, at("2025-07-31 05:00")),
            ("RELEASED", "more than 30 Days", 1, at("2025-01-01")),
        ],
    )
