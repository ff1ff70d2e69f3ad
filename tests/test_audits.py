from datetime import date
from decimal import Decimal
from hashlib import sha256

from dockledger.audits.keys import orphan_reference_audit, source_key_audit
from dockledger.audits.master_data import item_setup_gaps, transfer_fan_out_audit
from dockledger.audits.payloads import payload_repeat_audit, report_layout_drift
from dockledger.audits.timing import date_window_reconciliation, late_posting_profile
from dockledger.audits.work_orders import (
    movements_while_closed,
    work_order_audit_rollup,
    work_order_output_reconciliation,
)
from dockledger.sources.schemas import EXTRACT_COLUMNS
from tests.payloads import envelope, responses
from tests.support import assert_same_rows, at, movements, table, collect_tuples


def test_audits_include_empty_tables(spark, make_data):
    data = make_data(
        wie_wo_status_history=table("work_order_id", (1,), (1,), (2,)),
        wie_work_orders_b=[{"work_order_id": 1}],
    )
    assert [row[1:] for row in collect_tuples(source_key_audit(spark, data))] == [
        (0, 0, 0, 0, 0)
    ] * 12
    fk_counts = {
        row[0]: row[1:] for row in collect_tuples(orphan_reference_audit(spark, data))
    }
    assert (fk_counts.pop("event_order"), fk_counts.pop("order_item")) == (
        (3, 0, 1, 2),
        (1, 1, 0, 0),
    )
    assert list(fk_counts.values()) == [(0, 0, 0, 0)] * 8


def test_duplicate_header_does_not_double_count_deliveries(spark, make_data):
    data = make_data(
        inv_transfer_order_lines=table(
            "header_id", (1,), (1,), (2,), inventory_item_id=7
        ),
        inv_transfer_order_headers=table(
            "header_id header_number", (1, "A"), (1, "A"), (1, "B"), (2, "B")
        ),
        wsh_delivery_details=table(
            "sales_order_number", ("A",), ("A",), ("B",), inventory_item_id=7
        ),
    )
    assert collect_tuples(transfer_fan_out_audit(spark, data)) == [
        (1, 7, 2, None, 0, 3, 3)
    ]


def test_next_midnight_boundary_counts_only_for_non_empty_months(spark, make_data):
    times = [
        "2025-01-01",
        "2025-01-31",
        "2025-01-31 12:00",
        "2025-02-01",
        "2025-02-01 00:00:00.000001",
        None,
    ]
    data = make_data(
        inv_material_txns=movements("transaction_date", *((time,) for time in times))
        * 2
    )
    assert_same_rows(
        date_window_reconciliation(spark, data),
        [(date(2025, 1, 1), 1, 2, 3, 4), (date(2025, 2, 1), 2, 2, 2, 2)],
    )


def test_delay_percentile_is_exact_at_boundary(spark, make_data):
    def make_org_rows(org_id: int, on_time_count: int) -> list[tuple]:
        return [(org_id, "2025-01-01")] * on_time_count + [(org_id, "2025-02-02")]

    rows = movements(
        "organization_id creation_date",
        *make_org_rows(1, 19),
        *make_org_rows(2, 18),
        transaction_date="2025-01-02",
    )
    assert_same_rows(
        collect_tuples(
            late_posting_profile(spark, make_data(inv_material_txns=rows)),
            "organization_id",
            "beyond_refresh_count",
            "p95_delay_days",
        ),
        [(1, 1, -1), (2, 1, 31)],
    )


def test_close_event_is_ignored_when_tied_with_another_status(spark, make_data):
    closed = 3
    times = [
        "2025-01-09",
        "2025-01-10",
        "2025-01-19",
        "2025-01-20",
        "2025-01-21",
        "2025-02-01",
    ]
    data = make_data(
        wie_wo_statuses_tl=table(
            "wo_status_id language wo_status_name",
            (closed, "US", "Closed"),
            (closed, "US", " CLOSED"),
        ),
        wie_wo_status_history=table(
            "status_change_date new_status_id",
            ("2025-01-10", closed),
            ("2025-01-10", closed),
            ("2025-01-20", closed),
            ("2025-01-20", None),
            ("2025-01-30", closed),
            (None, 1),
            work_order_id=1,
        ),
        inv_material_txns=movements(
            "transaction_date",
            *((time,) for time in times),
            transaction_source_id=1,
            transaction_source_type_id=5,
        )
        * 2,
    )
    assert_same_rows(
        collect_tuples(
            movements_while_closed(spark, data),
            "transaction_date",
            "closed_at",
            "next_change_at",
        ),
        [
            (at("2025-01-10"), at("2025-01-10"), at("2025-01-20")),
            (at("2025-01-19"), at("2025-01-10"), at("2025-01-20")),
            (at("2025-02-01"), at("2025-01-30"), None),
        ],
    )


def test_reconciliation_detects_difference_in_tenth_decimal_place(spark, make_data):
    data = make_data(
        inv_transaction_types_vl=table(
            "transaction_type_id transaction_type_name",
            (1, "Product Completion"),
            (1, "Product Return"),
        ),
        wie_work_orders_b=table(
            "work_order_id completed_quantity", (1, 5), (2, 5), (3, 5), (4, None)
        ),
        inv_material_txns=movements(
            "transaction_source_id transaction_quantity",
            (1, "5.0000000001"),
            (2, 7),
            (2, -2),
            (2, None),
            (9, -1),
            transaction_source_type_id=5,
            transaction_type_id=1,
        ),
    )
    assert_same_rows(
        collect_tuples(
            work_order_output_reconciliation(spark, data),
            "work_order_id",
            "difference",
            "finding",
        ),
        [
            (1, Decimal("1E-10"), "over_booked"),
            (3, -5, "no_movements"),
            (9, -1, "no_order"),
        ],
    )


def test_detects_duplicate_payloads_per_report_regardless_of_envelope(spark, make_data):
    payload = b"A\n1"
    rows = responses(
        envelope(payload),
        envelope("A\n2"),
        None,
        None,
        envelope(payload, tag="reportBytes"),
    )
    rows += responses(
        envelope(payload), (500, envelope(payload)), report="approvals", first_id=6
    )
    assert collect_tuples(
        payload_repeat_audit(spark, make_data(report_responses=rows))
    ) == [("Custom/Supply/adhoc.xdo", sha256(payload).hexdigest(), 3, 2, 1, 5)]


def test_schema_drift_ignores_column_order(spark, make_data):
    columns = [name.upper() for name in EXTRACT_COLUMNS["approvals"]]
    headers = [
        columns,
        columns[::-1],
        columns[:-2],
        columns[-3::-1],
        [*columns[1:], "document_type"],
    ]
    rows = responses(
        *(envelope(",".join(header) + "\nx\ny") for header in headers),
        None,
        report="approvals",
    )
    drift_df = report_layout_drift(
        spark,
        make_data(report_responses=rows + responses(envelope("FREE"), first_id=9)),
    )
    assert_same_rows(
        collect_tuples(
            drift_df,
            "missing_columns",
            "extra_columns",
            "response_count",
            "record_count",
        ),
        [
            ("ACTION_DATE, ASSIGNED_DATE", None, 2, 4),
            ("DOCUMENT_TYPE", "document_type", 1, 2),
        ],
    )


def test_setup_gaps_are_checked_per_item_and_organization(spark, make_data):
    key_columns = "inventory_item_id organization_id"
    data = make_data(
        inv_material_txns=movements(
            key_columns, (1, 1), (1, 2), (1, 2), (2, 1), (None, 1)
        )
        * 2,
        egp_system_items=table(key_columns, (1, 1), (2, 1), primary_uom_code="EA"),
        egp_item_cat_assignments=table(
            f"{key_columns} category_id", (1, 1, 5), (1, 2, 5), (2, 1, None)
        ),
        egp_system_items_tl=table(
            f"{key_columns} language", (1, 1, "US"), (2, 1, "D"), description=""
        ),
        inv_uom_conversions=table(
            "inventory_item_id uom_code", (1, "EA"), (2, "EA"), (2, "EA")
        ),
    )
    assert_same_rows(
        item_setup_gaps(spark, data).drop("last_movement"),
        [(1, 2, 2, True, False, True, True), (2, 1, 1, False, True, True, False)],
    )


def test_audit_rollup_counts_each_order_once_per_level(spark, make_data):
    issue, completion, completed, closed = 1, 2, 3, 4
    data = make_data(
        wie_work_orders_b=table(
            "work_order_id planned_start_date",
            (1, "2025-01-31 23:00"),
            (2, "2025-01-01"),
            (3, None),
            organization_id=1,
        ),
        wie_wo_status_history=table(
            "work_order_id old_status_id new_status_id status_change_date",
            *((order_id, closed, completed, None) for order_id in (1, 1, 3)),
            *((order_id, completed, closed, "2025-02-01") for order_id in (1, 2, 3)),
        ),
        wie_wo_statuses_tl=table(
            "wo_status_id wo_status_name",
            (completed, "Completed"),
            (closed, " closed"),
            language="US",
        ),
        inv_material_txns=movements(
            "transaction_source_id transaction_type_id transaction_date",
            (1, completion, "2025-01-01 08:00"),
            (1, issue, "2025-01-01 09:00"),
            (2, completion, "2025-01-01 23:00"),
            (2, issue, "2025-01-02"),
            transaction_source_type_id=5,
        ),
        inv_transaction_types_vl=table(
            "transaction_type_id transaction_type_name",
            (issue, "Material Issue"),
            (completion, "Product Completion"),
        ),
    )
    assert_same_rows(
        work_order_audit_rollup(spark, data),
        [
            ("month", 1, date(2025, 1, 1), 2, 1, 1, 1),
            ("month", 1, None, 1, 1, 0, 0),
            ("organization", 1, None, 3, 2, 1, 1),
            ("total", None, None, 3, 2, 1, 1),
        ],
    )
