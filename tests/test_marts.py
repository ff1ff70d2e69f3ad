from dataclasses import replace
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from dockledger.defaults import CLOSING_TIME
from dockledger.functions.times import local_now
from dockledger.marts import duckdb_sql, from_extracts
from dockledger.marts.definitions import APPROVALS, MARTS, VENDOR_RETURNS
from dockledger.marts.from_extracts import (
    mart_sales_orders,
    mart_vendor_returns,
    refresh_mart,
)
from dockledger.marts.from_responses import (
    approval_mart_from_responses,
    refresh_all_marts,
    refresh_marts,
)
from dockledger.marts.mart import MartSettings
from dockledger.marts.movement_star import (
    ReferentialIntegrityError,
    movement_star_schema,
    validate_star,
)
from dockledger.operators.columns import SchemaMismatch
from dockledger.sources.catalog import SourceTables
from dockledger.sources.schemas import EXTRACT_COLUMNS
from tests.payloads import envelope, parse_response, responses
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    database,
    movements,
    table,
    collect_tuples,
    write_tables,
)

RECORDS_PER_RESPONSE = 1_000_000

MART_SQL = {
    "inbound_transfers": duckdb_sql.MART_INBOUND_TRANSFERS,
    "vendor_returns": duckdb_sql.MART_VENDOR_RETURNS,
    "sales_orders": duckdb_sql.MART_SALES_ORDERS,
    "work_orders": duckdb_sql.MART_WORK_ORDERS,
    "early_completions": duckdb_sql.MART_COMPLETION_BEFORE_ISSUE,
    "approvals": duckdb_sql.MART_APPROVAL_AGING,
    "purchase_orders": duckdb_sql.MART_PURCHASE_ORDERS,
    "draft_purchase_orders": duckdb_sql.MART_DRAFT_PURCHASE_ORDERS,
}


def test_invalid_strict_timestamp_quarantines_row(spark, make_data, out):
    extract = table(
        "return_date receipt_date quantity",
        ("25/01/02 03:04", "", "1.20E1"),
        (None, " ", "1.0"),
        ("25/02/30 00:00", None, None),
        report="vendor_returns",
        inv_org_name="Plant",
    )
    data = make_data(report_extracts=extract)
    for _ in range(2):
        mart_df = mart_vendor_returns(spark, data, output=str(out))
    assert collect_tuples(
        mart_df, "return_date", "receipt_date", "quantity", "inventory_organization"
    ) == [(at("2025-01-02 03:04"), None, "12", "Plant")]
    assert (
        "Inventory Organization"
        in pq.read_table(out / "marts/vendor_returns").column_names
    )
    assert_same_rows(
        collect_tuples(
            spark.read.parquet(f"{out}/quarantine/vendor_returns"),
            "record_id",
            "failing_column",
            "quantity",
        ),
        [(2, "receipt_date", "1.0"), (3, "return_date", None)],
    )


@pytest.mark.parametrize(
    "job, report, cells, rejected",
    [
        (
            from_extracts.mart_inbound_transfers,
            "inbound_transfers",
            {
                "to_number": ("1.2E1", "12"),
                "shipment_header_id": ("3.00000012345678901E17", "300000012345678901"),
                "shipment_number": ("007", "007"),
                "item_number": ("1.0", "1.0"),
                "shipped_qty": ("-2.5e1", -25.0),
                "received_qty": (" 1", None),
                "order_date": ("2025-03-01", date(2025, 3, 1)),
                "gl_date": ("2025-03-01 08:00:00", None),
                "to_last_update": ("99/12/31 23:59", at("2099-12-31 23:59")),
                "to_creation_date": ("25/02/30 00:00", None),
            },
            [],
        ),
        (
            from_extracts.mart_work_orders,
            "work_orders",
            {
                "planned_quantity": ("10.50", "10.5"),
                "item": ("10.50", "10.50"),
                "start_date": ("25/03/09 02:30", at("2025-03-09 02:30")),
                "canceled_date": ("", None),
                "inventory_organization_name inventory_organization": (
                    "Plant",
                    "Plant",
                ),
            },
            [{"last_close_date": "25/03/09 02:30 "}],
        ),
        (
            from_extracts.mart_completion_before_issue,
            "early_completions",
            {
                "process_name": ("3.0E14", "300000000000000"),
                "actual_quantity": ("n/a", "n/a"),
                "start_date start_date_completion_before_issue": (
                    "00/01/01 00:00",
                    at("2000-01-01"),
                ),
            },
            [{"closed_date": "2025-01-01"}],
        ),
        (
            from_extracts.mart_purchase_orders,
            "purchase_orders",
            {
                "po_version": ("2.0", "2"),
                "unit_price": ("2.0", "2.0"),
                "need_by_date": ("2025-03-01T23:00:00-08:00", date(2025, 3, 1)),
                "promised_date": ("TBD", None),
                "po_creation_date": ("2025-03-01T20:00:00Z", at("2025-03-02 03:00")),
                "last_updated_date": ("2025-03-01 20:00:00", at("2025-03-01 20:00")),
            },
            [{"last_updated_date": "TBD"}],
        ),
        (
            from_extracts.mart_draft_purchase_orders,
            "draft_purchase_orders",
            {
                "po_line_id": ("1.20E2", "120"),
                "line_quantity": ("1.20E2", "1.20E2"),
                "need_by_date": ("2025-02-30", None),
                "po_created_date": ("2025-03-01", at("2025-03-01")),
            },
            [{"po_created_date": "2025-02-30"}],
        ),
    ],
)
def test_marts_cast_values_and_reject_invalid_rows(
    spark, make_data, job, report, cells, rejected
):
    # A key with two names gives the source and target names of a column that the mart renames.
    valid_row = {names.split()[0]: text for names, (text, _) in cells.items()}
    mart_df = job(
        spark,
        make_data(
            report_extracts=[
                {"report": report, **row} for row in (valid_row, *rejected)
            ]
        ),
    )
    assert collect_tuples(mart_df, *(names.split()[-1] for names in cells)) == [
        tuple(typed for _, typed in cells.values())
    ]


def test_parse_audit_checks_each_column_independently(spark, make_data):
    created_dates = ["2025-03-01T20:00:00Z", "2025-01-05", "", None, " "]
    extract = table(
        "po_created_date",
        *zip(created_dates),
        report="draft_purchase_orders",
        need_by_date="2025-02-30",
    )
    audit_df = from_extracts.mart_parse_audit(
        spark, make_data(report_extracts=extract)
    ).drop("report")
    assert_same_rows(
        audit_df,
        [
            ("po_created_date", 5, 2, 2, 1, date(2025, 1, 5), date(2025, 3, 2)),
            ("need_by_date", 5, 0, 0, 5, None, None),
            ("promised_date", 5, 5, 0, 0, None, None),
        ],
    )


def test_star_schema_does_not_drop_or_duplicate_movements(spark, make_data, out):
    rows = movements(
        "transaction_date organization_id transaction_type_id inventory_item_id transaction_quantity",
        ("2025-01-31 23:00", 1, 1, 7, 5),
        ("2025-01-02", 1, 1, 7, -2),
        ("2025-01-02", 1, 1, 8, None),
        ("2025-01-02", 1, 1, 9, 1),
        (None, 2, None, 7, 3),
    )
    data = make_data(
        inv_material_txns=rows * 2,
        inv_organization_definitions_v=table(
            "organization_id organization_name", (1, "b"), (1, "B"), (1, None)
        ),
        inv_transaction_types_vl=table(
            "transaction_type_id transaction_type_name", (1, "Issue"), (None, "Lost")
        ),
        egp_system_items=table(
            "inventory_item_id item_catalog_group_id",
            (7, 4),
            (8, None),
            organization_id=1,
        ),
        egp_item_classes_vl=table(
            "item_class_id item_class_name", (4, "Bolts"), (4, "Nuts")
        ),
    )
    assert_same_rows(
        movement_star_schema(spark, data, output=str(out)),
        [
            (date(2025, 1, 1), "B", "Bolts", "Issue", 2, 0, 5, 2),
            (date(2025, 1, 1), "B", None, "Issue", 2, 1, 1, 0),
            (None, None, None, None, 1, 1, 3, 0),
        ],
    )
    facts_df, items_df = (
        spark.read.parquet(f"{out}/movement_star/{name}")
        for name in ("fact_movement", "dim_item")
    )
    for invalid_dim_df, member_count in (
        (items_df.union(items_df), 2),
        (items_df.filter("item_key != '7@1'"), 0),
    ):
        with pytest.raises(
            ReferentialIntegrityError, match=f"has {member_count} members"
        ):
            validate_star(facts_df, {"item": invalid_dim_df})


def test_all_or_nothing_raises_and_preserves_previous_mart(spark, make_data, out):
    def refresh(return_date: str):
        data = make_data(
            report_extracts=[{"report": "vendor_returns", "return_date": return_date}]
        )
        refresh_mart(spark, data, VENDOR_RETURNS, str(out), all_or_nothing=True)

    refresh("25/01/02 03:04")
    with pytest.raises(ValueError, match="return_date is no time: 'TBD'"):
        refresh("TBD")
    assert len(pq.read_table(out / "marts/vendor_returns")) == 1


def test_extracts_allow_uppercase_reordered_typed_and_extra_columns(spark, make_data):
    extract_df = SourceTables(
        spark, make_data(report_extracts=[{"report": "approvals"}])
    ).extract("approvals")
    other_columns = [
        name.upper()
        for name in reversed(extract_df.columns[2:])
        if name != "document_number_id"
    ]
    drifted_df = extract_df.selectExpr(
        "'kept' AS EXTRA", "3.00000012345678E14 AS DOCUMENT_NUMBER_ID", *other_columns
    )
    typed_df, _ = APPROVALS.split(drifted_df, MartSettings())
    assert typed_df.columns == [
        "extra",
        *EXTRACT_COLUMNS["approvals"],
        "duration_hours",
        "duration_days",
    ]
    assert collect_tuples(typed_df, "extra", "document_number_id") == [
        ("kept", "300000012345678")
    ]
    with pytest.raises(
        SchemaMismatch, match="extract approvals lacks columns: assignees"
    ):
        APPROVALS.split(extract_df.drop("assignees"), MartSettings())


def test_open_approval_duration_uses_current_local_time(spark, make_data):
    assigned_at = local_now("Asia/Jakarta") - timedelta(hours=30)
    data = make_data(
        report_extracts=[
            {"report": "approvals", "assigned_date": f"{assigned_at:%d/%m/%Y %H:%M}"}
        ]
    )
    approval = refresh_mart(spark, data, APPROVALS).first()
    assert (
        approval.duration_hours == pytest.approx(30, abs=0.1)
        and approval.duration_days == "1 Day"
    )


def test_sales_mart_applies_today_zone_and_exempt_type_settings(spark, make_data):
    extract = table(
        "creation_date order_type",
        ("2025-01-31T22:59:59Z", "SDA - Ekspor"),
        ("2025-01-31T23:00:00Z", "Standard"),
        ("2025-01-01", "Free SAMPLE"),
        report="sales_orders",
        line_status="Manual Reservation Required",
    )
    settings = {
        "today": date(2025, 3, 1),
        "zone": "Europe/Berlin",
        "exempt_order_type": "sample",
    }
    mart_df = mart_sales_orders(spark, make_data(report_extracts=extract), **settings)
    assert collect_tuples(
        mart_df.filter("line_status2 = 'Cancelled'"), "record_id"
    ) == [(1,)]


@pytest.fixture(scope="module")
def read_by_hand(rough_data, tmp_path_factory):
    """Return the reference parser's outcomes per report and its records, written as a report_extracts table."""
    outcomes = {report: [] for report in MARTS}
    extracts = []
    for response in pq.read_table(f"{rough_data}/report_responses.parquet").to_pylist():
        report = (
            response["report_path"].removeprefix("Custom/Supply/").removesuffix(".xdo")
        )
        if report in MARTS:
            outcome, _, records = parse_response(response["status"], response["body"])
            outcomes[report].append(outcome)
            for record_no, record in enumerate((records or [])[1:], 1):
                fields = dict(reversed(list(zip(records[0], record))))
                values = {
                    name: fields.get(name.upper()) or None
                    for name in EXTRACT_COLUMNS[report]
                }
                record_id = response["response_id"] * RECORDS_PER_RESPONSE + record_no
                extracts.append({"record_id": record_id, "report": report, **values})
    return outcomes, write_tables(
        tmp_path_factory.mktemp("by_hand"), report_extracts=extracts
    )


def test_approval_mart_from_responses(spark, rough_data, read_by_hand, out):
    expected_sql = f"""
        SELECT response_id: record_id // {RECORDS_PER_RESPONSE}, record_no: record_id % {RECORDS_PER_RESPONSE},
            * EXCLUDE (record_id, extracted_at)
        FROM ({duckdb_sql.MART_APPROVAL_AGING})"""
    outcomes, extracts = read_by_hand
    mart_df = approval_mart_from_responses(
        spark, rough_data, as_of=CLOSING_TIME, output=str(out)
    )
    row_count = assert_matches_sql(mart_df, expected_sql, extracts)
    assert len(pq.read_table(out / "extracts/approvals")) == row_count > 0
    quarantined = pq.read_table(out / "quarantine/responses")["outcome"].to_pylist()
    assert sorted(quarantined) == sorted(
        outcome for outcome in outcomes["approvals"] if outcome != "loaded"
    )


def test_refresh_reconciles_response_and_record_counts(spark, rough_data, read_by_hand):
    outcomes, extracts = read_by_hand
    expected = []
    for report, sql in MART_SQL.items():
        num_loaded = outcomes[report].count("loaded")
        num_valid = len(database(extracts).sql(sql))
        num_records = len(
            database(extracts).sql(f"FROM report_extracts WHERE report = '{report}'")
        )
        expected.append(
            (
                report,
                num_loaded,
                len(outcomes[report]) - num_loaded,
                num_valid,
                num_records - num_valid,
            )
        )
    assert_same_rows(refresh_all_marts(spark, rough_data), expected)


def test_refresh_continues_after_mart_failure(spark, make_data, out):
    response_rows = [
        *responses(
            envelope("ASSIGNEES,ASSIGNEES\nfirst,second"),
            (500, None),
            report="approvals",
        ),
        *responses(envelope("QUANTITY\n1"), report="vendor_returns", first_id=3),
    ]
    marts = [
        replace(VENDOR_RETURNS, dropped=("no_such_column",)),
        APPROVALS,
        MARTS["work_orders"],
    ]
    responses_df = SourceTables(spark, make_data(report_responses=response_rows))[
        "report_responses"
    ]
    assert_same_rows(
        refresh_marts(responses_df, marts, str(out), MartSettings()),
        [
            ("vendor_returns", 1, 0, None, None),
            ("approvals", 1, 1, 1, 0),
            ("work_orders", 0, 0, 0, 0),
        ],
    )
    assert pq.read_table(out / "marts/approvals")["assignees"].to_pylist() == ["first"]


def test_refresh_rejects_unknown_reports(spark, sample_data):
    with pytest.raises(ValueError, match="adhoc"):
        refresh_all_marts(spark, sample_data, reports=["adhoc"])
