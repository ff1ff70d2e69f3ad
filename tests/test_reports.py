"""Report tests with hand-computed results, to catch logic errors shared by a report and its reference SQL."""

from datetime import date

import pytest

from dockledger.analytics.procurement import top_returned_items
from dockledger.loads.drills import report_load_cleansed
from dockledger.reports.dictionary import dictionary_search
from dockledger.reports.early_completions import completion_before_issue
from dockledger.reports.items import item_master
from dockledger.reports.picking import pick_slip_orders
from dockledger.reports.returns import vendor_returns
from dockledger.reports.sales import open_sales_order_lines
from dockledger.reports.transfers import inbound_transfer_orders
from dockledger.reports.work_orders import (
    reopened_cross_month,
    work_order_close_history,
)
from dockledger.session import session_settings
from tests.support import (
    assert_same_rows,
    list_output_files,
    read_rows_in_file_order,
    table,
    collect_tuples,
)

JANUARY = {"first_day": date(2025, 1, 1), "last_day": date(2025, 1, 31)}
IN_JANUARY = "2025-01-15"

ISSUE, BACKFLUSH, COMPLETION, TRIAL = 1, 2, 3, 4
RELEASED, COMPLETED, CLOSED = 1, 2, 3

ORGANIZATIONS = table(
    "organization_id organization_code organization_name",
    (1, "P", "Plant"),
    (2, "W", "Warehouse"),
)
ITEMS = table(
    "inventory_item_id organization_id item_number", (7, 1, "BOLT"), (7, 2, "BOLT-W")
)


def work_orders(*ids: int, **overrides) -> list[dict]:
    defaults = {
        "organization_id": 1,
        "inventory_item_id": 7,
        "work_order_status_id": RELEASED,
    }
    return [
        {"work_order_id": n, "work_order_number": f"WO{n}", **defaults, **overrides}
        for n in ids
    ]


def test_item_master_fans_out_by_conversion_and_category(spark, make_data):
    items = table(
        "inventory_item_id primary_uom_code lot_control_code sales_account last_update_date",
        (1, "EA", 2, 50, "2024-09-01"),
        (2, "EA", None, 51, "2025-07-31 23:59:59"),
        (3, "EA", 2, 50, "2025-08-01"),
        (4, "ea", 2, 50, IN_JANUARY),
        organization_id=1,
        item_catalog_group_id=9,
    )
    data = make_data(
        egp_system_items=items,
        egp_item_classes_vl=table("item_class_id", (9,)),
        inv_units_of_measure_vl=table("uom_code unit_of_measure", ("EA", "Each")),
        inv_organization_definitions_v=ORGANIZATIONS,
        gl_code_combinations=table(
            "code_combination_id concatenated_segments", (50, "01-4000")
        ),
        inv_uom_conversions=table(
            "inventory_item_id uom_code conversion_rate",
            (1, "EA", 12),
            (2, "KG", 5),
            uom_class="Count",
        ),
        # Item 2 has a class conversion, but no conversion for its primary UOM to join through.
        inv_uom_class_conversions=table(
            "inventory_item_id conversion_rate",
            (1, 3),
            (1, 4),
            (2, 7),
            from_uom_class="Count",
        ),
        egp_item_cat_assignments=table(
            "inventory_item_id organization_id category_id",
            (1, 1, 5),
            (1, 1, 6),
            (2, 2, 5),
        ),
        egp_categories_vl=table("category_id category_name", (5, "Bolts")),
    )
    columns = "inventory_item_id lot_control_status sales_account conversion_rate intraclass_conv category_name"
    assert_same_rows(
        collect_tuples(item_master(spark, data), *columns.split()),
        [
            (1, "Full Lot Control", "01-4000", 12, rate, category)
            for rate in (3, 4)
            for category in ("Bolts", None)
        ]
        + [(2, "No Control", None, None, None, None)],
    )


@pytest.fixture
def return_data(make_data):
    return_type = "RETURN TO VENDOR"
    return make_data(
        rcv_transactions=table(
            "transaction_id transaction_type transaction_date organization_id po_header_id",
            (1, return_type, "2025-07-31", 1, 1),
            (1, return_type, "2025-07-31", 1, 1),
            (2, return_type, "2025-01-02 03:04:05.6", 2, 1),
            (3, return_type, "2025-01-01", 3, 1),
            (4, return_type, "2025-07-31 00:00:01", 1, 1),
            (5, return_type.lower(), IN_JANUARY, 1, 1),
            (6, return_type, IN_JANUARY, 1, None),
            shipment_header_id=1,
            shipment_line_id=1,
            vendor_id=1,
        ),
        rcv_shipment_headers=table("shipment_header_id", (1,)),
        rcv_shipment_lines=table("shipment_line_id item_id", (1, 7)),
        po_headers_all=table("po_header_id", (1,)),
        poz_suppliers=table("vendor_id party_id", (1, 8)),
        hz_parties=table("party_id party_name", (8, "Supplier")),
        egp_system_items=ITEMS,
        inv_org_parameters_v=table("organization_id business_unit_id", (1, 4)),
        fun_all_business_units_v=table("bu_id bu_name", (4, "North")),
        hr_all_organization_units_f_vl=table(
            "organization_id name", (1, "Plant"), (1, "Plant"), (2, "Old"), (2, "New")
        ),
    )


def test_vendor_returns_lists_each_return_once_per_organization_name(
    spark, return_data
):
    columns = (
        "transaction_id transaction_date item_number inv_org_name business_unit_name"
    )
    assert_same_rows(
        collect_tuples(vendor_returns(spark, return_data), *columns.split()),
        [
            (1, "2025-07-31 00:00:00", "BOLT", "Plant", "North"),
            (2, "2025-01-02 03:04:05", "BOLT-W", "Old", None),
            (2, "2025-01-02 03:04:05", "BOLT-W", "New", None),
            (3, "2025-01-01 00:00:00", None, None, None),
        ],
    )


def test_top_returned_items_deduplicates_returns_and_breaks_ties_by_latest_return(
    spark, return_data
):
    assert_same_rows(
        collect_tuples(
            top_returned_items(spark, return_data),
            "item_rank",
            "item_number",
            "return_count",
        ),
        [(1, "BOLT", 1), (2, "BOLT-W", 1)],
    )


def test_completion_before_issue(spark, make_data, out):
    movements = table(
        "transaction_source_id transaction_type_id transaction_date",
        (1, COMPLETION, "2025-01-02 23:00"),
        (1, COMPLETION, "2025-01-02 23:00"),
        (1, ISSUE, "2025-01-03 01:00:00.5"),
        (1, ISSUE, "2025-01-09"),
        (1, BACKFLUSH, "2025-01-04"),
        # The completion precedes the issue, but on the same day.
        (2, COMPLETION, "2025-01-02 08:00"),
        (2, ISSUE, "2025-01-02 09:00"),
        # No qualifying material issue.
        (3, COMPLETION, "2025-01-02"),
        (3, TRIAL, "2025-01-05"),
        # The first issue is before the reporting window.
        (4, ISSUE, "2024-12-31"),
        (4, COMPLETION, "2025-01-30"),
        (4, ISSUE, "2025-01-31"),
        transaction_source_type_id=5,
    )
    data = make_data(
        inv_material_txns=movements,
        inv_transaction_types_vl=table(
            "transaction_type_id transaction_type_name",
            (ISSUE, "Material Issue"),
            (BACKFLUSH, "Backflush Material Issue"),
            (COMPLETION, "Product Completion"),
            (TRIAL, "Trial material issue"),
        ),
        wie_work_orders_b=work_orders(
            4, 3, 2, 1, planned_start_date="2025-01-01 23:00"
        ),
        wie_wo_statuses_vl=table("wo_status_id wo_status_name", (RELEASED, "Released")),
        inv_organization_definitions_v=ORGANIZATIONS,
        egp_system_items=ITEMS,
    )
    completion_before_issue(spark, data, **JANUARY, output=str(out))
    output_rows = read_rows_in_file_order(out / "completion_before_issue")
    assert [(row["work_order_name"], row["start_date"]) for row in output_rows] == [
        ("WO1", "2025-01-01"),
        ("WO4", "2025-01-01"),
    ]
    assert output_rows[0]["transaction_history"].split(";") == [
        "2025-01-02 23:00:00|Product Completion",
        "2025-01-03 01:00:00|Material Issue",
        "2025-01-04 00:00:00|Backflush Material Issue",
    ]


@pytest.fixture
def status_data(make_data):
    return make_data(
        wie_wo_status_history=table(
            "work_order_id old_status_id new_status_id status_change_date",
            (1, None, CLOSED, "2024-12-20"),
            (1, CLOSED, COMPLETED, "2025-01-20"),
            (1, COMPLETED, CLOSED, "2025-02-10"),
            (2, CLOSED, COMPLETED, "2025-01-20"),
            (2, COMPLETED, CLOSED, "2025-01-31 20:00"),
            (3, None, RELEASED, "2025-01-05"),
            (3, RELEASED, COMPLETED, "2025-01-06"),
            organization_id=2,
        ),
        wie_wo_statuses_tl=table(
            "wo_status_id language wo_status_name",
            (RELEASED, "US", "Released"),
            (COMPLETED, "US", "completed "),
            (COMPLETED, "D", "Closed"),
            (CLOSED, "US", " Closed"),
        ),
        wie_work_orders_b=work_orders(1, 2, 3, planned_start_date="2025-01-31 18:00"),
        inv_organization_definitions_v=ORGANIZATIONS,
        egp_system_items=ITEMS,
    )


def test_close_dates_use_full_status_history(spark, status_data):
    report = work_order_close_history(spark, status_data, **JANUARY)
    assert set(collect_tuples(report, "inventory_organization_name", "item")) == {
        ("Warehouse", "BOLT")
    }
    assert_same_rows(
        collect_tuples(
            report, "work_order_name", "first_close_date", "last_close_date"
        ),
        [
            ("WO1", "24/12/20 07:00", "25/02/10 07:00"),
            ("WO2", "25/02/01 03:00", "25/02/01 03:00"),
            ("WO3", None, None),
        ],
    )


def test_reopened_cross_month_compares_utc_months_and_writes_column_labels(
    spark, status_data, out
):
    report = reopened_cross_month(spark, status_data, **JANUARY, output=str(out))
    assert collect_tuples(
        report, "work_order_name", "start_date", "last_close_date", "from_status"
    ) == [("WO1", "25/02/01 01:00", "25/02/10 07:00", " Closed")]
    (output_row,) = read_rows_in_file_order(out / "reopened_cross_month")
    assert {"Close date (System)", "First Close Date"} <= set(output_row)
    assert reopened_cross_month(
        spark, status_data, **JANUARY, where="item = 'NUT'"
    ).isEmpty()


def test_transfer_lines_fan_out_by_shipment_and_delivery(spark, make_data, out):
    line_keys = {
        "source_organization_id": 1,
        "destination_organization_id": 2,
        "inventory_item_id": 7,
    }
    data = make_data(
        inv_transfer_order_lines=table(
            "header_id creation_date",
            (1, "2025-02-01"),
            (1, "2025-02-01 00:00:01"),
            **line_keys,
        ),
        inv_transfer_order_headers=table("header_id header_number", (1, "T1")),
        rcv_shipment_lines=table(
            "quantity_shipped quantity_received",
            (10, 4),
            (10, None),
            transfer_order_header_id=1,
            item_id=7,
            shipment_header_id=99,
        ),
        wsh_delivery_details=table(
            "source_line_id lot_number",
            (None, "a"),
            (9, "b"),
            (2, "c"),
            sales_order_number="T1",
            inventory_item_id=7,
        ),
        inv_organization_definitions_v=ORGANIZATIONS,
        egp_system_items=ITEMS,
    )
    report = inbound_transfer_orders(
        spark, data, **JANUARY, zone="Europe/Berlin", output=str(out)
    )
    assert_same_rows(
        collect_tuples(
            report,
            "item_number",
            "shipment_header_id",
            "to_creation_date",
            "intransit_exp_qty",
        ),
        [
            ("BOLT-W", None, "25/02/01 01:00", 6),
            ("BOLT-W", None, "25/02/01 01:00", None),
        ]
        * 3,
    )
    assert [
        row["lot_number"]
        for row in read_rows_in_file_order(out / "inbound_transfer_orders")
    ] == list("ccbbaa")


def test_report_load_cleanses_values_after_joins(spark, make_data):
    line_keys = {
        "source_organization_id": 1,
        "destination_organization_id": 2,
        "inventory_item_id": 7,
        "header_id": 1,
    }
    creation_dates = ["2025-07-01 23:59:59", "2025-07-02", "2025-08-02"]
    data = make_data(
        inv_transfer_order_lines=table(
            "creation_date", *zip(creation_dates), requested_qty="2.50", **line_keys
        ),
        inv_transfer_order_headers=table(
            "header_id header_number ordered_date", (1, "nan", "2025-01-02 03:04:05.6")
        ),
        wsh_delivery_details=table(
            "sales_order_number inventory_item_id lot_number", ("nan", 7, "NaN")
        ),
        inv_organization_definitions_v=ORGANIZATIONS,
    )
    columns = "to_number lot_number itol_rq_qty order_date to_creation_date"
    assert collect_tuples(report_load_cleansed(spark, data), *columns.split()) == [
        (None, "NaN", "2.5", "2025-01-02 03:04:05.600000", "25/07/02 07:00")
    ]


def test_open_sales_lines_require_global_flexfield_row_and_open_status_name(
    spark, make_data
):
    status_names = ["Open", "Closed", "CLOSED", None]
    data = make_data(
        doo_headers_all=table(
            "header_id status_code",
            (1, "DOO_REFERENCE"),
            (2, "doo_reference"),
            (3, None),
            (4, "0"),
            creation_date=IN_JANUARY,
        ),
        doo_headers_eff_b=table(
            "header_id context_code",
            (1, "Global"),
            (2, "Global"),
            (3, "Global"),
            (4, "global"),
        ),
        doo_lines_all=[
            {"line_id": n, "header_id": n, "line_number": n} for n in range(1, 5)
        ],
        doo_fulfill_lines_all=[
            {"line_id": n, "status_code": str(code)}
            for n in range(1, 5)
            for code in range(4)
        ],
        doo_statuses_b=[
            {"status_id": code, "status_code": str(code)} for code in range(4)
        ],
        doo_statuses_tl=[
            *table("status_id display_name", *enumerate(status_names), language="US"),
            *table("status_id display_name", (1, "Geschlossen"), language="D"),
        ],
    )
    assert_same_rows(
        collect_tuples(
            open_sales_order_lines(spark, data), "line_number", "line_status"
        ),
        [(1, "Open"), (1, "CLOSED")],
    )
    assert collect_tuples(
        open_sales_order_lines(spark, data, language="D"), "line_status"
    ) == [("Geschlossen",)]


def test_sales_line_joins_fan_out_on_duplicate_keys_and_never_match_null_keys(
    spark, make_data
):
    orders = [(1, 7), (2, None), (None, 7)]
    fulfilments = [(1, 5), (2, None), (2, 6), (3, 5), (None, 5)]
    data = make_data(
        doo_headers_all=table(
            "header_id sold_to_party_id",
            *orders,
            status_code="O",
            creation_date=IN_JANUARY,
        ),
        doo_headers_eff_b=table(
            "header_id", (1,), (1,), (2,), (None,), context_code="Global"
        ),
        hz_parties=table("party_id party_name", (7, "Buyer"), (None, "Nobody")),
        doo_lines_all=table(
            "line_id header_id line_number",
            (1, 1, 1),
            (2, 2, 2),
            (3, None, 3),
            (None, 1, 4),
        ),
        doo_fulfill_lines_all=table(
            "line_id inventory_item_id",
            *fulfilments,
            inventory_organization_id=1,
            status_code="O",
        ),
        egp_system_items=table(
            "inventory_item_id item_number",
            (5, "Bolt"),
            (None, "Nothing"),
            organization_id=1,
        ),
        egp_system_items_tl=table(
            "inventory_item_id description",
            (5, "M6"),
            (5, "M8"),
            (6, "Purged"),
            organization_id=1,
            language="US",
        ),
        doo_statuses_b=table("status_id status_code", (1, "O")),
        doo_statuses_tl=table("status_id display_name", (1, "Open"), language="US"),
    )
    assert_same_rows(
        collect_tuples(
            open_sales_order_lines(spark, data),
            "line_number",
            "customer_name",
            "item_code",
            "item_description",
        ),
        [(1, "Buyer", "Bolt", "M6"), (1, "Buyer", "Bolt", "M8"), (2, None, None, None)]
        * 2,
    )
    assert open_sales_order_lines(spark, make_data()).count() == 0


def test_pick_slips_list_each_order_once(spark, make_data):
    data = make_data(
        inv_pick_slip_numbers=table(
            "pick_slip_number pick_slip_batch_id",
            ("S1", 1),
            ("S1", 2),
            ("S2", 2),
            ("S3", 3),
            last_update_date=IN_JANUARY,
        ),
        wsh_delivery_details=table(
            "batch_id source_shipment_id source_header_id",
            (1, 1, None),
            (1, 2, None),
            (1, 3, 50),
            (2, 1, None),
            (3, None, 50),
            organization_id=1,
        ),
        doo_fulfill_lines_all=[
            {"fulfill_line_id": n, "header_id": n} for n in (1, 2, 3)
        ],
        doo_headers_all=table("header_id order_number", (1, "9"), (2, "10"), (3, "11")),
        inv_transfer_order_headers=table("header_id header_number", (50, "T1")),
        inv_organization_definitions_v=ORGANIZATIONS,
    )
    assert_same_rows(
        collect_tuples(
            pick_slip_orders(spark, data),
            "pick_slip_number",
            "to_order_numbers",
            "so_order_numbers",
        ),
        [("S1", "T1", "10, 9"), ("S2", None, "9")],
    )


def test_dictionary_filters_can_be_disabled(spark, make_data, out):
    data = make_data(
        fnd_tables=table(
            "table_id table_name application_short_name",
            (1, "B", "INV"),
            (2, "A", "INV"),
            (3, "C", "GL"),
        ),
        fnd_columns=table(
            "table_id column_name column_sequence", (1, "X", 10), (1, "Y", 9)
        ),
    )
    disabled_filters = {
        "table_like": "",
        "tablespace": None,
        "column_description_like": None,
    }
    dictionary_search(
        spark, data, **disabled_filters, application="INV", output=str(out)
    )
    output_rows = read_rows_in_file_order(out / "dictionary_search")
    assert [(row["table_name"], row["fc_column"]) for row in output_rows] == [
        ("A", None),
        ("B", "Y"),
        ("B", "X"),
    ]


@pytest.mark.parametrize(
    "report, order",
    [
        (item_master, "item_code organization_code category_name"),
        (open_sales_order_lines, "-order_number creation_date line_number"),
        (work_order_close_history, "work_order_name"),
        (pick_slip_orders, "pick_slip_number"),
        (vendor_returns, "-transaction_date po_number"),
    ],
)
def test_output_is_globally_sorted_when_read_in_filename_order(
    spark, rough_data, out, report, order
):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        report(spark, rough_data, output=str(out))
    assert len(list_output_files(out / report.__name__)) > 1
    actual = expected = read_rows_in_file_order(out / report.__name__)
    for key in reversed(order.split()):
        name = key.lstrip("-")
        non_null = sorted(
            (row for row in expected if row[name] is not None),
            key=lambda r: r[name],
            reverse=key != name,
        )
        expected = non_null + [row for row in expected if row[name] is None]
    assert actual == expected
