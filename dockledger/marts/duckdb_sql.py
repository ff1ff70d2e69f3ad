"""Reference DuckDB SQL for each mart, used by the tests."""

from dockledger.functions.duckdb_sql import (
    DEDUPLICATED_MOVEMENTS,
    age_band,
    day,
    day_first_time,
    apply_to_columns,
    exact_sum,
    hours,
    iso_day,
    iso_time,
    month,
    number,
    plain,
    short_time,
    with_bundled_tables,
)
from dockledger.sources.schemas import EXTRACT_COLUMNS

# Date and timestamp columns per report, as (parser, columns, strict). If strict, an invalid value rejects the row.
_TIME_COLUMNS = {
    "inbound_transfers": [
        (
            day,
            "order_date to_rq_dlv_date gl_date expected_receipt_date act_shipped_date",
            False,
        ),
        (short_time, "to_sch_ship_date to_last_update to_creation_date", False),
    ],
    "vendor_returns": [
        (
            short_time,
            "return_date po_creation_date po_submit_date po_last_approved_date receipt_date",
            True,
        ),
    ],
    "sales_orders": [
        (iso_day, "creation_date2", False),
        (
            iso_time,
            "creation_date ordered_date request_ship_date actual_ship_date",
            True,
        ),
    ],
    "work_orders": [
        (short_time, "start_date close_date_system canceled_date", True),
        (short_time, "first_close_date last_close_date status_change_date", True),
    ],
    "early_completions": [
        (
            short_time,
            "creation_date start_date release_date actual_completion_date closed_date",
            True,
        ),
    ],
    "approvals": [(day_first_time, "submit_date assigned_date action_date", False)],
    "purchase_orders": [
        (
            iso_day,
            "po_submitted_date po_approved_date need_by_date promised_date",
            False,
        ),
        (iso_time, "po_creation_date last_updated_date", True),
    ],
    "draft_purchase_orders": [
        (iso_day, "need_by_date promised_date", False),
        (iso_time, "po_created_date", True),
    ],
}


def _typed_extract_sql(report: str, *conversions: str) -> str:
    time_conversions = (
        apply_to_columns(parser, columns)
        for parser, columns, _ in _TIME_COLUMNS[report]
    )
    valid_row_filter = "".join(
        f" AND (coalesce(e.{column}, '') = '' OR ({parser('e.' + column)}) IS NOT NULL)"
        for parser, columns, strict in _TIME_COLUMNS[report]
        for column in columns.split()
        if strict
    )
    return f"""
SELECT * REPLACE ({", ".join([*conversions, *time_conversions])})
FROM (
    SELECT record_id, extracted_at, {", ".join(EXTRACT_COLUMNS[report])}
    FROM report_extracts e WHERE report = '{report}' {valid_row_filter}
)"""


MART_INBOUND_TRANSFERS = _typed_extract_sql(
    "inbound_transfers",
    apply_to_columns(
        plain, "to_number shipment_header_id shipment_number no_pickwave itol_header"
    ),
    apply_to_columns(
        number,
        "shipped_qty received_qty delivered_qty itol_rq_qty itol_rcv_qty intransit_exp_qty rq_amount",
    ),
)

MART_VENDOR_RETURNS = f"""
SELECT * RENAME (inv_org_name AS inventory_organization)
FROM ({_typed_extract_sql("vendor_returns", apply_to_columns(plain, "transaction_id receipt_num quantity inv_org_code"))})
"""

MART_SALES_ORDERS = f"""
SELECT *, line_status2: if(
    line_status = 'Manual Reservation Required' AND order_type NOT ILIKE '%SDA - Ekspor%'
    AND creation_date < '2025-07-01', 'Cancelled', line_status)
FROM ({_typed_extract_sql("sales_orders", apply_to_columns(plain, "bu_name order_number order_status customer_po_number"))})
"""

MART_WORK_ORDERS = f"""
SELECT * EXCLUDE (date_change) RENAME (inventory_organization_name AS inventory_organization)
FROM ({_typed_extract_sql("work_orders", apply_to_columns(plain, "process_name planned_quantity actual_output_quantity"))})
"""

MART_COMPLETION_BEFORE_ISSUE = f"""
SELECT * RENAME (org_name AS inventory_organization, start_date AS start_date_completion_before_issue)
FROM ({_typed_extract_sql("early_completions", apply_to_columns(plain, "process_name planned_quantity actual_quantity"))})
"""

_APPROVALS = _typed_extract_sql(
    "approvals",
    apply_to_columns(
        plain,
        "document_type process_name document_number_id submitted_by process_description assignees",
    ),
    apply_to_columns(plain, "process_status document_status"),
    f"round_even({number('running_number')}, 0)::BIGINT AS running_number",
)

MART_APPROVAL_AGING = f"""
SELECT *, duration_hours: {hours("assigned_date", "coalesce(action_date, TIMESTAMP '2025-08-01 12:00:00')")},
    duration_days: {age_band("duration_hours")}
FROM ({_APPROVALS})
"""

MART_PURCHASE_ORDERS = _typed_extract_sql(
    "purchase_orders",
    apply_to_columns(
        plain,
        " ".join(
            name for name in EXTRACT_COLUMNS["purchase_orders"] if name.endswith("_id")
        ),
    ),
    apply_to_columns(plain, "po_version"),
)

MART_DRAFT_PURCHASE_ORDERS = _typed_extract_sql(
    "draft_purchase_orders",
    apply_to_columns(plain, "po_header_id po_line_id category_id line_location_id"),
)

_TIME_CELLS = " UNION ALL ".join(
    f"""SELECT report, column_name: '{column}', filled: coalesce({column}, '') != '', parsed: ({parser(column)})::DATE
    FROM report_extracts WHERE report = '{report}'"""
    for report, column_specs in _TIME_COLUMNS.items()
    for parser, columns, _ in column_specs
    for column in columns.split()
)

MART_PARSE_AUDIT = f"""
SELECT report, column_name, row_count: count(*), missing_count: count(*) FILTER (NOT filled),
    valid_count: count(parsed), invalid_count: count(*) FILTER (filled) - count(parsed),
    first_day: min(parsed), last_day: max(parsed)
FROM ({_TIME_CELLS})
GROUP BY ALL
"""

MOVEMENT_STAR_SCHEMA = with_bundled_tables(f"""
SELECT month_start, organization_name, item_class_name, transaction_type_name, movement_count: count(*),
    unknown_item_count: count(*) - count(item), quantity_in: {exact_sum("greatest(quantity, 0)")},
    quantity_out: {exact_sum("greatest(-quantity, 0)")}
FROM (
    SELECT month_start: {month("transaction_date")}, item: i.inventory_item_id, quantity: transaction_quantity,
        organization_name: (
            SELECT min(organization_name) FROM inv_organization_definitions_v WHERE organization_id = m.organization_id
        ),
        item_class_name: (
            SELECT min(item_class_name) FROM egp_item_classes_vl WHERE item_class_id = item_catalog_group_id
        ),
        transaction_type_name: (
            SELECT min(transaction_type_name) FROM inv_transaction_types_vl
            WHERE transaction_type_id = m.transaction_type_id
        )
    FROM {DEDUPLICATED_MOVEMENTS} m LEFT JOIN egp_system_items i USING (inventory_item_id, organization_id)
)
GROUP BY ALL
""")
