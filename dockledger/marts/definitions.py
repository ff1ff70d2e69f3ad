"""Definitions of the eight data marts. To add one, declare its extract in `sources.schemas` and its rules here."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from dockledger.functions.rules import age_band, apply_reservation_expiry
from dockledger.functions.times import hours_between, time_literal
from dockledger.marts.mart import (
    DAY,
    DAY_FIRST_TIME,
    ISO_DAY,
    NUMBER,
    SHORT_TIME,
    STRICT_ISO_TIME,
    STRICT_SHORT_TIME,
    TEXT,
    INTEGER,
    ColumnType,
    Mart,
    MartSettings,
)


def _columns_of_type(kind: ColumnType, column_names: str) -> dict[str, ColumnType]:
    return dict.fromkeys(column_names.split(), kind)


def _mark_expired_reservations(lines: DataFrame, settings: MartSettings) -> DataFrame:
    status = apply_reservation_expiry(
        "line_status",
        "order_type",
        "creation_date",
        settings.today,
        settings.exempt_order_type,
    )
    return lines.withColumn("line_status2", status)


def _add_waiting_time(steps: DataFrame, settings: MartSettings) -> DataFrame:
    """Add each approval step's wait time from assignment to action, or to `settings.as_of` if still pending."""
    hours = hours_between(
        "assigned_date", coalesce("action_date", time_literal(settings.as_of))
    )
    return steps.withColumn("duration_hours", hours).withColumn(
        "duration_days", age_band("duration_hours")
    )


INBOUND_TRANSFERS = Mart(
    "inbound_transfers",
    {
        **_columns_of_type(
            TEXT, "to_number shipment_header_id shipment_number no_pickwave itol_header"
        ),
        **_columns_of_type(
            NUMBER,
            "shipped_qty received_qty delivered_qty itol_rq_qty itol_rcv_qty intransit_exp_qty rq_amount",
        ),
        **_columns_of_type(
            DAY,
            "order_date to_rq_dlv_date gl_date expected_receipt_date act_shipped_date",
        ),
        **_columns_of_type(
            SHORT_TIME, "to_sch_ship_date to_last_update to_creation_date"
        ),
    },
)

VENDOR_RETURNS = Mart(
    "vendor_returns",
    {
        **_columns_of_type(TEXT, "transaction_id receipt_num quantity inv_org_code"),
        **_columns_of_type(
            STRICT_SHORT_TIME,
            "return_date po_creation_date po_submit_date po_last_approved_date receipt_date",
        ),
    },
    labels={"inv_org_name": "Inventory Organization"},
)

SALES_ORDERS = Mart(
    "sales_orders",
    {
        **_columns_of_type(
            TEXT, "bu_name order_number order_status customer_po_number"
        ),
        **_columns_of_type(ISO_DAY, "creation_date2"),
        **_columns_of_type(
            STRICT_ISO_TIME,
            "creation_date ordered_date request_ship_date actual_ship_date",
        ),
    },
    derive=_mark_expired_reservations,
)

WORK_ORDERS = Mart(
    "work_orders",
    {
        **_columns_of_type(
            TEXT, "process_name planned_quantity actual_output_quantity"
        ),
        **_columns_of_type(
            STRICT_SHORT_TIME,
            "start_date close_date_system canceled_date first_close_date last_close_date status_change_date",
        ),
    },
    dropped=("date_change",),
    labels={"inventory_organization_name": "Inventory Organization"},
)

EARLY_COMPLETIONS = Mart(
    "early_completions",
    {
        **_columns_of_type(TEXT, "process_name planned_quantity actual_quantity"),
        **_columns_of_type(
            STRICT_SHORT_TIME,
            "creation_date start_date release_date actual_completion_date closed_date",
        ),
    },
    labels={
        "org_name": "Inventory Organization",
        "start_date": "Start Date Completion Before Issue",
    },
)

APPROVALS = Mart(
    "approvals",
    {
        **_columns_of_type(
            TEXT,
            """document_type process_name document_number_id submitted_by process_description assignees
            process_status document_status""",
        ),
        **_columns_of_type(INTEGER, "running_number"),
        **_columns_of_type(DAY_FIRST_TIME, "submit_date assigned_date action_date"),
    },
    derive=_add_waiting_time,
)

PURCHASE_ORDERS = Mart(
    "purchase_orders",
    {
        **_columns_of_type(
            TEXT,
            """po_header_id version_id po_version po_line_id category_id line_location_id code_combination_id
            req_distribution_id requisition_line_id requisition_header_id""",
        ),
        **_columns_of_type(
            ISO_DAY, "po_submitted_date po_approved_date need_by_date promised_date"
        ),
        **_columns_of_type(STRICT_ISO_TIME, "po_creation_date last_updated_date"),
    },
)

DRAFT_PURCHASE_ORDERS = Mart(
    "draft_purchase_orders",
    {
        **_columns_of_type(
            TEXT, "po_header_id po_line_id category_id line_location_id"
        ),
        **_columns_of_type(ISO_DAY, "need_by_date promised_date"),
        **_columns_of_type(STRICT_ISO_TIME, "po_created_date"),
    },
)

MARTS = {
    mart.report: mart
    for mart in (
        INBOUND_TRANSFERS,
        VENDOR_RETURNS,
        SALES_ORDERS,
        WORK_ORDERS,
        EARLY_COMPLETIONS,
        APPROVALS,
        PURCHASE_ORDERS,
        DRAFT_PURCHASE_ORDERS,
    )
}
