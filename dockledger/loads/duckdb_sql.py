"""DuckDB SQL queries giving the expected target contents after each load, used by the tests."""

from functools import partial

from dockledger.functions.duckdb_sql import (
    cleansed,
    cleansed_text,
    day,
    digits,
    apply_to_columns,
    exact_sum,
    plain,
)
from dockledger.plans.duckdb_sql import ACTIVE_ENTRIES
from dockledger.reports.duckdb_sql import inbound_transfers
from dockledger.sources.schemas import STANDALONE_TABLES, Columns


def cleansed_columns(columns: Columns) -> str:
    """Build a select list that cleanses the columns of table alias `t` the same way the loader does."""
    return ", ".join(
        f"{cleansed('t.' + name, data_type)} AS {name}"
        for name, data_type in columns.items()
    )


def surviving_rows_sql(report: str, load_day_expr: str) -> str:
    """Build a query for an extract's loadable rows, excluding days overwritten by a later run with loadable rows."""
    return f"""
WITH loadable AS (
    SELECT *, load_day: {load_day_expr} FROM report_extracts
    WHERE report = '{report}' AND extracted_at::DATE - load_day BETWEEN 0 AND 30
)
FROM loadable l
WHERE NOT EXISTS (
    FROM (SELECT DISTINCT run: extracted_at FROM loadable)
    WHERE run > l.extracted_at AND run::DATE - l.load_day BETWEEN 0 AND 30
)"""


# Each source row appears once with an empty time_column (for snapshots) and once per timestamp column.
_SOURCE_TIMES = " UNION ALL ".join(
    f"SELECT source: '{table}', time_column: '{name}', moment: {name or 'NULL::TIMESTAMP'} FROM {table}"
    for table, columns in STANDALONE_TABLES.items()
    for name in [
        "",
        *(
            column
            for column, data_type in columns.items()
            if data_type == "timestamp_ntz"
        ),
    ]
)

REGISTRY_LOAD_ALL = f"""
WITH times AS ({_SOURCE_TIMES}),
counted AS (
    SELECT *, found: (
        SELECT sum(coalesce(load_mode = 'snapshot' OR moment >= window_start AND moment < window_end, false))
        FROM times
        WHERE source = source_name AND time_column = coalesce(date_column, '')
            AND load_mode != 'invalid' AND target_table != ''
    )::BIGINT
    FROM ({ACTIVE_ENTRIES})
)
SELECT record_id, target_table, load_mode,
    outcome: CASE WHEN found > 0 THEN 'loaded' WHEN found = 0 THEN 'empty' ELSE 'failed' END, row_count: found,
    cursor_date: if(found IS NOT NULL AND load_mode = 'catch_up', window_end::VARCHAR, cursor_date)
FROM counted
"""

_TRANSFER_TEXTS = """receipt_source_code to_status to_source_org to_destination_org to_number created_by
    to_interface_status to_fulfillment_status shipment_number rcv_input_by reserve_status to_lines item_number
    item_desc lot_number uom_code status interface_status_lookup"""
_TRANSFER_TIMES = (
    "order_date to_rq_dlv_date gl_date expected_receipt_date act_shipped_date"
)
_TRANSFER_QUANTITIES = """requested_amount shipped_qty received_qty intransit_exp_qty itol_rq_qty delivered_qty
    itol_rcv_qty"""

REPORT_LOAD_CLEANSED = f"""
SELECT * REPLACE (
    {apply_to_columns(cleansed_text, _TRANSFER_TEXTS)},
    {apply_to_columns(partial(cleansed, kind="timestamp_ntz"), _TRANSFER_TIMES)},
    {apply_to_columns(digits, _TRANSFER_QUANTITIES)},
    {apply_to_columns(partial(cleansed, kind="bigint"), "shipment_header_id no_pickwave rcv_lines itol_header")}
)
FROM ({inbound_transfers("creation_date >= '2025-07-02' AND creation_date < '2025-08-02'")})
"""

CATCH_UP_LOAD = f"""
SELECT {cleansed_columns(STANDALONE_TABLES["wsh_delivery_details"])}, load_day: t.last_update_date::DATE,
    window_start: if(load_day < '2025-05-23', DATE '2025-05-09', DATE '2025-05-23')
FROM wsh_delivery_details t
WHERE t.last_update_date >= '2025-05-09' AND t.last_update_date < '2025-06-06'
"""

BACKFILL_WITH_RESTART = """
SELECT load_day,
    window_start: if(load_day >= '2025-07-02', DATE '2025-07-02',
        time_bucket(INTERVAL 14 DAY, load_day, DATE '2025-04-01')),
    row_count: count(*), work_order_count: count(DISTINCT work_order_id)
FROM (SELECT work_order_id, load_day: status_change_date::DATE FROM wie_wo_status_history)
WHERE load_day BETWEEN '2025-04-01' AND '2025-08-01'
GROUP BY load_day
"""

ROLLING_REFRESH_LATE_ROWS = f"""
WITH dated AS (
    SELECT *, load_day: transaction_date::DATE,
        refreshed_on: (
            SELECT max(run) FROM unnest(['2025-06-20', '2025-07-04', '2025-07-18', '2025-08-01']::DATE[]) runs(run)
            WHERE run - transaction_date::DATE BETWEEN 0 AND 30
        )
    FROM inv_material_txns
)
SELECT load_day, refreshed_on, row_count: count(*) FILTER (NOT missed),
    net_quantity: {exact_sum("if(missed, NULL, transaction_quantity)")}, missed_count: count(*) FILTER (missed)
FROM (SELECT *, missed: coalesce(creation_date::DATE > refreshed_on, false) FROM dated)
WHERE refreshed_on IS NOT NULL
GROUP BY ALL
"""

ROLLING_REFRESH_CHANGED_ROWS = f"""
SELECT record_id, load_day, extracted_at, to_number, item_number, to_status, shipped_qty, received_qty
FROM ({surviving_rows_sql("inbound_transfers", day("order_date"))})
"""

CURRENT_PURCHASE_LINES = f"""
SELECT *, first_extracted_at: min(extracted_at) OVER (PARTITION BY po_line_id)
FROM (SELECT * REPLACE ({apply_to_columns(plain, "po_line_id")}) FROM report_extracts WHERE report = 'purchase_orders')
WHERE po_line_id != ''
QUALIFY row_number() OVER (PARTITION BY po_line_id ORDER BY extracted_at DESC, record_id DESC) = 1
"""

PURCHASE_ORDER_UPSERT = f"""
SELECT po_line_id, record_id, extracted_at, first_extracted_at, po_number, po_version, line_status,
    supplier_name, total_line_amount, quantity_ordered, quantity_delivered, quantity_billed, last_updated_date
FROM ({CURRENT_PURCHASE_LINES})
"""

SALES_EXTRACT_CHANGES = f"""
WITH sales AS (
    SELECT record_id, extracted_at, line_status, {apply_to_columns(plain, "order_number line_number quantity")}
    FROM report_extracts WHERE report = 'sales_orders'
),
runs AS (SELECT extracted_at, next_run: lead(extracted_at) OVER (ORDER BY extracted_at) FROM sales GROUP BY 1),
lines AS (
    FROM sales WHERE order_number != '' AND line_number != ''
    QUALIFY record_id = max(record_id) OVER (PARTITION BY extracted_at, order_number, line_number)
),
carried AS (SELECT lines.* REPLACE (next_run AS extracted_at) FROM lines JOIN runs USING (extracted_at))
SELECT extracted_at, order_number, line_number,
    change_kind: CASE WHEN o.record_id IS NULL THEN 'added' WHEN n.record_id IS NULL THEN 'gone' ELSE 'changed' END,
    old_status: o.line_status, new_status: n.line_status, old_quantity: o.quantity, new_quantity: n.quantity
FROM carried o FULL JOIN lines n USING (extracted_at, order_number, line_number)
WHERE extracted_at IS NOT NULL AND (change_kind != 'changed'
    OR old_status IS DISTINCT FROM new_status OR old_quantity IS DISTINCT FROM new_quantity)
"""
