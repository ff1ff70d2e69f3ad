"""DuckDB reference queries for the tests: each stream's expected result after processing a full table."""

from dockledger.functions.duckdb_sql import (
    DEDUPLICATED_MOVEMENTS,
    cleansed_text,
    day,
    apply_to_columns,
    exact_sum,
    hours,
    select_status_ids,
    select_transaction_type_ids,
    with_bundled_tables,
)
from dockledger.loads.duckdb_sql import surviving_rows_sql

STREAM_MOVEMENT_DEDUP = f"SELECT * FROM {DEDUPLICATED_MOVEMENTS}"

STREAM_DAILY_MOVEMENT_TOTALS = f"""
SELECT organization_id, transaction_type_id, local_day: (transaction_date + INTERVAL 7 HOUR)::DATE,
    movement_count: count(*), net_quantity: {exact_sum("transaction_quantity")}
FROM {DEDUPLICATED_MOVEMENTS}
WHERE transaction_date IS NOT NULL
GROUP BY ALL
"""

STREAM_WORK_ORDER_STATE = with_bundled_tables(f"""
WITH log AS (
    SELECT *, closes: new_status_id IN {select_status_ids("CLOSED")},
        reopens: old_status_id IN {select_status_ids("CLOSED")} AND new_status_id IN {select_status_ids("COMPLETED")},
        age: row_number() OVER (PARTITION BY work_order_id
            ORDER BY status_change_date DESC, old_status_id DESC NULLS LAST, new_status_id DESC NULLS LAST)
    FROM (SELECT DISTINCT work_order_id, status_change_date, old_status_id, new_status_id FROM wie_wo_status_history)
    WHERE status_change_date IS NOT NULL
)
SELECT work_order_id, status_id: max(new_status_id) FILTER (age = 1), status_since: max(status_change_date),
    first_close: min(status_change_date) FILTER (closes), last_close: max(status_change_date) FILTER (closes),
    reopen_count: count(*) FILTER (reopens), event_count: count(*)
FROM log
GROUP BY ALL
""")

STREAM_COMPLETION_BEFORE_ISSUE = with_bundled_tables(f"""
SELECT *, days_early: (first_issue::DATE - first_completion::DATE)::INTEGER
FROM (
    SELECT work_order_id: transaction_source_id,
        first_completion: min(transaction_date)
            FILTER (transaction_type_id IN {select_transaction_type_ids("Product Completion")}),
        first_issue: min(transaction_date) FILTER (transaction_type_id IN {select_transaction_type_ids("Material Issue")})
    FROM inv_material_txns WHERE transaction_source_type_id = 5 AND transaction_source_id IS NOT NULL GROUP BY 1
)
WHERE days_early > 0
""")

STREAM_RECEIPT_RETURN_MATCH = with_bundled_tables(f"""
SELECT return_record_id: back.record_id, receipt_record_id: receipt.record_id, shipment_line_id, back.vendor_id,
    received_at: receipt.transaction_date, returned_at: back.transaction_date, received_qty: receipt.quantity,
    returned_qty: back.quantity, hours_to_return: {hours("received_at", "returned_at")}
FROM rcv_transactions back JOIN rcv_transactions receipt USING (shipment_line_id)
WHERE back.transaction_type = 'RETURN TO VENDOR' AND receipt.transaction_type = 'RECEIVE'
    AND returned_at BETWEEN received_at AND received_at + INTERVAL 720 HOUR
""")

STREAM_EXTRACT_REFRESH = f"""
SELECT record_id, load_day, extracted_at,
    {apply_to_columns(cleansed_text, "order_number line_number customer_po_number customer_name item_code")},
    {apply_to_columns(cleansed_text, "item_description quantity line_status")}
FROM ({surviving_rows_sql("sales_orders", day("creation_date2[:10]"))})
"""
