"""DuckDB reference queries that give the tests expected results for the exact (non-approximate) analyses."""

from dockledger.functions.duckdb_sql import (
    DEDUPLICATED_MOVEMENTS,
    age_band,
    apply_to_columns,
    exact_sum,
    hours,
    month,
    number,
    select_transaction_type_ids,
    with_bundled_tables,
)
from dockledger.loads.duckdb_sql import CURRENT_PURCHASE_LINES
from dockledger.marts.duckdb_sql import MART_APPROVAL_AGING
from dockledger.reports.duckdb_sql import (
    FULFILLMENT_STATUS,
    OPEN_SALES_ORDER_LINES,
    VENDOR_RETURNS,
)

STOCK_DAILY_BALANCE = f"""
SELECT *, turned_negative: balance < 0 AND balance - quantity_in + quantity_out >= 0
FROM (
    SELECT inventory_item_id, organization_id, movement_day: transaction_date::DATE,
        quantity_in: {exact_sum("greatest(transaction_quantity, 0)")},
        quantity_out: {exact_sum("greatest(-transaction_quantity, 0)")},
        balance: sum(sum(transaction_quantity)) OVER (
            PARTITION BY inventory_item_id, organization_id ORDER BY movement_day)
    FROM {DEDUPLICATED_MOVEMENTS}
    WHERE COLUMNS('inventory_item_id|organization_id|transaction_date|transaction_quantity') IS NOT NULL
    GROUP BY 1, 2, movement_day
)
"""

ITEM_ABC_CLASSES = """
WITH ranked AS (
    SELECT *, item_rank: row_number() OVER w, so_far: sum(issue_count) OVER w, total: sum(issue_count) OVER ()
    FROM (
        SELECT inventory_item_id, issue_count: count(DISTINCT transaction_id) FROM inv_material_txns
        WHERE inventory_item_id IS NOT NULL AND transaction_quantity < 0 GROUP BY ALL
    )
    WINDOW w AS (ORDER BY issue_count DESC, inventory_item_id)
)
SELECT inventory_item_id, issue_count, item_rank, cumulative_share: so_far / total,
    abc_class: CASE WHEN so_far - issue_count < 0.80 * total THEN 'A'
        WHEN so_far - issue_count < 0.95 * total THEN 'B' ELSE 'C' END
FROM ranked
"""

WORK_ORDER_STATUS_PERIODS = f"""
SELECT work_order_id, period_no: (row_number() OVER w)::INTEGER, status_id: new_status_id,
    valid_from: status_change_date, valid_to: lead(status_change_date) OVER w,
    "hours": {hours("valid_from", "valid_to")},
    chain_break: period_no > 1 AND old_status_id IS DISTINCT FROM lag(new_status_id) OVER w
FROM (SELECT DISTINCT work_order_id, status_change_date, old_status_id, new_status_id FROM wie_wo_status_history)
WHERE status_change_date IS NOT NULL
WINDOW w AS (
    PARTITION BY work_order_id ORDER BY status_change_date, old_status_id NULLS FIRST, new_status_id NULLS FIRST)
"""

WORK_ORDERS_AT_MONTH_END = """
WITH standing AS (
    SELECT month_start: m::DATE, work_order_id, status_id: new_status_id, status_change_date
    FROM generate_series(TIMESTAMP '2024-08-01', TIMESTAMP '2025-07-01', INTERVAL 1 MONTH) months(m)
    JOIN wie_wo_status_history ON status_change_date < m + INTERVAL 1 MONTH
    QUALIFY 1 = row_number() OVER (PARTITION BY m, work_order_id
        ORDER BY status_change_date DESC, old_status_id DESC NULLS LAST, new_status_id DESC NULLS LAST)
)
SELECT month_start, organization_id, status_id, order_count: count(*),
    carried_count: count(*) FILTER (status_change_date < month_start), oldest_since: min(status_change_date)
FROM standing JOIN wie_work_orders_b USING (work_order_id)
GROUP BY ALL
"""

OPEN_WORK_ORDER_AGING = with_bundled_tables(f"""
WITH orders AS (
    SELECT *,
        status: (
            SELECT min(upper(trim(wo_status_name, ' '))) FROM wie_wo_statuses_tl
            WHERE wo_status_id = work_order_status_id AND language = 'US'
                AND upper(trim(wo_status_name, ' ')) IN ('RELEASED', 'COMPLETED')),
        since: coalesce(
            (SELECT max(status_change_date) FROM wie_wo_status_history WHERE work_order_id = o.work_order_id),
            creation_date)
    FROM wie_work_orders_b o
)
SELECT organization_id, status, age_band: {age_band(hours("since", "TIMESTAMP '2025-08-01 05:00:00'"))},
    order_count: count(*), planned_quantity: {exact_sum("planned_start_quantity")}, oldest_since: min(since)
FROM orders
WHERE status IS NOT NULL
GROUP BY ALL
""")

COMPONENT_WHERE_USED = with_bundled_tables(f"""
WITH RECURSIVE links AS (
    SELECT DISTINCT part: m.inventory_item_id, whole: o.inventory_item_id
    FROM inv_material_txns m JOIN wie_work_orders_b o ON work_order_id = transaction_source_id
    WHERE transaction_source_type_id = 5 AND transaction_type_id IN {select_transaction_type_ids("Material Issue")}
        AND m.inventory_item_id != o.inventory_item_id
),
paths(component_id, product_id, depth) USING KEY (component_id, product_id) AS (
    SELECT part, whole, 1 FROM links
    UNION ALL
    SELECT DISTINCT component_id, whole, depth + 1
    FROM paths p JOIN links ON part = product_id
    WHERE whole != component_id AND NOT EXISTS (
        FROM recurring.paths known WHERE known.component_id = p.component_id AND known.product_id = whole)
)
FROM paths
""")

PICK_WAVE_CLUSTERS = """
WITH RECURSIVE members AS (
    SELECT DISTINCT source_header_id, batch_id FROM wsh_delivery_details
    WHERE source_header_id IS NOT NULL AND batch_id IS NOT NULL
),
reached(origin, other) AS (
    SELECT source_header_id, source_header_id FROM members
    UNION
    SELECT origin, b.source_header_id
    FROM reached JOIN members a ON a.source_header_id = other JOIN members b USING (batch_id)
)
SELECT source_header_id: origin, cluster_id: min(other), order_count: count(DISTINCT other),
    batch_count: count(DISTINCT batch_id)
FROM reached JOIN members ON members.source_header_id = other
GROUP BY origin
"""

IN_TRANSIT_BY_LANE = with_bundled_tables(f"""
SELECT source_organization_id, destination_organization_id, to_fulfillment_status: {FULFILLMENT_STATUS},
    line_count: count(*), in_transit_lines: count(*) FILTER (gap > 0), in_transit_qty: {exact_sum("greatest(gap, 0)")},
    overdue_lines: count(*) FILTER (gap > 0 AND need_by_date < '2025-08-01'),
    oldest_need_by: min(need_by_date) FILTER (gap > 0)
FROM (SELECT *, gap: coalesce(shipped_qty, 0) - coalesce(received_qty, 0) FROM inv_transfer_order_lines)
GROUP BY ALL
""")

SALES_BACKLOG_AGING = f"""
SELECT customer_name, io_name, line_count: count(*), order_count: count(DISTINCT order_number),
    no_date: count(*) FILTER (age IS NULL), days_0: count(*) FILTER (age < 24),
    days_1: count(*) FILTER (age >= 24 AND age < 48), days_2: count(*) FILTER (age >= 48 AND age < 72),
    days_3_5: count(*) FILTER (age >= 72 AND age < 120), days_5_30: count(*) FILTER (age >= 120 AND age < 720),
    days_over_30: count(*) FILTER (age >= 720)
FROM (SELECT *, age: {hours("request_ship_date", "TIMESTAMP '2025-08-01 05:00:00'")} FROM ({OPEN_SALES_ORDER_LINES}))
WHERE actual_ship_date IS NULL
GROUP BY ALL
"""

ON_TIME_SHIPPING = with_bundled_tables("""
SELECT *, shipped_lines_30d: (sum(shipped_lines) OVER w)::BIGINT,
    on_time_rate_30d: sum(on_time_lines) OVER w / sum(shipped_lines) OVER w
FROM (
    SELECT fulfill_org_id, ship_day: actual_ship_date::DATE, shipped_lines: count(*),
        on_time_lines: count(*) FILTER (actual_ship_date::DATE <= request_ship_date::DATE)
    FROM doo_fulfill_lines_all WHERE request_ship_date IS NOT NULL AND actual_ship_date IS NOT NULL GROUP BY ALL
)
WINDOW w AS (PARTITION BY fulfill_org_id ORDER BY ship_day RANGE INTERVAL 29 DAY PRECEDING)
""")

SUPPLIER_RETURN_RATES = with_bundled_tables(f"""
SELECT vendor_id, month_start: {month("transaction_date")},
    vendor_name: (
        SELECT min(party_name) FROM poz_suppliers JOIN hz_parties USING (party_id) WHERE vendor_id = r.vendor_id),
    receipt_count: count(*) FILTER (transaction_type = 'RECEIVE'), return_count: count(*) - receipt_count,
    received_qty: {exact_sum("if(transaction_type = 'RECEIVE', quantity, 0)")},
    returned_qty: {exact_sum("quantity")} - received_qty,
    return_rate: returned_qty::DOUBLE / nullif(received_qty, 0)::DOUBLE
FROM rcv_transactions r
WHERE transaction_type IN ('RECEIVE', 'RETURN TO VENDOR') AND vendor_id IS NOT NULL AND transaction_date IS NOT NULL
GROUP BY 1, 2
""")

TOP_RETURNED_ITEMS = f"""
SELECT vendor_name,
    item_rank: (row_number() OVER (
        PARTITION BY vendor_name ORDER BY return_count DESC, last_return DESC, item_number))::INTEGER,
    item_number, return_count, last_return
FROM (
    SELECT vendor_name, item_number, return_count: count(DISTINCT transaction_id), last_return: max(transaction_date)
    FROM ({VENDOR_RETURNS}) WHERE vendor_name IS NOT NULL AND item_number IS NOT NULL GROUP BY ALL
)
QUALIFY item_rank <= 3
"""

PURCHASE_SPEND_ROLLUP = f"""
SELECT level: ['supplier', 'bu', 'currency'][1 + grouping(bu) + grouping(supplier_name)], currency_code, bu,
    supplier_name, line_count: count(*), unpriced_lines: count(*) - count(amount),
    order_count: count(DISTINCT po_number), spend: {exact_sum("amount")}
FROM (SELECT *, amount: {number("total_line_amount", "DECIMAL(38, 10)")} FROM ({CURRENT_PURCHASE_LINES}))
GROUP BY currency_code, ROLLUP (bu, supplier_name)
"""


def _parse_quantity(text: str) -> str:
    return number(f"coalesce(nullif({text}, ''), '0')", "DECIMAL(28, 10)")


PURCHASE_MATCH_EXCEPTIONS = f"""
WITH lines AS (
    SELECT po_line_id, finding: NULL, po_number, supplier_name,
        {apply_to_columns(_parse_quantity, "quantity_ordered quantity_delivered quantity_billed qty_rcv_tolerance")}
    FROM ({CURRENT_PURCHASE_LINES})
),
readable AS (FROM lines WHERE COLUMNS('^q') IS NOT NULL)
SELECT * REPLACE ('unreadable' AS finding) FROM lines ANTI JOIN readable USING (po_line_id)
UNION ALL
SELECT * REPLACE ('over_received' AS finding) FROM readable
WHERE quantity_delivered * 100 > quantity_ordered * (100 + qty_rcv_tolerance)
UNION ALL
SELECT * REPLACE ('over_billed' AS finding) FROM readable WHERE quantity_billed > quantity_delivered
"""

APPROVAL_BACKLOG_BY_ASSIGNEE = f"""
WITH newest AS (FROM ({MART_APPROVAL_AGING}) QUALIFY extracted_at = max(extracted_at) OVER ()),
steps AS (FROM newest QUALIFY record_id = max(record_id) OVER (PARTITION BY document_number_id, running_number)),
names AS (SELECT DISTINCT record_id, assignee: trim(unnest(string_split(assignees, ',')), ' ') FROM steps)
SELECT assignee, duration_days, step_count: count(*), document_count: count(DISTINCT document_number_id),
    max_hours: max(duration_hours)
FROM steps LEFT JOIN (FROM names WHERE assignee != '') USING (record_id)
WHERE action_date IS NULL
GROUP BY ALL
"""

STOCK_FIFO_AGING = f"""
WITH laid AS (
    SELECT inventory_item_id, organization_id, id: transaction_id, day: transaction_date::DATE,
        is_receipt: transaction_quantity > 0, amount: abs(transaction_quantity),
        upto: sum(amount) OVER (
            PARTITION BY inventory_item_id, organization_id, is_receipt ORDER BY transaction_date, transaction_id)
    FROM {DEDUPLICATED_MOVEMENTS}
    WHERE COLUMNS('inventory_item_id|organization_id|transaction_date') IS NOT NULL AND transaction_quantity != 0
),
issued AS (
    SELECT inventory_item_id, organization_id, receipt_id: r.id, issue_id: i.id, state: 'issued',
        quantity: least(r.upto, i.upto) - greatest(r.upto - r.amount, i.upto - i.amount),
        days_held: (i.day - r.day)::INTEGER
    FROM laid r JOIN laid i USING (inventory_item_id, organization_id)
    WHERE r.is_receipt AND NOT i.is_receipt AND quantity > 0
),
matched AS (SELECT id, used: sum(quantity) FROM issued, unnest([receipt_id, issue_id]) sides(id) GROUP BY id)
FROM issued
UNION ALL
SELECT inventory_item_id, organization_id, if(is_receipt, id, NULL), if(is_receipt, NULL, id),
    if(is_receipt, 'on_hand', 'short'), remainder: amount - coalesce(used, 0),
    if(is_receipt, DATE '2025-08-01' - day, NULL)::INTEGER
FROM laid LEFT JOIN matched USING (id)
WHERE remainder > 0
"""

WORK_ORDER_MATERIAL_VARIANCE = with_bundled_tables(f"""
SELECT *, peer_count: count(*) OVER peers, usual_usage: median(unit_usage) OVER peers,
    usage_ratio: unit_usage / usual_usage
FROM (
    SELECT work_order_id, component_id: m.inventory_item_id, product_id: o.inventory_item_id,
        used_qty: {exact_sum("-transaction_quantity")},
        unit_usage: used_qty::DOUBLE / any_value(completed_quantity)::DOUBLE
    FROM {DEDUPLICATED_MOVEMENTS} m JOIN wie_work_orders_b o ON work_order_id = transaction_source_id
    WHERE transaction_source_type_id = 5 AND completed_quantity > 0
        AND component_id IS NOT NULL AND product_id IS NOT NULL
        AND transaction_type_id IN ({select_transaction_type_ids("Material Issue")} UNION {select_transaction_type_ids("Material Return")})
    GROUP BY 1, 2, 3
)
WHERE used_qty > 0
WINDOW peers AS (PARTITION BY product_id, component_id)
""")
