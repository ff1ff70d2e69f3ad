"""DuckDB reference queries that compute the expected audit results for the tests."""

from dockledger.audits.keys import AUDITED_KEYS
from dockledger.functions.duckdb_sql import (
    DEDUPLICATED_MOVEMENTS,
    exact_sum,
    month,
    select_status_ids,
    select_transaction_type_ids,
    with_bundled_tables,
)


def _build_key_statistics_sql(table: str, key_columns: tuple[str, ...]) -> str:
    return f"""
SELECT source_name: '{table}', row_count: (SELECT count(*) FROM {table}),
    null_key_rows: ((SELECT count(*) FROM {table}) - coalesce(sum(n), 0))::BIGINT, key_count: count(*),
    repeated_keys: count(*) FILTER (n > 1), max_rows_per_key: coalesce(max(n), 0)
FROM (
    SELECT n: count(*) FROM {table} WHERE {" AND ".join(f"{column} IS NOT NULL" for column in key_columns)}
    GROUP BY {", ".join(key_columns)}
)"""


SOURCE_KEY_AUDIT = with_bundled_tables(
    " UNION ALL ".join(
        _build_key_statistics_sql(*key_spec) for key_spec in AUDITED_KEYS.items()
    )
)


def _build_foreign_key_statistics_sql(
    name: str,
    child_table: str,
    child_columns: str,
    parent_table: str,
    parent_columns: str | None = None,
) -> str:
    has_null = " OR ".join(f"a.{column} IS NULL" for column in child_columns.split())
    join_condition = " AND ".join(
        f"a.{child} = b.{parent}"
        for child, parent in zip(
            child_columns.split(), (parent_columns or child_columns).split()
        )
    )
    return f"""
SELECT link_name: '{name}', row_count: count(*), null_rows: count(*) FILTER (has_null),
    orphan_rows: count(*) FILTER (NOT has_null AND NOT found), matched_rows: count(*) FILTER (found)
FROM (SELECT has_null: ({has_null}), found: EXISTS (FROM {parent_table} b WHERE {join_condition}) FROM {child_table} a)"""


_ORDER_MOVEMENTS = "(FROM inv_material_txns WHERE transaction_source_type_id = 5)"

_FOREIGN_KEYS = [
    ("event_order", "wie_wo_status_history", "work_order_id", "wie_work_orders_b"),
    (
        "movement_order",
        _ORDER_MOVEMENTS,
        "transaction_source_id",
        "wie_work_orders_b",
        "work_order_id",
    ),
    (
        "order_item",
        "wie_work_orders_b",
        "inventory_item_id organization_id",
        "egp_system_items",
    ),
    (
        "transfer_header",
        "inv_transfer_order_lines",
        "header_id",
        "inv_transfer_order_headers",
    ),
    (
        "transfer_destination",
        "inv_transfer_order_lines",
        "destination_organization_id",
        "inv_organization_definitions_v",
        "organization_id",
    ),
    (
        "sales_attribute",
        "doo_headers_all",
        "header_id",
        "(FROM doo_headers_eff_b WHERE context_code = 'Global')",
    ),
    ("fulfill_line", "doo_fulfill_lines_all", "line_id", "doo_lines_all"),
    (
        "delivery_fulfill",
        "wsh_delivery_details",
        "source_shipment_id",
        "doo_fulfill_lines_all",
        "fulfill_line_id",
    ),
    ("receipt_po", "rcv_transactions", "po_header_id", "po_headers_all"),
    ("receipt_supplier", "rcv_transactions", "vendor_id", "poz_suppliers"),
]

ORPHAN_REFERENCE_AUDIT = with_bundled_tables(
    " UNION ALL ".join(
        _build_foreign_key_statistics_sql(*foreign_key) for foreign_key in _FOREIGN_KEYS
    )
)

TRANSFER_FAN_OUT_AUDIT = with_bundled_tables("""
WITH counted AS (
    SELECT *,
        shipment_count: (
            SELECT count(*) FROM rcv_shipment_lines
            WHERE transfer_order_header_id = g.header_id AND item_id = g.inventory_item_id),
        delivery_count: (
            SELECT count(DISTINCT delivery_detail_id)
            FROM wsh_delivery_details d JOIN inv_transfer_order_headers h ON header_number = sales_order_number
            WHERE h.header_id = g.header_id AND d.inventory_item_id = g.inventory_item_id)
    FROM (
        SELECT header_id, inventory_item_id, line_count: count(*), requested_qty: sum(requested_qty)
        FROM inv_transfer_order_lines GROUP BY ALL
    ) g
)
SELECT *, copies: greatest(shipment_count, 1) * greatest(delivery_count, 1) FROM counted WHERE copies > 1
""")

_ITEM_ORG_JOIN_CONDITION = (
    "inventory_item_id = m.inventory_item_id AND organization_id = m.organization_id"
)

ITEM_SETUP_GAPS = with_bundled_tables(f"""
FROM (
    SELECT *, no_item: NOT EXISTS (FROM egp_system_items WHERE {_ITEM_ORG_JOIN_CONDITION}),
        no_category: NOT EXISTS (FROM egp_item_cat_assignments WHERE {_ITEM_ORG_JOIN_CONDITION} AND category_id IS NOT NULL),
        no_description: NOT EXISTS (
            FROM egp_system_items_tl WHERE {_ITEM_ORG_JOIN_CONDITION} AND language = 'US' AND description IS NOT NULL),
        no_conversion: NOT EXISTS (
            FROM egp_system_items JOIN inv_uom_conversions USING (inventory_item_id)
            WHERE {_ITEM_ORG_JOIN_CONDITION} AND uom_code = primary_uom_code)
    FROM (
        SELECT inventory_item_id, organization_id, movement_count: count(DISTINCT transaction_id),
            last_movement: max(transaction_date)
        FROM inv_material_txns WHERE inventory_item_id IS NOT NULL AND organization_id IS NOT NULL GROUP BY ALL
    ) m
)
WHERE no_item OR no_category OR no_description OR no_conversion
""")

DATE_WINDOW_RECONCILIATION = f"""
WITH times AS (SELECT t: transaction_date FROM {DEDUPLICATED_MOVEMENTS} WHERE transaction_date IS NOT NULL)
SELECT month_start, half_open_count: count(*) FILTER (t < e), closed_count: count(*) FILTER (t <= e),
    whole_days_count: count(*) FILTER (t < e + 1), next_midnight_count: count(*)
FROM (SELECT DISTINCT month_start: {month("t")}, e: last_day(t) FROM times)
JOIN times ON t BETWEEN month_start AND e + 1
GROUP BY month_start
"""

LATE_POSTING_PROFILE = f"""
SELECT organization_id, month_start: {month("transaction_date")}, movement_count: count(*),
    late_count: count(*) FILTER (delay >= 1), beyond_refresh_count: count(*) FILTER (delay > 30),
    p95_delay_days: list(delay ORDER BY delay)[(count(*) * 95 + 99) // 100], max_delay_days: max(delay)
FROM (SELECT *, delay: (creation_date::DATE - transaction_date::DATE)::INTEGER FROM {DEDUPLICATED_MOVEMENTS})
WHERE delay IS NOT NULL
GROUP BY ALL
"""

MOVEMENTS_WHILE_CLOSED = with_bundled_tables(f"""
WITH placed AS (
    SELECT transaction_id, work_order_id, transaction_date, transaction_type_id, transaction_quantity,
        closed_at: max(status_change_date) FILTER (status_change_date <= transaction_date),
        next_change_at: min(status_change_date) FILTER (status_change_date > transaction_date)
    FROM {_ORDER_MOVEMENTS} JOIN wie_wo_status_history ON work_order_id = transaction_source_id
    GROUP BY ALL
)
FROM placed p
WHERE (
    SELECT bool_and(coalesce(new_status_id IN {select_status_ids("CLOSED")}, false))
    FROM wie_wo_status_history WHERE work_order_id = p.work_order_id AND status_change_date = p.closed_at
)
""")

WORK_ORDER_OUTPUT_RECONCILIATION = with_bundled_tables(f"""
WITH booked AS (
    SELECT work_order_id: transaction_source_id, quantity: {exact_sum("transaction_quantity")}, n: count(*)
    FROM {DEDUPLICATED_MOVEMENTS}
    WHERE transaction_source_type_id = 5 AND transaction_source_id IS NOT NULL
        AND (transaction_type_id IN {select_transaction_type_ids("Product Completion")}
            OR transaction_type_id IN {select_transaction_type_ids("Product Return")})
    GROUP BY ALL
)
SELECT work_order_id, work_order_number, completed_quantity: coalesce(o.completed_quantity, 0)::DECIMAL(38, 10),
    booked_quantity: coalesce(quantity, 0), difference: booked_quantity - coalesce(o.completed_quantity, 0),
    movement_count: coalesce(n, 0),
    finding: CASE WHEN o.work_order_id IS NULL THEN 'no_order' WHEN n IS NULL THEN 'no_movements'
        WHEN difference > 0 THEN 'over_booked' ELSE 'under_booked' END
FROM wie_work_orders_b o FULL JOIN booked USING (work_order_id)
WHERE difference != 0
""")

WORK_ORDER_AUDIT_ROLLUP = with_bundled_tables(f"""
WITH orders AS (
    SELECT organization_id, month_start: {month("planned_start_date")},
        reopened: EXISTS (
            FROM wie_wo_status_history WHERE work_order_id = o.work_order_id
            AND old_status_id IN {select_status_ids("CLOSED")} AND new_status_id IN {select_status_ids("COMPLETED")}),
        last_close: (
            SELECT max(status_change_date) FROM wie_wo_status_history
            WHERE work_order_id = o.work_order_id AND new_status_id IN {select_status_ids("CLOSED")}),
        first_completion: (
            SELECT min(transaction_date::DATE) FROM {_ORDER_MOVEMENTS} WHERE transaction_source_id = o.work_order_id
            AND transaction_type_id IN {select_transaction_type_ids("Product Completion")}),
        first_issue: (
            SELECT min(transaction_date::DATE) FROM {_ORDER_MOVEMENTS} WHERE transaction_source_id = o.work_order_id
            AND transaction_type_id IN {select_transaction_type_ids("Material Issue")})
    FROM wie_work_orders_b o
)
SELECT level: ['month', 'organization', 'total'][1 + grouping(organization_id) + grouping(month_start)],
    organization_id, month_start, order_count: count(*), reopened_count: count(*) FILTER (reopened),
    cross_month_count: count(*) FILTER (reopened AND {month("last_close")} != month_start),
    early_count: count(*) FILTER (first_completion < first_issue)
FROM orders
GROUP BY ROLLUP (organization_id, month_start)
""")
