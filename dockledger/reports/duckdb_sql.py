"""DuckDB reference queries that define each report's expected output for the tests."""

from dockledger.functions.duckdb_sql import (
    IN_PERIOD,
    format_local_minute,
    month,
    select_status_ids,
    to_second,
    with_bundled_tables,
)
from dockledger.functions.rules import INTERFACE_LABELS, RELEASE_LABELS

FULFILLMENT_STATUS = """CASE
    WHEN shipped_qty > 0 AND delivered_qty > 0 AND received_qty = requested_qty THEN 'Shipped and Received'
    WHEN shipped_qty > 0 AND coalesce(received_qty, delivered_qty) IS NULL THEN 'In Transit Shipped'
    WHEN shipped_qty > 0 AND received_qty IS NULL AND delivered_qty > 0 THEN 'In Transit Delivered'
    WHEN received_qty = shipped_qty AND shipped_qty < requested_qty THEN 'Partially Shipped and Partially Received'
    WHEN shipped_qty > 0 AND received_qty < requested_qty THEN 'Shipped and Partially Received'
    WHEN shipped_qty IS NULL AND status_lookup = 'OPEN' THEN 'Awaiting Fulfillment'
    ELSE status_lookup END"""

TRANSFER_FULFILLMENT_STATUS = with_bundled_tables(f"""
SELECT record_id, header_id, inventory_item_id, {FULFILLMENT_STATUS} AS to_fulfillment_status,
    coalesce((MAP {INTERFACE_LABELS})[interface_status_lookup], interface_status_lookup) AS to_interface_status
FROM inv_transfer_order_lines
""")

DELIVERY_RELEASE_STATUS = f"""
SELECT delivery_detail_id, organization_id, batch_id, sales_order_number,
    coalesce((MAP {RELEASE_LABELS})[released_status], released_status) AS reserve_status,
    {format_local_minute("last_update_date")} AS last_update_local
FROM wsh_delivery_details
"""

ITEM_MASTER = with_bundled_tables("""
SELECT i.inventory_item_id, item_code: item_number, item_description: description,
    primary_uom: unit_of_measure, rate.conversion_rate, secondary_uom: secondary_uom_code, to_uom_code,
    intraclass_conv: class_rate.conversion_rate, secondary_uom2: secondary_uom_code, item_class_name,
    category_code, category_name, organization_code, organization_name, sales_account: concatenated_segments,
    planner_code, overreceipt_action: qty_rcv_exception_code, overreceipt_tolerance: qty_rcv_tolerance,
    qty_rcv_tolerance, created_by, creation_date, last_update_date, enabled_flag,
    lot_control_status: if(lot_control_code = 2, 'Full Lot Control', 'No Control'), lot_status_enabled,
    lot_split_enabled, item_template: NULL::VARCHAR, assigned_category_ids: NULL::VARCHAR,
    item_status: inventory_item_status_code, orderable: customer_order_enabled_flag
FROM egp_system_items i
JOIN inv_organization_definitions_v USING (organization_id)
JOIN egp_item_classes_vl ON item_class_id = item_catalog_group_id
JOIN inv_units_of_measure_vl unit ON unit.uom_code = primary_uom_code
LEFT JOIN egp_item_cat_assignments USING (inventory_item_id, organization_id)
LEFT JOIN egp_categories_vl USING (category_id)
LEFT JOIN gl_code_combinations ON code_combination_id = i.sales_account
LEFT JOIN inv_uom_conversions rate
    ON rate.inventory_item_id = i.inventory_item_id AND rate.uom_code = primary_uom_code
LEFT JOIN inv_uom_class_conversions class_rate
    ON class_rate.inventory_item_id = i.inventory_item_id AND from_uom_class = uom_class
WHERE last_update_date >= '2024-09-01' AND last_update_date < '2025-08-01'
""")


def inbound_transfers(creation_date_filter: str) -> str:
    """Build the inbound transfer query for lines that match a predicate on creation_date."""
    return with_bundled_tables(f"""
SELECT receipt_source_code, order_date: ordered_date, to_status: status_lookup,
    to_source_org: sender.organization_name, to_destination_org: receiver.organization_name,
    to_number: header_number, l.created_by, to_interface_status, to_fulfillment_status,
    to_rq_dlv_date: need_by_date, to_sch_ship_date: {format_local_minute("h.creation_date")},
    to_last_update: last_update_local, shipment.shipment_header_id, shipment_number: shipment_num, gl_date,
    expected_receipt_date, act_shipped_date: shipped_date, rcv_input_by: attribute1, reserve_status,
    no_pickwave: d.batch_id, to_lines: source_line_number, rcv_lines: line_num, item_number,
    item_desc: item_description, lot_number, requested_amount, shipped_qty: quantity_shipped,
    received_qty: quantity_received, intransit_exp_qty: (quantity_shipped - quantity_received)::DECIMAL(28, 10),
    uom_code, status: shipment_line_status_code, itol_header: l.header_id, itol_rq_qty: requested_qty,
    interface_status_lookup, delivered_qty, itol_rcv_qty: l.received_qty,
    to_creation_date: {format_local_minute("l.creation_date")}
FROM (FROM inv_transfer_order_lines WHERE {creation_date_filter}) l
JOIN ({TRANSFER_FULFILLMENT_STATUS}) USING (record_id)
JOIN inv_transfer_order_headers h ON h.header_id = l.header_id
JOIN inv_organization_definitions_v sender ON sender.organization_id = source_organization_id
JOIN inv_organization_definitions_v receiver ON receiver.organization_id = destination_organization_id
LEFT JOIN egp_system_items i
    ON i.inventory_item_id = l.inventory_item_id AND i.organization_id = destination_organization_id
LEFT JOIN rcv_shipment_lines s ON transfer_order_header_id = l.header_id AND item_id = l.inventory_item_id
LEFT JOIN rcv_shipment_headers shipment ON shipment.shipment_header_id = s.shipment_header_id
LEFT JOIN wsh_delivery_details d
    ON d.sales_order_number = header_number AND d.inventory_item_id = l.inventory_item_id
LEFT JOIN ({DELIVERY_RELEASE_STATUS}) USING (delivery_detail_id)
""")


INBOUND_TRANSFER_ORDERS = inbound_transfers(
    "creation_date BETWEEN '2024-09-01' AND '2025-08-01'"
)

OPEN_SALES_ORDER_LINES = with_bundled_tables("""
WITH status_names AS (FROM doo_statuses_b LEFT JOIN (FROM doo_statuses_tl WHERE language = 'US') USING (status_id)),
items AS (
    SELECT inventory_item_id, inventory_organization_id: organization_id, item_number, us.description
    FROM egp_system_items
    LEFT JOIN (FROM egp_system_items_tl WHERE language = 'US') us USING (inventory_item_id, organization_id)
),
order_types AS (FROM fnd_lookup_values_vl WHERE lookup_type = 'ORA_DOO_ORDER_TYPES' AND view_application_id = 0)
SELECT bu_name, creation_date, creation_date2: creation_date::DATE, ordered_date, order_number,
    order_status: of_order.display_name, customer_po_number, customer_name: party_name, order_type: meaning,
    input_by: attribute_char1, line_number, item_code: item_number, item_description: description,
    quantity: ordered_qty, uom: ordered_uom, request_ship_date, actual_ship_date,
    line_status: of_line.display_name, io_name: organization_name
FROM doo_headers_all h
JOIN doo_headers_eff_b USING (header_id)
JOIN doo_lines_all USING (header_id)
JOIN doo_fulfill_lines_all f USING (line_id)
JOIN status_names of_line ON of_line.status_code = f.status_code
LEFT JOIN status_names of_order ON of_order.status_code = h.status_code
LEFT JOIN items USING (inventory_item_id, inventory_organization_id)
LEFT JOIN order_types ON lookup_code = order_type_code
LEFT JOIN hz_parties ON party_id = sold_to_party_id
LEFT JOIN fun_all_business_units_v ON bu_id = org_id
LEFT JOIN inv_organization_definitions_v ON organization_id = fulfill_org_id
WHERE context_code = 'Global' AND creation_date >= '2024-09-01' AND creation_date < '2025-08-01'
    AND h.status_code != 'doo_reference' AND of_line.display_name NOT IN ('CANCELED', 'Canceled', 'Closed')
""")


def _status_changes_sql(extra_clause: str) -> str:
    return with_bundled_tables(f"""
WITH names AS (FROM wie_wo_statuses_tl WHERE language = 'US'),
closings AS (FROM wie_wo_status_history WHERE new_status_id IN {select_status_ids("CLOSED")}),
orders AS (
    SELECT o.*, item_number,
        first_close: (SELECT min(status_change_date) FROM closings WHERE work_order_id = o.work_order_id),
        last_close: (SELECT max(status_change_date) FROM closings WHERE work_order_id = o.work_order_id)
    FROM wie_work_orders_b o JOIN egp_system_items USING (inventory_item_id, organization_id)
)
SELECT inventory_organization_name: organization_name, work_order_name: work_order_number,
    process_name: work_definition_header_name, item: item_number, planned_quantity: planned_start_quantity,
    actual_output_quantity: completed_quantity, uom: uom_code, start_date: {format_local_minute("planned_start_date")},
    close_date_system: {format_local_minute("closed_date")}, canceled_date: {format_local_minute("canceled_date")},
    first_close_date: {format_local_minute("first_close")}, last_close_date: {format_local_minute("last_close")},
    status_change_date: {format_local_minute("status_change_date")}, from_status: earlier.wo_status_name,
    to_status: later.wo_status_name, reason, date_change: e.creation_date
FROM (FROM wie_wo_status_history WHERE status_change_date {IN_PERIOD}) e
JOIN inv_organization_definitions_v USING (organization_id)
JOIN orders USING (work_order_id)
LEFT JOIN wis_work_definitions_int USING (work_definition_id)
JOIN names earlier ON earlier.wo_status_id = old_status_id
JOIN names later ON later.wo_status_id = new_status_id
{extra_clause}
""")


WORK_ORDER_CLOSE_HISTORY = _status_changes_sql(
    "JOIN names present ON present.wo_status_id = work_order_status_id"
)

WORK_ORDER_TRANSITIONS = f"""
SELECT * EXCLUDE (first_close_date, last_close_date) RENAME (close_date_system AS close_date)
FROM ({WORK_ORDER_CLOSE_HISTORY})
"""

REOPENED_CROSS_MONTH = _status_changes_sql(f"""
WHERE upper(trim(from_status, ' ')) = 'CLOSED' AND upper(trim(to_status, ' ')) = 'COMPLETED'
    AND {month("last_close")} != {month("planned_start_date")}
""")

COMPLETION_BEFORE_ISSUE = with_bundled_tables(f"""
WITH firsts AS (
    SELECT work_order_id: transaction_source_id, kind: transaction_type_name, moment: min(transaction_date)
    FROM inv_material_txns JOIN inv_transaction_types_vl USING (transaction_type_id)
    WHERE transaction_source_type_id = 5 AND transaction_date {IN_PERIOD}
        AND regexp_matches(transaction_type_name, 'Material Issue|Product Completion')
    GROUP BY ALL
),
flagged AS (
    FROM firsts WINDOW w AS (PARTITION BY work_order_id)
    QUALIFY min(moment::DATE) FILTER (contains(kind, 'Product Completion')) OVER w
        < min(moment::DATE) FILTER (contains(kind, 'Material Issue')) OVER w
),
merged AS (
    SELECT org_name: organization_name, work_order_name: work_order_number, process_name: work_definition_name_id,
        item: item_number, planned_quantity: planned_start_quantity, actual_quantity: completed_quantity,
        uom: uom_code, o.creation_date, start_date: planned_start_date, release_date: released_date,
        actual_completion_date, closed_date, status: wo_status_name,
        transaction_history: array_to_string(list_sort(list({to_second("moment")} || '|' || kind)), ';')
    FROM flagged
    JOIN wie_work_orders_b o USING (work_order_id)
    JOIN egp_system_items USING (inventory_item_id, organization_id)
    JOIN inv_organization_definitions_v USING (organization_id)
    JOIN wie_wo_statuses_vl ON wo_status_id = work_order_status_id
    LEFT JOIN wis_work_definitions USING (work_definition_id)
    GROUP BY ALL
)
SELECT org_name, work_order_name, process_name, item, planned_quantity, actual_quantity, uom,
    strftime(COLUMNS('_date$'), '%Y-%m-%d'), status, transaction_history
FROM merged
""")

PICK_SLIP_ORDERS = with_bundled_tables(f"""
WITH picked AS (
    SELECT s.*, organization_name, organization_code, header_number,
        sales_number: if(header_number IS NULL, order_number, NULL)
    FROM wsh_delivery_details
    JOIN inv_organization_definitions_v USING (organization_id)
    JOIN doo_fulfill_lines_all ON fulfill_line_id = source_shipment_id
    JOIN doo_headers_all USING (header_id)
    JOIN inv_pick_slip_numbers s ON pick_slip_batch_id = batch_id AND s.last_update_date {IN_PERIOD}
    LEFT JOIN inv_transfer_order_headers t ON t.header_id = source_header_id
)
SELECT pick_slip_number, is_printed: if(status = 'Y' OR status ILIKE '%print%', 'PRINTED', 'NOT PRINTED'),
    last_update_date: {format_local_minute("picked.last_update_date")},
    inventory_organization_name: organization_name, inventory_organization_code: organization_code,
    to_order_numbers: string_agg(DISTINCT header_number, ', ' ORDER BY header_number),
    so_order_numbers: string_agg(DISTINCT sales_number, ', ' ORDER BY sales_number)
FROM picked
GROUP BY pick_slip_number, status, picked.last_update_date, organization_name, organization_code
""")

VENDOR_RETURNS = with_bundled_tables(f"""
SELECT DISTINCT transaction_id, transaction_date: {to_second("r.transaction_date")}, po_number: segment1,
    receipt_num, item_number, item_description, quantity, unit_of_measure: r.uom_code, vendor_name: party_name,
    vendor_site_code, inv_org_code: organization_code, inv_org_name: name, business_unit_name: bu_name
FROM (FROM rcv_transactions WHERE transaction_type = 'RETURN TO VENDOR' AND transaction_date {IN_PERIOD}) r
JOIN rcv_shipment_headers USING (shipment_header_id)
JOIN rcv_shipment_lines USING (shipment_line_id)
JOIN po_headers_all USING (po_header_id)
JOIN (FROM poz_suppliers JOIN hz_parties USING (party_id)) USING (vendor_id)
LEFT JOIN poz_supplier_sites_all_m USING (vendor_site_id)
LEFT JOIN hr_all_organization_units_f_vl USING (organization_id)
LEFT JOIN inv_org_parameters_v USING (organization_id)
LEFT JOIN fun_all_business_units_v ON bu_id = business_unit_id
LEFT JOIN egp_system_items i ON inventory_item_id = item_id AND i.organization_id = r.organization_id
""")

DICTIONARY_SEARCH = with_bundled_tables("""
SELECT application_short_name, table_name, table_desc: t.description, table_type, tablespace_type,
    last_update_date, fc_column: column_name, column_type, c.description
FROM fnd_tables t JOIN fnd_columns c USING (table_id)
WHERE contains(table_name, 'USER') AND tablespace_type = 'TRANSACTION_TABLES' AND contains(c.description, 'name')
""")
