"""Schemas for all inputs. Timestamps are timestamp_ntz values in UTC."""

Columns = dict[str, str]


def _parse_columns(declaration: str) -> Columns:
    """Parse 'a bigint, b' into {'a': 'bigint', 'b': 'string'}."""
    fields = (field.split() for field in " ".join(declaration.split()).split(", "))
    return {name: dtype[0] if dtype else "string" for name, *dtype in fields}


def to_ddl(columns: Columns) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


# Tables stored as separate Parquet datasets.
STANDALONE_TABLES = {
    "inv_material_txns": _parse_columns(
        """transaction_id bigint, transaction_source_id bigint, transaction_source_type_id bigint,
        transaction_type_id bigint, transaction_date timestamp_ntz, organization_id bigint,
        inventory_item_id bigint, transaction_quantity decimal(28,10), transaction_uom,
        transaction_reference, creation_date timestamp_ntz"""
    ),
    "wie_work_orders_b": _parse_columns(
        """work_order_id bigint, work_order_number, organization_id bigint, inventory_item_id bigint,
        work_order_status_id bigint, work_definition_id bigint, planned_start_quantity decimal(28,10),
        completed_quantity decimal(28,10), uom_code, creation_date timestamp_ntz,
        planned_start_date timestamp_ntz, released_date timestamp_ntz,
        actual_completion_date timestamp_ntz, closed_date timestamp_ntz, canceled_date timestamp_ntz"""
    ),
    "wie_wo_status_history": _parse_columns(
        """work_order_id bigint, organization_id bigint, old_status_id bigint, new_status_id bigint,
        status_change_date timestamp_ntz, reason, creation_date timestamp_ntz"""
    ),
    "egp_system_items": _parse_columns(
        """inventory_item_id bigint, organization_id bigint, item_number, description, primary_uom_code,
        secondary_uom_code, item_catalog_group_id bigint, sales_account bigint, planner_code,
        qty_rcv_exception_code, qty_rcv_tolerance decimal(28,10), created_by, creation_date timestamp_ntz,
        last_update_date timestamp_ntz, enabled_flag, lot_control_code int, lot_status_enabled,
        lot_split_enabled, inventory_item_status_code, customer_order_enabled_flag"""
    ),
    "wsh_delivery_details": _parse_columns(
        """delivery_detail_id bigint, batch_id bigint, organization_id bigint, inventory_item_id bigint,
        sales_order_number, source_header_id bigint, source_line_id bigint, source_line_number,
        source_shipment_id bigint, released_status, lot_number, last_update_date timestamp_ntz"""
    ),
}

# Datasets that hold multiple tables, with source_table as the discriminator column.
BUNDLES = {
    "warehouse_records": {
        "inv_transfer_order_headers": _parse_columns(
            "header_id bigint, header_number, ordered_date timestamp_ntz, creation_date timestamp_ntz"
        ),
        "inv_transfer_order_lines": _parse_columns(
            """record_id bigint, header_id bigint, inventory_item_id bigint, source_organization_id bigint,
            destination_organization_id bigint, status_lookup, interface_status_lookup,
            requested_qty decimal(28,10), shipped_qty decimal(28,10), delivered_qty decimal(28,10),
            received_qty decimal(28,10), need_by_date timestamp_ntz, created_by,
            creation_date timestamp_ntz"""
        ),
        "inv_pick_slip_numbers": _parse_columns(
            "pick_slip_number, pick_slip_batch_id bigint, status, last_update_date timestamp_ntz"
        ),
    },
    "order_records": {
        "doo_headers_all": _parse_columns(
            """header_id bigint, order_number, org_id bigint, sold_to_party_id bigint, status_code,
            order_type_code, customer_po_number, creation_date timestamp_ntz, ordered_date timestamp_ntz"""
        ),
        "doo_headers_eff_b": _parse_columns(
            "header_id bigint, context_code, attribute_char1"
        ),
        "doo_lines_all": _parse_columns(
            "line_id bigint, header_id bigint, line_number int, ordered_qty decimal(28,10), ordered_uom"
        ),
        "doo_fulfill_lines_all": _parse_columns(
            """record_id bigint, fulfill_line_id bigint, line_id bigint, header_id bigint,
            inventory_item_id bigint, inventory_organization_id bigint, fulfill_org_id bigint, status_code,
            request_ship_date timestamp_ntz, actual_ship_date timestamp_ntz"""
        ),
    },
    "receiving_records": {
        "rcv_shipment_headers": _parse_columns(
            """shipment_header_id bigint, shipment_num, receipt_num, receipt_source_code,
            gl_date timestamp_ntz, expected_receipt_date timestamp_ntz, shipped_date timestamp_ntz,
            attribute1"""
        ),
        "rcv_shipment_lines": _parse_columns(
            """shipment_line_id bigint, shipment_header_id bigint, transfer_order_header_id bigint,
            item_id bigint, line_num int, item_description, requested_amount decimal(28,10),
            quantity_shipped decimal(28,10), quantity_received decimal(28,10), uom_code,
            shipment_line_status_code"""
        ),
        "rcv_transactions": _parse_columns(
            """record_id bigint, transaction_id bigint, transaction_type, transaction_date timestamp_ntz,
            quantity decimal(28,10), uom_code, shipment_header_id bigint, shipment_line_id bigint,
            po_header_id bigint, vendor_id bigint, vendor_site_id bigint, organization_id bigint"""
        ),
        "po_headers_all": _parse_columns("po_header_id bigint, segment1"),
    },
    "master_records": {
        "egp_system_items_tl": _parse_columns(
            "inventory_item_id bigint, organization_id bigint, language, description"
        ),
        "egp_item_cat_assignments": _parse_columns(
            "inventory_item_id bigint, organization_id bigint, category_id bigint"
        ),
        "inv_uom_conversions": _parse_columns(
            "inventory_item_id bigint, uom_code, uom_class, conversion_rate decimal(28,10)"
        ),
        "inv_uom_class_conversions": _parse_columns(
            "inventory_item_id bigint, from_uom_class, to_uom_code, conversion_rate decimal(28,10)"
        ),
        "wis_work_definitions": _parse_columns(
            "work_definition_id bigint, work_definition_name_id bigint"
        ),
        "wis_work_definitions_int": _parse_columns(
            "work_definition_id bigint, work_definition_header_name"
        ),
        "hz_parties": _parse_columns("party_id bigint, party_name"),
        "poz_suppliers": _parse_columns("vendor_id bigint, party_id bigint"),
        "poz_supplier_sites_all_m": _parse_columns(
            "vendor_site_id bigint, vendor_site_code"
        ),
    },
    "setup_records": {
        "inv_organization_definitions_v": _parse_columns(
            "organization_id bigint, organization_code, organization_name"
        ),
        "inv_org_parameters_v": _parse_columns(
            "organization_id bigint, organization_code, business_unit_id bigint"
        ),
        "hr_all_organization_units_f_vl": _parse_columns(
            "organization_id bigint, name"
        ),
        "fun_all_business_units_v": _parse_columns("bu_id bigint, bu_name"),
        "egp_item_classes_vl": _parse_columns("item_class_id bigint, item_class_name"),
        "egp_categories_vl": _parse_columns(
            "category_id bigint, category_code, category_name"
        ),
        "inv_units_of_measure_vl": _parse_columns("uom_code, unit_of_measure"),
        "gl_code_combinations": _parse_columns(
            "code_combination_id bigint, concatenated_segments"
        ),
        "wie_wo_statuses_tl": _parse_columns(
            "wo_status_id bigint, language, wo_status_name"
        ),
        "wie_wo_statuses_vl": _parse_columns("wo_status_id bigint, wo_status_name"),
        "inv_transaction_types_vl": _parse_columns(
            "transaction_type_id bigint, transaction_type_name"
        ),
        "doo_statuses_b": _parse_columns("status_id bigint, status_code"),
        "doo_statuses_tl": _parse_columns("status_id bigint, language, display_name"),
        "fnd_lookup_values_vl": _parse_columns(
            "lookup_type, lookup_code, view_application_id bigint, meaning"
        ),
        "fnd_tables": _parse_columns(
            """table_id bigint, application_short_name, table_name, description, table_type,
            tablespace_type, last_update_date timestamp_ntz"""
        ),
        "fnd_columns": _parse_columns(
            "table_id bigint, column_name, column_type, column_sequence int, description"
        ),
        "etl_registry": _parse_columns("record_id bigint, entry_json"),
    },
}

# ERP table synonyms, mapped to their canonical table names.
TABLE_SYNONYMS = {
    "egp_system_items_b": "egp_system_items",
    "egp_system_items_v": "egp_system_items",
}

# Report server responses, one row per response.
RESPONSES = "report_responses"
RESPONSE_COLUMNS = _parse_columns(
    "response_id bigint, report_path, status int, body, requested_at timestamp_ntz"
)

BUNDLE_BY_TABLE = {
    table: bundle for bundle, tables in BUNDLES.items() for table in tables
}
TABLES = {
    **STANDALONE_TABLES,
    **{table: BUNDLES[bundle][table] for table, bundle in BUNDLE_BY_TABLE.items()},
    RESPONSES: RESPONSE_COLUMNS,
}

# Flat, string-typed extracts of the stored reports, with report as the discriminator column.
EXTRACTS = "report_extracts"
EXTRACT_RUN_COLUMNS = _parse_columns("record_id bigint, extracted_at timestamp_ntz")

# Each stored report's columns, in the order BI tools expect.
EXTRACT_COLUMNS = {
    "inbound_transfers": _parse_columns(
        """to_number, to_status, to_source_org, to_destination_org, item_number, shipment_header_id,
        shipment_number, no_pickwave, itol_header, shipped_qty, received_qty, delivered_qty, itol_rq_qty,
        itol_rcv_qty, intransit_exp_qty, rq_amount, order_date, to_rq_dlv_date, gl_date,
        expected_receipt_date, act_shipped_date, to_sch_ship_date, to_last_update, to_creation_date"""
    ),
    "vendor_returns": _parse_columns(
        """transaction_id, return_date, po_number, po_creation_date, po_submit_date, po_last_approved_date,
        receipt_num, receipt_date, item_number, item_description, quantity, vendor_name, inv_org_code,
        inv_org_name"""
    ),
    "sales_orders": _parse_columns(
        """bu_name, creation_date, creation_date2, ordered_date, order_number, order_status,
        customer_po_number, customer_name, order_type, input_by, line_number, item_code, item_description,
        quantity, uom, request_ship_date, actual_ship_date, line_status, io_name"""
    ),
    "work_orders": _parse_columns(
        """inventory_organization_name, work_order_name, process_name, item, planned_quantity,
        actual_output_quantity, uom, start_date, close_date_system, canceled_date, first_close_date,
        last_close_date, status_change_date, from_status, to_status, reason, date_change"""
    ),
    "early_completions": _parse_columns(
        """org_name, work_order_name, process_name, item, planned_quantity, actual_quantity, uom,
        creation_date, start_date, release_date, actual_completion_date, closed_date, status"""
    ),
    "approvals": _parse_columns(
        """document_type, process_name, document_number_id, submitted_by, process_description, assignees,
        process_status, document_status, running_number, submit_date, assigned_date, action_date"""
    ),
    "purchase_orders": _parse_columns(
        """po_header_id, po_number, version_id, po_version, document_status, created_by, po_type, bu,
        last_updated_by, currency_code, rate, comments, input_by, po_creation_date, po_submitted_date,
        po_approved_date, last_updated_date, supplier_name, supplier_site, po_line_id, line_num, item_code,
        item_description, uom, line_quantity, unit_price, line_amount, tax_rate_code, tax_amt,
        total_line_amount, line_status, note_to_vendor, line_detail, category_id, purchasing_category,
        line_location_id, shipment_quantity, io_name, qty_rcv_tolerance, qty_rcv_exception_code,
        receipt_days_exception_code, need_by_date, promised_date, quantity_ordered, quantity_delivered,
        quantity_cancelled, quantity_billed, code_combination_id, destination_type_code,
        req_distribution_id, requisition_line_id, requisition_header_id"""
    ),
    "draft_purchase_orders": _parse_columns(
        """po_header_id, po_number, document_status, created_by, supplier_name, po_created_date, po_line_id,
        item_code, line_quantity, unit_price, category_id, line_location_id, need_by_date, promised_date"""
    ),
}
