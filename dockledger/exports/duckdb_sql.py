"""DuckDB reference queries that define the expected export results in tests."""

from dockledger.functions.duckdb_sql import digits, apply_to_columns, to_second
from dockledger.reports.duckdb_sql import ITEM_MASTER

_AS_CSV_TEXT = "nullif(COLUMNS(*)::VARCHAR, '')"

ITEM_SEARCH_CSV_EXPORT = f"""
SELECT {_AS_CSV_TEXT} FROM (
    SELECT * REPLACE (
        {apply_to_columns(digits, "conversion_rate intraclass_conv overreceipt_tolerance qty_rcv_tolerance")},
        {apply_to_columns(to_second, "creation_date last_update_date")}
    )
    FROM ({ITEM_MASTER})
    WHERE item_code LIKE '_M-%' AND item_description LIKE '% m%' AND item_description NOT LIKE '%OBSOLETE%'
        AND organization_name IN ('Fentovnol Plant', 'Dovnolbra Plant', 'Celgriruv Plant', 'Silsilkav Warehouse')
)
"""

ADHOC_SQL_CSV_EXPORT = f"""
SELECT {_AS_CSV_TEXT} FROM (
    SELECT work_order_id, work_order_number, {apply_to_columns(to_second, "status_change_date")}, reason
    FROM wie_wo_status_history e LEFT JOIN wie_work_orders_b USING (work_order_id)
    WHERE e.status_change_date >= '2024-09-01' AND e.status_change_date < '2025-08-01'
        AND reason != 'x'' OR ''1''=''1'
)
"""
