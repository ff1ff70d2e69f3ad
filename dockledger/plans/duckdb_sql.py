"""DuckDB SQL reference implementation of the load plan, used by the tests."""

from dockledger.functions.duckdb_sql import day, with_bundled_tables

ACTIVE_ENTRIES = with_bundled_tables(f"""
WITH fields AS (
    SELECT record_id, target_table: entry ->> 'target_table', source_name: entry ->> 'source',
        date_column: entry ->> 'date_column', cursor_date: entry ->> 'cursor_date',
        lookback: try_cast(coalesce(nullif((entry -> 'lookback_days')::VARCHAR, 'null'), '0') AS DOUBLE)
    FROM (SELECT record_id, entry: try_cast(entry_json AS JSON) FROM etl_registry)
    WHERE (entry -> 'is_active')::VARCHAR = 'true'
)
SELECT *,
    due_from: CASE WHEN cursor_date != '' THEN {day("cursor_date")}
        WHEN lookback = floor(lookback) THEN DATE '2025-08-01' - if(lookback = 0, 30, lookback)::INTEGER END,
    load_mode: CASE WHEN coalesce(date_column, '') = '' THEN 'snapshot' WHEN due_from IS NULL THEN 'invalid'
        WHEN due_from >= '2025-07-02' THEN 'rolling' ELSE 'catch_up' END,
    window_start: CASE load_mode WHEN 'rolling' THEN DATE '2025-07-02' WHEN 'catch_up' THEN due_from END,
    window_end: window_start + if(load_mode = 'rolling', 31, 14)
FROM fields
""")

LOAD_WINDOW_PLAN = f"""
SELECT record_id, target_table, source_name, load_mode, window_start, window_end FROM ({ACTIVE_ENTRIES})
"""
