"""Reference DuckDB SQL for the usage forecast, used by the tests."""

from dockledger.functions.duckdb_sql import DEDUPLICATED_MOVEMENTS

ITEM_USAGE_FORECAST = f"""
WITH used AS (
    SELECT inventory_item_id, organization_id, m: date_diff('month', DATE '2024-08-01', transaction_date),
        quantity: sum(-transaction_quantity)::DOUBLE
    FROM {DEDUPLICATED_MOVEMENTS}
    WHERE inventory_item_id IS NOT NULL AND organization_id IS NOT NULL AND transaction_quantity < 0
        AND transaction_date >= '2024-08-01' AND transaction_date < '2025-08-01'
    GROUP BY ALL
),
series AS (
    SELECT *, y: coalesce(quantity, 0)
    FROM (SELECT DISTINCT inventory_item_id, organization_id, m: unnest(range(12)) FROM used)
    LEFT JOIN used USING (inventory_item_id, organization_id, m)
)
SELECT inventory_item_id, organization_id, active_months: count(quantity)::INTEGER, mean_usage: avg(y),
    monthly_trend: regr_slope(y, m), forecast_usage: greatest(regr_intercept(y, m) + 12 * regr_slope(y, m), 0)
FROM series
GROUP BY ALL
"""
