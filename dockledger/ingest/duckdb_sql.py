"""DuckDB reference query for failed report requests, used in tests."""

REPORT_RESPONSE_FAILURES = """
SELECT response_id, report_path, status, requested_at,
    error_detail: coalesce(if(json_valid(body), body, NULL) ->> '$.detail', 'Unknown Extraction Error')
FROM report_responses
WHERE status IS DISTINCT FROM 200
"""
