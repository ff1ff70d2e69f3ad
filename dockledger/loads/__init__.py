"""Load and refresh stored copies of tables, reports and extracts."""
