"""Data quality checks for source issues that cause missing, duplicated or misdated report rows."""
