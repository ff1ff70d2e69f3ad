"""On-demand exports: CSV files for users and BI tools, and database extracts."""
