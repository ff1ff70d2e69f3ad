"""Operational reports over the source tables.

Each report has two functions. The `*_rows` function takes the tables and a time window and returns a lazy,
unsorted DataFrame for downstream jobs. The job named after the report reads a data directory, writes the
report in display order and returns the written rows.
"""
