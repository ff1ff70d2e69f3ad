"""Metrics and aggregations built on the source tables, reports and marts."""
