"""Typed data marts for BI tools, built from the string-typed extracts of the stored reports."""
