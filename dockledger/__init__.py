"""Spark jobs for supply-chain reports, marts and loads over ERP tables."""

__version__ = "0.1.0"
