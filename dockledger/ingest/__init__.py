"""Ingestion of raw report server responses into tables."""
