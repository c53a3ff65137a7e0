"""Warehouse operators: deduplication, master data, enrichment, loads and reports."""
