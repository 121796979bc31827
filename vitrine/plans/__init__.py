"""Warehouse builders, incremental loads, business queries and quality reports."""
