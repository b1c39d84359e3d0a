"""Warehouse ETL: staging, data quality rules, enrichment, star schema, marts, load and audit."""
