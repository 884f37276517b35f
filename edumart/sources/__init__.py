"""Operational data sources: Parquet folders, SQL databases and text extracts."""
