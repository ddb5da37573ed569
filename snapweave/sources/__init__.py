"""Readers for landed exports: Parquet tables, CSV folders and JSON arrays."""
