"""Readers: landed Parquet tables, CSV, JSON records, spreadsheet payloads, JDBC."""
