"""Declared schemas and readers of the sales extracts (Parquet folders and JDBC)."""
