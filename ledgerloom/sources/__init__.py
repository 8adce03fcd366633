"""Readers for Parquet tables, document exports, CRM responses and externally supplied CSV files."""
