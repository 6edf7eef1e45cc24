"""Readers and writers for delivered CSV files, partitioned Parquet tables, CSV exports and shared scratch space."""
