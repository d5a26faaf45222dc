"""Readers and writers for Parquet table folders, incremental tables, CSV and JDBC."""
