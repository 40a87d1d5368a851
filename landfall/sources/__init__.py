"""Readers and writers for CSV files, Parquet datasets and catalog tables."""
