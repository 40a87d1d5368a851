"""Validation and ingestion of delivered CSV files, given as an object listing and text lines."""
