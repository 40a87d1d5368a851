"""Validation, deduplication and audits of the staged data."""
