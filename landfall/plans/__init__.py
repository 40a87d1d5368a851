"""Batch ETL from raw files to staging, and from staging to the star schema."""
