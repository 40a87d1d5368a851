"""Batch jobs that update stored tables incrementally, without rebuilding them from raw files."""
