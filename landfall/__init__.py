"""A PySpark warehouse of border arrivals: from raw CSV files to a star schema and its reports."""

__version__ = "0.1.0"
