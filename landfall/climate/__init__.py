"""Time-series analysis of temperature readings."""
