"""Column expressions. All use built-in Spark functions and return null for null input."""
