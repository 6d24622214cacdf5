"""Column expressions: text, numbers, JSON and time, all built from Spark's built-ins."""
