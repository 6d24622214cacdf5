"""Queries over the catalog tables: each takes ``(spark, tables_dir)`` and returns a DataFrame."""
