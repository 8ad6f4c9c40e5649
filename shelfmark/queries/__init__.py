"""Predefined queries: functions that take ``(spark, data_dir)`` and run an operator or job on the archive's tables.

Each query that can be expressed in SQL has a matching constant with an ``_SQL`` suffix. It holds a simple,
unoptimised DuckDB reference query that the tests use to verify the Spark result.
"""
