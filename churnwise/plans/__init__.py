"""Composite jobs and the table-level job functions ``f(spark, tables)``."""
