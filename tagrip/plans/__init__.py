"""Named queries: functions of ``(spark, data_dir)`` that run an operator or job on the input tables.

Queries never modify the data directory. Any output is written to a new directory under
``spark.checkpoint.dir``. Each module has a companion ``_sql`` module with independent DuckDB
reference implementations of the queries whose results are exactly specified.
"""
