"""Batch jobs that apply the operators to raw and warehouse tables.

A job is a function that takes ``(spark, source_dir)`` and returns a flat DataFrame. Periods and
other options are keyword arguments. Jobs that write tables accept ``warehouse``, the output
directory, which defaults to a temporary one.

An incremental load bootstraps an empty table by building the previous period from the full
history. Once the table has data, loading a period fails if the previous period is missing.

A companion module ``x_sql`` provides DuckDB reference queries for module ``x``, written for
simplicity rather than scale. The tests compare their results.
"""
