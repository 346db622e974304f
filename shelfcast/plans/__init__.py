"""Predefined queries over a data directory that contains the standard tables.

Each query is a function of ``(spark, data_dir)`` that returns a DataFrame. A query that wraps a job
runs it with a new output directory in the shared scratch space and returns the published output.

Where a query can be expressed in plain SQL, an adjacent ``..._SQL`` constant holds the equivalent
DuckDB query. The tests compare the two results; the SQL is never run in production.
"""
