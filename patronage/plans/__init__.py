"""Batch jobs that read tables from a directory, apply operators and models, and return a DataFrame.

Jobs that write results take an ``output_dir``, and configurable jobs take `Settings`. Most job
modules have a matching ``*_sql`` module with equivalent DuckDB queries, which the tests use as
an independent reference implementation.
"""
