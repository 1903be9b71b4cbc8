"""Predefined queries over a shop export, each a function taking ``(spark, data_dir)``.

They run the operators and jobs with the dates of the 2025 year-end close. Queries that write data
take an optional ``output_dir``, which defaults to a temporary location kept for the lifetime of the
application. Where a result can be expressed in SQL, the matching ``*_sql`` module provides a DuckDB
reference query, and the tests compare the two.
"""
