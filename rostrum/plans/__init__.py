"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that save tables, reports or models write them to ``out_dir``, which defaults to a scratch
directory. Each module's ``*_sql`` counterpart defines equivalent DuckDB queries, which the
tests use as a reference.
"""
