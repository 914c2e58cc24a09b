"""Predefined queries and ad hoc jobs. Each takes a SparkSession and a Parquet data directory and returns a DataFrame.

All use the default settings, and those that write data do so in a new scratch workspace. Where a query can be
expressed in SQL, the matching ``*_sql`` module provides a DuckDB reference query, and the tests compare the results.
"""
