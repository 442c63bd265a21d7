"""Predefined queries over a directory of market data tables.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. For queries that can
be expressed in SQL, the corresponding ``*_sql`` module contains the DuckDB equivalent.
"""
