"""Predefined queries over a folder of Parquet tables.

Each query is a function that takes ``(spark, folder)`` and returns a DataFrame. If a query can be
expressed in plain SQL, the corresponding ``*_sql`` module contains its DuckDB equivalent.
Queries that write files put them in a new folder under ``spark.checkpoint.dir``.
"""
