"""Predefined queries over the purchase tables in a warehouse.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries never modify the warehouse:
all writes go to a new directory in the shared scratch space. Where a query can be expressed in SQL,
the sibling ``<topic>_sql`` module provides the DuckDB equivalent, and the tests compare the two.
"""
