"""Queries on the bank's tables. Each takes a SparkSession and the folder containing the tables.

Where a query can be expressed in SQL, the sibling module ``<name>_sql`` provides a DuckDB reference
implementation, and the tests compare the two results.
"""
