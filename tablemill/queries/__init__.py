"""Predefined analytical queries over the service's tables.

Each query takes a SparkSession and a directory of ``<name>.parquet`` tables, and returns a
DataFrame. Queries that write output use a new directory under ``spark.checkpoint.dir``.
If a query can be expressed in SQL, an adjacent constant holds the equivalent DuckDB query, and the
tests compare the two results.
"""
