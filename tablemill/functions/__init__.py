"""Expressions composed from Spark's built-in functions.

Helpers with an ``_sql`` suffix take and return Spark SQL strings. Use them for per-column
expressions: on a wide table, parsing one expression is much faster than making thousands of
``Column`` calls, each of which is a round trip to the JVM.
"""
