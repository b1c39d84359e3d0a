"""Scalar SQL expression builders.

Each function takes Spark SQL expression strings (usually column names) and returns one for use with
``selectExpr``, ``where`` or ``expr``. A wide projection built this way needs one JVM call instead of
thousands and uses only built-in functions, so rows are never serialized to Python.
"""
