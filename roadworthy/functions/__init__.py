"""Scalar functions and SQL expression builders.

Except for the HTML and byte-stream helpers, these functions take and return Spark SQL expression strings,
so they work with ``selectExpr``, ``where``, ``F.expr`` and ``spark.sql`` and are evaluated in the JVM.
"""
