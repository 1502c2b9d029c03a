"""Builders for row-level Spark SQL expressions.

Each function takes and returns SQL strings, so it works in ``selectExpr``, ``where`` and SQL
function bodies, and a large expression is sent to the JVM in a single call.
"""
