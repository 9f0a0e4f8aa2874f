"""Scalar functions composed entirely of built-in Spark expressions.

Most functions take and return Spark SQL strings. A descriptor expands to hundreds of small
expressions, and a SQL string takes one JVM call whereas a ``Column`` takes one per node.
Wrap a result in ``pyspark.sql.functions.expr`` to use it as a ``Column``.
"""
