"""Spark SQL expression builders for monetary amounts, dates and CSV text.

The builders take and return SQL strings, which keeps formulas readable and requires one JVM call
per expression instead of one per operator.
"""
