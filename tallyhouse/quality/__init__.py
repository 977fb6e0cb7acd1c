"""Data quality checks on source data and reconciliations between downstream layers.

Parquet does not enforce constraints, so jobs validate keys, referential integrity and totals. Checks only
report results; the calling job decides whether a failure is blocking.
"""
