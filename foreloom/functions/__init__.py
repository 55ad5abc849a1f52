"""Spark SQL expression builders and helpers for applying them to DataFrames."""
