"""Multi-horizon forecasting on panel data with PySpark."""

__version__ = "0.1.0"
