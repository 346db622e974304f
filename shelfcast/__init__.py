"""Retail demand analytics on PySpark: sales history, forecasts, alerts and live monitoring."""

__version__ = "0.1.0"
