"""Data lake, warehouse and analytics for hourly weather forecasts, built on Apache Spark."""

__version__ = "0.1.0"
