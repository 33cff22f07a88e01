"""Precipitation-class forecasting from daily weather-station records, on PySpark."""

__version__ = "0.1.0"
