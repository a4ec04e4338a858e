"""Build hourly features and forecasts from household power readings and weather observations with Spark."""

__version__ = "0.1.0"
