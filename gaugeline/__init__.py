"""Spark jobs for sensor time series, traffic telemetry streams and link graphs."""

__version__ = "0.1.0"
