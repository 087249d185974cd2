"""Spark jobs that load, validate, score and report on electricity-grid time series."""

__version__ = "0.1.0"
