"""Forecast yearly case counts for a large number of entities with Spark."""

__version__ = "0.1.0"
