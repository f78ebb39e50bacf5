"""Bike-share availability and weather analytics on Spark, for stored history and live feeds."""

__version__ = "0.2.0"
