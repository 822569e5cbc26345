"""Batch and streaming analytics for public-transport trips and routes, on Apache Spark."""

__version__ = "0.1.0"
