"""Batch and streaming analytics on Spark for bike-share trips, door actions and sensor feeds."""

__version__ = "0.1.0"
