"""Seasonal road-traffic analytics on Spark: counters, routes, indices and the yearly report."""

from roadflow.settings import Settings

__all__ = ["Settings"]
__version__ = "0.1.0"
