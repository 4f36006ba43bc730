"""Orderloom: cleaning, publishing and analysis of marketplace order data on Spark."""

__version__ = "0.2.0"
