"""Completeness profiling for Spark warehouses: column fill rates and missing data analysis."""

__version__ = "0.1.0"
