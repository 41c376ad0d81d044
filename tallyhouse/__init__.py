"""Spark jobs for a bronze/silver/gold sales warehouse, with data quality checks and analytics."""

__version__ = "0.1.0"
