"""Cleaning, quality checks and business metrics for shop, store, catalog and course data."""

__version__ = "0.1.0"
